"""Prebuilt jobs for a family of catalogue APIs, and usage examples for every operator.

Each job takes a Spark session and a directory of Parquet tables, which are described in ``tables``.
Jobs that write tables use ``out`` if given, or a new directory under ``spark.checkpoint.dir``.
Jobs that send requests use ``api`` if given, such as a ``LiveApi``, or replay the responses recorded
in the input directory.
"""
