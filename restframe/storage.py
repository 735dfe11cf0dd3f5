"""Storage utilities for intermediate results and files that must survive executor loss.

Data is written under ``spark.checkpoint.dir`` unless the caller provides a path.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import basename

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders = weakref.WeakKeyDictionary()
_step_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_step", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = os.path.join(tempfile.gettempdir(), f"restframe-{uuid.uuid4().hex}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for results that persist after the application exits."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    scratch_dirs = _scratch_folders.setdefault(spark.sparkContext, {})
    shared_dir = shared_folder(spark)
    if shared_dir not in scratch_dirs:
        folder = output_path(spark, "restframe-scratch")
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        scratch_dirs[shared_dir] = folder
    return f"{scratch_dirs[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the staged data and checkpoints created in this context as soon as it exits.

    Final results must be written elsewhere.
    """
    tracked_paths = []
    token = _step_intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _step_intermediate_paths.reset(token)
        for location in tracked_paths:
            file_system, path = _resolve_hadoop_path(spark, location)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path registered for cleanup by the active ``releasing_intermediates``, if any."""
    return _register_location(scratch_path(spark, prefix))


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it.

    Unless configured otherwise, shuffle files are deleted immediately rather than on garbage collection.
    """
    conf = df.sparkSession.conf
    if was_unset := conf.get(_CLEAN_SHUFFLES, None) is None:
        conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if was_unset:
            conf.unset(_CLEAN_SHUFFLES)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` in a plain Parquet table partitioned by ``partition_col``.

    Nothing is deleted: replaced partitions are moved to ``_replaced``, which readers ignore. If the job
    fails during the swap, one partition is missing until the job is rerun.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    df.hint("rebalance", partition_col).write.parquet(
        f"{path}/_incoming/{run_id}", partitionBy=partition_col
    )
    for staged_path in find_paths(spark, f"{path}/_incoming/{run_id}/*=*"):
        target_path = f"{path}/{basename(staged_path)}"
        for existing_path in find_paths(spark, target_path):
            _rename_path(
                spark,
                existing_path,
                f"{path}/_replaced/{run_id}/{basename(staged_path)}",
            )
        _rename_path(spark, staged_path, target_path)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later reads benefit from column pruning."""
    return save(df, intermediate_path(df.sparkSession, "stage"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to truncate its lineage. The files are deleted on application exit."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        shared_folder(spark)
    result_df = df.checkpoint()
    file_system, path = _resolve_hadoop_path(
        spark,
        _register_location(
            result_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        ),
    )
    file_system.deleteOnExit(path)
    return result_df


class BucketedTable:
    """An append-only scratch table bucketed by ``key``, so joins on that key don't shuffle it.

    Spark reads bucketing metadata only from the catalog, so the table stays registered until the context exits.
    """

    def __init__(self, spark: SparkSession, key: str) -> None:
        self._spark, self._key = spark, key
        self._name = f"restframe_{uuid.uuid4().hex}"
        self._count = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = intermediate_path(spark, "buckets")

    def __enter__(self) -> BucketedTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def add(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Append ``df`` and return the full table."""
        writer = df.repartition(self._count, self._key).write.bucketBy(
            self._count, self._key
        )
        writer.saveAsTable(
            self._name, "parquet", "append", partition_by, path=self.path
        )
        return self._spark.table(self._name)


class StagedResults:
    """Stages the result of each loop iteration so that all results can be read in a single scan."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = intermediate_path(spark, "pile")
        self._schema = None
        self._size = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging directory and return a DataFrame that reads those rows back."""
        self._schema = df.schema
        self._size += 1
        return save(df, f"{self._path}/{self._size}")

    def read(self) -> DataFrame:
        """Return all rows added so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file on any file system accessible to Spark."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def open_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and path for use inside a task."""
    if ":/" not in location:
        location = os.path.abspath(location)
    elif location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def read_file(location: str) -> bytes:
    """Read a small file from inside a task."""
    file_system, path = open_file_system(location)
    with file_system.open_input_stream(path) as file:
        return file.read()


def _register_location(location: str) -> str:
    if (tracked_paths := _step_intermediate_paths.get()) is not None:
        tracked_paths.append(location)
    return location


def _rename_path(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"{source} could not be moved to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
