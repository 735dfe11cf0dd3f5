"""Output tables with atomic commits, so failed or retried jobs never expose partial writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from restframe.storage import find_paths


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


class Table:
    """A single-writer Parquet table with atomic commits.

    Each commit is a new directory that becomes visible once Spark writes its ``_SUCCESS`` marker.
    Nothing is renamed or deleted, so a failed job leaves the previous data intact. A commit with an
    already committed ``label`` is skipped, which makes replayed micro-batches and reruns idempotent.
    The table uses the latest commit's schema; columns missing from earlier commits are read as null.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = None
        self._known: list[_Commit] = []

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._commit(df, "more", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._commit(df, "whole", label)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
        compact_after: int = 16,
    ) -> None:
        """Merge ``df`` into a merge-on-read table whose logical content is ``combine(table.read())``.

        ``combine`` must give the same result however its input is batched. Most merges only append
        their own rows; the table is compacted once ``compact_after`` commits have accumulated.
        """
        if len(self._current()) < compact_after:
            self.append(combine(df), label)
        else:
            self.replace(combine(df.unionByName(self.read())), label)

    def read(self, label: str | None = None) -> DataFrame:
        """Return the current snapshot, or only the rows of the commit with the given ``label``."""
        if label is None:
            commits = self._current()
        else:
            commits = [commit for commit in self._commits() if commit.label == label]
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._reader().parquet(*(commit.folder for commit in commits))

    def read_after(self, version: int) -> DataFrame:
        """Return the rows committed after ``version``. At least one later commit must exist."""
        return self._reader().parquet(
            *(commit.folder for commit in self._commits() if commit.number > version)
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a commit with the given ``label`` exists."""
        return any(commit.label == label for commit in self._commits())

    def version(self) -> int:
        """Return the latest commit number (1-based), or 0 if there are no commits."""
        return max((commit.number for commit in self._commits()), default=0)

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a commit label holds only letters, digits, _ and -: {label!r}"
            )
        commits = self._commits()
        if not label or all(commit.label != label for commit in commits):
            version = commits[-1].number + 1 if commits else 1
            folder = f"{self.path}/{version:08d}.{kind}.{label}.{uuid.uuid4().hex}"
            df.write.parquet(folder)
            self._schema, self._known = df.schema, [
                *commits,
                _Commit(version, kind, label, folder),
            ]

    def _commits(self) -> list[_Commit]:
        # Commits are immutable, so long-running streams can check for the next version instead of listing them all.
        if not self._known or self._find(f"{self._known[-1].number + 1:08d}"):
            self._schema, self._known = None, sorted(self._find("*"))
        return self._known

    def _find(self, version_glob: str) -> list[_Commit]:
        commits = []
        for folder in map(
            dirname,
            find_paths(self.spark, f"{self.path}/{version_glob}.*.*.*/_SUCCESS"),
        ):
            version, kind, label, _ = basename(folder).split(".")
            commits.append(_Commit(int(version), kind, label, folder))
        return commits

    def _current(self) -> list[_Commit]:
        commits = self._commits()
        base_version = max(
            (commit.number for commit in commits if commit.kind == "whole"), default=0
        )
        return [commit for commit in commits if commit.number >= base_version]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(
            self._schema or self.spark.read.parquet(self._commits()[-1].folder).schema
        )
