"""Tables that change by commits: a version is a list of finished folders.

Rows are written to a folder of their own first.  A commit then adds one small
file that names all folders of the new version and its row count; a file
system rename makes it visible at once or not at all.  Readers only see
committed folders, so a load that stops midway leaves the last version whole,
and an addition never rewrites earlier rows.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Version(NamedTuple):
    """A committed state: its number, its folders, all their rows, and what its maker noted."""

    number: int
    parts: list[str]
    n_rows: int
    note: str


class VersionedTable:
    """A table below ``root`` with the columns of ``schema``.

    With ``by``, rows are stored in a folder per value of that column, so that
    filters on it skip the other folders."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str | None = None):
        self.spark, self.root, self.schema, self.by = spark, root, schema, by
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commit_path(self, number: int):
        return self._paths(os.path.join(self.root, "commits", f"{number:09d}.json"))

    def current(self) -> Version | None:
        """The last committed version; None before the first."""
        folder = self._paths(os.path.join(self.root, "commits"))
        if not self._files.exists(folder):
            return None
        numbers = [int(f.getPath().getName()[:-5]) for f in self._files.listStatus(folder)
                   if f.getPath().getName().endswith(".json")]
        if not numbers:
            return None
        lines = self.spark.read.text(self._commit_path(max(numbers)).toString()).collect()
        return Version(**json.loads(lines[0][0]))

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of ``version`` (the current one by default), refused when some are missing."""
        version = version or self.current()
        if version is None or not version.parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self._load(version.parts)
        seen = rows.count()
        if seen != version.n_rows:
            raise RuntimeError(f"version {version.number} is incomplete ({seen} of {version.n_rows} rows)")
        return rows

    def _load(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if self.by:
            reader = reader.option("basePath", os.path.join(self.root, "parts"))
        return reader.parquet(*parts).select(*[f"`{c}`" for c in self.schema.names])

    def write_part(self, rows: DataFrame) -> tuple[str, int]:
        """Write ``rows`` to a folder that no version names yet; the folder and the rows found in it."""
        path = os.path.join(self.root, "parts", f"part={uuid.uuid4().hex}")
        rows = rows.select(*[f"`{c}`" for c in self.schema.names])
        if self.by:
            # As many files per folder as its rows need, however many tasks hold them.
            rows.hint("rebalance", F.col(self.by)).write.partitionBy(self.by).parquet(path)
        else:
            rows.write.parquet(path)
        return path, self._load([path]).count()

    def commit(self, parts: list[str], n_rows: int, note: str = "", after: Version | None = None) -> Version:
        """Make ``parts`` the version after ``after``; refused if another writer was faster."""
        version = Version((after.number if after else 0) + 1, parts, n_rows, note)
        target = self._commit_path(version.number)
        draft = self._paths(os.path.join(self.root, "drafts", uuid.uuid4().hex))
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(version._asdict()).encode()))
        out.close()
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"version {version.number} was committed by another run")
        return version

    def append(self, rows: DataFrame, note: str = "") -> Version:
        """Add ``rows`` to the current version."""
        before = self.current()
        path, n = self.write_part(rows)
        return self.commit([*(before.parts if before else []), path], n + (before.n_rows if before else 0), note, before)

    def replace(self, rows: DataFrame, note: str = "") -> Version:
        """Put ``rows`` in the place of the current version, which stays readable."""
        before = self.current()
        path, n = self.write_part(rows)
        return self.commit([path], n, note, before)
