"""The newest row of every key, kept in hash buckets that batches update.

A batch reads and rewrites the buckets its keys fall in and no others, then
commits a version that names the new folders beside the untouched ones.
Keeping the largest row is the same in any order and when repeated, so late,
replayed and overlapping batches all lead to one state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.sources.versions import Version, VersionedTable

NEWEST = "newest"


class KeyedState(VersionedTable):
    """A table below ``root`` with key columns and ``newest``, a struct led by what orders a key's rows.

    Buckets follow the first column of ``schema``.  Their number is set by the
    first batch and stays with the table."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 64):
        super().__init__(spark, root, schema)
        self._buckets = buckets

    def _numbered(self, rows: DataFrame, last: Version | None) -> DataFrame:
        buckets = int(last.note) if last else self._buckets
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.schema.names[0]), F.lit(buckets)))

    def _parts(self, rows: DataFrame, last: Version | None) -> list[str]:
        """The folders of ``last`` that can hold the keys of ``rows``."""
        touched = {f"bucket={r.bucket}" for r in rows.select("bucket").distinct().collect()}
        return [p for p in (last.parts if last else []) if os.path.basename(p) in touched]

    def _load(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema)

    def of(self, keys: DataFrame) -> DataFrame:
        """The state of ``keys`` (the first column by its name) and of others in their buckets."""
        last = self.current()
        return self._load(self._parts(self._numbered(keys, last), last))

    def merge(self, rows: DataFrame) -> None:
        """Take in ``rows``, of which a key may have several."""
        last = self.current()
        keys = [c for c in self.schema.names if c != NEWEST]
        batch = os.path.join(self.root, "batches", uuid.uuid4().hex)
        rows.groupBy(*keys).agg(F.max(NEWEST).alias(NEWEST)).select(*self.schema.names).write.parquet(batch)
        incoming = self._numbered(self._load([batch]), last)
        if incoming.isEmpty():
            return
        replaced = self._parts(incoming, last)
        old = self._load(replaced)
        merged = (self._numbered(old, last).unionByName(incoming)
                  .groupBy("bucket", *keys).agg(F.max(NEWEST).alias(NEWEST)))
        path = os.path.join(self.root, "parts", uuid.uuid4().hex)
        merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)
        new = self.spark.read.parquet(path).groupBy("bucket").count().collect()
        kept = [p for p in (last.parts if last else []) if p not in replaced]
        n_rows = (last.n_rows if last else 0) - old.count() + sum(r["count"] for r in new)
        self.commit([*kept, *[os.path.join(path, f"bucket={r.bucket}") for r in new]], n_rows,
                    last.note if last else str(self._buckets), last)
