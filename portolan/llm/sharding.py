"""Shards that all hold the same mixture of sources, as equal in rows as possible.

Rows of each source are put in a seeded random order.  The row of rank ``r``
among the ``n`` of its source gets the fractional rank ``(r - 1/2) / n``;
sorting all rows by it interleaves the sources in proportion, and cutting
that order into equal runs gives shards with the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _numbered(df: DataFrame, within: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``df`` with the 0-based position of each row by (``bucket``, ``order``) per ``within``.

    Rows are numbered inside small buckets and shifted by the counts of the
    buckets before, so no source and no whole table is sorted in one task.
    """
    df = df.withColumn("_b", bucket)
    sizes = df.groupBy(*within, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*within).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_b").alias("_c"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = F.col("_b") == F.col("_c")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    row = F.row_number().over(Window.partitionBy(*within, "_b").orderBy(*order))
    return (df.withColumn("_row", row).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_b", "_c", "_n", "_row", "_start", *[f"_{c}" for c in within]))


def assign_shards(df: DataFrame, shards: int, source: str = "source", key: list[str] | None = None,
                  seed: int = 0, buckets: int = 4096) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and the gapless ``slot`` within it.

    ``key`` names the columns that identify a row (default: all); they seed
    the random order.  Shard sizes differ by one row at most, and each source
    is spread over the shards in proportion.  Null sources form a source of
    their own, rows equal in every ``key`` column take adjacent places in any
    order, and an empty table stays empty.  ``buckets`` bounds the rows that
    are sorted together to about one in ``buckets``.
    """
    key = key or df.columns
    names = df.columns
    rows = df.select(F.struct(*names).alias("row"), F.col(source).alias("stratum"),
                     F.xxhash64(F.lit(seed), *key).alias("shuffled"))
    total = rows.groupBy("stratum").agg(F.count("*").alias("of"))
    rows = _numbered(rows, ["stratum"], F.shiftright("shuffled", 52), ["shuffled"], "rank")
    total = total.withColumnRenamed("stratum", "s")
    rows = rows.join(total, F.col("stratum").eqNullSafe(F.col("s"))).drop("s")
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("of")).drop("rank", "of")
    every = rows.withColumn("all", F.lit(0))
    every = _numbered(every, ["all"], F.floor(F.col("fraction") * buckets),
                      ["fraction", "stratum", "shuffled"], "place")
    n = max(df.count(), 1)
    every = every.withColumn("shard", F.expr(f"place * {shards} div {n}"))
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return every.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows as one folder per shard, in slot order."""
    (df.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of the same source mixture, row counts at most one apart."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, 24, key=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
