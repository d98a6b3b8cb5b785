"""Intermediate tables in the cluster's shared folder, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.session import run_dir


def saved(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    later steps never repeat the work that led to ``df``.
    """
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def components(spark: SparkSession, edges: DataFrame, job: str = "components") -> DataFrame:
    """The smallest id reachable from each linked id: (``id``, ``component_id``).

    ``edges`` has two columns of ids.  Large-star and small-star steps hang
    every id below the smallest neighbour known so far until nothing moves;
    each step is an aggregate and a join, so a hub with many links is never
    gathered into one task.  Ids without a link to another id, and null ids,
    are not in the result.
    """
    a, b = edges.columns[:2]
    now = saved(spark, edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where("u <> v").distinct(), job)
    seen = _fingerprint(now)
    while seen[0]:
        both = now.union(now.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).distinct())
        now = saved(spark, small, job)
        then, seen = seen, _fingerprint(now)
        if then == seen:
            break
    ids = now.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component_id"))
    return ids.union(now.select("v", "v").distinct()).groupBy("id").agg(F.min("component_id").alias("component_id"))
