"""Resumable, cached calls of a slow per-key function.

``cached_lookup`` is where a fetcher, translator, model or geocoder plugs
in.  Keys are deduplicated and anti-joined against the answer cache, so each
distinct key is looked up once across runs; the remaining keys are spread
over tasks by hash and the caller's function runs on Arrow batches in
``mapInPandas``.  Answers, failures included, are written to the cache
before anything reads them, because such calls are costly and may not be
repeatable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.answers import first_by
from portolan.functions.urls import is_blank, trim_ws
from portolan.session import path_exists

CACHE_SCHEMA = "key string, answer string, error string"


def pending_rows(seeds: DataFrame, done_before: int) -> DataFrame:
    """Seed rows still to enrich when rows with ord < ``done_before`` are written:
    each non-blank trimmed url once, at its lowest ord, unless already done;
    blank rows are emitted once each."""
    t = trim_ws(F.col("url"))
    done = (seeds.where((F.col("ord") < done_before) & ~is_blank(F.col("url")))
            .select(t.alias("_u")).distinct())
    rest = seeds.where(F.col("ord") >= done_before)
    blank = rest.where(is_blank(F.col("url"))).select("ord", "url")
    firsts = (rest.where(~is_blank(F.col("url"))).withColumn("_u", t)
              .groupBy("_u").agg(F.min_by(F.struct("ord", "url"), F.col("ord")).alias("r"))
              .join(done, "_u", "left_anti").select("r.ord", "r.url"))
    return firsts.unionByName(blank)


def failed_only(rows: DataFrame, redo: Callable[[DataFrame], DataFrame], key: str = "ord") -> DataFrame:
    """Run ``redo`` on rows with a non-empty ``error`` and keep the others as they are."""
    failed = rows.where(~is_blank(F.col("error")))
    kept = rows.where(is_blank(F.col("error")))
    return kept.unionByName(redo(failed).select(*rows.columns))


def attach_results(rows: DataFrame, results: DataFrame, key: str,
                   defaults: dict[str, object]) -> DataFrame:
    """Keep every input row; columns of ``results`` replace same-named input
    columns, and rows without a result (or with a blank key) get ``defaults``."""
    res_cols = [c for c in results.columns if c != key]
    base = rows.drop(*[c for c in res_cols if c in rows.columns])
    j = base.join(results.withColumn("_hit", F.lit(True)), key, "left")
    ok = F.col("_hit").isNotNull() & ~is_blank(F.col(key).cast("string"))
    out = [F.col(c) for c in base.columns]
    for c in res_cols:
        d = defaults.get(c)
        out.append(F.when(ok, F.col(c)).otherwise(F.lit(d).cast(results.schema[c].dataType)).alias(c))
    return j.select(*out)


def _caller(fn: Callable[[str], str | None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers, errors = [], []
            for k in b["key"]:
                try:
                    answers.append(fn(k))
                    errors.append(None)
                except Exception as e:  # a failed call is recorded, not raised
                    answers.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"key": b["key"], "answer": answers, "error": errors})
    return run


def _cache_view(cache: DataFrame) -> DataFrame:
    """One answer per key: a success over a failure, then the smallest text, so
    two runs that raced on a key still give every row exactly one answer."""
    return first_by(cache, ["key"], [F.col("answer").isNull(), F.col("answer"), F.col("error")],
                    {"answer": F.col("answer"), "error": F.col("error")})


def cached_lookup(spark: SparkSession, rows: DataFrame, key_col: str,
                  fn: Callable[[str], str | None], cache_path: str,
                  tasks: int | None = None, retry_failed: bool = False) -> DataFrame:
    """Join each row to the answer of ``fn`` for its key, calling ``fn`` once per
    distinct key that the cache at ``cache_path`` lacks (or, with
    ``retry_failed``, holds only as a failure)."""
    keys = rows.select(F.col(key_col).alias("key")).where(F.col("key").isNotNull()).distinct()
    if path_exists(spark, cache_path):
        known = _cache_view(spark.read.parquet(cache_path))
        if retry_failed:
            known = known.where(F.col("answer").isNotNull())
        todo = keys.join(known.select("key"), "key", "left_anti")
    else:
        todo = keys
    n = tasks or spark.sparkContext.defaultParallelism
    fresh = todo.repartition(n, "key").mapInPandas(_caller(fn), CACHE_SCHEMA)
    fresh.write.mode("append").parquet(cache_path)
    cache = _cache_view(spark.read.parquet(cache_path))
    return rows.join(cache.withColumnRenamed("key", key_col), key_col, "left")
