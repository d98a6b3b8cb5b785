"""Incremental history loads with Structured Streaming.

Newly landed snapshot files are read as a file stream with a checkpoint, and
each micro-batch is folded into a table by ``foreachBatch``.  A history batch
writes only its own output folder (``batch_id=N``) in overwrite mode and
reads only the output of earlier batches, so a batch replayed after a crash
rewrites the same folder with the same rows: the sink is idempotent and the
whole load is exactly-once.  Late files are accepted (no watermark), as the
history is the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators import history as H
from portolan.operators import reports as R
from portolan.session import path_exists
from portolan.sources.state import NEWEST, KeyedState
from portolan.sources.tables import SCHEMAS


def _earlier_output(spark: SparkSession, out: str, batch_id: int, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    # The declared schema also reads batches that added no row.
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(stored).parquet(out).where(F.col("batch_id") < batch_id).select(*schema.fieldNames())


def fold_repo_batch(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of a batch to add: keys absent from the history, and of each such key
    only the rows carrying its earliest landing time."""
    typed = H.type_repo_history(batch, keep_landed=True)
    firsts = typed.groupBy(*H.HISTORY_KEY).agg(F.min("landed_at").alias("_first")).select(
        *[F.col(k).alias(f"_k_{k}") for k in H.HISTORY_KEY], "_first")
    on = [typed[k].eqNullSafe(firsts[f"_k_{k}"]) for k in H.HISTORY_KEY] + [
        typed["landed_at"] == firsts["_first"]]
    first = typed.join(firsts, on, "left_semi")
    keys = history.select(*[F.col(k).alias(f"_h_{k}") for k in H.HISTORY_KEY])
    cond = [first[k].eqNullSafe(keys[f"_h_{k}"]) for k in H.HISTORY_KEY]
    return first.join(keys, cond, "left_anti")


def stream_repo_history(spark: SparkSession, source: str, schema: T.StructType, out: str,
                        checkpoint: str, files_per_batch: int = 1) -> None:
    """Fold every newly landed repository snapshot file under ``source`` into the
    keyed history at ``out``; returns when all files present have been read."""
    hist_schema = H.type_repo_history(spark.createDataFrame([], schema), keep_landed=True).schema

    def fold(batch: DataFrame, batch_id: int) -> None:
        typed = H.type_repo_history(batch, keep_landed=True)
        history = H.history_for_batch(_earlier_output(spark, out, batch_id, hist_schema), typed)
        (fold_repo_batch(batch, history).hint("rebalance", F.col("tstamp")).write.mode("overwrite")
         .partitionBy("tstamp").parquet(os.path.join(out, f"batch_id={batch_id}")))

    q = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
         .parquet(source)
         .writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_repo_history(spark: SparkSession, out: str) -> DataFrame:
    cols = H.REPO_HISTORY_COLUMNS + ["landed_at"]
    return spark.read.parquet(out).select(*cols)


def _portal_rows(snapshots: DataFrame) -> DataFrame:
    newest = F.struct("tstamp", "landed_at", *R.PORTAL_COLUMNS[1:])
    return snapshots.select(R.portal_url("url").alias("portal_url"), newest.alias(NEWEST))


def portal_state(spark: SparkSession, out: str) -> KeyedState:
    return KeyedState(spark, out, _portal_rows(spark.createDataFrame([], SCHEMAS["portal_snapshots"])).schema)


def stream_portal_state(spark: SparkSession, source: str, schema: T.StructType, out: str,
                        checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep the latest state of every portal at ``out`` current as snapshot files
    land.  A batch rewrites only the buckets of its portals, keeping per portal
    the row of greatest (tstamp, landed_at), so a late file never replaces a
    newer state."""
    state = portal_state(spark, out)
    q = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
         .parquet(source)
         .writeStream.foreachBatch(lambda batch, _: state.merge(_portal_rows(batch)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_portal_state(spark: SparkSession, out: str) -> DataFrame:
    """The current state of every portal."""
    return (portal_state(spark, out).read()
            .select("portal_url", *[F.col(f"{NEWEST}.{c}").alias(c) for c in R.PORTAL_COLUMNS])
            .withColumn("reachable", R.reachable()))
