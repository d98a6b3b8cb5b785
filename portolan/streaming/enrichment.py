"""Resumable enrichment of newly arrived seed URLs with Structured Streaming.

Seed files are read as a file stream with a checkpoint; each micro-batch
keeps only rows whose trimmed URL has no output row yet (failed rows count
as done), one row per URL at its lowest ``ord``, and every blank-URL row
once.  The batch then gets its sector and API profile and is written to its
own ``batch_id=N`` folder, so a replayed batch rewrites the same rows.

Profiles come from a table of each portal's decisive answers, which a stream of
its own keeps current as answers land.  A batch of seeds reads the buckets of
its portals there, never the landed answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.urls import is_blank, site_key, trim_ws
from portolan.operators import classify as K
from portolan.operators import collect as X
from portolan.session import path_exists
from portolan.sources.state import KeyedState
from portolan.sources.tables import SCHEMAS

OUTPUT_COLUMNS = ["ord", "url", "site_type", "type_confidence", "ckan_version", "num_datasets"]


def new_rows(batch: DataFrame, done: DataFrame) -> DataFrame:
    """Rows of a batch still to enrich."""
    b = batch.withColumn("_u", trim_ws(F.col("url")))
    blank = b.where(is_blank(F.col("url"))).select("ord", "url")
    firsts = (b.where(~is_blank(F.col("url")))
              .groupBy("_u").agg(F.min_by(F.struct("ord", "url"), F.col("ord")).alias("r"))
              .join(done.select(trim_ws(F.col("url")).alias("_u")).distinct(), "_u", "left_anti")
              .select("r.ord", "r.url"))
    return firsts.unionByName(blank)


def portal_answers(spark: SparkSession, out: str) -> KeyedState:
    """The decisive answer of every portal and profile endpoint."""
    return KeyedState(spark, out, X.profile_answers(spark.createDataFrame([], SCHEMAS["responses"])).schema)


def stream_portal_answers(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Take every answer file under ``source`` not yet seen into the table at ``out``."""
    answers = portal_answers(spark, out)
    q = (spark.readStream.schema(SCHEMAS["responses"]).option("maxFilesPerTrigger", files_per_batch)
         .parquet(source)
         .writeStream.foreachBatch(lambda batch, _: answers.merge(X.profile_answers(batch)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def enrich_rows(rows: DataFrame, answers: KeyedState) -> DataFrame:
    sector = K.classify(rows).select("ord", "site_type", "type_confidence")
    latest = answers.of(rows.select(site_key("url").alias("key")))
    profile = X.profiles(rows, latest).select("ord", "ckan_version", "num_datasets")
    return rows.join(sector, "ord", "left").join(profile, "ord", "left").select(*OUTPUT_COLUMNS)


def stream_site_enrichment(spark: SparkSession, source: str, schema: T.StructType,
                           answers: str, out: str, checkpoint: str,
                           files_per_batch: int = 1) -> None:
    """Enrich every seed file under ``source`` not yet seen, with the portal answers
    kept at ``answers``; returns when all files present have been read.  A restart
    resumes after the last batch."""
    empty = spark.createDataFrame([], T.StructType([T.StructField("url", T.StringType())]))

    def process(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, out):
            done = spark.read.parquet(out).where(F.col("batch_id") < batch_id).select("url")
        else:
            done = empty
        todo = new_rows(batch.select("ord", "url"), done)
        enrich_rows(todo, portal_answers(spark, answers)).write.mode("overwrite").parquet(
            os.path.join(out, f"batch_id={batch_id}"))

    q = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
         .parquet(source)
         .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*OUTPUT_COLUMNS)
