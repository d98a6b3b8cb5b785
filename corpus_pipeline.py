"""Training text from raw documents: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before has kept.  Results are
written to the cluster's shared folder and read back, so a lost executor never
sets the run back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import bpe, contamination, quality
from portolan.llm.line_dedup import dedup_lines
from portolan.llm.similar import similar_documents
from portolan.llm.tables import saved
from portolan.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as learned from ``labels``."""
    scored = quality.score_quality(spark, docs, quality.quality_labels(spark, sf_dir))
    return scored.where("quality_score >= 0.5").drop("quality_score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs of 50 words or more that an earlier document holds; no document is dropped."""
    return dedup_lines(spark, docs).drop("lines_removed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has an id.

    Rows are told apart by a hash of id and text, as ids can be null or
    repeated; it is computed anew where needed, so no copy of the texts is
    stored.  A row without words has no near copies; it goes if another row
    has its id, so a table that was loaded twice leaves at its single size.
    """
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    times = rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("times"))
    found = saved(spark, similar_documents(spark, rows, id_col="row").distinct().join(times, "row"), "corpus")
    filled, empty = found.where("n_shingles > 0"), found.where("n_shingles = 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = filled.groupBy("component_id").agg(first).select("row").union(
        empty.join(filled, "doc_id", "left_anti").groupBy("doc_id").agg(first).select("row"))
    # Most rows stay as they are.  Once the size of the list of others is known, a short one spares the texts a shuffle.
    others = (found.join(kept.withColumn("kept", F.lit(True)), "row", "left").where("kept is null or times > 1")
              .select("row", "kept"))
    others = saved(spark, others, "corpus")
    repeated = rows.join(others.where("kept"), "row", "left_semi").dropDuplicates(["row"])
    return rows.join(others, "row", "left_anti").union(repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5 % or more."""
    found = contamination.find_benchmark(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~contamination.is_contaminated()).drop("contamination")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(spark, docs, file, decoded=True).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(out, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
