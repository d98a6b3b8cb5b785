"""Deletion of line runs that an earlier document already holds.

The text of each document is a sequence of line ids.  Prefix doubling names
every suffix by its first 1, 2, 4, ... lines; the name is the first place in
the corpus where those lines stand, so suffixes share a name exactly when
they share that prefix.  Suffixes whose prefix occurs once leave the sort,
since no repeated run starts there.  Two overlapping names describe a prefix
of any length, and all suffixes with equal ones form a longest-common-prefix
interval: its first member stays, the run is deleted from the others.

Runs count from ``min_words`` words on.  Every longer run is the union of
runs that just reach ``min_words`` (grown from its first lines or back from
its last ones), so the sort never has to go deeper than ``min_words`` lines
and maximal runs appear by merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.columns import let
from portolan.llm.tables import saved

_DOC = ["id", "th"]


def _runs(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """Merged spans of original line numbers to delete: id, th, first, last."""
    items = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(x).alias("a"), F.hash(x).alias("b"),
        F.size(F.filter(F.split(x, r"\s+"), lambda w: w != "")).alias("words"))), lambda x: x["words"] > 0)
    lines = (docs.select(*_DOC, F.posexplode(items).alias("i", "x")).select(*_DOC, "i", "x.*")
             .repartition(*_DOC).dropDuplicates([*_DOC, "i"]))
    here = Window.partitionBy(*_DOC)
    before = F.sum("words").over(here.orderBy("i")) - F.col("words")
    lines = lines.withColumn("before", before).withColumn("total", F.sum("words").over(here))
    # Lines needed to reach min_words: forward from this line, and back from it.
    ahead = F.count("*").over(here.orderBy("before").rangeBetween(0, min_words - 1))
    back = F.count("*").over(here.orderBy("after").rangeBetween(1 - min_words, 0))
    lines = saved(spark, lines.withColumn("after", F.col("before") + F.col("words"))
                  .withColumn("ahead", F.when(F.col("total") - F.col("before") >= min_words, ahead))
                  .withColumn("back", F.when(F.col("after") >= min_words, back)), "line_dedup")

    place = F.struct("id", "th", "i")
    names, step, levels = None, 1, []
    while step <= min_words:
        if names is None:
            now, key = lines.select(*_DOC, "i", "a", "b"), ["a", "b"]
        else:
            half = step // 2
            tail = names.select(*_DOC, (F.col("i") - half).alias("i"), F.col("name").alias("tail"))
            now, key = names.join(tail, [*_DOC, "i"]), ["name", "tail"]
        groups = now.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        names = saved(spark, now.join(groups, key).select(*_DOC, "i", F.col("first").alias("name")), "line_dedup")
        levels.append(names.withColumn("step", F.lit(step)))
        step *= 2

    runs = (lines.where("ahead is not null").select(*_DOC, "i", F.col("ahead").alias("n"))
            .union(lines.where("back is not null").select(*_DOC, F.col("i") - F.col("back") + 1, "back"))
            .distinct().withColumn("step", F.expr("shiftleft(1, cast(floor(log2(n)) as int))")))
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    head = found.withColumnRenamed("name", "head")
    tail = found.select(*_DOC, F.col("i").alias("j"), "step", F.col("name").alias("tail"))
    runs = (runs.join(head, [*_DOC, "i", "step"]).withColumn("j", (F.col("i") + F.col("n") - F.col("step")).cast("int"))
            .join(tail, [*_DOC, "j", "step"]).select(*_DOC, "i", "n", "head", "tail"))
    runs = saved(spark, runs, "line_dedup")
    first = runs.groupBy("n", "head", "tail").agg(F.min(place).alias("first"))
    later = runs.join(first, ["n", "head", "tail"]).where(place != F.col("first"))
    # Merge overlapping and adjacent runs of a document, then return to original line numbers.
    later = later.groupBy(*_DOC, "i").agg(F.max(F.col("i") + F.col("n") - 1).cast("int").alias("e"))
    order = here.orderBy("i")
    reach = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("new", F.coalesce((F.col("i") > reach + 1).cast("int"), F.lit(1)))
    later = (later.withColumn("run", F.sum("new").over(order)).groupBy(*_DOC, "run")
             .agg(F.min("i").alias("i"), F.max("e").alias("e")))
    at = lines.select(*_DOC, "i", "at")
    return (later.join(at.withColumnRenamed("at", "first"), [*_DOC, "i"]).drop("i")
            .join(at.select(*_DOC, F.col("i").alias("e"), F.col("at").alias("last")), [*_DOC, "e"])
            .select(*_DOC, "first", "last"))


def dedup_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_words: int = 50) -> DataFrame:
    """``docs`` without the line runs of ``min_words`` words or more that stand earlier.

    Earlier means a smaller ``id_col``, then a smaller line number; the first
    copy stays whole.  ``text_col`` holds the lines that are left (possibly
    none) and ``lines_removed`` their lost number.  Blank lines neither count
    nor interrupt a run.  Rows equal in id and text are one document and are
    treated alike; a null id sorts first; null texts stay null; documents
    below ``min_words`` words never change.  No row is dropped.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*names).alias("row"), F.col(id_col).alias("id0"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("th0"))
    lowest = -(1 << 63)
    plain = keyed.select(F.coalesce("id0", F.lit(lowest)).alias("id"), F.col("th0").alias("th"), "text")
    spans = _runs(spark, plain.where("text is not null"), min_words)
    spans = spans.groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    joined = keyed.join(spans, (F.coalesce("id0", F.lit(lowest)) == F.col("id")) & (F.col("th0") == F.col("th")), "left")
    def kept(x):
        start = lambda k: F.when(k == 0, 0).otherwise(F.get(x["spans"], k - 1)["last"] + 1)
        stop = lambda k: F.coalesce(F.get(x["spans"], k)["first"], F.size(x["lines"]))
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(x["spans"])), lambda k: F.slice(
            x["lines"], start(k) + 1, stop(k) - start(k)))), "\n")

    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        let(F.struct(F.split("text", "\n").alias("lines"), "spans"), kept))
    removed = F.coalesce(F.aggregate("spans", F.lit(0), lambda s, x: s + x["last"] - x["first"] + 1), F.lit(0))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
                         removed.alias("lines_removed"))


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the repeated line runs that an earlier document holds."""
    return dedup_lines(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
