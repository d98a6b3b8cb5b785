"""Exact Jaccard join of documents in the metric space of their shingle sets.

1. Single shingles are the outermost pivots.  Distances to them tell how many
   of a set's shingles a partner can lack, so a set only has to visit the
   regions of its rarest few, and any two similar sets meet in one of them.
   Most documents share none of these with another and are done.
2. Regions with the same lowest document become that document's region, so a
   group of copies is looked at once and not once per shingle.  One too large for a task
   gets one of its documents as pivot; distances to it deal the others to
   bands, and the triangle inequality tells which must also visit a neighbour.
3. Regions that fit into a task are compared outright.

Nothing is sampled or capped: every similar pair ends in one component.
Sets are told apart by 64-bit hashes of their shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.tables import components, saved
from portolan.llm.words import NOT_SPACE, mix, rows_between, slices, words

_STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def shingle_sets(part: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text of fewer words has one shingle, a text without words none.
    """
    w = words(part, NOT_SPACE)
    cut = rows_between(w.row, len(part))
    run = w.hash.copy()
    for k in range(1, size):
        run[:-k] = mix(run[:-k] * _STEPS[k % 3] + w.hash[k:])
    sets = []
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(run[a:b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in w.hash[a:b]:
                whole = mix(whole * _STEPS[0] + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _needed(n, percent: int):
    """Shingles that a partner must share with a set of ``n``."""
    return -(-n * percent // 100)


def _surplus(n, percent: int):
    """How many shared shingles the compared prefixes are long enough to guarantee."""
    return np.minimum(_needed(n, percent), 32 + n // 20)


def _key(s: np.ndarray) -> int | None:
    """One hash for the whole set, null if it is empty."""
    return int(mix(np.array([mix(s).sum() + np.uint64(len(s))], np.uint64))[0].view(np.int64)) if len(s) else None


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """id, n (set size), key (equal for equal sets), and the lowest hashes that any partner must share some of."""
    def read(batches):
        for batch in batches:
            ns, keys, heads = [], [], []
            for part in slices(batch.column("text")):
                for s in shingle_sets(part, size):
                    n = len(s)
                    ns.append(n)
                    keys.append(_key(s))
                    heads.append(s[:n - _needed(n, percent) + int(_surplus(n, percent))].view(np.int64) if n else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ns, pa.int64()), pa.array(keys, pa.int64()), pa.array(heads, pa.list_(pa.int64()))],
                ["id", "n", "key", "head"])

    return docs.mapInArrow(read, "id long, n long, key long, head array<long>")


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, key, n): the rarest shingles of each distinct set that decide about all its partners."""
    distinct = sets.where("key is not null").groupBy("key").agg(F.first(F.struct("n", "head")).alias("s"))
    rows = distinct.select("key", "s.n", F.explode("s.head").alias("shingle"))
    same = Window.partitionBy("shingle")
    shared = (rows.withColumn("df", F.count("*").over(same)).where("df > 1"))
    needed = lambda n: F.ceil(n * percent / 100)
    least = needed(F.col("n"))
    least = F.least(needed(least), 32 + F.floor(least / 20))
    own = Window.partitionBy("key")
    return (shared.withColumn("of", F.count("*").over(own)).withColumn("at", F.row_number().over(own.orderBy("df", "shingle")))
            .where(F.col("at") <= F.col("of") - least + 1).select("shingle", "key", "n"))


def _full_sets(docs: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """(key, shingles) of the distinct sets in ``keys``, read again from one text each.

    Texts are found by their own key, as ids can be null or repeated.  Each
    task hands on one text per key, so many copies never meet in one task.
    """
    def keyed(batches):
        seen = {None}
        for batch in batches:
            for part in slices(batch.column("text")):
                found = [_key(s) for s in shingle_sets(part, size)]
                new = [k not in seen and not seen.add(k) for k in found]
                rows = pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), part.cast(pa.string())], ["key", "text"])
                yield rows.filter(pa.array(new, pa.bool_()))

    def read(batches):
        for batch in batches:
            found = [s.view(np.int64) for part in slices(batch.column("text")) for s in shingle_sets(part, size)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.list_(pa.int64()))], ["key", "shingles"])

    texts = docs.select("text").mapInArrow(keyed, "key long, text string")
    return (texts.join(keys, "key", "left_semi").dropDuplicates(["key"])
            .mapInArrow(read, "key long, shingles array<long>"))


def _compare(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Jaccard distance of each pair (a, b) and whether it is a link, in whole numbers."""
    left, right = full.toDF("a", "x"), full.toDF("b", "y")
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
            .select("a", "b", (1 - F.col("both") / (F.col("sum") - F.col("both"))).alias("distance"),
                    (100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).alias("linked")))


def _linked_sets(region, percent: int):
    """(a, b) links that connect all similar sets of one region, from its keys and shingles.

    The sizes of all intersections come from products of 0/1 matrices, one
    column per shingle that at least two of the sets hold.
    """
    keys, sets = region["key"].to_numpy(), region["shingles"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(keys)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        held = np.zeros((len(keys), 2048), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        both += held @ held.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    lowest, before = keys.copy(), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.array([before[near].min() for near in linked])
    return pd.DataFrame({"a": lowest, "b": keys})[lowest != keys]


def _bands(spark: SparkSession, rows: DataFrame, full: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Split regions at a pivot: (links to pivots, new regions).

    Distances to the pivot deal the sets to bands as wide as the largest
    distance of a link.  By the triangle inequality two linked sets lie in the
    same or in adjacent bands, so each set also visits the next band.
    """
    width = 1 - percent / 100 + 1e-9
    pivots = rows.groupBy("region").agg(F.min("key").alias("a"))
    pairs = rows.join(pivots, "region").select("region", "a", F.col("key").alias("b")).where("a <> b")
    found = _compare(pairs.select("a", "b").distinct(), full, percent)
    found = saved(spark, found, "similar")
    band = F.floor(F.col("distance") / width)
    split = (pairs.join(found, ["a", "b"]).where(~F.col("linked"))
             .select("region", F.explode(F.array(band, band + 1)).alias("band"), F.col("b").alias("key")))
    # Sets linked to the pivot are one component already, yet each may link to a set farther away.
    near = (pairs.join(found, ["a", "b"]).where("linked")
            .select("region", F.lit(1).cast("long").alias("band"), F.col("b").alias("key")))
    split = split.union(near).select(F.xxhash64("region", "band").alias("region"), "key").distinct()
    return found.where("linked").select("a", "b"), split


def _region_links(spark: SparkSession, rows: DataFrame, full: DataFrame, percent: int,
                  few: int = 8, most: int = 1024, levels: int = 2) -> DataFrame:
    """Links (a, b) that connect all similar sets which share a region (``shingle``).

    Regions with the same lowest member become one: the region of that document,
    with all that may be similar to it.  Regions above ``most`` sets are split at pivots up to ``levels`` times; what is still larger is compared
    block by block.  So a task holds 2 * ``most`` sets at most.
    """
    rows, links = rows.select(F.col("shingle").alias("region"), "key"), []
    for level in range(levels + 1):
        pivot = rows.groupBy("region").agg(F.min("key").alias("pivot"))
        rows = rows.join(pivot, "region").select(F.col("pivot").alias("region"), "key").distinct()
        size = rows.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
        rows = saved(spark, rows.join(size, "region"), "similar")
        small, middle = rows.where(F.col("n") <= few), rows.where((F.col("n") > few) & (F.col("n") <= most))
        large = rows.where(F.col("n") > most)
        pairs = (small.join(small.select("region", F.col("key").alias("b")), "region").where("key < b")
                 .select(F.col("key").alias("a"), "b").distinct())
        links.append(_compare(pairs, full, percent).where("linked").select("a", "b"))
        if level == levels:
            blocks = F.ceil(F.col("n") / most)
            own = F.pmod(F.xxhash64("key"), blocks)
            large = (large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                     .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "key"))
        middle = middle.select("region", "key")
        if level == levels:
            middle = middle.union(large)
        links.append(middle.join(full, "key").groupBy("region")
                     .applyInPandas(lambda region: _linked_sets(region, percent), "a long, b long"))
        if level == levels or large.isEmpty():
            break
        found, rows = _bands(spark, large.select("region", "key"), full, percent)
        links.append(found)
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every


def similar_documents(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked if their sets of ``size``-word shingles (A-Z as
    a-z) have a Jaccard similarity of ``percent`` hundredths or more.  A text
    of fewer words has one shingle; a null text or one without words has none
    and no links.  Repeated rows stay repeated, and a null id is answered by
    a null component unless its text is linked to one with an id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = saved(spark, prefixes(texts, size, percent), "similar")
    rows = saved(spark, regions(sets, percent), "similar")
    full = saved(spark, _full_sets(texts, rows.select("key").distinct(), size), "similar")
    group = components(spark, _region_links(spark, rows, full, percent)).toDF("k", "c")
    found = sets.select("id", "n", "key").join(group, F.col("key") == F.col("k"), "left").select(
        "id", "n", F.coalesce("c", "key").alias("g"))
    lowest = found.where("g is not null").groupBy("g").agg(F.min("id").alias("component_id"))
    return found.join(lowest, "g", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 85 % or more over shingles of four words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return similar_documents(spark, docs, size=4, percent=85)
