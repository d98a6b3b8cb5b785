"""Spelling variants: words one edit apart, found through pairs of rare bigrams.

Each word has a prefix, its rarest bigrams, and two disjoint ones of them as
pivots.  One edit can touch only one pivot, so of two near words at least one
has a pivot that is among the other's prefix.  What lies on the far side of a
pivot from the edit is then the same text at the same distance from its end of
the word; where that text is short, half of what remains must agree too.
Joining on these texts gives few candidates, and an edit distance settles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.tables import saved


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of each whole text, with the other columns: Latin letters, A-Z lower-cased.

    The column is ``word`` and replaces one of that name.  A null text has no words.
    """
    lower = F.translate(F.col(f"`{text_col}`"), ascii_uppercase, ascii_lowercase)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*others, F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def pivots(costs: list[tuple[int, str]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams of least total cost, by dynamic programming over their places."""
    best, first, cheapest = None, None, None
    for j in range(2, len(costs)):
        if costs[j - 2] is not None and (cheapest is None or costs[j - 2] < costs[cheapest]):
            cheapest = j - 2
        if costs[j] is not None and cheapest is not None:
            total = costs[cheapest][0] + costs[j][0]
            if best is None or total < best:
                best, first = total, (cheapest, j)
    return first


def _keys(side: str, same: str, rest: str) -> Iterator[str]:
    """What a word shares with every word one edit away in ``rest``, for each length that word can have."""
    size = len(same) + len(rest)
    for low, high, shorter in ((size, size, len(rest)), (size, size + 1, len(rest)), (size - 1, size, len(rest) - 1)):
        if 2 * len(same) >= low:
            yield f"{side}{same}"
        elif shorter >= 0:
            half = shorter // 2
            yield f"{side}{same} {low} {high} <{rest[:half]}"
            yield f"{side}{same} {low} {high} >{rest[len(rest) - (shorter - half):]}"


def search_keys(word: str, often: dict[str, int]) -> tuple[set[str], set[str]]:
    """Keys of a word's pivots and of its whole prefix; two near words share a key of one's pivots and the other's prefix."""
    costs = [(often.get(word[i:i + 2], 0), word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(costs)[2]
    prefix = [c if c <= last else None for c in costs]
    i, j = pivots(prefix)
    own = {*_keys("<", word[:i + 2], word[i + 2:]), *_keys(">", word[j:], word[:j])}
    every = set()
    for i, cost in enumerate(prefix):
        if cost is not None:
            every.update(_keys("<", word[:i + 2], word[i + 2:]))
            every.update(_keys(">", word[i:], word[:i]))
    return own, every


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``) for all pairs of distinct words one edit apart, both ways.

    ``words`` has distinct ``word`` values of at least four letters, and ``n``.
    The bigram counts sent to all tasks are bounded by the square of the alphabet.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))
    often = {r.gram: r["count"] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}

    def keys(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                found = [], [], [], []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(at, 2000).columns), strict=True):
                    for pivot, some in zip((True, False), search_keys(word, often), strict=True):
                        for key in some:
                            for column, value in zip(found, (key, pivot, word, n), strict=True):
                                column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    found, (pa.string(), pa.bool_(), pa.string(), pa.int64()), strict=True)], ["key", "pivot", "word", "n"])

    rows = (words.select("word", "n").mapInArrow(keys, "key string, pivot boolean, word string, n long")
            .select(F.xxhash64("key").alias("key"), "pivot", "word", "n"))
    rows = saved(rows.sparkSession, rows, "spelling")
    a = rows.where("pivot").select("key", "word", "n")
    b = rows.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = a.join(b, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    return (found.select("word", "near", "near_n")
            .union(found.select("near", "word", "n")).distinct())


def spelling_variants(spark: SparkSession, words: DataFrame, least_chars: int = 5, least_n: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Each distinct word with the more frequent word that it is probably a variant of.

    ``words`` has one row per occurrence, in its column ``word``; nulls don't
    count.  Words of fewer than ``least_chars`` letters (four at least) or
    ``least_n`` occurrences are left out.  ``form`` is the most frequent word
    one edit away (the first in code-point order of equals) if it occurs at
    least ``ratio`` times (two at least) as often; ``root`` is where following forms ends.
    """
    if least_chars < 4 or ratio < 2:
        raise ValueError("words need four letters or more, and forms twice the occurrences or more")
    counts = saved(spark, words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_n), "spelling")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("b"))
    top = -F.col("b")["col1"]
    is_form = top >= ratio * F.col("n")
    linked = saved(spark, counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("b.near")).alias("form"), F.when(is_form, top).alias("form_n")), "spelling")
    # Each step doubles the way that a word has followed; occurrences double along it, so there are few.
    way = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        way = saved(spark, way.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        if not way.where("moved").limit(1).count():
            break
        way = way.drop("moved")
    return linked.join(way.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
