"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is a bounded run of documents inside one task.  Words that no
benchmark item uses can't be part of a match, so the index holds only the
runs of words between them.  All test phrases are searched backward at once;
ranks come from a wavelet matrix, places from a sampled suffix array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.words import ALPHANUMERIC, rows_between, slices, words


_FOUND = "struct<n_words:bigint,hits:array<struct<first:int,last:int>>,items:array<string>>"
_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


class Phrases(NamedTuple):
    """Distinct benchmark windows as rows of word numbers, the last word last, padded in front with -1."""

    vocabulary: np.ndarray
    words: np.ndarray
    length: np.ndarray
    item_start: np.ndarray
    items: np.ndarray
    names: list[str]


def phrases(items: list[tuple[str, str]], size: int) -> Phrases | None:
    """The windows of ``size`` words of (name, text) items; None if no item has a word.

    An item with fewer words is one window.
    """
    names, found = [], []
    for part in slices(pa.array([t for _, t in items], pa.string())):
        w = words(part, ALPHANUMERIC)
        cut = rows_between(w.row, len(part))
        found += [w.hash[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0)
    if not len(vocabulary):
        return None
    rows, owner = [], []
    for (name, _), hashes in zip(items, found, strict=True):
        number = np.searchsorted(vocabulary, hashes)
        if 0 < len(number) < size:
            number = np.concatenate([np.full(size - len(number), -1), number])
        if len(number):
            windows = np.lib.stride_tricks.sliding_window_view(number, size)
            rows.append(windows)
            owner.append(np.full(len(windows), len(names)))
            names.append(name)
    distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owner)]), axis=1)
    return Phrases(vocabulary, distinct, (distinct >= 0).sum(axis=1),
                   np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), pairs[1], names)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling; a suffix's end sorts first."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    step, n = 1, len(text)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] if step < n else 0
        order = np.argsort(key, kind="stable")
        sorted_keys = key[order]
        new = np.concatenate([[1], 1 + np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n or step >= n:
            return order


class FMIndex:
    """Counts and places of word runs in ``text`` (numbers from 1; 0 parts the runs)."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.ones, self.zeros, level = [], [], self.last
        for shift in range(self.bits - 1, -1, -1):
            bit = (level >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(text) - int(bit.sum()))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=2**self.bits))])
        # Places known without a walk: every sample-th, and the starts of runs, which no walk may pass.
        known = (order % sample == 0) | (self.last == 0)
        self.known, self.places = known, np.where(known, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes a suffix among the first ``row`` ones."""
        low = np.zeros_like(row)
        for shift, ones, zeros in zip(range(self.bits - 1, -1, -1), self.ones, self.zeros, strict=True):
            one = (symbol >> shift) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - low

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each pattern (padded in front with -1)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        live = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            live = live[(column[live] >= 0) & (low[live] < high[live])]
            symbol = column[live] + 1
            ok = symbol < len(self.before) - 1
            high[live[~ok]] = low[live[~ok]]
            live, symbol = live[ok], symbol[ok]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The place in the text of each suffix: walk back to a known one and count the steps."""
        place = np.full(len(row), -1)
        todo, steps = np.arange(len(row)), 0
        while len(todo):
            known = self.known[row]
            place[todo[known]] = self.places[row[known]] + steps
            todo, row = todo[~known], row[~known]
            symbol = self.last[row]
            row = self.before[symbol] + self.rank(symbol, row)
            steps += 1
        return place


def _shard_hits(w, n_rows: int, tests: Phrases) -> tuple[list, list]:
    """Per row of a shard: merged (first word, last + 1) hits, and numbers of the items found."""
    spans, items = [()] * n_rows, [()] * n_rows
    number = np.searchsorted(tests.vocabulary, w.hash)
    known = tests.vocabulary[np.minimum(number, len(tests.vocabulary) - 1)] == w.hash
    # Runs of benchmark words inside one row, at least as long as the shortest phrase.
    new = known & np.concatenate([[True], ~known[:-1] | (w.row[1:] != w.row[:-1])])[:len(known)]
    run = np.cumsum(new) - 1
    at = np.flatnonzero(known)
    if not len(at):
        return spans, items
    long = np.bincount(run[at]) >= tests.length.min()
    at = at[long[run[at]]]
    if not len(at):
        return spans, items
    gap = np.concatenate([[True], run[at][1:] != run[at][:-1]])
    place = np.arange(len(at)) + np.cumsum(gap)
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = number[at] + 1
    back = np.zeros(len(text), np.int64)
    back[place] = at

    index = FMIndex(text)
    low, high = index.find(tests.words)
    hit = np.flatnonzero(high > low)
    count = (high - low)[hit]
    phrase = np.repeat(hit, count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    start = back[index.locate(rows)]
    cover = np.zeros(len(w.hash) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + tests.length[phrase], -1)
    inside = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    # A hit never crosses rows, but two rows' hits may touch.
    edge = np.concatenate([[False], w.row[1:] != w.row[:-1]])
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.concatenate([edge[1:], [True]]))) + 1
    first = rows_between(w.row, n_rows)
    for r in np.unique(w.row[begin]):
        mine = w.row[begin] == r
        spans[r] = list(zip((begin[mine] - first[r]).tolist(), (end[mine] - first[r]).tolist(), strict=True))
    n = np.diff(tests.item_start)[phrase]
    owner = tests.items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(tests.item_start[phrase], n)]
    found = np.unique(np.stack([np.repeat(w.row[start], n), owner]), axis=1)
    cut = rows_between(found[0], n_rows)
    for r in np.unique(found[0]):
        items[r] = found[1][cut[r]:cut[r + 1]].tolist()
    return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search(tests):
    """Arrow function: texts and what earlier blocks found in them -> the same with this block's items."""
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        result, before = [], iter(earlier)
        for part in slices(texts):
            w = words(part, ALPHANUMERIC)
            count = np.diff(rows_between(w.row, len(part))).tolist()
            spans, found = [()] * len(part), [()] * len(part)
            if tests.value is not None and len(w.hash):
                spans, found = _shard_hits(w, len(part), tests.value)
            for n, hits, own in zip(count, spans, found, strict=True):
                old = next(before).as_py() or {"hits": [], "items": []}
                hits = _merged([(x["first"], x["last"]) for x in old["hits"]] + list(hits))
                result.append({"n_words": n, "hits": [{"first": a, "last": b} for a, b in hits],
                               "items": sorted({*old["items"], *(tests.value.names[i] for i in own)})})
        return pa.array(result, _ARROW)

    return search


def find_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                   block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with ``contamination``: n_words, hits and items of each row.

    ``hits`` are merged spans [first word, last word + 1) that stand inside an
    occurrence of ``window`` consecutive words of an item (an item of fewer
    words counts whole); ``items`` are the ids of those items as strings,
    sorted.  Words are runs of digits, letters and non-ASCII characters, A-Z
    as a-z.  Null and empty texts have no words; items without id or words
    are ignored, repeated items count once.  The benchmark is searched in
    blocks of about ``block_bytes``, so any number of items fits.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    names = [c for c in docs.columns if c != "contamination"]
    empty = F.lit(None).cast(_FOUND)
    out = docs.select(*names, empty.alias("contamination"))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect()
        tests = spark.sparkContext.broadcast(phrases([(r["name"], r["text"]) for r in mine], window))
        out = out.withColumn("contamination", _search(tests)(F.col(text_col), F.col("contamination")))
    return out


def hit_words() -> Column:
    """Number of words inside benchmark passages, of rows from ``find_benchmark``."""
    return F.aggregate("contamination.hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])


def is_contaminated(percent: int = 5) -> Column:
    """Whether benchmark passages make up ``percent`` of a row's words or more."""
    return (hit_words() > 0) & (100 * hit_words() >= percent * F.col("contamination.n_words"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", F.col("contamination.n_words").alias("n_words"), hit_words().alias("n_hit"),
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), F.col("contamination.hits").alias("hits"))
