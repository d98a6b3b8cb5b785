"""Quality scores from random-indexing word vectors and a small neural network.

A word is known by its whole form and by its ending, each hashed to a fixed
number of rows, so the table of vectors has the same size for any corpus and
unseen words have a vector too.  Each form gathers the sparse random index
vectors of its neighbours over all texts.  A document is the mean and spread
of its words' vectors; a two-layer network with a calibrated temperature
turns that into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.words import NOT_SPACE, mix, rows_between, slices, words

FORMS = 1 << 13
WIDTH = 32
FEATURES = 4 * WIDTH + 3


def _forms(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word's whole form and of its ending in the vector table, and the word's text."""
    whole, ending = words(part, NOT_SPACE, cased=True), words(part, NOT_SPACE, cased=True, last=3)
    return ((whole.hash % np.uint64(FORMS)).astype(np.int64),
            (ending.hash % np.uint64(FORMS)).astype(np.int64) + FORMS, whole.row)


def _gather(batches):
    """One row per task: the sums of the neighbours' index vectors for every form."""
    total = np.zeros(2 * FORMS * WIDTH, np.int32)
    for batch in batches:
        for part in slices(batch.column("text"), 1 << 20):
            whole, ending, row = _forms(part)
            next_to = row[1:] == row[:-1]
            left, right = np.flatnonzero(next_to), np.flatnonzero(next_to) + 1
            for word, neighbour in ((left, right), (right, left)):
                drawn = mix(ending[neighbour].astype(np.uint64))
                for k in range(2):  # two entries of +1 or -1 make up an index vector
                    bits = (drawn >> np.uint64(16 * k)).astype(np.int64)
                    at, sign = bits % WIDTH, 1 - 2 * ((bits >> 8) & 1)
                    for form in (whole, ending):
                        total += np.bincount(form[word] * WIDTH + at, weights=sign, minlength=len(total)).astype(np.int32)
    yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all forms, from every text of the column ``text``.

    Tasks send one table of 2 MB each, added up in a tree.
    """
    sums = texts.mapInArrow(_gather, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums, np.int32).astype(np.int64))
    total = sums.treeReduce(np.add, 3) if sums.getNumPartitions() else np.zeros(2 * FORMS * WIDTH)
    table = total.reshape(2 * FORMS, WIDTH).astype(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's ``FEATURES`` numbers; zeros for a text without words.

    Mean and spread of the word vectors, how alike neighbouring words are in
    form and in ending, and the logarithm of the number of words.
    """
    out = []
    for part in slices(texts, 1 << 18):  # a word takes about 600 bytes here
        whole, ending, row = _forms(part)
        cut = rows_between(row, len(part))
        n = np.maximum(np.diff(cut), 1)[:, None]
        value = np.concatenate([vectors[whole], vectors[ending]], axis=1)
        sums = np.zeros((2, len(part), 2 * WIDTH), np.float32)
        some = np.flatnonzero(np.diff(cut))
        if len(some):
            sums[0][some] = np.add.reduceat(value, cut[some])
            sums[1][some] = np.add.reduceat(value * value, cut[some])
        mean = sums[0] / n
        next_to = np.flatnonzero(row[1:] == row[:-1])
        alike = np.stack([np.bincount(row[next_to], minlength=len(part), weights=w) for w in (
            np.einsum("ij,ij->i", value[next_to, :WIDTH], value[next_to + 1, :WIDTH]),
            np.einsum("ij,ij->i", value[next_to, WIDTH:], value[next_to + 1, WIDTH:]))], axis=1)
        out.append(np.concatenate([mean, np.sqrt(np.maximum(sums[1] / n - mean * mean, 0)), alike / n,
                                   np.log1p(np.diff(cut))[:, None]], axis=1).astype(np.float32))
    return np.concatenate(out) if out else np.zeros((0, FEATURES), np.float32)


class Network(NamedTuple):
    """Two layers behind fixed scaling; ``temperature`` divides the last one's output."""

    shift: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.shift) / self.scale @ self.w1 + self.b1)
        return 1 / (1 + np.exp(-np.clip((hidden @ self.w2 + self.b2) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature.

    Without rows, or with one class only, the network answers that class's share.
    """
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    shift, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
    if len(x) < 10 or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Network(shift, scale, np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden),
                       float(np.log(share / (1 - share))), 1.0)
    order = rng.permutation(len(x))
    x, y = ((x - shift) / scale)[order], y[order].astype(float)
    n = max(1, len(x) * 4 // 5)
    p = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    m, v, t = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(n), max(1, n // 128)):
            h = np.tanh(x[batch] @ p[0] + p[1])
            error = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -30, 30))) - y[batch]) / len(batch)
            back = np.outer(error, p[2]) * (1 - h * h)
            t += 1
            for i, g in enumerate((x[batch].T @ back + 1e-4 * p[0], back.sum(0), h.T @ error + 1e-4 * p[2], error.sum(keepdims=True))):
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                p[i] -= 0.005 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    raw, truth = np.tanh(x[n:] @ p[0] + p[1]) @ p[2] + p[3], y[n:]
    losses = {c: np.logaddexp(0, np.where(truth > 0, -raw, raw) / c).sum() for c in np.geomspace(0.25, 8, 41)}
    return Network(shift, scale, p[0], p[1], p[2], float(p[3][0]), float(min(losses, key=losses.get)))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, text_col: str = "text",
                  id_col: str = "doc_id", label_col: str = "quality", most: int = 20_000) -> DataFrame:
    """``docs`` with ``quality_score``, the calibrated probability that a text's label is 1.

    Word vectors are gathered from all texts.  The network is fitted on
    ``labels`` (id and 0 or 1; other values and nulls are ignored): all of
    them up to about ``most``, beyond that a random ``most``.  Only the text is
    scored; null and empty texts get the score of a text without words.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    vectors = spark.sparkContext.broadcast(word_vectors(texts))
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_y")).where("_y in (0, 1)").dropna()
    share = most / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 950_000))

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(pooled(column, vectors.value)), pa.list_(pa.float32()))

    # At most ``most`` short rows: small enough for every task.
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(known), "_id")
            .select("_id", "_y", features("text").alias("x")).toArrow().sort_by("_id"))
    x = np.array(rows["x"].to_pylist(), np.float32).reshape(-1, FEATURES)
    network = spark.sparkContext.broadcast(train(x, rows["_y"].to_numpy()))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(network.value.probability(pooled(column, vectors.value)).astype(float))

    return docs.withColumn("quality_score", score(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of all ids, kept out of training to measure it."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality labels that may be learned from."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out third of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(spark, docs, quality_labels(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
