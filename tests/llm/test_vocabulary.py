"""Whitening, spelling variants and SentencePiece encoding against plain versions of the same thing."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc
import unicodedata
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from portolan.llm import bpe, pieces, spelling, whitening
from portolan.llm import words as text_words


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table(model_file):
    with open(model_file, "rb") as file:
        return pieces.PieceTable(file.read())


# ------------------------------------------------------------------ SentencePiece

def both(table, texts):
    ids = table.encode(pa.array(texts, pa.large_string()))
    return ids.to_pylist(), table.decode(ids).to_pylist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1, max_size=5))
def test_ids_equal_the_librarys_on_any_text(table, texts):
    want = table.model.encode(texts)
    assert both(table, texts) == (want, [table.model.decode(x) for x in want])


def test_ids_equal_the_librarys_on_joined_pieces_and_runs(table):
    random.seed(3)
    texts = ["".join(random.choices(table.pieces[259:], k=5)).replace("▁", " ") for _ in range(20_000)]
    texts += ["".join(random.choice(" =-/a\n") * random.randint(1, 40) for _ in range(5)) for _ in range(5_000)]
    assert both(table, texts)[0] == table.model.encode(texts)


def test_encoded_rows_keep_their_columns(spark, model_file):
    long = "wide open data " * 100_000
    rows = [(1, None, "a"), (1, "", "b"), (2, "Open  data\n", "c"), (2, "Open  data\n", "c"), (None, long, None)]
    docs = spark.createDataFrame(rows, "id int, text string, ids string")
    out = pieces.encode(docs, model_file, decoded=True)
    assert out.columns == ["id", "text", "ids", "decoded"]
    model = SentencePieceProcessor(model_file=model_file)
    got = sorted(out.collect(), key=str)
    assert got == sorted(out.collect(), key=str)
    assert Counter((r.id, r.decoded) for r in got) == Counter((r[0], r[1] or "") for r in rows)
    assert {r.decoded: r.ids for r in got} == {t: model.encode(t) for t in ("", "Open  data\n", long)}
    assert pieces.encode(docs.limit(0), model_file).count() == 0


def test_any_ids_decode_as_the_library_does(spark, model_file):
    lists = [[], [1, 264, 2], [264], [200, 201, 264], [28705, 13], [0, 264], None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, ids array<int>")
    model = SentencePieceProcessor(model_file=model_file)
    got = [r.t for r in df.select("i", pieces.decode(F.col("ids"), model_file).alias("t")).orderBy("i").collect()]
    assert got == [None if x is None else model.decode(x) for x in lists]


# ------------------------------------------------------------------ words of byte-pair encoding

def test_every_letter_before_a_dot_or_comma_encodes_as_in_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = bpe._model(file.read())
    letters = [c for c in map(chr, range(0x110000)) if unicodedata.category(c).startswith("L")]
    letters = [c for i, c in enumerate(letters) if ord(c) < 0x3000 or i % 50 == 0 or unicodedata.normalize("NFC", c) != c]
    texts = [f"M{c}{mark} {c}{mark}x" for c in letters for mark in ".,"]
    words = bpe._split(pa.array(texts, pa.large_string()))
    ids = iter(bpe._word_ids(model, words.flatten()).to_pylist())
    got = [[i for _ in range(n) for i in next(ids)] for n in pc.list_value_length(words).to_pylist()]
    want = [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want, strict=True) if a != b] == []


def test_splitting_a_long_text_keeps_no_memory():
    texts = pa.array(["some words " * 400_000], pa.large_string())
    tracemalloc.start()
    try:
        n = len(text_words.words(texts, text_words.NOT_SPACE).hash)
        assert (n, tracemalloc.get_traced_memory()[0] < 1 << 20) == (800_000, True)
    finally:
        tracemalloc.stop()


# ------------------------------------------------------------------ spelling variants

def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    words = sorted({"".join(random.choices("abé", k=random.randint(4, 7))) for _ in range(600)} | {"aaaa", "aaaaa", "aaaaaa"})
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = {(r.word, r.near) for r in spelling.near_words(df).collect()}
    assert got == {(a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b)}


def test_pivots_are_the_cheapest_disjoint_pair():
    random.seed(6)
    for _ in range(300):
        costs = [random.choice([None, (random.randint(1, 9), "x")]) for _ in range(8)]
        pairs = [(costs[i][0] + costs[j][0]) for i in range(8) for j in range(i + 2, 8) if costs[i] and costs[j]]
        found = spelling.pivots(costs)
        assert (found is None) == (not pairs)
        if found:
            assert found[1] - found[0] >= 2 and costs[found[0]][0] + costs[found[1]][0] == min(pairs)


def test_forms_lead_to_a_root(spark):
    seen = {"portal": 12, "portl": 6, "portls": 3, "harbour": 4, "harbor": 4, "rare": 9, "datasett": 2}
    texts = [(" ".join([w.upper()] * n),) for w, n in seen.items()] + [(None,), ("",)]
    words = spelling.words_of(spark.createDataFrame(texts, "text string"))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark, words).collect()}
    assert got == {"portal": (None, "portal", 12, 1, None), "portl": ("portal", "portal", 6, 2, 12),
                   "portls": ("portl", "portal", 3, 1, 6), "harbour": (None, "harbour", 4, 1, None),
                   "harbor": (None, "harbor", 4, 1, None)}
    assert spelling.spelling_variants(spark, words.limit(0)).count() == 0


# ------------------------------------------------------------------ whitening

def exact_covariance(x: list[list[int]]) -> list[list[Fraction]]:
    n, mean = len(x), [Fraction(sum(c), len(x)) for c in zip(*x, strict=True)]
    return [[sum((r[i] - mean[i]) * (r[j] - mean[j]) for r in x) / n for j in range(len(mean))] for i in range(len(mean))]


@pytest.mark.parametrize("scale", [1.0, 1e10])
def test_whitening_equals_exact_arithmetic(spark, scale):
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(70, 5)) @ rng.normal(size=(5, 5)) * scale).tolist()
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id int, embedding array<double>, whitened string")
    vectors = rows.select("embedding")
    fitted = whitening.fit(vectors)
    x = [[int(np.floor(c * 64)) + 1_000_000 for c in v] for v in values]
    v = np.array(exact_covariance(x), float)
    rebuilt = fitted.components @ np.diag(fitted.variances) @ fitted.components.T
    assert np.allclose(rebuilt, v, rtol=1e-9, atol=v.max() * 1e-12)
    assert whitening.identity_error(vectors, fitted) < 1e-6
    got = {r.id: r for r in whitening.whiten(rows, fitted).collect()}
    total = [sum(c) for c in zip(*x, strict=True)]
    assert {i: int(r.deviation) for i, r in got.items()} == {
        i: sum((70 * a - s) ** 2 for a, s in zip(r, total, strict=True)) for i, r in enumerate(x)}
    white = np.array([got[i].whitened for i in range(70)])
    assert np.allclose(white.T @ white / 70, np.eye(5), atol=1e-6)


def test_unusable_vectors_and_flat_directions(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (None, [4.0, 0.0]), (8, [1.0])]
    df = spark.createDataFrame(rows, "id int, embedding array<double>")
    good = df.where(whitening.usable(F.col("embedding")))
    fitted = whitening.fit(good.select("embedding"))
    assert (fitted.n, len(fitted.variances)) == (4, 1)
    assert sorted(str(r.id) for r in whitening.whiten(df, fitted).collect()) == ["1", "2", "2", "None"]
    assert whitening.fit(good.limit(0).select("embedding")) is None
