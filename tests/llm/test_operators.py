"""Training-data operators against brute force, exact round trips and held-out rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import base64
import glob
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from portolan.llm import bpe, chat, contamination, line_dedup, quality, sharding, similar, urls, vectors, warc
from portolan.session import run_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", "  \n ", "one", "a\x1cb\x85c", "x" * 3000, "Ünï 漢字 <|endoftext|> 'S don't", "two words", "two words"]


def _texts(seed=3, n=60):
    """Random texts, near copies of them and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    out = []
    for _ in range(n):
        out.append("\n".join(" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 8))))
        if rng.random() < 0.5:
            words = rng.choice(out).split(" ")
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
        if rng.random() < 0.2:
            out.append(rng.choice(out))
    return out + ODD


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, key string")


def test_tokens_and_decoded_text_equal_the_tokenizers(spark):
    model, texts = Tokenizer.from_file(VOCABULARY), _texts()
    docs = bpe.encode(spark, _docs(spark, texts), VOCABULARY, frequent=20)
    rows = docs.withColumn("back", bpe.decode(F.col("ids"), VOCABULARY)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = model.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r["ids"], r.back) == (ids, model.decode(ids, skip_special_tokens=False))


def _repeated(texts, least):
    """Texts without line runs of ``least`` words that stand earlier, by trying every run."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if re.search(r"\S", x)] for t in texts]
    seen, gone = {}, [set() for _ in texts]
    for d, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a, len(own)):
                run = own[a:b + 1]
                if sum(len(x.split()) for _, x in run) >= least:
                    if seen.setdefault(tuple(x for _, x in run), (d, a)) != (d, a):
                        gone[d].update(range(run[0][0], run[-1][0] + 1))
    return [t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in g)
            for t, g in zip(texts, gone, strict=True)]


def test_repeated_line_runs_go_and_their_first_copy_stays(spark):
    texts = [t for t in _texts(5) if t is None or "\x1c" not in t]
    texts += ["k l m\n" * 9, texts[0] + "\n" + texts[1], "own\n" + texts[1]]
    found = line_dedup.dedup_lines(spark, _docs(spark, texts), min_words=12)
    assert found.columns == ["doc_id", "text", "ids", "key", "lines_removed"]
    assert [r.text for r in found.orderBy("doc_id").collect()] == _repeated(texts, 12)


def test_similar_documents_form_the_components_of_all_pairs(spark):
    texts = _texts(7, 80)
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low_id, high = sorted((group[a], group[b]))
            group = [low_id if g == high else g for g in group]
    rows = similar.similar_documents(spark, _docs(spark, texts), size=3, percent=80).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_links_hold_for_null_and_repeated_ids(spark):
    base = [" ".join(f"{x}{i}" for i in range(40)) for x in "abc"]
    near = [t + " more" for t in base]
    rows = [(None, base[0]), (5, base[0]), (6, near[0]), (7, base[1]), (7, base[2]), (8, near[1]), (9, near[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar.similar_documents(spark, docs, size=3, percent=80).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 5), (5, 5), (6, 5), (7, 7), (7, 7), (8, 7), (9, 7)]


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(3, a), (3, a), (2, a + " more"), (None, a), (None, b), (None, b), (3, c), (3, ""), (4, None), (4, None), (5, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(2, a + " more"), (None, b), (3, c), (4, None), (5, " ")]))


def test_choosing_among_copies_stores_no_second_copy_of_the_texts(spark):
    runs = os.path.dirname(os.path.dirname(run_dir(spark, "corpus")))
    tables = lambda: {os.path.join(at, x) for at in glob.glob(f"{runs}/*") for x in os.listdir(at)}
    before = tables()
    kept = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, _texts(9)), "")
    assert kept.count() > 0
    stored = [spark.read.parquet(t).columns for t in tables() - before]
    assert stored and not [c for c in stored if "text" in c]


def test_large_regions_are_split_without_losing_links(spark):
    rng, base = random.Random(1), [f"w{i}" for i in range(60)]
    sets = {i: {*rng.sample(base, 52), f"own{i}"} for i in range(40)}
    code = {w: i for i, w in enumerate(sorted(set().union(*sets.values())))}
    full = spark.createDataFrame([(k, [code[w] for w in s]) for k, s in sets.items()], "key long, shingles array<long>")
    rows = full.select("key", F.explode("shingles").alias("shingle"))
    links = similar._region_links(spark, rows, full, 80, few=3, most=6, levels=1).collect()
    merge = lambda pairs: _groups(range(40), pairs)
    wanted = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert wanted and merge(links) == merge(wanted)


def _groups(ids, pairs):
    group = {i: i for i in ids}
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_benchmark_passages_are_found_word_by_word(spark):
    texts = _texts(9)
    items = [" ".join((texts[i] or "").split()[2:2 + n]) for i, n in ((0, 9), (4, 30), (6, 3), (8, 14))] + ["", None, "nowhere else"]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = []
    for t in texts:
        w, hit, found = find(t), set(), set()
        for k, item in enumerate(map(find, items)):
            n = min(6, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(k))
        want.append((len(w), len(hit), sorted(found)))
    for block in (1 << 20, 40):  # all items at once, and in several blocks
        rows = contamination.find_benchmark(spark, _docs(spark, texts), bench, window=6, block_bytes=block)
        rows = rows.withColumn("hit", contamination.hit_words()).orderBy("doc_id").collect()
        assert [(r.contamination.n_words, r.hit, r.contamination["items"]) for r in rows] == want


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "today"]) for _ in range(rng.randint(5, 40)))
    texts = [good() if i % 2 else re.sub(r"(\w+)", r"\1&&&", good()) for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    rows = quality.score_quality(spark, _docs(spark, texts), labels).orderBy("doc_id").collect()
    right = sum((r.quality_score >= 0.5) == bool(r.doc_id % 2) for r in rows[200:400])
    assert right >= 190 and all(0 <= r.quality_score <= 1 for r in rows)


def test_shards_have_equal_rows_and_the_same_mixture(spark):
    rows = spark.range(1003).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 > 1, "cold").alias("source"))
    found = sharding.assign_shards(rows, 10, key=["id"]).toPandas()
    assert sorted(found.id) == list(range(1003))
    for _, shard in found.groupby("shard"):
        assert len(shard) in (100, 101) and sorted(shard.slot) == list(range(len(shard)))
        assert abs((shard.source == "hot").sum() - 33.5) <= 2


def test_captures_read_back_from_archives(spark):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "same", None, "same", "", "same"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\nb", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = os.path.join(run_dir(spark, "test_warc"), "archives")
    warc.write_archives(pages, path, captures_per_file=2)
    rows = warc.assemble_captures(warc.read_records(spark, path)).withColumn(
        "page", warc.metadata_field("page-id").cast("int")).orderBy("page").collect()
    assert [r.page for r in rows] == list(range(6)) and all(r.request and r.metadata for r in rows)
    assert [r.response.type for r in rows] == ["response", "revisit", "revisit", "revisit", "response", "response"]
    for r in rows:
        body = (html[r.page] or "").encode()
        assert r.response.digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert bytes(r.response.payload) == (body if r.response.type == "response" else b"")


def test_a_shortened_payload_shows_in_the_report(spark):
    pages = spark.createDataFrame([(1, "http://a/1", "whole page"), (2, "http://a/2", "same"), (3, "http://a/3", "same")],
                                  "page_id long, url string, html string")
    path = os.path.join(run_dir(spark, "test_warc"), "archives")
    warc.write_archives(pages, path)
    records = warc.read_records(spark, path)  # payloads are cut on purpose, as damage made up for the test
    cut = records.withColumn("payload", F.when(F.col("uri").endswith("/1") & (F.col("type") == "response"), F.lit(b"whole"))
                             .otherwise(F.col("payload")))
    digest = lambda body: base64.b32encode(hashlib.sha1(body).digest()).decode()
    rows = warc.report_captures(warc.assemble_captures(cut)).orderBy("page_id").collect()
    assert [(r.payload_bytes, r.payload_digest) for r in rows] == [(5, digest(b"whole")), (4, digest(b"same")), (4, digest(b"same"))]


def test_conversations_read_back_from_small_windows(spark):
    said = ["<|end|>\n<|turn|>x", "\\<|", "<", None, "a b c d e f g h i j", "<\\|turn"]
    turns = [(c, i, role, said[(i + c) % 6]) for c in range(6) for i, role in enumerate(["system", "user", "assistant"] * 3)]
    turns += [(None, 0, "a\nb", "no id"), (9, 0, None, None), (9, 0, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(df, budget=8, history=3)
    assert windows.count() > 12
    for r in chat.summarize_windows(windows).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_rules_then_the_model_judge_urls(spark):
    rows = [(i, f"https://{'good' if i % 2 else 'spam'}{i}.{'org/ok' if i % 2 else 'biz/buy'}/{i}") for i in range(120)]
    rows += [(200, "https://good7.info/ok/7"), (201, "https://spam8.info/buy/8"), (202, None), (203, "no scheme"), (204, "a://X.ORG?b")]
    found = urls.filter_urls(spark, spark.createDataFrame(rows, "page_id long, url string"), rules=(("org/", "allow"), ("biz/", "block")))
    by = {r.page_id: r for r in found.collect()}
    assert len(by) == len(rows) and by[1].rule == "org/" and by[0].verdict == "block"
    assert (by[200].verdict, by[201].verdict) == ("allow", "block")
    assert [(by[i].host, by[i].path) for i in (202, 203, 204)] == [("", ""), ("", ""), ("x.org", "")]


def test_linked_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    made = [(base[rng.integers(30)] + rng.normal(size=16) * 0.12).tolist() for _ in range(600)]
    made += [made[0], made[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(made)]
    found = vectors.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"),
                                 shard_size=200).toPandas().set_index("vec_id")
    unit = np.stack([v for v in made[:602]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows[:602])])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    n = found.n_links.to_numpy()
    assert len(found) == len(rows) and (n[602:] == 0).all()
    assert (n[:602] <= linked.sum(1)).all() and n.sum() >= 0.98 * linked.sum() > 0


@pytest.mark.parametrize("run", [
    lambda s, d: bpe.encode(s, d, VOCABULARY), line_dedup.dedup_lines, similar.similar_documents,
    lambda s, d: sharding.assign_shards(d, 4, source="key"),
    lambda s, d: quality.score_quality(s, d, d.select("doc_id", F.lit(1).alias("quality"))),
    lambda s, d: contamination.find_benchmark(s, d, d.withColumnRenamed("doc_id", "item_id")),
    lambda s, d: urls.filter_urls(s, d, "doc_id", "text"),
    lambda s, d: vectors.link_vectors(s, d.select("doc_id", F.array(F.lit(1.0)).alias("v"), "key"), id_col="doc_id",
                                      vector_col="v", label_col="key")])
def test_empty_tables_stay_empty(spark, run):
    assert run(spark, _docs(spark, ["x"]).where("doc_id < 0")).count() == 0
