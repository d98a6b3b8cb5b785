"""Near-duplicate embeddings through navigable small-world graphs.

Vectors of one label are dealt to shards; each shard gets a hierarchical
graph of near neighbours.  Every vector of the label queries every shard.  A
beam that comes back full of matches, or a sample whose recall against a full
comparison is too low, makes the beams wider.  Cosines are verified in double
precision, and linked vectors form components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.tables import components, saved

LINKS, SPREAD = 16, 16


def _top(ids: np.ndarray, near: np.ndarray, done: np.ndarray, width: int):
    """The ``width`` nearest distinct candidates of each row, nearest first."""
    order = np.argsort(ids * 2 + ~done, axis=1)
    ids, near, done = (np.take_along_axis(x, order, 1) for x in (ids, near, done))
    near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -2
    order = np.argsort(-near, axis=1)[:, :width]
    return tuple(np.take_along_axis(x, order, 1) for x in (ids, near, done))


def search(graph: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the vectors that beams of ``width`` end at, for all queries at once.

    ``graph`` has the neighbours of the first n, n / SPREAD, ... vectors (-1:
    none); a beam starts at the smallest level and sinks to the largest.
    """
    start = np.arange(min(len(graph[-1]), SPREAD))
    ids = np.repeat(start[None], len(queries), 0)
    near, done = queries @ vectors[start].T, np.zeros(ids.shape, bool)
    for level, links in enumerate(reversed(graph)):
        size = width if level == len(graph) - 1 else min(width, 8)
        done[:] = False
        live = np.arange(len(queries))
        while len(live):
            open_ = np.where(done[live] | (near[live] <= -2), -3, near[live])
            pick = np.argsort(-open_, axis=1)[:, :4]
            more = np.take_along_axis(open_, pick, 1) > -3
            live, pick, more = live[more.any(1)], pick[more.any(1)], more[more.any(1)]
            if not len(live):
                break
            mark = done[live]
            np.put_along_axis(mark, pick, True, 1)
            found = np.where(more[:, :, None], links[np.take_along_axis(ids[live], pick, 1)], -1).reshape(len(live), -1)
            cosine = np.einsum("qkd,qd->qk", vectors[found], queries[live])
            cosine[found < 0] = -2
            a, b, c = _top(np.concatenate([ids[live], found], 1), np.concatenate([near[live], cosine], 1),
                           np.concatenate([mark, np.zeros(found.shape, bool)], 1), size)
            if a.shape[1] > ids.shape[1]:
                grow = ((0, 0), (0, a.shape[1] - ids.shape[1]))
                ids, near, done = np.pad(ids, grow), np.pad(near, grow, constant_values=-2), np.pad(done, grow, constant_values=True)
            near[live], done[live] = -2, True
            ids[live, :a.shape[1]], near[live, :a.shape[1]], done[live, :a.shape[1]] = a, b, c
    return ids, near


def _spread_out(ids: np.ndarray, near: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Up to LINKS neighbours per row, each nearer to the row's vector than to those kept before.

    Places that this leaves free go to the nearest of the others, so tight
    groups keep links both inside and to the outside.
    """
    out = np.full((len(ids), LINKS), -1)
    between = np.einsum("qad,qbd->qab", vectors[ids], vectors[ids])
    kept, n = np.zeros(ids.shape, bool), np.zeros(len(ids), int)
    for k in range(ids.shape[1]):
        ok = (near[:, k] > -2) & (n < LINKS) & ~(kept & (between[:, k] >= near[:, [k]])).any(1)
        kept[:, k] = ok
        n += ok
    rest = np.argsort(-(near + 4 * kept), axis=1, kind="stable")[:, :LINKS]
    chosen = np.take_along_axis(ids, rest, 1)
    chosen[np.take_along_axis(near, rest, 1) <= -2] = -1
    out[:, :chosen.shape[1]] = chosen
    return out


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The graph of unit ``vectors``, in an order that must be random.

    Vectors enter in batches of at most half of those before them, and links go both ways.
    """
    graph, sizes = [], [len(vectors)]
    while sizes[-1] > SPREAD * 4:
        sizes.append(sizes[-1] // SPREAD)
    for size in reversed(sizes):
        links, at = np.full((size, LINKS), -1), 0
        if graph:  # the level above already links its vectors
            at = len(graph[0])
            links[:at] = graph[0]
        while at < size:
            to = min(size, at + max(32, min(at // 2, 2048)))
            new = vectors[at:to]
            inside = new @ new.T
            np.fill_diagonal(inside, -2)
            pick = np.argsort(-inside, axis=1)[:, :24]
            ids, near = pick + at, np.take_along_axis(inside, pick, 1)
            if at:
                old, cosine = search([links[:at], *graph], vectors, new, 24)
                ids, near = np.concatenate([ids, old], 1), np.concatenate([near, cosine], 1)
            ids, near, _ = _top(ids, near, np.zeros(ids.shape, bool), 32)
            links[at:to] = _spread_out(ids, near, vectors)
            # Backward links: each target keeps the best of its old and its new neighbours.
            source = np.repeat(np.arange(at, to), LINKS)
            target = links[at:to].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
            source, target = source[order], target[order]
            hit, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            fresh = np.full((len(hit), LINKS), -1)
            short = place < LINKS
            fresh[np.searchsorted(hit, target[short]), place[short]] = source[short]
            ids = np.concatenate([links[hit], fresh], 1)
            near = np.einsum("qkd,qd->qk", vectors[ids], vectors[hit])
            near[ids < 0] = -2
            ids, near, _ = _top(ids, near, np.zeros(ids.shape, bool), 2 * LINKS)
            links[hit] = _spread_out(ids, near, vectors)
            at = to
        graph.insert(0, links)
    return graph


def matches(graph: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, least: float, recall: float,
            width: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs of a cosine of ``least`` or more, from beams as wide as the recall needs."""
    unit = [(x / np.linalg.norm(x, axis=1, keepdims=True)) for x in (vectors, queries)]
    base, asked = (x.astype(np.float32) for x in unit)
    audit = np.linspace(0, len(queries) - 1, min(len(queries), 100)).astype(int)
    truth = (asked[audit] @ base.T >= least).sum(1)
    todo, found = np.arange(len(queries)), []
    while len(todo):
        if 8 * width >= len(vectors):  # comparing with all costs less than such beams
            for part in np.array_split(todo, 1 + len(todo) * len(vectors) // 4_000_000):
                q, v = np.nonzero(asked[part] @ base.T >= least - 1e-4)
                found.append((part[q], v))
            break
        got = []
        for part in np.array_split(todo, 1 + len(todo) * width // 100_000):
            ids, near = search(graph, base, asked[part], width)
            got.append((part, ids, near >= least - 1e-4))
        count = np.zeros(len(queries), int)
        for part, _, ok in got:
            count[part] = ok.sum(1)
        checked = np.intersect1d(audit, todo[count[todo] < width])
        at = np.searchsorted(audit, checked)
        passed = np.minimum(count[checked], truth[at]).sum() >= recall * truth[at].sum()
        full = np.ones(len(queries), bool)
        full[todo] = (count[todo] >= width) | (not passed)
        for part, ids, ok in got:
            q, k = np.nonzero(ok & ~full[part][:, None])
            found.append((part[q], ids[q, k]))
        todo, width = todo[full[todo]], width * 2
    q, v = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
    exact = [np.einsum("nd,nd->n", unit[1][q[s]], unit[0][v[s]]) >= least
             for s in np.array_split(np.arange(len(q)), 1 + len(q) // 200_000)]
    exact = np.concatenate(exact)
    return q[exact], v[exact]


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: ids, copies, vectors and the graph's levels as bytes."""
    group = group.sample(frac=1, random_state=1) if len(group) > 1 else group
    vectors = np.stack(group["v"].to_numpy()).astype(np.float64)
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = [level.astype(np.int32).tobytes() for level in build(unit)]
    return pd.DataFrame([{"label": group["label"].iloc[0], "size": vectors.shape[1], "shard": group["shard"].iloc[0],
                          "ids": group["id"].to_numpy(np.int64).tobytes(), "copies": group["copies"].to_numpy(np.int64).tobytes(),
                          "vectors": vectors.tobytes(), "graph": graph}])


def _ask(least: float, recall: float):
    """Rows of two shards -> (id, links found, lowest id connected to it) for each linked vector."""
    def ask(batches):
        for batch in batches:
            for r in batch.itertuples():
                ids, asked = np.frombuffer(r.ids, np.int64), np.frombuffer(r.q_ids, np.int64)
                graph = [np.frombuffer(level, np.int32).reshape(-1, LINKS).astype(np.int64) for level in r.graph]
                vectors, queries = (np.frombuffer(x, np.float64).reshape(-1, r.size) for x in (r.vectors, r.q_vectors))
                q, v = matches(graph, vectors, queries, least, recall)
                other = asked[q] != ids[v]
                q, v = q[other], v[other]
                n = np.bincount(q, weights=np.frombuffer(r.copies, np.int64)[v], minlength=len(asked)).astype(np.int64)
                every, at = np.unique(np.concatenate([asked[q], ids[v]]), return_inverse=True)
                a, b, low = at[:len(q)], at[len(q):], np.arange(len(every))
                while (low[a] != low[b]).any():
                    np.minimum.at(low, a, low[b])
                    np.minimum.at(low, b, low[a])
                yield pd.DataFrame({"id": np.concatenate([asked[n > 0], every]),
                                    "n": np.concatenate([n[n > 0], np.zeros(len(every), np.int64)]),
                                    "low": np.concatenate([asked[n > 0], every[low]])})
    return ask


def link_vectors(spark: SparkSession, rows: DataFrame, least: float = 0.93, recall: float = 0.99, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", shard_size: int = 20_000) -> DataFrame:
    """Per row its id, n_links, component_id and kept.

    Two vectors of the same label (not null) and length are linked if their
    cosine is ``least`` or more.  Vectors that are null, zero, or hold null or
    non-finite components have no links.  Exact copies are searched once and
    all count.  Ids should be unique; rows with one id share their links.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    good = (rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).where(usable)
            .select(F.col(label_col).cast("string").alias("label"), F.col(id_col).cast("long").alias("id"), v.alias("v"))
            .withColumn("same", F.sha2(F.concat_ws(",", F.col("v").cast("array<string>")), 256)))
    good = saved(spark, good, "vectors")
    groups = good.groupBy("label", "same").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    one = (good.join(groups, ["label", "same"]).where("id = first").dropDuplicates(["label", "same"])
           .withColumn("size", F.size("v")))
    shards = one.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    dealt = (one.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
             .select("label", "size", "shard", "id", "copies", "v"))
    packed = dealt.groupBy("label", "size", "shard").applyInPandas(
        _pack, "label string, size int, shard long, ids binary, copies binary, vectors binary, graph array<binary>")
    packed = saved(spark, packed, "vectors")
    asking = packed.select("label", "size", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    found = saved(spark, packed.join(asking, ["label", "size"]).repartition(F.xxhash64("ids", "q_ids"))
                  .mapInPandas(_ask(least, recall), "id long, n long, low long"), "vectors")
    count = found.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n"))
    group = components(spark, found.select("id", "low")).withColumnRenamed("id", "first")
    answer = (good.select("label", "same", "id").join(groups, ["label", "same"]).join(count, "first", "left")
              .join(group, "first", "left").groupBy("id").agg(
                  F.max(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                  F.min(F.coalesce("component_id", "first")).alias("component_id")))
    key = F.col(id_col)
    return (rows.select(key).join(answer, key == F.col("id"), "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", key).cast("long").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, components and kept vectors of all embeddings."""
    return link_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
