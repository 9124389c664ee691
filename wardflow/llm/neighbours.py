"""Nearest neighbours through learned partitions.

On a bounded sample, each vector is linked to its nearest neighbours and the
graph is cut into parts of equal size that keep neighbours together. A small
classifier learns from a vector in which parts its neighbours lie. It then
places every vector of the table and sends a query to its most probable parts,
as many as held-out vectors of the sample need to find their neighbours. All
vectors of those parts are ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the partitions are learned from, at most.
SAMPLE = 8192
GRAPH_LINKS = 10
HIDDEN = 128
#: Vectors of a part that one task ranks at a time, and queries likewise.
BLOCK = 8192
#: A table is cut into more parts as it grows, until the sample can't teach more.
FEWEST_PARTS, PART_ROWS, PART_SAMPLE = 16, 4096, 64


@dataclass
class Router:
    """Probability of each part, from a classifier with one hidden layer."""
    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]
    probes: int = 1

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        x = (vectors - self.centre) / self.scale
        z = np.maximum(x @ w1 + b1, 0) @ w2 + b2
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    """Places of the ``k`` nearest vectors; ``own`` names one to leave out."""
    out = np.empty((len(queries), k), np.int64)
    squares = (vectors ** 2).sum(axis=1)
    for at in range(0, len(queries), 512):
        d = squares - 2 * queries[at:at + 512] @ vectors.T
        if own is not None:
            d[np.arange(len(d)), own[at:at + 512]] = np.inf
        out[at:at + 512] = np.argpartition(d, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(links: np.ndarray, n_parts: int, vectors: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Cut the graph into parts of equal size with few links between them.

    Starts from halving the vectors along their widest direction again and
    again. Then vectors move to the part that holds most of their neighbours,
    the most eager first, as long as that part has room.
    """
    n = len(links)
    part = np.zeros(n, np.int64)
    for _ in range(int(np.log2(n_parts))):
        new = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            x = vectors[own] - vectors[own].mean(axis=0)
            along = x @ np.linalg.svd(x, full_matrices=False)[2][0]
            new[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += 1
        part = new
    room = int(np.ceil(1.1 * n / n_parts))
    source, target = np.repeat(np.arange(n), links.shape[1]), links.ravel()
    for _ in range(rounds):
        votes = np.zeros((n, n_parts))
        np.add.at(votes, (source, part[target]), 1)
        np.add.at(votes, (target, part[source]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=n_parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, n_parts: int, k: int, recall: float, seed: int = 5, epochs: int = 40) -> Router:
    """Learn parts from distinct vectors, and how many a query must visit for
    held-out vectors to find the share ``recall`` of their ``k`` neighbours."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(vectors))
    held, known = order[:len(order) // 8], np.sort(order[len(order) // 8:])
    x = vectors[known]
    links = nearest(x, x, min(GRAPH_LINKS, len(x) - 1), np.arange(len(x)))
    part = balanced_parts(links, n_parts, x)
    # what to learn: where a vector and its neighbours lie
    wanted = np.zeros((len(x), n_parts))
    np.add.at(wanted, (np.repeat(np.arange(len(x)), links.shape[1]), part[links].ravel()), 0.5 / links.shape[1])
    wanted[np.arange(len(x)), part] += 0.5

    centre, scale = x.mean(axis=0), float(x.std()) or 1.0
    shape = x.shape[1]
    weights = [rng.normal(0, (2 / shape) ** 0.5, (shape, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, n_parts)), np.zeros(n_parts)]
    router = Router(centre, scale, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            z = (x[rows] - centre) / scale
            hidden = np.maximum(z @ weights[0] + weights[1], 0)
            error = (router.probabilities(x[rows]) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (hidden > 0)
            for w, g, m, v in zip(weights, (z.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    placed = router.probabilities(x).argmax(axis=1)
    ranking = np.argsort(-router.probabilities(vectors[held]), axis=1)
    place_of = np.argsort(ranking, axis=1)
    true = nearest(vectors[held], x, min(k, len(x)))
    found_at = np.take_along_axis(place_of, placed[true], axis=1)
    router.probes = next(m for m in range(1, n_parts + 1) if m == n_parts or (found_at < m).mean() >= recall)
    return router


def part_count(n_rows: int, n_sampled: int) -> int:
    """Parts, a power of two, for a table of ``n_rows`` of which ``n_sampled``
    distinct ones are learned from; 1 if these are too few."""
    most = n_sampled // PART_SAMPLE
    if most < FEWEST_PARTS:
        return 1
    return 1 << (min(most, max(FEWEST_PARTS, n_rows // PART_ROWS)).bit_length() - 1)


def _place(router: Router | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.array(batch.column(1).flatten()).reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
            if router is None or not len(vectors):
                parts = np.zeros((len(vectors), 1), np.int64)
            else:
                parts = np.argsort(-router.probabilities(vectors), axis=1, kind="stable")
            ranked = pa.array(list(parts.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ranked], ["id", "vector", "parts"])
    return run


def _rank(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows.is_query.to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        ids = rows.id.to_numpy()
        vectors = np.stack(rows.vector.to_numpy()).astype(np.float64)
        query_ids, queries, ids, vectors = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
        squares = (vectors ** 2).sum(axis=1)
        out = []
        for query_id, query in zip(query_ids, queries):
            rough = squares - 2 * vectors @ query + query @ query
            rough[ids == query_id] = np.inf
            last = np.partition(rough, min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
            # rounding of the rough distances decides nothing: all near the limit are measured exactly
            near = np.flatnonzero((rough <= last + 1e-9 * (squares.max() + query @ query)) & (ids != query_id))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(out)
    return run


def _sizes(rows: DataFrame):
    """Number of rows as a function of the part, from one number per part."""
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    held = F.create_map(*[F.lit(x) for pair in (counts or {0: 0}).items() for x in pair])
    return lambda part: F.coalesce(held[part], F.lit(0))


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       n_parts: int | None = None, recall: float = 0.95) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for
    every row that meets ``is_query``, by Euclidean distance, ties by id.

    A row's own id is never among its neighbours. Vectors that are null or zero,
    hold nulls or numbers that are not finite, or differ in length from most
    take no part. Queries that would see fewer than ``k`` vectors visit further
    parts. The number of parts grows with the table, by ``part_count``, unless
    ``n_parts`` gives it. Tables with few different vectors form a single part,
    searched whole.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = (table.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), vector.alias("vector"))
        .filter(F.coalesce(sound, F.lit(False)) & F.exists("vector", lambda x: x != 0)))
    lengths = table.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    table = table.filter(F.size("vector") == (lengths[0]["n"] if lengths else 0))

    sample = table.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    distinct = np.unique(np.stack(sample.vector), axis=0) if len(sample) else np.zeros((0, 1))
    n_parts = n_parts or part_count(lengths[0]["count"] if lengths else 0, len(distinct))
    router = fit_router(distinct, n_parts, k, recall) if 1 < n_parts <= len(distinct) // PART_SAMPLE else None

    queries = table.filter("asks").select("id", "vector").distinct()
    place = lambda rows: rows.mapInArrow(_place(router), "id long, vector array<double>, parts array<int>")
    members = place(table.select("id", "vector")).withColumn("part", F.get("parts", F.lit(0))).drop("parts")
    size = _sizes(members)
    seen_before = lambda i: F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0).cast("long"), lambda s, p: s + size(p))
    visits = F.filter("parts", lambda p, i: (i < (router.probes if router else 1)) | (seen_before(i) <= k))
    asked = place(queries).select("id", "vector", F.explode(visits).alias("part"))
    # each block of a part's queries (i) meets each block of its vectors (j)
    blocks = lambda n: F.ceil(n(F.col("part")) / F.lit(BLOCK)).cast("int")
    n_i, n_j = blocks(_sizes(asked)), blocks(size)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asked = asked.filter(n_j > 0).withColumn("i", own(n_i)).withColumn("j", every(n_j))
    others = members.filter(n_i > 0).withColumn("j", own(n_j)).withColumn("i", every(n_i))
    columns = ["part", "i", "j", "id", "vector"]
    both = (asked.select(*columns, F.lit(True).alias("is_query"))
            .unionByName(others.select(*columns, F.lit(False).alias("is_query"))))
    found = both.groupBy("part", "i", "j").applyInPandas(_rank(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
