"""Approximate nearest neighbours by an inverted index with an adaptive scan of dimensions.

Vectors are dealt to the list of their nearest centroid.  A query probes the lists nearest to it.
Within a list it reads rotated vectors one block of columns at a time: since a random rotation
spreads distance evenly over the columns, a partial distance that is too large for the number of
columns read rejects a candidate early.  Survivors are measured exactly on the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import bounded_sample, store

#: Columns read before each test, and how sure a test is (larger: fewer wrong rejections).
COLUMN_BLOCKS, SURENESS = (8, 16, 32, 64, 128, 256, 512, 1024), 2.1
#: Candidates and queries of a list that one task holds at once, on average.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class VectorIndex:
    """Centroids of the lists, and the rotation."""

    centroids: np.ndarray
    rotation: np.ndarray

    def lists_of(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists nearest to each vector, in no order."""
        away = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        n = min(n, len(self.centroids))
        return np.argpartition(away, n - 1, axis=1)[:, :n]

    def lists_holding(self, vectors: np.ndarray, n: int, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The ``n`` lists nearest to each vector, or as many more as hold ``least`` candidates by their ``sizes``."""
        found = list(self.lists_of(vectors, n))
        for k, near in enumerate(found):
            if sizes[near].sum() < least:
                order = np.argsort(((self.centroids - vectors[k]) ** 2).sum(axis=1), kind="stable")
                found[k] = order[: max(n, int(np.searchsorted(np.cumsum(sizes[order]), least)) + 1)]
        return found


def fit_index(vectors: DataFrame, column: str, key: str, dims: int, rows: int, most_sample: int = 20_000, most_lists: int = 1_024, steps: int = 8) -> VectorIndex:
    """K-means over a sample of about ``most_sample`` vectors; as many lists as the root of ``rows``, at most ``most_lists``."""
    rng = np.random.default_rng(7)
    rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    sample = bounded_sample(vectors.select(key, column), key, most_sample).select(column).toArrow()[column].combine_chunks()
    points = np.unique(sample.values.to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims), axis=0) if len(sample) else np.zeros((1, dims))
    centroids = points[rng.permutation(len(points))[: max(1, min(most_lists, math.isqrt(rows), len(points)))]]
    for _ in range(steps):
        nearest = VectorIndex(centroids, rotation).lists_of(points, 1)[:, 0]
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return VectorIndex(centroids, rotation)


def scan_list(query: np.ndarray, turned_query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of a list's vectors to a query, other than itself: positions and exact distances."""
    dims = len(query)
    left = np.flatnonzero(ids != query_id)
    start = left[: 4 * k]  # the first few give the distance to beat
    limit = math.inf
    if len(start) >= k:
        limit = np.partition(((turned[start] - turned_query) ** 2).sum(axis=1), k - 1)[k - 1]
    partial, done = np.zeros(len(left)), 0
    for end in (*[b for b in COLUMN_BLOCKS if b < dims], dims):
        partial += ((turned[left, done:end] - turned_query[done:end]) ** 2).sum(axis=1)
        done = end
        slack = 1.0 if done == dims else (1 + SURENESS / math.sqrt(done)) ** 2 * done / dims
        stays = partial <= limit * slack * (1 + 1e-9)
        left, partial = left[stays], partial[stays]
    exact = np.sqrt(((vectors[left] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[left], exact))[:k]
    return left[best], exact[best]


def nearest_vectors(vectors: DataFrame, k: int = 10, every: int = 100, probe_share: float = 0.6, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """For each vector whose key is divisible by ``every``, its ``k`` nearest found among all others.

    A query probes ``probe_share`` of all lists: vectors without clear clusters need more than half of
    them to find nine in ten neighbours.  It goes on to further lists until they hold ``k`` others.
    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean distance in double precision; ties go to the smaller key.  Vectors that are null, zero, of another length than most,
    or hold a null or non-finite number take no part, nor do rows without a key.  Of rows that repeat
    a key one counts, with the smallest vector.
    """
    spark = vectors.sparkSession
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0)
    usable = vectors.where(F.col(key).isNotNull() & sound).select(F.col(key).cast("long").alias("_id"), F.col(column).cast("array<double>").alias("_v"))
    lengths = usable.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims, rows = (lengths["n"], lengths["count"]) if lengths else (1, 0)
    single = usable.where(F.size("_v") == dims).groupBy("_id").agg(F.min("_v").alias("_v"))
    index = fit_index(single, "_v", "_id", dims, rows)
    shared = spark.sparkContext.broadcast(index)

    def matrix(column: pa.Array) -> np.ndarray:
        return pa.concat_arrays([column.flatten()]).to_numpy(zero_copy_only=False).reshape(-1, dims)

    @F.arrow_udf("int")
    def nearest_list(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.lists_of(matrix(column), 1)[:, 0].astype(np.int32))

    listed = store(single.withColumn("_list", nearest_list("_v")))
    # Of equal vectors only the first few can be among the nearest; the ranking is cut before the shuffle too.
    copies = Window.partitionBy("_list", "_v").orderBy("_id")
    candidates = store(listed.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy"))
    sizes = np.zeros(len(index.centroids), np.int64)
    for r in candidates.groupBy("_list").count().collect():  # a row per list
        sizes[r["_list"]] = r["count"]
    n_probed = math.ceil(probe_share * len(sizes))

    @F.arrow_udf("array<int>")
    def probed(column: pa.Array) -> pa.Array:
        found = shared.value.lists_holding(matrix(column), n_probed, sizes, k + 1)  # the query may be among them
        return pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32()))

    queries = store(listed.where(F.col("_id") % every == 0).select(F.col("_id").alias("_query"), F.col("_v").alias("_point"), F.explode(probed("_v")).alias("_list")))

    # A large list is cut into blocks of candidates and of queries; every pair of blocks is a task.
    blocks = lambda df, name: df.groupBy("_list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    cuts = store(blocks(candidates, "_c").join(blocks(queries, "_q"), "_list"))
    salted = lambda df, row, own, other: (
        df.join(cuts, "_list")
        .withColumn(own, F.pmod(F.xxhash64(row), F.col(own)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .groupBy("_list", "_c", "_q")
    )

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"query_id": [], "_found": [], "score": []}
        if found.num_rows and asked.num_rows:
            rotation = shared.value.rotation
            ids, own = found["_id"].to_numpy(), matrix(found["_v"].combine_chunks())
            turned = own @ rotation
            points = matrix(asked["_point"].combine_chunks())
            for query_id, query, turned_query in zip(asked["_query"].to_pylist(), points, points @ rotation):
                at, score = scan_list(query, turned_query, query_id, ids, own, turned, k)
                out["query_id"].append(np.full(len(at), query_id))
                out["_found"].append(ids[at])
                out["score"].append(score)
        kinds = {"query_id": np.int64, "_found": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.empty(0, kinds[name]), *x]).astype(kinds[name]) for name, x in out.items()})

    found = salted(candidates, "_id", "_c", "_q").cogroup(salted(queries, "_query", "_q", "_c")).applyInArrow(search, "query_id:bigint,_found:bigint,score:double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "_found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("_found").alias(key), "score")
