"""Exact search for the vectors with the largest inner products.

Every block of vectors keeps one list per dimension, sorted by value.  A query
reads all lists from its favourable end in step and scores the vectors it
meets; the values reached so far bound the score of every vector not yet met,
and the search stops once that bound is below the k-th best score.

How deep a query would have to read shows before it does: the first few
vectors it meets give a k-th best score, and the bounds at a few depths tell
where they fall below it.  Queries that would meet most of the block anyway
are scored against all of it in one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.common import read_table, ship_package, stored


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: floating point serves as long as no sum can pass 2^53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class SortedLists:
    """Per-dimension sorted lists over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")  # column j: rows by rising value of dimension j
        self.values = np.take_along_axis(vectors, self.rising, axis=0)

    def depths(self, queries: np.ndarray, k: int, ids: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For each query a depth at which its search has surely stopped (the number of rows if none is known)."""
        n, ends = len(self.vectors), np.full(len(queries), len(self.vectors))
        if n <= 4 * k:
            return ends
        first = np.unique(np.concatenate([self.rising[:k + 1], self.rising[-k - 1:]]))[:4096]
        scores = product(queries, self.vectors[first])
        scores[ids[first] == own[:, None]] = np.iinfo(np.int64).min
        least = np.partition(scores, -k, axis=1)[:, -k]
        for depth in (4 ** i for i in range(10, 0, -1) if 4 ** i < n):
            bound = product(np.maximum(queries, 0), self.values[n - depth][None])[:, 0] + product(np.minimum(queries, 0), self.values[depth - 1][None])[:, 0]
            ends[bound < least] = depth
        return ends

    def top_of_all(self, queries: np.ndarray, k: int, ids: np.ndarray, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Like ``top`` for several queries, by scoring every row."""
        found = []
        for scores, mine in zip(product(queries, self.vectors), own, strict=True):
            allowed = ids != mine
            best = np.flatnonzero(allowed)
            if len(best) > k:
                kth = np.partition(scores[allowed], -k)[-k]
                best = np.flatnonzero(allowed & (scores >= kth))
            best = best[np.lexsort((ids[best], -scores[best]))][:k]
            found.append((best, scores[best]))
        return found

    def top(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best, ties to smaller ids; rows with the id ``own`` don't count."""
        n = len(self.vectors)
        used = np.flatnonzero(query)
        down = query[used] > 0
        met, scores, depth = np.zeros(n, dtype=bool), np.full(n, np.iinfo(np.int64).min), 0
        while True:
            reached = min(n, max(8, 4 * depth))
            places = np.arange(depth, reached)
            if len(used) and reached < n:
                near = np.where(down, n - 1 - places[:, None], places[:, None])
                new = np.unique(self.rising[near, used])
                new = new[~met[new]]
            else:  # nothing bounds the rest
                new, reached = np.flatnonzero(~met), n
            met[new] = True
            scores[new] = self.vectors[new] @ query
            best = np.flatnonzero(met & (ids != own))
            if len(best) > k:
                kth = np.partition(scores[best], -k)[-k]
                best = best[scores[best] >= kth]
            if reached == n:
                break
            depth = reached
            bound = self.values[np.where(down, n - depth, depth - 1), used] @ query[used]
            if len(best) >= k and bound < scores[best].min():
                break
        best = best[np.lexsort((ids[best], -scores[best]))][:k]
        return best, scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products with ``vectors``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long).
    Vectors meet those of the same length; a query never meets rows with its
    own id.  Rows with a null id, and queries that repeat one already asked,
    take no part.  Both sides are cut into blocks of about ``block`` rows, and
    every block of queries meets every block of vectors, in tasks of their own.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where("vec_id is not null")
    queries = queries.where("vec_id is not null").dropDuplicates(["vec_id", "vector"])
    n_blocks, n_groups = (max(1, math.ceil(t.count() / block)) for t in (vectors, queries))
    dealt = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id", F.hash("vector")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(F.size("vector").alias("size"), dealt(n_blocks, 1).alias("block"), every(n_groups).alias("group"),
                          "vec_id", "vector")
    right = queries.select(F.size("vector").alias("size"), every(n_blocks).alias("block"), dealt(n_groups, 2).alias("group"),
                           "vec_id", "vector", F.xxhash64("vector").alias("hash"))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.int64).reshape(table.num_rows, -1)

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if candidates.num_rows and asked.num_rows:
            lists, ids = SortedLists(matrix(candidates)), candidates["vec_id"].to_numpy()
            every, own, keys_of = matrix(asked), asked["vec_id"].to_numpy(), asked["hash"].to_pylist()
            for at in range(0, len(every), 64):
                some, mine = every[at:at + 64], own[at:at + 64]
                # reading all lists that deep meets up to depth times dimensions rows
                late = lists.depths(some, k, ids, mine) * some.shape[1] > len(ids)
                found = dict(zip(np.flatnonzero(late), lists.top_of_all(some[late], k, ids, mine[late]), strict=True))
                found |= {i: lists.top(some[i], k, ids, mine[i]) for i in np.flatnonzero(~late)}
                out += [(int(mine[i]), keys_of[at + i], int(v), int(s)) for i, (rows, scores) in found.items() for v, s in zip(ids[rows], scores, strict=True)]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "hash", "vec_id", "score"])

    keys = ["size", "block", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, hash long, vec_id long, score long")
    best = Window.partitionBy("query_id", "hash").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down; vectors with a null or non-finite one are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all of them."""
    vectors = stored(whole_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
