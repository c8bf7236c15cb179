"""Exact top-k inner products through an impact-ordered index.

Vectors are held in blocks, and each block of queries meets each block of
vectors in a task of its own. There the vectors are indexed by posting
segments: for one dimension and one quantised value, the vectors that have it.
A query goes through the segments from the largest possible contribution down
and adds quantised scores. It stops once bounds on what is missing prove that
only a few vectors can still be among the best; these are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
LEVELS = 64  # quantised values per dimension
STEPS = 8  # parts in which a query's segments are processed
FEW = 0.02  # share of a block's vectors that are scored exactly without further steps


class ImpactIndex:
    """Posting segments of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low, high = vectors.min(), vectors.max()
        self.width = max(1, -(-(int(high) - int(low) + 1) // LEVELS))
        level = (vectors - low) // self.width
        key = (np.arange(vectors.shape[1]) * LEVELS + level).T.ravel()
        order = np.argsort(key, kind="stable")
        segments, first = np.unique(key[order], return_index=True)
        self.postings = np.split((order % len(vectors)).astype(np.int32), first[1:])
        self.sizes = np.array([len(p) for p in self.postings])
        self.dimension = segments // LEVELS
        # The middle of a segment's values, and how far they may be from it.
        self.value = low + (segments % LEVELS) * self.width + (self.width - 1) / 2

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, exact scores) that hold the ``k`` best rows outside ``without``."""
        n, q = len(self.vectors), query.astype(np.float64)
        impact = q[self.dimension] * self.value
        order = np.argsort(-np.abs(impact), kind="stable")
        rounding = np.abs(q).sum() * (self.width - 1) / 2 + 1e-6
        scores = np.zeros(n)
        allowed = np.ones(n, dtype=bool)
        allowed[without] = False
        k = min(k, int(allowed.sum()))
        if not k:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.sizes[order]), np.linspace(0, self.sizes.sum(), STEPS + 1)[1:], side="left") + 1
        begin = 0
        for end in cuts:
            part, rest = order[begin:end], order[end:]
            if len(part):
                scores += np.bincount(np.concatenate([self.postings[s] for s in part]), np.repeat(impact[part], self.sizes[part]), n)
            begin = end
            # Per dimension at most one segment holds a vector; the others add nothing.
            above, below = np.zeros(len(q)), np.zeros(len(q))
            np.maximum.at(above, self.dimension[rest], impact[rest])
            np.minimum.at(below, self.dimension[rest], impact[rest])
            sure = np.partition(scores[allowed], -k)[-k] + below.sum() - rounding
            possible = np.flatnonzero(allowed & (scores + above.sum() + rounding >= sure))
            if len(possible) <= max(k, FEW * n):
                break
        return possible, self.vectors[possible] @ query


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``embedding``. A component x counts as the
    integer floor(256 * x), the score is the inner product. A query never finds
    the row with its own id; ties go to the smaller id. Vectors that are null or
    empty, or hold a null or a value that is not finite, take no part, and
    vectors of different lengths do not meet. Rows with a null id take no part
    either. Of rows with the same id, the smallest vector counts.
    """

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(fine & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.transform(numbers, lambda x: F.floor(x * 256).cast("long")).alias("v"), F.size("embedding").alias("dims"))

    vectors, queries = whole(vectors), whole(queries)
    n_vectors = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))
    n_queries = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def block(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["dims", "x", "y"]
    left = vectors.select("*", block(n_vectors).alias("x"), every(n_queries).alias("y"))
    right = queries.select("*", every(n_vectors).alias("x"), block(n_queries).alias("y"))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)])
        if len(own) and len(asked):
            ids, vectors = _one_per_id(own)
            index = ImpactIndex(vectors)
            for name, query in zip(*_one_per_id(asked), strict=True):
                rows, scores = index.top(query, k, np.flatnonzero(ids == name))
                best = np.lexsort((ids[rows], -scores))[:k]
                for column, values in zip(found, (np.full(len(best), name), ids[rows[best]], scores[best]), strict=True):
                    column.append(values)
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), found, strict=True)})

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_per_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors); rows with the same id are always in one block."""
    ids, vectors = table.column("vec_id").to_numpy(), _matrix(table)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        first = np.unique(ids, return_index=True)[1]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("v").combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    return flat.to_numpy().reshape(len(table), -1)
