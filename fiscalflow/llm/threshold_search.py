"""Exact top-k search by inner product with the threshold algorithm.

The vectors are dealt into blocks. Within a block every dimension has a list
of the vectors in the order of their value there. A query reads all lists from
the end that adds most to its score, computes the full score of each vector it
meets, and stops once even the values reached so far, taken together, could
not beat its k-th best result. Blocks of queries meet blocks of vectors in
tasks of bounded size, and each query's best results of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096
VECTORS_PER_BLOCK = 16_384


class SortedLists:
    """One block of vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, own_id, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the ``k`` best vectors other than the
        query's own, ties by smaller id."""
        n, dims = self.vectors.shape
        used = np.flatnonzero(query)
        rising = query[used] < 0
        seen = np.zeros(n, bool)
        seen[np.searchsorted(self.ids, own_id, "left") : np.searchsorted(self.ids, own_id, "right")] = True
        rows, scores = np.empty(0, np.int64), np.empty(0)
        depth, step = 0, max(k, n // 64)
        while depth < n and len(used):
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[depth:end, used[rising]]] = True
            met[self.order[n - end : n - depth, used[~rising]]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            rows, scores = best(np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ query]), k)
            bound = self.values[end - 1, used[rising]] @ query[used[rising]] + self.values[n - end, used[~rising]] @ query[used[~rising]]
            if seen.all() or len(rows) == k and scores[-1] > bound:
                return rows, scores
            depth, step = end, 2 * step
        rest = np.flatnonzero(~seen)  # only a query without any value gets here: all scores are 0
        return best(np.concatenate([rows, rest]), np.concatenate([scores, self.vectors[rest] @ query]), k)


def best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > 4 * k:
        keep = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[keep], scores[keep]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, vector`` with every component x as floor(scale * x), without
    vectors that are null or hold a null or non-finite component."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vec_id, vector``
    that ``is_query`` picks, the ``k`` other rows with the highest inner
    product, ties to the smaller ``vec_id``.

    Only vectors of equal length are compared. Queries with fewer than ``k``
    other vectors get them all. Repeated rows of one id are one vector. Scores
    are exact while they stay below 2**53. An empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "vector").dropDuplicates(["vec_id"])
    n = vectors.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("queries")).first()
    query_blocks, vector_blocks = -(-n["queries"] // QUERIES_PER_BLOCK) or 1, -(-n["all"] // VECTORS_PER_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    queries = vectors.where(is_query).select("*", F.size("vector").alias("dims"), block(query_blocks).alias("qb"), every(vector_blocks).alias("vb"))
    candidates = vectors.select("*", F.size("vector").alias("dims"), every(query_blocks).alias("qb"), block(vector_blocks).alias("vb"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            lists = SortedLists(right["vec_id"].to_numpy(), np.stack(right["vector"].to_numpy()).astype(np.float64))
            for own, query in zip(left["vec_id"], left["vector"]):
                rows, scores = lists.top(np.asarray(query, np.float64), own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": lists.ids[rows], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    keys = ["dims", "qb", "vb"]
    matches = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
