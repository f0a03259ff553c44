"""Exact search for the vectors with the greatest inner products.

The vectors are dealt out to shards, the queries to blocks, and each block meets
each shard in one task.  A shard's vectors stand in a ball tree: the inner
product of a query q with anything in a ball is at most q . centre + |q| radius.
The search visits the more promising child first and leaves out balls whose
bound is below a query's k-th best score so far.  Each block searches one shard
first; the k-th scores found there are a bound for all other shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.shared import matrix, stored

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
LEAF_ROWS = 256


class BallTree:
    """Vectors in nested balls: (first row, end, centre, radius, children)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids.copy(), vectors.copy()
        self.root = self._ball(0, len(ids))

    def _ball(self, first: int, end: int) -> tuple:
        own = self.vectors[first:end]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        children = ()
        if end - first > LEAF_ROWS and away.max() > 0:
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order = first + np.argsort(own @ (one - other), kind="stable")
            self.vectors[first:end], self.ids[first:end] = self.vectors[order], self.ids[order]
            middle = (first + end) // 2
            children = (self._ball(first, middle), self._ball(middle, end))
        return first, end, centre, away.max(), children

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) of each query that reach its floor; missing ones have a score of -inf."""
        scores = np.full((len(queries), k), -np.inf)
        ids = np.zeros((len(queries), k), np.int64)
        floor, size = floor.copy(), np.linalg.norm(queries, axis=1)

        def bound(ball: tuple, rows: np.ndarray) -> np.ndarray:
            most = queries[rows] @ ball[2] + size[rows] * ball[3]
            return most + 1e-9 * (np.abs(most) + 1)  # rounding must not hide a vector

        def visit(ball: tuple, rows: np.ndarray) -> None:
            rows = rows[bound(ball, rows) >= floor[rows]]
            if not len(rows):
                return
            if ball[4]:
                for child in sorted(ball[4], key=lambda b: -bound(b, rows).mean()):
                    visit(child, rows)
                return
            own = self.ids[ball[0] : ball[1]]
            for at in range(0, len(own), LEAF_ROWS):  # equal vectors may fill a larger leaf
                here = own[at : at + LEAF_ROWS]
                found = queries[rows] @ self.vectors[ball[0] + at : ball[0] + at + len(here)].T
                found[query_ids[rows, None] == here] = -np.inf
                better = (found >= floor[rows, None]).any(axis=1)
                some = rows[better]
                all_scores = np.concatenate([scores[some], found[better]], axis=1)
                all_ids = np.concatenate([ids[some], np.broadcast_to(here, (len(some), len(here)))], axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[some] = np.take_along_axis(all_scores, best, axis=1)
                ids[some] = np.take_along_axis(all_ids, best, axis=1)
                floor[some] = np.maximum(floor[some], scores[some, -1])

        visit(self.root, np.arange(len(queries)))
        return scores, ids


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the greatest inner product with each query.

    queries: query_id and vector.  vectors: vec_id and vector.  Returns
    query_id, rank (from 1), vec_id and score (double); ties go to the smaller
    vec_id, and a query never finds the vector with its own id.  Where there are
    fewer than k vectors, all are returned.  Scores of whole numbers are exact
    up to 2^53.  Vectors must be finite; shorter ones count as padded with
    zeros.  Rows that repeat an id, and rows without an id or a vector, are left
    out.
    """
    queries = queries.where("query_id IS NOT NULL AND vector IS NOT NULL").select("query_id", "vector").dropDuplicates(["query_id"])
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector").dropDuplicates(["vec_id"])
    queries, vectors = stored(queries, "vector_search"), stored(vectors, "vector_search")
    blocks, shards = -(-queries.count() // BLOCK_ROWS) or 1, -(-vectors.count() // SHARD_ROWS) or 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def search(own: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, x = matrix(own["vector"]), matrix(shard["vector"])
        width = max(q.shape[1], x.shape[1])
        q, x = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, x))
        query_ids = own["query_id"].to_numpy()
        scores, ids = BallTree(shard["vec_id"].to_numpy(), x).search(query_ids, q, k, own["floor"].to_numpy(np.float64))
        row, at = np.nonzero(~np.isneginf(scores))
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[row, at], "score": scores[row, at]})

    def meet(own: DataFrame, others: DataFrame) -> DataFrame:
        return own.groupBy("block", "shard").cogroup(others.groupBy("block", "shard")).applyInPandas(search, "query_id long, vec_id long, score double")

    every_block = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = F.col("block") % shards
    first = stored(
        meet(queries.withColumn("shard", home).withColumn("floor", F.lit(float("-inf"))), every_block.where(home == F.col("shard"))), "vector_search"
    )
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = (
        queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(home != F.col("shard"))
    )
    found = first.unionByName(meet(rest, every_block.where(home != F.col("shard"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
