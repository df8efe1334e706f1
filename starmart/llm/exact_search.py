"""Exact nearest vectors by inner product, without scoring every pair in full.

Queries and candidates are dealt into blocks, and each pair of blocks is one task's work. There,
candidates lie in columns, one row for each dimension. Scores are built up from a few dimensions
at a time. What the remaining dimensions can still add is at most the product of both vectors'
remaining lengths, so a pair that can't reach the query's best scores drops out. While most pairs
are left, some queries and candidates are multiplied together; then the remaining pairs are packed
together and go on one by one. The result is exact.

Dimensions that vary most come first. How much work that saves depends on the vectors: little if
they point everywhere alike, most of it if they lie in clusters or few dimensions matter.

Each pair of blocks returns at most the wanted number of candidates for each query, and the best
of those are the result.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

#: Rows of a block, about. They bound a task's memory, and larger blocks travel less often.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Dimensions, candidates and queries that one step multiplies. Best scores count from step to step.
STEP_DIMENSIONS, STEP_CANDIDATES, STEP_QUERIES = 8, 2048, 64
#: The first steps take few candidates, since nothing drops out before there are best scores.
FIRST_CANDIDATES = 128
#: Share of pairs from which on they go on one by one.
PACKED_SHARE = 0.25


def _remaining(vectors: np.ndarray, starts: list[int]) -> np.ndarray:
    """Lengths of the vectors' parts from each start on, by start."""
    squares = vectors.astype(np.float64) ** 2
    return np.sqrt(np.stack([squares[s:].sum(axis=0) for s in starts]))


class Side(NamedTuple):
    """Vectors as columns, and the lengths of what is left of them after each step."""

    vectors: np.ndarray
    left: np.ndarray

    def part(self, some: slice) -> Side:
        return Side(self.vectors[:, some], self.left[:, some])


def reaching(queries: Side, candidates: Side, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Pairs of a query and a candidate whose score is at least the query's `least`.

    Returns their query numbers, candidate numbers and scores, and how many products of two
    components that took.
    """
    size, (n, m) = len(queries.vectors), (queries.vectors.shape[1], candidates.vectors.shape[1])
    scores, work, start, step = np.zeros((n, m), queries.vectors.dtype), 0, 0, 0
    # The margin covers rounding in the lengths.
    reach = lambda so_far, a, b: so_far + a * b * (1 + 1e-9) + 1e-6
    alive = np.ones((n, m), bool)
    while start < size and np.count_nonzero(alive) > PACKED_SHARE * n * m:
        part = slice(start, start + STEP_DIMENSIONS)
        scores += queries.vectors[part].T @ candidates.vectors[part]
        alive = reach(scores, queries.left[step][:, None], candidates.left[step]) >= least[:, None]
        work += n * m * len(queries.vectors[part])
        start, step = start + STEP_DIMENSIONS, step + 1
    q, c = np.nonzero(alive)
    packed = scores[q, c]
    while start < size and len(q):
        part = slice(start, start + STEP_DIMENSIONS)
        packed = packed + np.einsum("ij,ij->j", queries.vectors[part][:, q], candidates.vectors[part][:, c])
        work += len(q) * len(queries.vectors[part])
        keep = reach(packed, queries.left[step][q], candidates.left[step][c]) >= least[q]
        q, c, packed = q[keep], c[keep], packed[keep]
        start, step = start + STEP_DIMENSIONS, step + 1
    exact = packed >= least[q]
    return q[exact], c[exact], packed[exact], work


def best_in_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], float]:
    """For each query its number, and the places and scores of its k best candidates.

    `queries` and `vectors` hold integers, a column for each vector. A query's own row is left
    out. Smaller ids win ties. Also returns the share of all products of components that it took.
    """
    if not len(query_rows) or not len(rows):
        return [], 0.0
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(len(vectors), 1)
    # Doubles hold these sums exactly, and are multiplied much faster.
    kind = np.float64 if bound < 2**53 else np.int64
    squares = vectors.astype(np.float64) ** 2
    # Long vectors first: they tend to score high, which lets more of the others drop out.
    order, dimensions = np.lexsort((ids, -squares.sum(axis=0))), np.argsort(-squares.sum(axis=1), kind="stable")
    rows, ids = rows[order], ids[order]
    starts = list(range(STEP_DIMENSIONS, len(vectors), STEP_DIMENSIONS)) + [len(vectors)]
    asking, asked = (Side(x, _remaining(x, starts)) for x in (np.ascontiguousarray(queries[dimensions], kind), np.ascontiguousarray(vectors[dimensions][:, order], kind)))
    found, work = [], 0
    for first in range(0, len(query_rows), STEP_QUERIES):
        some = asking.part(slice(first, first + STEP_QUERIES))
        own = query_rows[first : first + STEP_QUERIES]
        least = np.full(len(own), -np.inf)
        q, places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        at, count = 0, FIRST_CANDIDATES
        while at < len(rows):
            new_q, new, new_scores, products = reaching(some, asked.part(slice(at, at + count)), least)
            work += products
            other = rows[at + new] != own[new_q]
            q, places, scores = np.append(q, new_q[other]), np.append(places, at + new[other]), np.append(scores, new_scores[other])
            best = np.lexsort((ids[places], -scores, q))
            q, places, scores = q[best], places[best], scores[best]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            least[q[rank == k - 1]] = scores[rank == k - 1]
            q, places, scores = q[rank < k], places[rank < k], scores[rank < k]
            at, count = at + count, min(2 * count, STEP_CANDIDATES)
        ends = np.searchsorted(q, np.arange(1, len(own)))
        found += [(first + i, order[p], s.astype(np.int64)) for i, (p, s) in enumerate(zip(np.split(places, ends), np.split(scores, ends)))]
    return found, work / max(len(query_rows) * len(rows) * len(vectors), 1)


def nearest(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of each query's k best other rows.

    `vectors` has a long id and an array of integers, whose inner product is the score. Equal
    scores rank by the smaller id (NULL last). NULL vectors and those that hold a NULL take no
    part. Vectors are only compared with those of equal length. Repeated rows count one by one:
    a query's copies are candidates, and each copy of a query has its own results.
    """
    scratch = Scratch(vectors.sparkSession, "exact-search")
    whole = vectors.where(F.col(vector_column).isNotNull() & ~F.exists(vector_column, lambda x: x.isNull()))
    rows = scratch.save(whole.select(F.monotonically_increasing_id().alias("row"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                                     F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector")))
    n = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    query_blocks, candidate_blocks = max(1, ceil(n["asking"] / QUERY_BLOCK)), max(1, ceil(n["all"] / CANDIDATE_BLOCK))
    size, place = F.size("vector").alias("size"), F.xxhash64("row")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = rows.where("asks").select("*", size, F.pmod(place, F.lit(query_blocks)).cast("int").alias("q"), every(candidate_blocks).alias("c"))
    asked = rows.select("*", size, F.pmod(place, F.lit(candidate_blocks)).cast("int").alias("c"), every(query_blocks).alias("q"))

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(candidates):
            ids = candidates["id"].astype("Int64")
            order = ids.fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
            found, _ = best_in_block(np.stack(queries["vector"]).T, queries["row"].to_numpy(), np.stack(candidates["vector"]).T, candidates["row"].to_numpy(), order, k)
            parts = [pd.DataFrame({"query": queries["row"].iloc[q], "query_id": queries["id"].iloc[q], "vec_id": ids.iloc[best].array, "score": scores}) for q, best, scores in found]
        return pd.concat(parts) if parts else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["c", "q", "size"]
    best = asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query long, query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
