"""Hard negatives for training an embedding model: rows that score high but have another label.

Scores are exact inner products of integer vectors, by fast float32 matrix products. The
components are reduced modulo several small primes, so small that every sum of products stays a
whole number below 2^24, which float32 holds exactly. A score's remainders then determine it,
given enough primes for the largest score that the vectors' lengths allow.

Anchors and candidates are dealt into blocks, and each pair of blocks is one task's work. A first
pass finds each anchor's best rows of its own label, its positives. A second one finds the rows
of other labels whose scores lie in a window below each positive's. A pair of blocks returns no
more rows for an anchor than are wanted in all.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

#: Rows of a block, about. They bound a task's memory, and larger blocks travel less often.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Anchors scored in one step, and dimensions summed before a remainder is taken.
STEP_ANCHORS, STEP_DIMENSIONS = 128, 1024
#: Whole numbers up to this are exact in float32.
EXACT = 1 << 24


def _primes(dimensions: int, largest: int) -> list[int]:
    """Primes that can tell scores up to `largest` apart, the greatest first.

    Remainders lie around 0, so a prime p gives products of up to ((p + 1) / 2)^2.
    """
    most, found, product = 2 * isqrt(EXACT // max(min(dimensions, STEP_DIMENSIONS), 1)) - 1, [], 1
    p = min(most, 4093)
    while product <= 4 * largest:
        if all(p % d for d in range(2, isqrt(p) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def _remainder(x: np.ndarray, p: int) -> np.ndarray:
    """The remainder around 0 of whole numbers in float32."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def exact_products(left: np.ndarray, right: np.ndarray) -> Callable[[slice], np.ndarray]:
    """A function that gives the inner products of some rows of `left` with all of `right`.

    Both hold integers, a row for each vector. Products that don't fit 64 bits wrap around.
    """
    length = lambda m: isqrt(int((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) + 1
    # The margin covers rounding in the lengths.
    primes = _primes(left.shape[1], length(left) * length(right) * 1001 // 1000 + 1)
    around_zero = lambda m, p: ((m + p // 2) % p - p // 2).astype(np.float32)
    parts = [(around_zero(left, p), np.ascontiguousarray(around_zero(right, p).T)) for p in primes]

    def products(rows: slice) -> np.ndarray:
        digits: list[np.ndarray] = []
        for p, (a, b) in zip(primes, parts):
            rest = np.zeros((len(a[rows]), b.shape[1]), np.float32)
            for at in range(0, len(b), STEP_DIMENSIONS):
                rest = _remainder(rest + _remainder(a[rows, at : at + STEP_DIMENSIONS] @ b[at : at + STEP_DIMENSIONS], p), p)
            # Written as d0 + p0 * (d1 + p1 * (d2 + ...)), a score has these digits.
            for earlier, digit in zip(primes, digits):
                rest = _remainder((rest - digit) * np.float32(pow(earlier, -1, p)), p)
            digits.append(rest)
        score = np.zeros(digits[0].shape, np.int64)
        with np.errstate(over="ignore"):
            for p, digit in zip(reversed(primes), reversed(digits)):
                score = score * p + digit.astype(np.int64)
        return score

    return products


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores allowed; of equal ones, those that come first."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _by_blocks(anchors: DataFrame, rows: DataFrame, select: Callable[[pd.Series, np.ndarray, np.ndarray, np.ndarray], list[tuple[int, np.ndarray]]]) -> DataFrame:
    """What `select` chooses for each anchor among the rows of each block.

    It gets an anchor, its scores, and the rows' labels and numbers, ordered by id (NULL last), and
    returns pairs of a place in the anchor's list and the chosen rows' places.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    anchor_blocks, row_blocks = max(1, ceil(n_anchors / ANCHOR_BLOCK)), max(1, ceil(n_rows / CANDIDATE_BLOCK))
    size, hashed = F.size("vector").alias("size"), F.xxhash64("row")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = anchors.select("*", size, F.pmod(hashed, F.lit(anchor_blocks)).cast("int").alias("a"), every(row_blocks).alias("c"))
    right = rows.select("*", size, F.pmod(hashed, F.lit(row_blocks)).cast("int").alias("c"), every(anchor_blocks).alias("a"))

    def compare(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(some) and len(block):
            block = block.assign(id=block["id"].astype("Int64")).sort_values("id", na_position="last")
            labels, numbers = block["label"].to_numpy(), block["row"].to_numpy()
            products = exact_products(np.stack(some["vector"]), np.stack(block["vector"]))
            for at in range(0, len(some), STEP_ANCHORS):
                step = slice(at, at + STEP_ANCHORS)
                for (_, anchor), scores in zip(some.iloc[step].iterrows(), products(step)):
                    for place, chosen in select(anchor, scores, labels, numbers):
                        parts.append(pd.DataFrame({"anchor": anchor["row"], "place": place, "id": block["id"].iloc[chosen].array, "score": scores[chosen]}))
        return pd.concat(parts) if parts else pd.DataFrame({"anchor": [], "place": [], "id": [], "score": []}, dtype="int64")

    keys = ["a", "c", "size"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "anchor long, place int, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each anchor's list, with `rank` from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    An anchor's positives are its best other rows of the same label. A positive's negatives are
    the best rows of other labels that score from `window[0]` to `window[1]` percent of what it
    does. `vectors` has an id (long), an array of integers and a label. Equal scores rank by the
    smaller id (NULL last). Rows with a NULL label, a NULL vector or a NULL in it take no part.
    Vectors are only compared with those of equal length. Repeated rows count one by one. Other
    columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    whole = vectors.where(F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & ~F.exists(vector_column, lambda x: x.isNull()))
    rows = scratch.save(whole.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"), F.col(vector_column).cast("array<long>").alias("vector")))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    def alike(anchor: pd.Series, scores: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
        return [(0, _best(scores, (labels == anchor["label"]) & (numbers != anchor["row"]), positives))]

    best = scratch.save(_ranked(_by_blocks(anchors, rows, alike), positives).select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    wanted = best.groupBy("anchor").agg(F.collect_list(F.struct("place", "positive_score")).alias("wanted"))
    asking = scratch.save(anchors.join(wanted, anchors["row"] == wanted["anchor"]).select(
        "row", "id", "label", "vector", F.col("wanted.place").alias("places"), F.col("wanted.positive_score").alias("aims")))
    low, high = window

    def different(anchor: pd.Series, scores: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
        others = labels != anchor["label"]
        return [(place, _best(scores, others & (scores >= -(-low * aim // 100)) & (scores <= high * aim // 100), negatives))
                for place, aim in zip(anchor["places"].tolist(), anchor["aims"].tolist())]

    found = _ranked(_by_blocks(asking, rows, different), negatives)
    ids = asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return found.join(best, ["anchor", "place"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
