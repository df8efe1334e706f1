"""Nearest vectors against all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_search
from starmart.llm.exact_search import nearest
from starmart.llm.queries import nearest_vectors


def expected(rows, k):
    found = []
    for i, (query, q) in enumerate(rows):
        if query % 5 == 0:
            others = [(-sum(x * y for x, y in zip(q, v)), vec) for j, (vec, v) in enumerate(rows) if j != i and len(v) == len(q)]
            found += [(query, n + 1, vec, -score) for n, (score, vec) in enumerate(sorted(others)[:k])]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 7, 40])
def test_all_inner_products(spark, monkeypatch, size):
    # Small blocks make many pairs of them.
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 25)
    rng = random.Random(size)
    rows = [(i, [rng.randint(-3, 3) for _ in range(size)]) for i in range(300)]
    rows += [(5, rows[5][1]), (401, [2**40] * size), (402, [1] * (size + 1)), (405, [2] * (size + 1))]
    odd = [(500, None), (505, [None] * size)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<long>, score string")
    found = nearest(vectors, F.col("vec_id") % 5 == 0, 4)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 4)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert nearest(empty, F.lit(True), 3).count() == 0


def checked_share(vectors, count):
    """The share of the work it took to find the ten best for the first vectors, after comparing them with all products."""
    queries, rows = vectors[:, :count], np.arange(vectors.shape[1])
    found, share = exact_search.best_in_block(queries, rows[:count], vectors, rows, rows, 10)
    assert [q for q, _, _ in found] == list(range(count))
    for q, best, scores in found:
        products = vectors.T @ queries[:, q]
        order = [i for i in np.lexsort((rows, -products)) if i != q][:10]
        assert best.tolist() == order and scores.tolist() == products[order].tolist()
    return share


def test_bounds_drop_no_result():
    rng = np.random.default_rng(1)
    assert checked_share(rng.integers(-64, 64, (64, 4000)) * (rng.random(4000) < 0.3), 20) <= 1


def test_bounds_save_most_work_where_few_dimensions_matter():
    rng = np.random.default_rng(2)
    spread = np.where(np.arange(64) % 8 == 0, 60, 4)
    assert checked_share(np.rint(rng.normal(size=(64, 20_000)) * spread[:, None]).astype(int), 100) < 0.35


def test_stored_embeddings(spark, tiny):
    table = spark.read.parquet(f"{tiny}/embeddings.parquet").toPandas()
    values = np.floor(np.stack(table["embedding"]).astype(float) * 64).astype(int)
    ids = table["vec_id"].to_numpy()
    want = []
    for i in np.flatnonzero(ids % 20 == 0):
        products = values @ values[i]
        want += [(ids[i], n + 1, ids[j], products[j]) for n, j in enumerate([j for j in np.lexsort((ids, -products)) if j != i][:20])]
    assert sorted(tuple(r) for r in nearest_vectors(spark, tiny).collect()) == sorted(want)
