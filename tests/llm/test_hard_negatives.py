"""Hard negatives against all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives as module
from starmart.llm.hard_negatives import exact_products, hard_negatives
from starmart.llm.queries import training_negatives


def expected(rows, anchors, positives, negatives):
    """The same by comparing each anchor with every row."""
    found = []
    for i, (anchor, vector, label) in enumerate(rows):
        if not anchors(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), n, other) for j, (n, v, other) in enumerate(rows) if j != i and len(v) == len(vector))
        alike = [(-s, n) for s, n, other in scored if other == label][:positives]
        for aim, positive in alike:
            chosen = [(-s, n) for s, n, other in scored if other != label and 30 * aim <= -100 * s <= 90 * aim][:negatives]
            found += [(anchor, positive, k + 1, n, aim, s) for k, (s, n) in enumerate(chosen)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 6, 30])
def test_all_inner_products(spark, monkeypatch, size):
    # Small blocks make many pairs of them.
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 20)
    rng = random.Random(size)
    rows = [(i, [rng.randint(-4, 5) for _ in range(size)], rng.randrange(3)) for i in range(300)]
    rows += [rows[10], (310, rows[10][1], 2), (320, [0] * size, 1), (330, [3] * (size + 1), 1), (331, [2] * (size + 1), 1), (332, [1] * (size + 1), 0)]
    odd = [(400, None, 1), (410, [None] * size, 1), (420, [1] * size, None)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<long>, label int, rank int")
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, lambda n: n % 10 == 0, 3, 4)


@pytest.mark.parametrize(("size", "largest"), [(1, 2**31), (3, 2**30), (64, 300), (64, 2**28), (1500, 40), (3000, 2**20)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    left, right = (rng.integers(-largest, largest + 1, (n, size)) for n in (20, 30))
    left[0], right[0], right[1] = largest, largest, -largest
    assert (exact_products(left, right)(slice(5)) == left[:5] @ right.T).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<long>, label int")
    assert hard_negatives(empty, F.lit(True)).count() == 0


def test_stored_embeddings(spark, tiny):
    table = spark.read.parquet(f"{tiny}/embeddings.parquet").collect()
    rows = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256).astype(int).tolist(), (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in table]
    found = training_negatives(spark, tiny)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, lambda n: n % 100 == 0, 5, 10)
