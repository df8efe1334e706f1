"""Near-duplicate classes against all pairs compared in plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm.components import components
from starmart.llm.near_duplicates import near_duplicates, signatures
from starmart.llm.scratch import Scratch
from starmart.llm.shingles import overlaps


def shingle_counts(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def jaccard(a, b):
    union = sum((a | b).values())
    return sum((a & b).values()) / union if union else 0.0


def expected_classes(rows):
    """Smallest id of each row's class, by comparing every pair."""
    counts, parent = [shingle_counts(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if jaccard(counts[i], counts[j]) >= 0.8:
                parent[root(i)] = root(j)
    members = {}
    for i in range(len(rows)):
        members.setdefault(root(i), []).append(rows[i][0])
    return [min((x for x in members[root(i)] if x is not None), default=None) for i in range(len(rows))]


def made_up_texts(seed):
    """Unrelated texts, chains of edits, repeated lines and copies."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([3, 5, 40, 150]))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(12)):
            if rng.random() < 0.6:
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    line = " ".join(words[:9])
    texts += ["\n".join([line] * n) for n in (3, 40, 42, 60)]
    return texts


def test_similarity_of_weighted_shingles():
    texts = made_up_texts(1)
    left, right = texts[:-1], texts[1:]
    assert np.allclose(overlaps(left, right), [jaccard(shingle_counts(a), shingle_counts(b)) for a, b in zip(left, right)])


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(5)
    pairs = []
    for _ in range(150):
        line = " ".join(rng.choice("abcdefghij") for _ in range(7))
        pairs.append((" ".join([line] * 12), " ".join([line] * 9)))
    left, right = zip(*pairs)
    agree = (signatures(list(left)) == signatures(list(right))).mean()
    true = np.mean([jaccard(shingle_counts(a), shingle_counts(b)) for a, b in pairs])
    assert abs(agree - true) < 0.03


@pytest.mark.parametrize("seed", [2, 3])
def test_classes_match_all_pairs(spark, seed):
    rows = list(enumerate(made_up_texts(seed)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (None, rows[0][1]), (0, rows[0][1]), (None, "alone with no id at all here")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, class_id string, node string").repartition(5)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    key = lambda r: (str(r[0]), str(r[1]))
    expected = sorted(((i, t, c) for (i, t), c in zip(rows, expected_classes(rows))), key=key)
    got = sorted(((r.doc_id, r.text, r.class_id) for r in found), key=key)
    blank = {1000, 1001, 1002}
    assert [g for g in got if g[0] not in blank] == [e for e in expected if e[0] not in blank]
    assert all(c == i for i, _, c in got if i in blank)
    kept = Counter(r.class_id for r in found if r.kept)
    assert set(kept.values()) == {1}
    assert all(r.node == "y" for r in found)


def test_one_group_of_many_near_copies(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(2000)}" for _ in range(120)]
    rows = []
    for i in range(600):
        text = list(base)
        text[rng.randrange(120)] = f"edit{i}"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.range(1000, 1040).selectExpr("id AS a", "1000L AS b"))
    found = {r.node: r.component for r in components(links, Scratch(spark, "test")).collect()}
    assert found == {n: 0 for n in range(301)} | {n: 1000 for n in range(1000, 1040)}
