"""Repeated passages against every string of the corpus counted in plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm import repeated_passages
from starmart.llm.repeated_passages import earlier_copies, remove_repeats

LENGTH = 100


def expected(texts, keep_first):
    """Spans and remaining bytes of each text."""
    places = defaultdict(list)
    for n, text in enumerate(texts):
        for i in range(len(text) - LENGTH + 1):
            places[text[i : i + LENGTH]].append((n, i))
    marks = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for n, i in found[1:] if keep_first else found if len(found) > 1 else []:
            marks[n][i : i + LENGTH] = b"\1" * LENGTH
    results = []
    for text, mark in zip(texts, marks):
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + bytes(mark) + b"\0", np.uint8))).tolist()
        results.append((list(zip(edges[::2], edges[1::2])), bytes(c for c, m in zip(text, mark) if not m)))
    return results


def made_up_texts():
    """Unrelated texts, shared passages at any place, copies, edits, and long runs of one letter."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé\n") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (15, 20, 40, 200)]
    texts = []
    for n in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(passages))
        texts.append("".join(parts))
    texts += [texts[3]] * 3 + [texts[5][:200] + "!" + texts[5][201:], "z" * 150, "z" * 99, "z" * 100, "ab" * 300, "", "é" * 70]
    # Longer than one step, with a copy that begins behind the first.
    long = "".join(rng.choice("abcdefghij ") for _ in range(300_000))
    return texts + [long, long[262_000:262_400]]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bin_bytes", [1 << 22, 2000])
def test_all_strings(spark, monkeypatch, keep_first, bin_bytes):
    # Small bins send seeds with much text the other way.
    monkeypatch.setattr(repeated_passages, "BIN_BYTES", bin_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)] + [(-1, None, "x")], "doc_id long, text string, rest string").coalesce(1)
    found = {r.doc_id: ([(s.start, s.end) for s in r.repeated], bytes(r.rest)) for r in remove_repeats(docs, LENGTH, keep_first).collect()}
    assert found.pop(-1) == ([], b"")
    assert [found[n] for n in range(len(texts))] == expected([t.encode() for t in texts], keep_first)


def test_one_group_of_many_copies(spark):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    texts = [f"{n} begins {passage} {n} ends" for n in range(3000)]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    rests = {r.doc_id: bytes(r.rest).decode() for r in found}
    assert rests[0] == texts[0]
    # Numbers share digits, so a few neighbouring letters go as well.
    assert all(0 < len(rests[n]) < 20 for n in range(1, 3000))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_finds_both_neighbours():
    text = np.frombuffer(b"abcdeXabcdeYabcdZ", np.uint8)
    earlier, later = earlier_copies(text, np.arange(13), 5)
    assert np.flatnonzero(earlier).tolist() == [6] and np.flatnonzero(later).tolist() == [0]
