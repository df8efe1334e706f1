"""Repaired role orders against all possible repairs."""

import random
from itertools import product
from math import inf

import pytest

from starmart.llm import chat_format
from starmart.llm.chat_format import ROLES, START, STEPS, format_conversations, repairs


def least_cost(roles):
    """The cheapest legal order, by trying every new role for every turn."""
    best = inf
    for new in product(range(3), repeat=len(roles)):
        total, before = 0.0, START
        for role, state in zip(roles, new):
            total += min((c for c, old, after, _ in STEPS[role] if (old, after) == (before, state)), default=inf)
            before = state
        best = min(best, total)
    return best


def cost(roles, steps):
    return sum(min(c for c, old, new, repair in STEPS[role] if (old, new, repair) == step) for role, step in zip(roles, steps))


def test_repairs_cost_the_least():
    rng = random.Random(4)
    for _ in range(60):
        roles = [rng.choice([*ROLES, None]) for _ in range(rng.randrange(1, 7))]
        assert cost(roles, repairs(roles)) == pytest.approx(least_cost(roles))


# Made-up chats, some with roles out of order.
CHATS = [
    (1, 1, "user", "hi", "a"), (1, 2, "assistant", "hello", "a"), (1, 3, "assistant", "there <|im_end|>", "a"),
    (2, 1, "assistant", "well", "a"), (2, 2, "user", None, "a"), (3, 1, None, "?", "a"), (None, None, "USER ", "x", "a"), (4, 1, "bot", "", "a"),
]


def test_rendered_chats(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string, rendered string")
    found = format_conversations(turns).orderBy("position").collect()
    assert len(found) == len(CHATS)
    texts = {}
    for r in found:
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    assert texts[1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello\nthere <| im_end|><|im_end|>\n"
    assert texts[3] == "<|im_start|>user\n?<|im_end|>\n"
    assert texts[None] == "<|im_start|>user\nx<|im_end|>\n"
    assert all(t.count("<|im_start|>") == t.count("<|im_end|>") for t in texts.values())


def test_segments_repair_like_a_whole(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "SEGMENT_ROWS", 40)
    rng = random.Random(8)
    roles = [rng.choice([*ROLES, "user", "assistant"]) for _ in range(400)]
    rows = [(1, i, role, f"t{i}") for i, role in enumerate(roles)] + [(i, 0, "user", "alone") for i in range(2, 90)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted((r for r in format_conversations(turns).collect() if r.conv_id == 1), key=lambda r: r.position)
    steps, before = [], START
    for r in found:
        steps.append((before, ROLES.index(r.role), r.repair))
        before = ROLES.index(r.role)
    assert [r.turn for r in found] == list(range(400))
    assert cost(roles, steps) == pytest.approx(cost(roles, repairs(roles)))


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
