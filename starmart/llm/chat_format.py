"""Repair the order of roles in conversations at the least cost, and render them for training.

A legal conversation has a system turn at most at its start, then user and assistant turns by
turns, beginning with the user. A turn can be merged into the one before it, get another role,
or get an empty turn before it. Each repair has a cost, and dynamic programming over the legal
order finds the cheapest ones for the whole conversation.

Long conversations are cut into segments of sorted rows. A segment is summed up by its least cost
from each state before it to each state behind it; chaining these few numbers fixes the states at
its ends, and each segment then finds its own repairs. So no task holds a whole conversation.
"""

from __future__ import annotations

from itertools import groupby
from math import ceil, inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

ROLES = ("system", "user", "assistant")
#: States: nothing said yet, or the role that spoke last.
START = len(ROLES)
STATES = range(START + 1)

MERGE, RELABEL, NAME, INSERT = 1.0, 2.5, 0.5, 4.0
"""Costs of joining a turn to the one before, changing its role, naming an unknown role, and
adding an empty turn."""

#: Roles that may speak after a state, and the empty turn that makes a role legal after it.
LEGAL = {(START, 0), (START, 1), (0, 1), (1, 2), (2, 1)}
EMPTY_TURNS = {(START, 2): 1, (0, 2): 1}

#: Among equally cheap repairs, those that end with an answer are best, then with a question.
ENDS = (2, 1, 0, START)

#: Rows of a segment, about.
SEGMENT_ROWS = 5_000
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _steps(role: str | None) -> list[tuple[float, int, int, str]]:
    """Ways to take a turn: cost, state before, state after, and repair."""
    given = ROLES.index(role) if role in ROLES else None
    steps = []
    for new in range(len(ROLES)):
        cost, name = (0.0, "") if new == given else (NAME if given is None else RELABEL, "relabel")
        for before in STATES:
            if before == new:
                steps.append((cost + MERGE, before, new, f"{name} merge".strip()))
            elif (before, new) in LEGAL:
                steps.append((cost, before, new, name))
            elif (before, new) in EMPTY_TURNS:
                steps.append((cost + INSERT, before, new, f"{name} insert".strip()))
    return sorted(steps)


STEPS = {role: _steps(role) for role in (*ROLES, None)}


def costs(roles: list[str | None], before: int) -> tuple[list[float], list[dict[int, tuple[int, str]]]]:
    """Least cost of each state behind the turns, and for each turn how each state is reached."""
    total = [0.0 if s == before else inf for s in STATES]
    ways = []
    for role in roles:
        after, way = [inf] * len(STATES), {}
        for cost, old, new, repair in STEPS.get(role, STEPS[None]):
            if total[old] + cost < after[new]:
                after[new], way[new] = total[old] + cost, (old, repair)
        total = after
        ways.append(way)
    return total, ways


def repairs(roles: list[str | None], before: int = START, behind: int | None = None) -> list[tuple[int, int, str]]:
    """State before, new role and repair of each turn, at the least cost.

    `behind` fixes the last state; without it, the cheapest one is taken, the first of equals.
    """
    total, ways = costs(roles, before)
    state = min(ENDS, key=total.__getitem__) if behind is None else behind
    found = []
    for way in reversed(ways):
        old, repair = way[state]
        found.append((old, state, repair))
        state = old
    return found[::-1]


def rendered(text: str | None, before: int, role: int, repair: str, last: bool) -> str:
    """The turn's part of the training text. Marks that the text itself holds are broken up."""
    body = (text or "").replace("<|im_", "<| im_")
    if "merge" in repair:
        part = "\n" + body
    else:
        part = "" if before == START else CLOSE
        if "insert" in repair:
            part += OPEN.format(ROLES[EMPTY_TURNS[before, role]]) + CLOSE
        part += OPEN.format(ROLES[role]) + body
    return part + (CLOSE if last else "")


def _summaries(segment: pd.DataFrame) -> pd.DataFrame:
    """Least costs through each conversation's turns in a segment."""
    rows, segment = [], segment.sort_values("place")
    number = segment["segment"].iloc[0]
    for conversation, turns in groupby(zip(segment["conversation"], segment["role"]), key=lambda r: r[0]):
        roles = [r if r in ROLES else None for _, r in turns]
        rows.append((conversation, number, [cost for before in STATES for cost in costs(roles, before)[0]]))
    return pd.DataFrame(rows, columns=["conversation", "segment", "through"])


def _chain(summaries: pd.DataFrame) -> pd.DataFrame:
    """States at the ends of each conversation's segments."""
    rows = sorted(zip(summaries["conversation"], summaries["segment"], summaries["through"]), key=lambda r: r[:2])
    found = []
    for _, parts in groupby(rows, key=lambda r: r[0]):
        parts = list(parts)
        total, ways = [0.0 if s == START else inf for s in STATES], []
        for _, _, through in parts:
            best = [min((total[old] + through[old * len(STATES) + new], old) for old in STATES) for new in STATES]
            total = [cost for cost, _ in best]
            ways.append([old for _, old in best])
        state, last = min(ENDS, key=total.__getitem__), True
        for (conversation, segment, _), way in zip(reversed(parts), reversed(ways)):
            found.append((conversation, segment, way[state], state, last))
            state, last = way[state], False
    return pd.DataFrame(found, columns=["conversation", "segment", "before", "behind", "last"])


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each turn: conversation, `turn`, `position`, repaired `role`, `repair`, `rendered`.

    Turns are ordered by number (NULL first), then role and text. `position` counts upwards
    through a conversation; its `rendered` parts in that order make its training text. `repair`
    names what was done (`relabel`, `merge`, `insert`) and is empty for an unchanged turn. Roles
    other than system, user and assistant, and NULL, are unknown and get a role. Turns whose
    conversation is NULL form one conversation.
    """
    scratch = Scratch(turns.sparkSession, "chat")
    given = turns.select(F.xxhash64(conversation, F.col(conversation).isNull()).alias("hash"), F.col(conversation).alias("id"), F.col(turn).alias("turn"),
                         F.lower(F.trim(F.col(role))).alias("role"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    given = scratch.save(given)
    order = ["hash", "turn", "role", "text", "row"]
    segments = max(1, ceil(given.count() / SEGMENT_ROWS))
    ranged = given.repartitionByRange(segments, *order).sortWithinPartitions(*order)
    cut = scratch.save(ranged.select("*", F.spark_partition_id().alias("segment"), F.monotonically_increasing_id().alias("place")))

    narrow = cut.select(F.col("hash").alias("conversation"), "segment", "place", "role")
    summaries = scratch.save(narrow.groupBy("segment").applyInPandas(_summaries, "conversation long, segment int, through array<double>"))
    ends = scratch.save(summaries.groupBy(F.pmod("conversation", F.lit(segments))).applyInPandas(_chain, "conversation long, segment int, before int, behind int, last boolean"))

    def repair(segment: pd.DataFrame, bounds: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("place")
        known = {b.conversation: b for b in bounds.itertuples()}
        found = []
        for conversation, rows in groupby(zip(segment["hash"], segment["role"], segment["text"]), key=lambda r: r[0]):
            rows, bound = list(rows), known[conversation]
            steps = repairs([r if r in ROLES else None for _, r, _ in rows], bound.before, bound.behind)
            for i, ((_, _, body), (before, new, done)) in enumerate(zip(rows, steps)):
                found.append((ROLES[new], done, rendered(body, before, new, done, bound.last and i == len(rows) - 1)))
        made = pd.DataFrame(found, columns=["role", "repair", "rendered"], index=segment.index)
        return pd.concat([segment[["id", "turn", "place"]], made], axis=1)

    kinds = {f.name: f.dataType.simpleString() for f in cut.schema}
    result = cut.groupBy("segment").cogroup(ends.groupBy("segment")).applyInPandas(
        repair, f"id {kinds['id']}, turn {kinds['turn']}, place long, role string, repair string, rendered string")
    return result.select(F.col("id").alias(conversation), "turn", F.col("place").alias("position"), "role", "repair", "rendered")
