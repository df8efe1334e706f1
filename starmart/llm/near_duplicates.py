"""Near-duplicate documents by weighted similarity of their five-word shingles.

Each text gets a BagMinHash signature. A shingle that occurs w times owns the stretch from 0 to
w of a line of weights, cut into stretches that double in length. Over each stretch runs a
Poisson process, seeded by the shingle, of points with a time, a signature place and a weight;
points whose weight lies below w count, and the earliest in each place makes the signature.
Two texts agree in a place with probability equal to their weighted Jaccard similarity. Points
are made in order of time and only until every place is filled, so long texts cost little more
than reading them.

Texts that agree in a whole band of places meet in a bucket, and every link rests on the exact
overlap of two shingle multisets. Each text is first compared with the one in its buckets that
meets the most others, the likely origin of many copies, so a group of thousands of copies needs
as many comparisons as it has members. Texts whose buckets aren't all connected by then are
compared where it can matter: two similar texts must share one of their rarest shingles, and
texts that share only what a whole group has in common don't.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.components import components
from starmart.llm.scratch import Scratch
from starmart.llm.shingles import Shingles, mix, overlaps, shingles, steps

SIMILARITY = 0.8
#: 25 bands of 5 places find 99.995% of the pairs at a similarity of 0.8, more above it.
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers over 0 and up to 1 from hashes."""
    return ((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def _fill(found: Shingles, horizon: np.ndarray, signature: np.ndarray) -> None:
    """Lower the signatures' times by all points that come before each text's horizon."""
    low, high = 0, 1
    text, seed, weight = found
    while len(text):
        # The stretch from `low` to `high`, for the shingles whose weight reaches into it.
        t, s, w = text, mix(seed + np.uint64(high)), weight
        time = np.zeros(len(t))
        while len(t):
            s = mix(s + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(s)) / (PLACES * (high - low))
            near = time < horizon[t]
            t, s, w, time = t[near], s[near], w[near], time[near]
            mark = mix(s ^ np.uint64(0xD6E8FEB86659FD93))
            counts = low + (high - low) * _uniform(mark) <= w
            place = (mix(mark) % np.uint64(PLACES)).astype(np.int64)
            np.minimum.at(signature, (t[counts], place[counts]), time[counts])
        more = weight > high
        text, seed, weight = text[more], seed[more], weight[more]
        low, high = high, 2 * high


def signatures(texts: list[str]) -> np.ndarray:
    """A row of PLACES times for each text; infinite for a text without words."""
    found = shingles(texts)
    signature = np.full((len(texts), PLACES), np.inf)
    weight = np.bincount(found.text, found.count, len(texts))
    open_ = weight > 0
    # A place's first point comes at an average time of 1 / weight; most texts are done at once.
    horizon = np.where(open_, (np.log(PLACES) + 4) / np.where(open_, weight, 1), 0)
    while open_.any():
        part = open_[found.text]
        _fill(Shingles(*(x[part] for x in found)), horizon, signature)
        open_ = open_ & np.isinf(signature).any(axis=1)
        horizon *= 2
    return signature


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(texts: pd.Series) -> pd.Series:
    """Bucket keys of each text: none if it has no words."""
    texts = texts.fillna("")
    keys = []
    for step in steps(texts.str.len().to_numpy()):
        signature = signatures(texts.iloc[step].tolist())
        bits = signature.view(np.uint64).reshape(-1, BANDS, BAND_PLACES)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
        for k in range(BAND_PLACES):
            key = mix(key + bits[:, :, k])
        keys += [k if f else k[:0] for k, f in zip(key.view(np.int64), np.isfinite(signature[:, 0]))]
    return pd.Series(keys, dtype=object)


@F.pandas_udf(T.DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two texts' shingle multisets."""
    sizes = (left.str.len() + right.str.len()).to_numpy()
    parts = [overlaps(left.iloc[s].tolist(), right.iloc[s].tolist()) for s in steps(sizes)]
    return pd.Series(np.concatenate(parts) if parts else [], dtype=float)


@F.pandas_udf(T.ArrayType(T.LongType()))
def shingle_items(texts: pd.Series) -> pd.Series:
    """A number for each occurrence of each shingle: the same in all texts that have so many."""
    found = []
    for step in steps(texts.str.len().to_numpy()):
        text, hashes, counts = shingles(texts.iloc[step].tolist())
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items = mix(np.repeat(hashes, counts) + nth.astype(np.uint64)).view(np.int64)
        ends = np.cumsum(np.bincount(text, counts, step.stop - step.start).astype(int))
        found += np.split(items, ends[:-1])
    return pd.Series(found, dtype=object)


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (`a`, `b`) whose texts are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(similarity("text_a", "text_b") >= least).select("a", "b")


def _apart(members: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """Nodes in buckets that hold several components, with their component."""
    known = members.select("node", "bucket").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = scratch.save(known)
    split = known.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return scratch.save(known.join(scratch.save(split.select("bucket")), "bucket").select("node", "component").distinct())


def _rare_pairs(apart: DataFrame, texts: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """Pairs of different components that may be similar: all that are, and few others.

    Each occurrence of a shingle is an item. If two texts of m and n items are similar, they have
    at least o = least / (1 + least) * (m + n) in common. With each text's items in order of
    rarity, one of the common items is then among the first m - o + 1 and n - o + 1.
    """
    items = texts.join(apart, "node").select("node", "component", shingle_items("text").alias("items"))
    items = scratch.save(items.select("node", "component", F.size("items").alias("n"), F.explode("items").alias("item")))
    counts = scratch.save(items.groupBy("item").agg(F.count("*").alias("holders")))
    ranked = items.join(counts, "item").withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("holders", "item")))
    first = scratch.save(ranked.where((F.col("holders") > 1) & (F.col("place") <= F.col("n") - F.ceil(F.col("n") * least) + 1)))
    a, b = (first.select("item", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "n", "place")]) for side in "ab")
    common = F.ceil((F.col("n_a") + F.col("n_b")) * (least / (1 + least)) - 1e-9)
    near = (F.col("place_a") <= F.col("n_a") - common + 1) & (F.col("place_b") <= F.col("n_b") - common + 1)
    met = a.join(b, "item").where((F.col("node_a") > F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & near)
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY) -> DataFrame:
    """All rows and columns of `docs` with `class_id`, `class_size` and `kept`.

    Documents are in one class if a chain of links joins them, each between texts whose shingle
    multisets overlap by `least` or more. `class_id` is the smallest id in the class. `kept`
    marks one row of each class: the one with that id, and the first read if several have it.
    A text that is NULL or has no words is a class of its own, as is any text without a link.
    NULL ids come after all others, so a class has a NULL `class_id` only if all its ids are
    NULL. Columns of `docs` that bear a result's name are replaced.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    text = F.col(text_column)
    rows = scratch.save(docs.select(
        F.monotonically_increasing_id().alias("row"), F.md5(text.cast("binary")).alias("text_key"), band_keys(text).alias("bands"), F.struct("*").alias("doc")))

    # Equal texts share one node.
    worded = rows.where(F.size("bands") > 0)
    nodes = scratch.save(worded.groupBy("text_key").agg(F.min("row").alias("node")))
    banded = worded.select(F.col("row").alias("node"), "bands").join(nodes.select("node"), "node", "left_semi")
    placed = scratch.save(banded.select("node", F.explode("bands").alias("bucket")))
    shared = scratch.save(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    members = scratch.save(placed.join(shared, "bucket"))
    met = scratch.save(members.groupBy("node").agg(F.sum("n").alias("met")))
    texts = scratch.save(rows.select(F.col("row").alias("node"), F.col("doc")[text_column].alias("text")).join(met.select("node"), "node"))

    rank = F.struct((-F.col("met")).alias("rank"), "node")
    hubs = scratch.save(members.join(met, "node").groupBy("bucket").agg(F.min(rank).alias("hub")))
    pairs = members.join(hubs, "bucket").groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("hub"))
    tested = scratch.save(pairs.select("a", F.col("hub.node").alias("b")).where("a != b"))
    links = scratch.save(_links(tested, texts, least))
    labels = components(links, scratch)
    apart = _apart(members, labels, scratch)
    if not apart.isEmpty():
        pairs = scratch.save(_rare_pairs(apart, texts, least, scratch).join(tested, ["a", "b"], "left_anti"))
        labels = components(links.unionByName(_links(pairs, texts, least)), scratch)

    narrow = rows.select("row", F.col("doc")[id_column].alias("id"), F.when(F.size("bands") > 0, F.col("text_key")).alias("text_key"))
    classed = narrow.join(nodes, "text_key", "left").join(labels, "node", "left")
    classed = scratch.save(classed.select("row", "id", F.coalesce("component", "node", "row").alias("class")))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    classes = scratch.save(classed.groupBy("class").agg(first, F.count("*").alias("class_size")))
    found = classed.join(classes, "class").select(
        "row", F.col("first.id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"))
    results = ("class_id", "class_size", "kept")
    given = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in results]
    return rows.select("row", "doc").join(found, "row").select(*given, *results)
