"""Deal documents into shards of near equal bytes that each hold similar documents.

A k-d tree cuts the space of the documents' measures. Each node is cut across its widest
dimension at the weighted median, or the like for an odd number of shards, so that both sides
get bytes for their number of shards. Medians come from histograms that Spark sums over all
documents and refines around the cut, so the driver sees a few thousand sums however many
documents there are, and a cut lies between two documents if need be.

Dimensions depend on the text alone and equal values are ordered by the text's hash, so copies of
a text lie side by side. Those of a heavy text are dealt whole, in proportion and in the same order,
and the cut between the other documents evens out the sides. Only copies that outweigh a shard are cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

#: A histogram splits a range into 2^12 parts; five in a row tell 60-bit keys apart.
DIGIT_BITS, DIGITS = 12, 5
KEY_BITS = DIGIT_BITS * DIGITS
#: Bits of a key for the dimension's value; the others order equal values by the text's hash.
VALUE_BITS = 24
#: What isn't cut any more, as a share of a shard's bytes.
UNCUT = 0.005
#: Node of the rows that don't take part in the cuts.
DEALT_WHOLE = -1
#: Rows of a numbering step; see `_slots`.
NUMBERED_ROWS = 1 << 16


def text_measures(text: Column) -> dict[str, Column]:
    """Length, share of non-ASCII characters and length of words, which differ by kind of text."""
    chars = F.greatest(F.length(text), F.lit(1))
    return {"length": F.log2(F.length(text) + 1.0), "foreign": (F.octet_length(text) - F.length(text)) / chars,
            "spacing": (F.length(text) - F.length(F.translate(text, " ", ""))) / chars}


@dataclass
class HeavyText:
    """A text whose copies stay together, with its values of the dimensions."""

    text_key: int
    values: dict[str, int]
    size: int
    node: int = 0


@dataclass
class Node:
    """Documents to deal into shards `first` to `first + shards - 1`, and where they are cut.

    A document comes before the cut if the leading bits of its keys are at most `prefix`. The
    first key holds the dimension's value and the text's hash, the second the row's hash.
    """

    first: int
    shards: int
    dimension: str = ""
    target: float = 0.0
    uncut: float = 0.0
    prefix: int = 0
    known: int = 0  # digits of `prefix`

    def key(self) -> Column:
        return F.shiftleft(F.col(self.dimension), KEY_BITS - VALUE_BITS) + F.col("text_key")

    def compared(self, known: int) -> tuple[Column | None, Column]:
        """Whether the whole first key agrees, if that is needed, and the last key's leading bits."""
        if known <= DIGITS:
            return None, F.shiftright(self.key(), KEY_BITS - DIGIT_BITS * known)
        return self.key() == self.prefix_of_text(known), F.shiftright(F.col("row_key"), 2 * KEY_BITS - DIGIT_BITS * known)

    def prefix_of_text(self, known: int) -> int:
        return self.prefix >> DIGIT_BITS * (self.known - DIGITS) if known > DIGITS else self.prefix

    def agrees(self) -> Column:
        """Whether a document shares the digits known so far."""
        text, last = self.compared(self.known)
        same = last == self._last()
        return (F.col("node") == self.first) & (same if text is None else text & same)

    def below(self) -> Column:
        text, last = self.compared(self.known)
        return last <= self._last() if text is None else (self.key() < self.prefix_of_text(self.known)) | (text & (last <= self._last()))

    def _last(self) -> int:
        return self.prefix if self.known <= DIGITS else self.prefix & (1 << DIGIT_BITS * (self.known - DIGITS)) - 1

    def next_digit(self) -> Column:
        key = self.key() if self.known < DIGITS else F.col("row_key")
        return F.shiftright(key, DIGIT_BITS * (DIGITS - 1 - self.known % DIGITS)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _heavy_texts(rows: DataFrame, shards: int, dimensions: list[str]) -> list[HeavyText]:
    """Texts that weigh more than what isn't cut any more, but no more than a shard: at most `shards / UNCUT`."""
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    weights = rows.groupBy("text_key", *dimensions).agg(F.sum("size").alias("bytes")).where(F.col("bytes").between(UNCUT * share, share))
    return [HeavyText(r["text_key"], {d: r[d] for d in dimensions}, r["bytes"]) for r in weights.collect()]


def _deal_heavy_texts(node: Node, heavy: list[HeavyText], share: float) -> int:
    """Deal a node's heavy texts to its sides, the first ones before the cut; returns the bytes there."""
    total, before = sum(h.size for h in heavy), 0
    for h in sorted(heavy, key=lambda h: (h.values[node.dimension], h.text_key)):
        if before + h.size / 2 <= total * share:
            before += h.size
        else:
            h.node = node.first + node.shards - node.shards // 2
    return before


def _find_cuts(rows: DataFrame, nodes: list[Node], dimensions: list[str], heavy: list[HeavyText]) -> None:
    """Choose each node's widest dimension and its cut, and deal out its heavy texts."""
    widths = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
    measured = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect()}
    for n in nodes:
        found = measured.get(n.first)
        n.dimension = max(dimensions, key=lambda d: found[d]) if found else dimensions[0]
        whole = [h for h in heavy if h.node == n.first]
        light = found["bytes"] if found else 0
        size = light + sum(h.size for h in whole)
        share = (n.shards - n.shards // 2) / n.shards
        # The light texts even out the sides as far as they go.
        n.target = min(max(size * share - _deal_heavy_texts(n, whole, share), 0), light)
        n.uncut = UNCUT * size / n.shards
    open_ = nodes
    while open_:
        digit = F.coalesce(*[F.when(n.agrees(), n.next_digit()) for n in open_]).alias("digit")
        sums: dict[int, dict[int, int]] = {}
        for r in rows.select("node", digit, "size").where("digit IS NOT NULL").groupBy("node", "digit").agg(F.sum("size").alias("bytes")).collect():
            sums.setdefault(r["node"], {})[r["digit"]] = r["bytes"]
        rest = []
        for n in open_:
            digit, size = 0, 0
            for digit, size in sorted(sums.get(n.first, {}).items()):
                if size >= n.target:
                    break
                n.target -= size
            n.prefix, n.known = n.prefix << DIGIT_BITS | digit, n.known + 1
            # What lies at the cut goes to the side it fits better, or is cut further.
            if min(n.target, size - n.target) > n.uncut and n.known < 2 * DIGITS:
                rest.append(n)
            elif 2 * n.target < size:
                n.prefix -= 1
        open_ = rest


def _with_places(rows: DataFrame, heavy: list[HeavyText], scratch: Scratch) -> DataFrame:
    """Adds `place`, the node of a heavy text; NULL for other rows."""
    if not heavy:
        return rows.withColumn("place", F.lit(None).cast("int"))
    names = ["text_key", *heavy[0].values]
    places = rows.sparkSession.createDataFrame(
        [(h.text_key, *h.values.values(), h.node) for h in heavy], ", ".join(f"{n} long" for n in names) + ", place int")
    # Written, so that Spark knows the size and can choose how to join.
    return rows.join(scratch.save(places.coalesce(1)), names, "left")


def _slots(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds `slot`, which counts a shard's rows from 0 without gaps.

    Rows are numbered within steps of at most NUMBERED_ROWS rows, which start where the steps
    before them end, so no task sorts a whole shard.
    """
    rows = scratch.save(rows.withColumn("step", F.shiftright("row", NUMBERED_ROWS.bit_length() - 1)))
    before = Window.partitionBy("shard").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "step").agg(F.count("*").alias("n"))
    starts = scratch.save(starts.select("shard", "step", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "step").orderBy("row"))
    numbered = rows.withColumn("within", within).join(starts, ["shard", "step"])
    return numbered.withColumn("slot", F.col("start") + F.col("within") - 1).drop("step", "start", "within")


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of `docs`: its id, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 bytes and 8 for the id. NULL texts count as empty. Shards are
    numbered from 0; with fewer documents than shards, some stay empty.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_column), F.lit(""))
    measures = text_measures(text)
    rows = scratch.save(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"), *[m.cast("double").alias(d) for d, m in measures.items()]))
    ends = rows.agg(*[f(d).alias(f"{f.__name__}_{d}") for d in measures for f in (F.min, F.max)]).first()
    scaled = {}
    for d in measures:
        low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
        scaled[d] = F.floor((F.col(d) - low) / ((high - low) or 1.0) * ((1 << VALUE_BITS) - 1)).cast("long")
    low_bits = lambda c, bits: c.bitwiseAND(F.lit((1 << bits) - 1))
    keys = {"text_key": low_bits(F.col("hash"), KEY_BITS - VALUE_BITS), "row_key": low_bits(F.xxhash64("row"), KEY_BITS)}
    rows = scratch.save(rows.withColumns(scaled | keys).drop("hash"))
    heavy = _heavy_texts(rows, shards, list(measures))
    rows = _with_places(rows, heavy, scratch).withColumn("node", F.when(F.col("place").isNull(), 0).otherwise(DEALT_WHOLE)).drop("place")
    nodes = [Node(0, shards)]
    while nodes := [n for n in nodes if n.shards > 1]:
        _find_cuts(rows, nodes, list(measures), heavy)
        # A node is named by its first shard; the part behind the cut gets a new name.
        upper = F.coalesce(*[F.when((F.col("node") == n.first) & ~n.below(), n.first + n.shards - n.shards // 2) for n in nodes], "node")
        rows = scratch.save(rows.withColumn("node", upper))
        nodes = [side for n in nodes for side in (Node(n.first, n.shards - n.shards // 2), Node(n.first + n.shards - n.shards // 2, n.shards // 2))]
    rows = _with_places(rows, heavy, scratch)
    placed = _slots(rows.select("row", "id", "size", "text_crc32", F.coalesce("place", "node").alias("shard")), scratch)
    return placed.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", F.col("slot").cast("long"))
