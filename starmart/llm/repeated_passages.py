"""Remove passages that repeat byte for byte, within a text or across the corpus.

A passage repeats where a string of `length` bytes starts at two places. Every start of such a
string is a suffix of the corpus, and suffixes that share `length` bytes are neighbours in suffix
order, so sorted suffixes tell where an earlier copy is.

No task can sort all suffixes, so they are dealt out first. Of all SEED_BYTES-byte strings that
lie in a suffix's first `length` bytes, the one of lowest hash is its seed. Suffixes that share
those bytes share the seed and meet in one bucket. Neighbouring suffixes mostly have the same
seed too, so they travel together as one stretch of text, named by its hash. Stretches that occur
again as a whole need no sorting, and a seed with one stretch needs no text. Only the rest, found
where copies begin, end or differ, is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch
from starmart.llm.shingles import mix

SEED_BYTES = 64
#: Bytes hashed in one step, below 2^20.
STEP_BYTES = 1 << 18
#: Bytes of text that one task sorts, about.
BIN_BYTES = 1 << 22

#: Texts are stored in parts of this size, or in as many parts as a shuffle has.
PART_BYTES, MOST_PARTS = 1 << 27, 100_000
#: Stretches whose starts are hashed together.
_HASHED_ROWS = 1024
_RUN = "row long, start long, starts int"
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_UP, _DOWN = _powers(_BASE, 1 << 20), _powers(pow(_BASE, -1, 1 << 64), 1 << 20)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which `_hashes` reads the hash of any substring."""
    return np.append(np.uint64(0), np.cumsum(_LETTERS[data] * _UP[: len(data)]))


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the substrings from `start` to `end`, wherever they stand."""
    return mix((sums[end] - sums[start]) * _DOWN[: len(sums)][start])


def _lowest(x: np.ndarray, window: int) -> np.ndarray:
    """The least of each `window` neighbours."""
    size = 1
    while size < window:
        step = min(size, window - size)
        x = np.minimum(x[:-step], x[step:])
        size += step
    return x


def _pieces(texts: Iterator[tuple[int, bytes]], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Steps of (row, offset, bytes); what a long text is cut into overlaps, so no start is lost."""
    step, size = [], 0
    for row, text in texts:
        for at in range(0, len(text) - length + 1, STEP_BYTES):
            piece = text[at : at + STEP_BYTES + length - 1]
            if size + len(piece) > STEP_BYTES and step:
                yield step
                step, size = [], 0
            step.append((row, at, piece))
            size += len(piece)
    if step:
        yield step


def stretches(texts: Iterator[tuple[int, bytes]], length: int) -> Iterator[pd.DataFrame]:
    """`seed`, `body`, `row`, `start` and `starts` of all stretches: they cover each text's starts.

    A stretch's text goes on for `length - 1` bytes behind its last start. `body` is its hash.
    """
    window = length - SEED_BYTES + 1
    for step in _pieces(texts, length):
        rows, offsets, pieces = zip(*step)
        sizes = np.array([len(p) for p in pieces])
        firsts = np.cumsum(sizes) - sizes
        sums = _sums(np.frombuffer(b"".join(pieces), np.uint8))
        seeds = _hashes(sums, slice(0, -SEED_BYTES), slice(SEED_BYTES, None))
        places = np.arange(len(seeds), dtype=np.uint64)
        lowest = (_lowest(seeds & ~_PLACE | places, window) & _PLACE).astype(np.int64)
        new = np.append(True, lowest[1:] != lowest[:-1])
        new[firsts] = True
        start = np.flatnonzero(new)
        piece = np.searchsorted(firsts, start, "right") - 1
        last = (firsts + sizes - length)[piece]
        # Starts too close to a text's end are none.
        start, piece, last = (x[start <= last] for x in (start, piece, last))
        end = np.minimum(np.append(start[1:], len(lowest)), last + 1)
        yield pd.DataFrame({
            "seed": (seeds[lowest[start]] >> np.uint64(20)).astype(np.int64), "body": _hashes(sums, start, end + length - 1).view(np.int64),
            "row": np.array(rows)[piece], "start": (start - firsts[piece] + np.array(offsets)[piece]).astype(np.int64), "starts": (end - start).astype(np.int32)})


def _order(text: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first `length` bytes, by doubling what is compared.

    Suffixes with fewer bytes are read as if zeros followed.
    """
    behind = lambda x, n: np.append(x[n:], np.zeros(min(n, len(x)), x.dtype))
    rank, size = text.astype(np.uint64), 4
    rank = rank << 24 | behind(rank, 1) << 16 | behind(rank, 2) << 8 | behind(rank, 3)
    while size < length:
        # Two overlapping halves are as good as two that meet.
        step = min(size, length - size)
        _, rank = np.unique(rank << 32 | behind(rank, step), return_inverse=True)
        rank, size = rank.astype(np.uint64), size + step
    return rank


def earlier_copies(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether `length` bytes at each start also start earlier, and later, among `starts`.

    The longest factor that a suffix shares with an earlier one is shared with one of two: the
    nearest before and the nearest behind it in suffix order that start earlier. Suffixes that share
    `length` bytes are ordered by their start here, so of those two only the one before can
    share them, and it is the direct neighbour.
    """
    rank = _order(text, length)[starts]
    order = np.lexsort((starts, rank))
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros((2, len(starts)), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _runs(marked: np.ndarray, row: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Runs of marked starts that follow one another in a row."""
    row, start = row[marked], start[marked]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))) if len(row) else np.zeros(0, int)
    return pd.DataFrame({"row": row[first], "start": start[first], "starts": np.diff(np.append(first, len(row)))})


def _all_starts(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined text of some stretches, and each start's place in it, row and place in its row."""
    starts, sizes = part["starts"].to_numpy(), part["text"].str.len().to_numpy()
    within = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    place = np.repeat(np.cumsum(sizes) - sizes, starts) + within
    return np.frombuffer(b"".join(part["text"]), np.uint8), place, np.repeat(part["row"].to_numpy(), starts), np.repeat(part["start"].to_numpy(), starts) + within


def _covered(runs: pd.Series, length: int) -> pd.Series:
    """What runs of starts cover, as spans that neither meet nor overlap."""
    found = []
    for some in runs:
        spans: list[dict[str, int]] = []
        for start, end in sorted((r["start"], r["start"] + r["starts"] + length - 1) for r in some):
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": start, "end": end})
        found.append(spans)
    return pd.Series(found, dtype=object)


def _sorted_runs(found: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated starts of different stretches with the same seed, by sorting their suffixes.

    Seeds are dealt into bins of about BIN_BYTES of text, each one task's work.
    """
    size = found.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def repeated(part: pd.DataFrame) -> pd.DataFrame:
        text, place, row, start = _all_starts(part.sort_values("at"))
        earlier, later = earlier_copies(text, place, length)
        return _runs(earlier if keep_first else earlier | later, row, start)

    in_bins = found.groupBy(F.pmod(F.xxhash64("seed"), F.lit(ceil(size / BIN_BYTES) or 1)))
    return in_bins.applyInPandas(repeated, _RUN)


def _hashed_runs(found: DataFrame, length: int, keep_first: bool, scratch: Scratch) -> DataFrame:
    """The same for seeds with too much text for one task: starts meet by the hash of their bytes."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _HASHED_ROWS):
                part = batch.iloc[at : at + _HASHED_ROWS]
                text, place, row, start = _all_starts(part)
                digest = _hashes(_sums(text), place, place + length).view(np.int64)
                first_start = np.repeat(part["at"].to_numpy() - part["start"].to_numpy(), part["starts"].to_numpy())
                yield pd.DataFrame({"seed": np.repeat(part["seed"].to_numpy(), part["starts"].to_numpy()), "digest": digest, "at": first_start + start, "row": row, "start": start})

    starts = scratch.save(found.mapInPandas(hashed, "seed long, digest long, at long, row long, start long"))
    repeated = starts.groupBy("seed", "digest").agg(F.count("*").alias("n"), F.min("at").alias("first")).where("n > 1")
    later = starts.join(repeated, ["seed", "digest"])
    return (later.where("at > first") if keep_first else later).select("row", "start", F.lit(1).alias("starts"))


def repeated_spans(rows: DataFrame, length: int, keep_first: bool, scratch: Scratch) -> DataFrame:
    """`row` and `spans` (from `start` to before `end`) of the rows that hold repeated passages.

    `rows` has `row` (long), as `monotonically_increasing_id` gives it, and `text` (binary); it is
    read several times.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Starts are numbered apart, each task from a number of its own.
        offset = TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = batch["text"].str.len().to_numpy()
            first = pd.Series(batch["first"].to_numpy() if keep_first else offset + np.cumsum(sizes) - sizes, batch["row"])
            for part in stretches(zip(batch["row"], batch["text"]), length):
                yield part.assign(at=first[part["row"]].to_numpy() + part["start"])
            offset += int(sizes.sum())

    texts = rows.where(F.octet_length("text") >= length).select("row", "text")
    placed = texts
    if keep_first:
        # Rows are numbered in the order of the corpus, but may be stored in another.
        part = F.shiftright("row", 33)
        before = Window.partitionBy(part).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
        first = F.shiftleft(part, 40) + F.coalesce(F.sum(F.octet_length("text").cast("long")).over(before), F.lit(0))
        placed = texts.join(texts.select("row", first.alias("first")).hint("shuffle_hash"), "row")
    every = scratch.save(placed.mapInPandas(cut, f"seed long, body long, {_RUN}, at long"))
    seeds = scratch.save(every.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"))
    shared = scratch.save(every.join(seeds, "seed"))
    bodies = scratch.save(shared.groupBy("seed", "body").agg(F.count("*").alias("copies"), F.min("at").alias("first"), F.min("starts").alias("starts")))
    mixed = bodies.groupBy("seed").agg(F.count("*").alias("bodies"), F.sum(F.col("starts") + length - 1).alias("bytes")).where("bodies > 1")
    told = bodies.drop("starts").join(mixed, "seed", "left").where("copies > 1 OR bodies > 1")
    told = scratch.save(shared.join(told, ["seed", "body"]))

    # Texts of one copy of each stretch whose seed has others.
    wanted = told.where("at = first AND bodies > 1").groupBy("row").agg(F.collect_list(F.struct("seed", "start", "starts", "at", "bytes")).alias("wanted"))
    taken = lambda w: w.withField("text", F.substring("text", (w["start"] + 1).cast("int"), w["starts"] + (length - 1)))
    found = scratch.save(texts.join(wanted.hint("shuffle_hash"), "row").select("row", F.explode(F.transform("wanted", taken)).alias("found")).select("row", "found.*"))
    copied = told.where("copies > 1 AND at > first" if keep_first else "copies > 1").select("row", "start", "starts")
    runs = copied.unionByName(_sorted_runs(found.where(F.col("bytes") <= BIN_BYTES), length, keep_first))
    large = found.where(F.col("bytes") > BIN_BYTES)
    if not large.isEmpty():
        runs = runs.unionByName(_hashed_runs(large, length, keep_first, scratch))
    covered = F.pandas_udf(lambda r: _covered(r, length), "array<struct<start: long, end: long>>")
    return scratch.save(runs.groupBy("row").agg(F.collect_list(F.struct("start", "starts")).alias("runs")).select("row", covered("runs").alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs` with `repeated` and `rest`.

    `repeated` lists the spans of the text's UTF-8 bytes that strings of `length` bytes cover which
    also start elsewhere: earlier in the corpus, in the order it is read, or anywhere if
    `keep_first` is false. Strings are judged on the given texts, not on what is left, and never
    cross from one text to the next. `rest` (binary) holds the remaining bytes; a span may begin or
    end within a character. NULL and empty texts have no bytes. Repeated rows are copies of each
    other. Columns of `docs` that bear a result's name are replaced.
    """
    if length < SEED_BYTES:
        raise ValueError(f"passages must have at least {SEED_BYTES} bytes")
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    # With fewer parts than a shuffle has, Spark would shuffle the texts again.
    parts = min(max(ceil(size / PART_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), MOST_PARTS)
    rows = scratch.save_by(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "row", parts)
    text = F.coalesce(F.col("doc")[text_column].cast("binary"), F.lit(b""))
    spans = repeated_spans(rows.select("row", text.alias("text")), length, keep_first, scratch)
    results = ("repeated", "rest")
    given = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in results]
    size = F.octet_length(text).cast("long")
    # What is left lies between the spans' ends and the next ones' starts.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(size))
    kept = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    rest = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b)))
    return rows.join(spans.hint("shuffle_hash"), "row", "left").select(*given, F.coalesce("spans", F.array()).alias("repeated"), rest.alias("rest"))
