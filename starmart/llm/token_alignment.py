"""Align the tokens of two tokenizers over the same texts.

Tokens of both are laid over a text's bytes. Where one of each ends at the same byte, the text is
cut into groups: the smallest stretches that both can write in whole tokens. The two tokens that
end a group are linked, and how often the corpus links two ids tells which token of one vocabulary
stands for which of the other.

Neither tokenizer joins a space to what stands before it, so each word is encoded by itself and
remembered. A long text is dealt out in chunks cut anywhere. A chunk gives a fragment: its open
start up to the first space after a word, the closed groups, and its open end from the last such
space on. Joining two fragments closes what lies between them, and the order in which neighbours
are joined doesn't matter, so Spark joins a document's fragments in a tree over many tasks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from starmart.llm.byte_bpe import SPLIT_PATTERN
from starmart.llm.scratch import Scratch
from starmart.llm.shingles import steps

#: Characters of a chunk; longer texts are dealt out.
CHUNK_CHARS = 1 << 15
#: Characters and chunks aligned in one step, which bound a task's memory.
STEP_CHARS, STEP_CHUNKS = 300_000, 8
#: Fragments that one task joins at a time.
JOINED = 8
#: Linked id pairs whose counts are sent to every executor; rarer pairs are joined by a shuffle.
COMMON_LINKS = 1 << 20
#: Words a worker remembers, and the length up to which it does.
CACHED_WORDS, CACHED_WORD_CHARS = 100_000, 40

#: A space after a word.
_CUT = re.compile(r"(?<=\S) ")


class Groups(NamedTuple):
    """Closed groups in order; `exact` says whether both tokenizers' bytes equal the text's."""

    exact: bool = True
    n_a: int = 0
    n_b: int = 0
    text: str = ""
    links: bytes = b""


class Fragment(NamedTuple):
    """A stretch of text. Without a cut (`closed` is None), all of it is in `start`."""

    start: str
    closed: Groups | None
    end: str


def link_up(parts: Iterable[tuple[bool, int, int, str, bytes]]) -> Groups:
    """The groups of neighbouring stretches."""
    parts = list(parts)
    if not parts:
        return Groups()
    exact, n_a, n_b, texts, links = zip(*parts)
    return Groups(all(exact), sum(n_a), sum(n_b), ";".join(filter(None, texts)), b"".join(links))


class Vocabulary:
    """The bytes of each token id, with room for ids that have none."""

    def __init__(self, tokens: dict[int, bytes]):
        self.size = max(tokens) + 1
        self.bytes = np.array([tokens.get(i, b"") for i in range(self.size)], object)
        self.lengths = np.array([len(t) for t in self.bytes])

    def written(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes[ids])


class Aligner:
    """Both vocabularies, with a worker's memory of words."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, byte_level.splitlines()))}
        self.encoder_a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a = Vocabulary({rank: token for token, rank in ranks.items()})
        self.encoder_b = b = SentencePieceProcessor(model_proto=pieces)
        names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("a piece of the vocabulary joins a space to the word before it")
        self.b = Vocabulary({i: bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)})
        self.space = b.piece_to_id("▁")
        # Ids as text, by what follows them: another id of the group, b's ids, a group, a word.
        self.names = np.array([[f"{i}{mark}" for i in range(max(self.a.size, self.b.size))] for mark in ",|;\n"], object)
        # The fields of each word's groups. Python's garbage collector skips plain tuples of such values.
        self.known: dict[str, tuple[bool, int, int, str, bytes]] = {}

    def learn(self, words: set[str]) -> list[str]:
        """Align the words not known yet, each following a space, and return them."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        a = [self.encoder_a.encode_ordinary(" " + w) for w in new]
        # A space at the text's end is followed by an empty word.
        b = [ids or [self.space] for ids in self.encoder_b.encode(new, num_threads=1)]
        if not self._align(new, a, b):
            for i, word in enumerate(new):
                if not self._align([word], a[i : i + 1], b[i : i + 1]):
                    self.known[word] = tuple(Groups(exact=False))
        return new

    def _align(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Cut the words, laid end to end, wherever tokens of both end; false if the bytes differ."""
        if not words:
            return True
        texts = [(" " + w).encode() for w in words]
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        if not self.a.written(ids_a) == self.b.written(ids_b) == b"".join(texts):
            return False
        common, last_a, last_b = np.intersect1d(*(np.cumsum(v.lengths[x]) for v, x in ((self.a, ids_a), (self.b, ids_b))), assume_unique=True, return_indices=True)
        ends = np.searchsorted(common, np.cumsum([len(t) for t in texts]), "right")
        links = ids_a[last_a] * self.b.size + ids_b[last_b]
        # Each group's ids of a, then those of b.
        of_a, of_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        place_a = np.arange(len(ids_a)) + np.repeat(np.cumsum(of_b) - of_b, of_a)
        place_b = np.arange(len(ids_b)) + np.repeat(np.cumsum(of_a), of_b)
        ids, mark = np.zeros((2, len(ids_a) + len(ids_b)), np.int64)
        ids[place_a], ids[place_b] = ids_a, ids_b
        mark[place_a[last_a]], mark[place_b[last_b]] = 1, 2
        mark[place_b[last_b[ends - 1]]] = 3
        first = 0
        for word, text, n_a, n_b, last in zip(words, "".join(self.names[mark, ids]).split("\n"), map(len, a), map(len, b), ends.tolist()):
            self.known[word] = (True, n_a, n_b, text, links[first:last].tobytes())
            first = last
        return True

    def words(self, *stretches: list[str]) -> list[Groups]:
        """The groups of each stretch of words, all of which follow a space."""
        new = self.learn(set(chain.from_iterable(stretches)))
        found = [link_up(map(self.known.__getitem__, words)) for words in stretches]
        for word in new:
            if len(word) > CACHED_WORD_CHARS:
                del self.known[word]
        return found

    def whole(self, texts: list[str]) -> list[Groups]:
        """The groups of each text, taken to follow a space."""
        return self.words(*[_CUT.split(t) if t else [] for t in texts])

    def fragment(self, text: str) -> Fragment:
        start, *words = _CUT.split(text)
        return Fragment(start, self.words(words[:-1])[0], words[-1]) if words else Fragment(start, None, "")

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of both texts together; this is associative."""
        between = (left.start if left.closed is None else left.end) + right.start
        if left.closed and right.closed:
            return Fragment(left.start, link_up([left.closed, *self.whole([between]), right.closed]), right.end)
        # Where the texts meet, a space may turn out to follow a word.
        middle = self.fragment(between)
        if not left.closed and not right.closed:
            return middle
        if middle.closed is None:
            return Fragment(between, right.closed, right.end) if right.closed else Fragment(left.start, left.closed, between)
        if right.closed:
            return Fragment(middle.start, link_up([middle.closed, *self.words([middle.end]), right.closed]), right.end)
        return Fragment(left.start, link_up([left.closed, *self.words([middle.start]), middle.closed]), middle.end)

    def close(self, text: Fragment) -> Groups:
        """The groups of a whole text."""
        if text.closed is None:
            return self.whole([text.start])[0]
        start, end = self.words([text.start], [text.end])
        return link_up([start, text.closed, end])


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


_GROUPS = "exact boolean, n_a long, n_b long, groups string, links array<long>"
_FIELDS = [field.split()[0] for field in _GROUPS.split(", ")]


def _arrays(found: list[Groups]) -> list[pa.Array]:
    exact, n_a, n_b, texts, links = zip(*[g if g.exact else Groups(exact=False) for g in found])
    ends = np.cumsum([0, *(len(x) // 8 for x in links)], dtype=np.int32)
    links = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(links), np.int64))
    return [pa.array(exact, pa.bool_()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(texts, pa.string()), links]


def _columns(found: list[Groups]) -> dict[str, object]:
    exact, n_a, n_b, texts, links = zip(*[g if g.exact else Groups(exact=False) for g in found]) if found else [()] * 5
    return {"exact": exact, "n_a": n_a, "n_b": n_b, "groups": texts, "links": [np.frombuffer(x, np.int64) for x in links]}


class TokenAlignment:
    """Aligns a byte-level BPE vocabulary (a rank file) with a SentencePiece model.

    Both files are read where this is created and sent to each executor once (a few megabytes).
    """

    def __init__(self, spark: SparkSession, byte_level_file: str, piece_file: str):
        with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
            files = a.read(), b.read()
        self.shared = spark.sparkContext.broadcast(files)
        self.b_size = SentencePieceProcessor(model_proto=files[1]).get_piece_size()

    def align(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """A row for each row of `docs`: its id, `exact`, `n_a`, `n_b`, `groups` and `links`.

        Both tokenizers encode a space and the text, without special tokens. `groups` lists the
        ids of each group, as in `a1,a2|b1;a3|b2,b3`. `links` holds `a * size of b's vocabulary
        + b` for the last ids of each group. NULL and empty texts have no tokens. Nor do texts
        that a tokenizer doesn't give back byte by byte, for which `exact` is false. Repeated
        rows and ids stay apart; other columns of `docs` are ignored.
        """
        shared = self.shared

        def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(*shared.value)
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                # Results are several times as large as the texts, so they leave step by step.
                for step in steps(np.array([len(t) for t in texts], int), STEP_CHARS):
                    ids = batch.column(0).slice(step.start, step.stop - step.start)
                    yield pa.RecordBatch.from_arrays([ids, *_arrays(aligner.whole(texts[step]))], names=[id_column, *_FIELDS])

        text = F.col(text_column)
        short = docs.where(text.isNull() | (F.length(text) <= CHUNK_CHARS)).select(F.col(id_column), text.alias("text"))
        schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), *T.StructType.fromDDL(_GROUPS)])
        short = short.mapInArrow(whole, schema)
        return short.unionByName(self._align_long(docs.where(F.length(text) > CHUNK_CHARS), id_column, text_column))

    def _align_long(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        shared, spark = self.shared, docs.sparkSession
        scratch = Scratch(spark, "token-alignment")
        starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / CHUNK_CHARS).cast("int"))
        rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        chunks = rows.select("row", "id", "text", F.explode(starts).alias("place"))
        chunks = scratch.save(chunks.select("row", "id", "place", F.substring("text", F.col("place") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)).alias("text")))
        last = chunks.agg(F.max("place")).first()[0] or 0
        fields = f"row long, place int, start string, cut boolean, {_GROUPS}, end string"

        def table(rows: pd.Series, places: pd.Series, found: list[Fragment]) -> pd.DataFrame:
            closed = _columns([f.closed or Groups() for f in found])
            return pd.DataFrame({"row": rows, "place": places, "start": [f.start for f in found], "cut": [f.closed is not None for f in found], **closed, "end": [f.end for f in found]})

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            aligner = _aligner(*shared.value)
            for batch in batches:
                for at in range(0, len(batch), STEP_CHUNKS):
                    part = batch.iloc[at : at + STEP_CHUNKS]
                    yield table(part["row"], part["place"], [aligner.fragment(t) for t in part["text"]])

        def joined(group: pd.DataFrame) -> pd.DataFrame:
            aligner = _aligner(*shared.value)
            group = group.sort_values("place")
            whole = None
            for r in group.itertuples():
                closed = Groups(r.exact, r.n_a, r.n_b, r.groups, np.asarray(r.links, np.int64).tobytes()) if r.cut else None
                part = Fragment(r.start, closed, r.end)
                whole = part if whole is None else aligner.join(whole, part)
            return table(group["row"].iloc[:1], group["place"].iloc[:1] // JOINED, [whole])

        @F.pandas_udf(_GROUPS)
        def close(start: pd.Series, cut: pd.Series, exact: pd.Series, n_a: pd.Series, n_b: pd.Series, groups: pd.Series, links: pd.Series, end: pd.Series) -> pd.DataFrame:
            aligner = _aligner(*shared.value)
            found = []
            for s, c, x, a, b, g, k, e in zip(start, cut, exact, n_a, n_b, groups, links, end):
                found.append(aligner.close(Fragment(s, Groups(x, a, b, g, np.asarray(k, np.int64).tobytes()) if c else None, e)))
            return pd.DataFrame(_columns(found))

        # The chunks of one text spread over all tasks.
        fragments = chunks.select("row", "place", "text").repartition("row", "place").mapInPandas(read, fields)
        while last > 0:
            fragments = scratch.save(fragments.groupBy("row", F.floor(F.col("place") / JOINED)).applyInPandas(joined, fields))
            last //= JOINED
        found = fragments.select("row", close.asNondeterministic()(*[F.col(c) for c in ("start", "cut", "exact", "n_a", "n_b", "groups", "links", "end")]).alias("found"))
        ids = chunks.where("place = 0").select("row", F.col("id").alias(id_column))
        return ids.join(found, "row").select(id_column, "found.*")


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often the corpus links two ids: `link`, `count`, and whether it is the `best` of its b id.

    `b_size` is the size of b's vocabulary. All links that share the highest count are best.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    best = counts.groupBy((F.col("link") % b_size).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(best, F.col("link") % b_size == F.col("b")).select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """`aligned` without `links`, with `n_links`, `n_best` (links that are best) and `count_sum`.

    The most frequent links carry nearly all of the work, so their counts go to every executor in
    a table of at most COMMON_LINKS rows. Only the rare ones are shuffled.
    """
    scratch = Scratch(aligned.sparkSession, "token-links")
    rows = scratch.save(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = scratch.save(link_counts(rows, b_size))
    least = counts.select("count").orderBy(F.desc("count")).offset(COMMON_LINKS).limit(1).first()
    common = F.col("count") > (least["count"] if least else 0)
    each = rows.select("row", F.explode("links").alias("link")).join(F.broadcast(counts.where(common)), "link", "left")
    sums = [F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("count").alias("count_sum")]
    found = each.where("count IS NOT NULL").groupBy("row").agg(*sums)
    if least:
        rare = each.where("count IS NULL").groupBy("link", "row").agg(F.count("*").alias("times")).join(counts.where(~common), "link")
        rare = rare.groupBy("row").agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum"))
        found = found.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    given = [c for c in aligned.columns if c != "links"]
    return rows.join(found, "row", "left").select(*given, F.size("links").cast("long").alias("n_links"), zero("n_best"), zero("count_sum"))
