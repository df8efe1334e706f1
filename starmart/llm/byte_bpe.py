"""Byte-level BPE: encode texts to token ids by a public rank file, and decode ids to bytes.

A text is cut into pieces by a split pattern, and each piece is merged by itself. A segment tree
over the piece's byte positions holds, for every live token, the rank of the pair it forms with
its right neighbour. The root is the leftmost pair of lowest rank. A merge updates three leaves,
so a piece of n bytes takes O(n log n) steps however long it is. Trees of pieces of like length
are rows of one array and take their steps together.

Encoding is a map over rows: no shuffle, and no state but a bounded cache of pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files' tokenizers cut a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a worker remembers; a full cache is emptied.
CACHED_PIECES = 250_000
#: Longer pieces are rare and would make the cache's size unbounded, so they are not kept.
CACHED_PIECE_CHARS = 40

#: Characters of text whose new pieces are merged together, which bounds a task's memory.
STEP_CHARS = 1_000_000

_NO_PAIR = np.iinfo(np.int64).max


class Merges:
    """The vocabulary's merges: which two tokens make which token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs))
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs make; -1 for pairs that make none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], -1)

    def apply(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece: merge the leftmost pair of lowest rank until none is left.

        Ids are 32-bit integers in the machine's order, as bytes, which are quick to join.
        """
        found = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.whole:
                found[i] = self.whole[piece]
            else:
                groups.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for size, group in groups.items():
            for i, ids in zip(group, self._merged([pieces[i] for i in group], size)):
                found[i] = ids
        return found

    def _merged(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Ids of pieces of at most `size` bytes, a power of two."""
        raw = np.frombuffer(b"".join([p.ljust(size, b"\0") for p in pieces]), np.uint8).reshape(-1, size)
        stop = np.array([len(p) for p in pieces])
        token = np.zeros((len(pieces), size + 1), np.int64)
        token[:, :size] = self.bytes[raw]
        place = np.arange(size + 1)
        after, before = np.tile(place + 1, (len(pieces), 1)), np.tile(place - 1, (len(pieces), 1))
        live = place < stop[:, None]

        # A leaf is rank * size + place, so the least of all is the leftmost of lowest rank.
        tree = np.full((len(pieces), 2 * size), _NO_PAIR)
        rank = self.rank(token[:, : size - 1], token[:, 1:size])
        tree[:, size : 2 * size - 1] = np.where((rank >= 0) & live[:, 1:size], rank * size + place[: size - 1], _NO_PAIR)
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        row = np.arange(len(pieces))
        while len(row := row[tree[row, 1] != _NO_PAIR]):
            new, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            token[row, at], after[row, at], before[row, right], live[row, gone] = new, right, at, False
            with_right = np.where(right < stop[row], self.rank(new, token[row, right]), -1)
            with_left = np.where(left >= 0, self.rank(token[row, left], new), -1)
            node = size + np.stack([gone, at, np.where(left >= 0, left, at)])
            tree[row, node[0]] = _NO_PAIR
            tree[row, node[2]] = np.where(with_left >= 0, with_left * size + left, _NO_PAIR)
            tree[row, node[1]] = np.where(with_right >= 0, with_right * size + at, _NO_PAIR)
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        ids = token[live].astype(np.int32).tobytes()
        ends = [0, *(4 * np.cumsum(live.sum(axis=1))).tolist()]
        return [ids[start:end] for start, end in zip(ends, ends[1:])]


class Tokenizer:
    """One vocabulary, with a worker's cache of pieces."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.merges = Merges(self.ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text in turn."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(self.split(text))
            chars += len(text)
            if chars > STEP_CHARS:
                yield from self._encoded(waiting)
                waiting, chars = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        self.known |= zip(new, self.merges.apply([piece.encode() for piece in new]))
        for pieces in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)
        for piece in new:
            if len(piece) > CACHED_PIECE_CHARS:
                del self.known[piece]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizer(rank_lines: bytes, pattern: str) -> Tokenizer:
    return Tokenizer(rank_lines, pattern)


class ByteBPE:
    """Column functions of one vocabulary.

    `rank_file` is any path Spark can read, with one base64 token and its rank per line. The
    vocabulary (under a megabyte for 50,000 tokens) is sent to each executor once.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        lines = "\n".join(r.value for r in spark.read.text(rank_file).collect()).encode()
        shared = spark.sparkContext.broadcast(lines)

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(list(_tokenizer(shared.value, pattern).encode(t or "" for t in texts)), dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            tokenizer = _tokenizer(shared.value, pattern)
            return pd.Series([None if i is None else tokenizer.decode(i.tolist()) for i in ids], dtype=object)

        @F.pandas_udf("packed binary, decoded binary")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            tokenizer = _tokenizer(shared.value, pattern)
            found = [(i.astype("<u4").tobytes(), tokenizer.decode(i.tolist())) for i in tokenizer.encode(t or "" for t in texts)]
            return pd.DataFrame(found, columns=["packed", "decoded"])

        # Spark repeats a deterministic function for each use of its result.
        self._encode, self._decode, self._round_trip = encode.asNondeterministic(), decode, round_trip.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Token ids (array<int>) of a text; NULL and empty texts have none (an empty array)."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; NULL ids give NULL, an unknown id is an error."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of `packed` ids, four bytes each with the lowest first, and their `decoded` bytes.

        Packed ids are what training reads from files; the decoded bytes prove them.
        """
        return self._round_trip(text)
