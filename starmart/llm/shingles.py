"""Five-word shingles of texts as flat arrays, for the tasks that compare texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

#: Words in a shingle; a shorter text is one shingle.
SHINGLE_WORDS = 5
#: Characters handled in one step, which bounds a task's memory.
STEP_CHARS = 2_000_000


class Shingles(NamedTuple):
    """The distinct shingles of several texts: ordered by text, then hash."""

    text: np.ndarray
    hash: np.ndarray
    count: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> Shingles:
    """Shingles of each text with their counts. Case and the kind of white space don't matter."""
    words, lengths = [], np.zeros(len(texts), np.int64)
    for i, t in enumerate(texts):
        found = t.lower().split()
        if 0 < len(found) < SHINGLE_WORDS:
            found += [""] * (SHINGLE_WORDS - len(found))
        words += found
        lengths[i] = len(found)
    if not words:
        return Shingles(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    hashes = pd.util.hash_array(np.array(words, dtype=object))
    rolling = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolling = mix(rolling + hashes[k : k + len(rolling)])
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = text[: len(rolling)] == text[SHINGLE_WORDS - 1 :]
    text, rolling = text[: len(rolling)][inside], rolling[inside]
    order = np.lexsort((rolling, text))
    text, rolling = text[order], rolling[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (rolling[1:] != rolling[:-1])))
    return Shingles(text[first], rolling[first], np.diff(np.append(first, len(text))))


def overlaps(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the two texts' shingle multisets, pair by pair.

    Shared occurrences over all occurrences; 0 if neither text has a word.
    """
    a, b = shingles(left), shingles(right)
    text, hashes, counts = (np.concatenate(x) for x in zip(a, b))
    order = np.lexsort((hashes, text))
    text, hashes, counts = text[order], hashes[order], counts[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(text[both], np.minimum(counts[both], counts[both + 1]), len(left))
    total = np.bincount(text, counts, len(left)) - shared
    return shared / np.where(total > 0, total, 1)


def steps(lengths: np.ndarray, most: int = STEP_CHARS) -> Iterator[slice]:
    """Slices of rows whose texts are within `most` characters together, or one longer text."""
    start = chars = 0
    for i, n in enumerate(lengths):
        chars += n
        if i > start and chars > most:
            yield slice(start, i)
            start, chars = i, n
    if len(lengths):
        yield slice(start, len(lengths))
