"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence is bound into one vector
by multiplying its letters' vectors, each rotated by its place, so the order of letters counts.
A text's vector bundles (adds) those of all its sequences, and a language's prototype bundles
the directions of its labelled texts. A text gets the language whose prototype has the highest
cosine with it.

Letters' vectors come from a hash of the code point, so every task derives the same ones and
nothing but the prototypes (one vector for each language) is shared. Learning is a scan with a
sum per language and dimension; predicting is a scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
#: Different labelled texts to learn from for each language, about; fewer if a language has fewer.
TEXTS_PER_LANGUAGE = 4000
#: Prediction for a text without letters.
UNDETERMINED = "und"

#: Code points and distinct letter sequences handled in one step, which bound a task's memory.
_STEP_CHARS = 1 << 20
_STEP_TEXTS = 256
_STEP_SEQUENCES = 4096
_SPACE = 32
#: Hash values a text is chosen by.
_BUCKETS = 1 << 40


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A +1/-1 vector for each code point, from a mixing hash of code point and dimension."""
    x = letters.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(DIMENSIONS // 64, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(32)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def sequence_vectors(codes: np.ndarray) -> np.ndarray:
    """Vectors of three-letter sequences, each code holding three code points of 21 bits."""
    letters = np.stack([codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF])
    distinct, place = np.unique(letters, return_inverse=True)
    vectors, place = letter_vectors(distinct), place.reshape(letters.shape)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    return first[place[0]] * second[place[1]] * vectors[place[2]]


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bundled vectors, scaled to length 1, and whether a text has any letter.

    Case is ignored, and each run of other characters counts as one space.
    """
    points = np.frombuffer("\0".join([f" {t.lower()} " for t in texts]).encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[points]
    # A text may hold a NUL itself, so its number comes from the lengths.
    lengths = np.array([len(t.lower()) + 3 for t in texts])
    text = np.repeat(np.arange(len(texts)), lengths)[: len(points)]
    found = np.bincount(text[letter], minlength=len(texts)) > 0
    keep = letter | np.append(True, letter[:-1]) | np.append(True, text[1:] != text[:-1])
    points, text = np.where(letter, points, _SPACE)[keep].astype(np.int64), text[keep]
    inside = text[2:] == text[:-2]
    codes = (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[inside]
    distinct, place = np.unique(codes, return_inverse=True)
    counts = np.bincount(text[:-2][inside] * len(distinct) + place, minlength=len(texts) * len(distinct))
    counts = counts.reshape(len(texts), len(distinct))
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(distinct), _STEP_SEQUENCES):
        part = slice(at, at + _STEP_SEQUENCES)
        total += counts[:, part].astype(np.float32) @ sequence_vectors(distinct[part]).astype(np.float32)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return total / np.where(length > 0, length, 1), found


def _steps(texts: pd.Series) -> Iterator[slice]:
    """Slices of a batch, each within the bounds of a step unless it is one very long text."""
    start = chars = 0
    for i, t in enumerate(texts):
        chars += len(t)
        if i > start and (chars > _STEP_CHARS or i - start >= _STEP_TEXTS):
            yield slice(start, i)
            start, chars = i, len(t)
    if len(texts):
        yield slice(start, len(texts))


class LanguageModel:
    """Prototypes of the learned languages."""

    def __init__(self, languages: list[str], prototypes: np.ndarray):
        self.languages = languages
        self.prototypes = prototypes

    def predict(self, text: Column) -> Column:
        """Struct of `lang_pred` and `score` (the cosine, negative ones as 0).

        NULL and texts without a letter get `und` with score 0, as does every text if nothing
        was learned. The alphabetically first language wins a tie.
        """
        languages, prototypes = self.languages, self.prototypes

        @F.pandas_udf("lang_pred string, score double")
        def classify(texts: pd.Series) -> pd.DataFrame:
            texts = texts.fillna("")
            names, scores = [], []
            for step in _steps(texts):
                vectors, found = text_vectors(texts.iloc[step].tolist())
                if not languages:
                    found[:] = False
                    cosines = np.zeros((len(found), 1))
                else:
                    cosines = vectors @ prototypes.T
                best = cosines.argmax(axis=1)
                names += [languages[b] if f else UNDETERMINED for b, f in zip(best, found)]
                scores.append(np.where(found, cosines.max(axis=1).clip(0, 1), 0.0))
            return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else []})

        # Spark repeats a deterministic function for each use of its result.
        return classify.asNondeterministic()(text)


def _language_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for step in _steps(batch["text"]):
            part = batch.iloc[step]
            vectors, found = text_vectors(part["text"].tolist())
            for lang in part["lang"].unique():
                chosen = vectors[(part["lang"] == lang).to_numpy() & found]
                if len(chosen):
                    sums[lang] = sums.get(lang, 0) + chosen.sum(axis=0, dtype=np.float64)
    for lang, vector in sums.items():
        yield pd.DataFrame({"lang": lang, "dimension": np.arange(DIMENSIONS), "total": vector})


def _chosen_hashes(texts: int, wanted: int) -> int:
    """How many of the hash values choose about `wanted` of so many texts; never none."""
    return max(1, wanted * _BUCKETS // texts)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Prototypes from rows with a text and a language; rows lacking either are ignored.

    Copies of a text count once. Of a language with more than `texts_per_language` texts, about that
    many are used, chosen by a hash of the text. The number of texts in each language comes to the
    driver, as the model does.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    digest = F.xxhash64("text")
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", digest).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    bounds = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, _chosen_hashes(n, texts_per_language))])
    chosen = rows.where(F.pmod(digest, F.lit(_BUCKETS)) < bounds[F.col("lang")]).distinct()
    # The chosen texts are small but take long, so they are spread over all cores.
    chosen = chosen.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    sums = chosen.mapInPandas(_language_sums, "lang string, dimension int, total double")
    table = sums.groupBy("lang", "dimension").agg(F.sum("total").alias("total")).toPandas()
    if table.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    wide = table.pivot(index="lang", columns="dimension", values="total").sort_index()
    vectors = wide.to_numpy()
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return LanguageModel(wide.index.tolist(), vectors.astype(np.float32))
