"""Held-out accuracy of the language profiles, and texts without a language."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.language_id import _BUCKETS, _chosen_hashes, learn, letter_vectors, sequence_vectors
from starmart.llm.queries import document_languages


def test_sequences_differ_by_order():
    def code(s):
        return ord(s[0]) << 42 | ord(s[1]) << 21 | ord(s[2])

    vectors = sequence_vectors(np.array([code("abc"), code("acb"), code("abc")])).astype(int)
    assert (vectors[0] == vectors[2]).all()
    assert abs(vectors[0] @ vectors[1]) < 200
    assert set(np.unique(letter_vectors(np.array([97, 0x10FFFF])))) == {-1, 1}


def test_held_out_accuracy(spark, medium):
    found = document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"), F.count("*").alias("n")).first()
    assert right.n > 200 and right.share > 0.98


def test_odd_texts_have_defined_languages(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("no label here", None)]
    model = learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("\0\0",), ("und der",), ("the " * 200_000,)], "text string")
    found = [r.f for r in odd.select(model.predict(F.col("text")).alias("f")).collect()]
    assert [f.lang_pred for f in found] == ["und", "und", "und", "und", "de", "en"]
    assert all(0 <= f.score <= 1 for f in found) and found[0].score == 0


def test_copies_count_once(spark):
    rows = [("the cat and the dog", "en"), ("a bird in the tree", "en"), ("der hund und die katze", "de")]
    once, often = (learn(spark.createDataFrame(r, "text string, lang string"), texts_per_language=3) for r in (rows, [rows[0]] * 5000 + rows + [rows[2]] * 5000))
    assert once.languages == often.languages == ["de", "en"]
    assert np.allclose(once.prototypes, often.prototypes, atol=1e-6)


def test_nothing_to_learn_from(spark):
    model = learn(spark.createDataFrame([], "text string, lang string"))
    found = spark.createDataFrame([("words",)], "text string").select(model.predict(F.col("text")).alias("f")).first().f
    assert (found.lang_pred, found.score) == ("und", 0.0)


def test_languages_of_any_size_are_learned():
    assert _chosen_hashes(10**10, 4000) / _BUCKETS * 10**10 == pytest.approx(4000, rel=0.01)
    assert _chosen_hashes(10**20, 4000) == 1
