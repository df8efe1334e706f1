"""Token ids against the reference library for these rank files, and exact round trips."""

import hashlib
import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, Tokenizer
from starmart.llm.queries import token_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = ["", " ", "a", "x" * 5000, "ab" * 3000 + "\n\n", "It's  we'LL \t\n x", "日本語 😀😀 ½ é é‍", "a\x1cb\x85c  d<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(RANKS, "rb") as f:
        return Tokenizer(f.read())


@pytest.fixture(scope="module")
def expected(tokenizer):
    return tiktoken.Encoding("expected", pat_str=SPLIT_PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_of_odd_texts(tokenizer, expected, text):
    ids = next(tokenizer.encode([text])).tolist()
    assert ids == expected.encode_ordinary(text)
    assert tokenizer.decode(ids) == text.encode()


@settings(deadline=None, max_examples=300)
@given(st.text(max_size=60))
def test_ids_of_any_text(tokenizer, expected, text):
    assert next(tokenizer.encode([text])).tolist() == expected.encode_ordinary(text)


def test_columns_keep_null_and_repeated_rows(spark):
    bpe = ByteBPE(spark, f"file://{RANKS}")
    rows = spark.createDataFrame([(None,), ("",), ("über uns",), ("über uns",)], "text string")
    found = rows.select("text", bpe.encode(F.col("text")).alias("ids")).select("text", "ids", bpe.decode(F.col("ids")).alias("bytes")).collect()
    assert [bytes(r.bytes).decode() for r in found] == ["", "", "über uns", "über uns"]
    assert found[0].ids == [] and found[2].ids == found[3].ids
    assert rows.where("false").select(bpe.encode(F.col("text"))).count() == 0


def test_digests_of_documents(spark, tiny, expected):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    found = token_digests(spark, tiny).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = expected.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
