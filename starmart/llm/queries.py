"""Corpus jobs over a folder of tables, each taking a SparkSession and the folder.

`documents` has `doc_id`, `text`, `lang` and `source`; `benchmark` has `item_id` and `text`;
`pages` has `page_id`, `url` and `html`; `embeddings` has `vec_id` and `embedding`;
`conversations` has `conv_id`, `turn`, `role` and `text`. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import ByteBPE
from starmart.llm.chat_format import format_conversations
from starmart.llm.decontamination import decontaminate
from starmart.llm.exact_search import nearest
from starmart.llm.hard_negatives import hard_negatives
from starmart.llm.language_id import learn
from starmart.llm.main_text import main_text
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.pseudonyms import pseudonymize
from starmart.llm.repeated_passages import remove_repeats
from starmart.llm.secret_scan import STRONG, find_secrets, written
from starmart.llm.sharding import assign_shards
from starmart.llm.token_alignment import TokenAlignment, score_links
from starmart.sources.inputs import read_parquet_table

#: Public vocabulary for many languages, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Vocabularies to align: a byte-level one and one of pieces.
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Environment variable with the secret key of the pseudonyms.
PSEUDONYM_KEY = "PSEUDONYM_KEY"


def tokenizer(spark: SparkSession) -> ByteBPE:
    return ByteBPE(spark, f"file://{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def pseudonym_key() -> str:
    """The key that PSEUDONYM_KEY holds. Without one, pseudonyms hide nothing from readers of this code."""
    return os.environ.get(PSEUDONYM_KEY, "unset")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; returns digests, so runs can be compared cheaply."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", tokenizer(spark).round_trip(F.col("text")).alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids.packed") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids.packed", 256).alias("ids_sha256"), F.sha2("ids.decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; `held_out` marks the rest."""
    docs = read_parquet_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    found = near_duplicates(read_parquet_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "class_size", "kept")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    found = pseudonymize(read_parquet_table(spark, folder, "documents"), pseudonym_key())
    return found.select("doc_id", "text", "pseudonyms")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of benchmark items, with those items."""
    docs, items = (read_parquet_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontaminate(docs.select("doc_id", "text"), items).where("contaminated").select("doc_id", "item_ids")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of the credentials in it."""
    found = find_secrets(read_parquet_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(written(F.col("secrets")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("secrets", "linked_secrets"))).alias("spans"))


def shards_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of near equal bytes."""
    placed = assign_shards(read_parquet_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = read_parquet_table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to each one whose id is divisible by 20."""
    return nearest(_whole_numbers(read_parquet_table(spark, folder, "embeddings"), 64), F.col("vec_id") % 20 == 0, 20)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any copy of a passage of 200 bytes that occurs twice."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    found = remove_repeats(docs, 200, keep_first=False)
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeated").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100.

    Labels of every seventh id are shifted first, which mixes the labels within a cluster.
    """
    vectors = _whole_numbers(read_parquet_table(spark, folder, "embeddings"), 256)
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how typical those links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    alignment = TokenAlignment(spark, *files)
    found = alignment.align(read_parquet_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = score_links(found.select("doc_id", "n_a", "n_b", digest, "links"), alignment.b_size)
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """The vectors whose components are all finite, scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation's turns with repaired roles, rendered for training."""
    return format_conversations(read_parquet_table(spark, folder, "conversations"))
