"""Prepare a text corpus for training: each stage reads what the one before it kept.

    python corpus_pipeline.py FOLDER OUTPUT

reads `documents` and `benchmark` in FOLDER and writes the encoded corpus to OUTPUT.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import decontaminate
from starmart.llm.language_id import UNDETERMINED, learn
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.pseudonyms import pseudonymize
from starmart.llm.queries import pseudonym_key, tokenizer
from starmart.llm.scratch import Scratch
from starmart.sources.inputs import read_parquet_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and correct `lang` to what the text shows.

    If no document tells its language, there is nothing to correct by, and `lang` stays.
    """
    model = learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", model.predict(F.col("text")))
    return found.where(F.col("found.lang_pred") != UNDETERMINED).withColumn("lang", F.col("found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates(docs).where("kept").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate(docs, read_parquet_table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and count characters anew."""
    return pseudonymize(docs, pseudonym_key()).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    ids = tokenizer(spark).encode(F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


#: Why documents go in a stage.
REASONS = {
    "language": "no letter in the text",
    "near-duplicates": "near copy of a document that stays",
    "benchmark leaks": "holds a passage of a benchmark item",
}


def run_stages(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """The documents and what each stage made of them, written, so a lost executor costs one stage at most."""
    scratch = Scratch(spark, "corpus")
    results = [read_parquet_table(spark, sf_dir, "documents")]
    for _, stage in STAGES:
        results.append(scratch.save(stage(spark, results[-1], sf_dir)))
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus."""
    return run_stages(spark, sf_dir)[-1]


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stage: documents and bytes that it was given and kept, and why the others went.

    Bytes are those of the texts in UTF-8, and four for each token once texts are encoded.
    """
    sizes = []
    for step, docs in enumerate(run_stages(spark, sf_dir)):
        size = F.octet_length("text") if "text" in docs.columns else 4 * F.col("n_tokens")
        total = F.coalesce(F.sum(size.cast("long")), F.lit(0))
        sizes.append(docs.agg(F.lit(step).alias("step"), F.count("*").alias("rows_kept"), total.alias("bytes_kept")))
    kept = reduce(DataFrame.unionByName, sizes)
    given = kept.select((F.col("step") + 1).alias("step"), F.col("rows_kept").alias("rows_in"), F.col("bytes_kept").alias("bytes_in"))
    names = spark.createDataFrame([(i, name, REASONS.get(name)) for i, (name, _) in enumerate(STAGES, 1)], "step int, stage string, reason string")
    dropped = F.col("rows_in") - F.col("rows_kept")
    return names.join(given, "step").join(kept, "step").select(
        "step", "stage", "rows_in", "rows_kept", "bytes_in", "bytes_kept", dropped.alias("rows_dropped"), F.when(dropped > 0, F.col("reason")).alias("reason"))


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
