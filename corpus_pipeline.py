"""Preprocess a text corpus: filter by language, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the input tables. Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.llm.bpe import ByteBpe, encode_and_decode
from sheafwork.llm.corpus import read_table, text_or_empty
from sheafwork.llm.decontamination import build_benchmark_ngrams, drop_contaminated
from sheafwork.llm.jaccard_join import drop_near_duplicates
from sheafwork.llm.language_id import keep_languages, learn_profiles
from sheafwork.llm.pii import redact_pii
from sheafwork.llm.pii_training import train_tagger, generate_weak_labels
from sheafwork.llm.queries import resolve_tokenizer_path
from sheafwork.session import build_session
from sheafwork.sources.scratch import MaterializedResult


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in the corpus."""
    return keep_languages(docs, learn_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.75 on 5-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, build_benchmark_ngrams(read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, card numbers and phone numbers with their PII type, and recompute ``n_chars``."""
    redacted = redact_pii(docs, train_tagger(generate_weak_labels(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and a ``lossless`` round-trip flag."""
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    lossless = (F.col("decoded") == text_or_empty("text").cast("binary")).alias(
        "lossless"
    )
    return encode_and_decode(docs, bpe).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", lossless
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, keeping each result as Parquet until the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = MaterializedResult(stage(spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = materialized.rows, materialized
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
