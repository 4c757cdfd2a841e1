"""Run each operator on a full table with production parameters and summarise the result as counts and digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.llm.bpe import ByteBpe, encode_and_decode
from sheafwork.llm.corpus import in_fold, read_table
from sheafwork.llm.decontamination import build_benchmark_ngrams, find_contamination
from sheafwork.llm.jaccard_join import near_duplicate_groups
from sheafwork.llm.language_id import identify_language, learn_profiles
from sheafwork.llm.language_model import fit_language_model, score_documents
from sheafwork.llm.neighbours import build_index, nearest_neighbours
from sheafwork.llm.pii import find_pii
from sheafwork.llm.pii_patterns import KINDS
from sheafwork.llm.pii_training import train_tagger, generate_weak_labels
from sheafwork.llm.suffix_dedup import remove_duplicate_substrings
from sheafwork.llm.token_store import read_tokens, write_tokens
from sheafwork.llm.warc import build_capture_index, read_warc, write_warc
from sheafwork.sources.scratch import create_scratch_folder


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def token_store(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, token count and checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    vocab_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_tokens(
        read_table(spark, folder, "documents"), store_dir, vocab_path, end_id=2
    )
    return read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded text."""
    bpe = ByteBpe.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encode_and_decode(read_table(spark, folder, "documents"), bpe).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files, read them back, and return each page's payload size, digest and record type."""
    pages = read_table(spark, folder, "pages")
    archive_dir = create_scratch_folder(spark, "archives")
    write_warc(pages, archive_dir)
    id_type = pages.schema["page_id"].dataType
    return build_capture_index(read_warc(spark, archive_dir)).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").cast(id_type).alias("refers_to"),
        "segments",
        "problem",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles learned on three quarters of the documents."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=4)
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of PII pattern matches, plus the combined pattern and tagger spans."""
    docs = read_table(spark, folder, "documents")
    return find_pii(docs, train_tagger(generate_weak_labels(docs))).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        _digest(_format_spans("pattern_spans"), ",").alias("base_sha256"),
        F.concat_ws(",", _format_spans("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model and a unigram baseline trained on six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _is_held_out(folds=7)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(folds=7),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    ngrams = build_benchmark_ngrams(read_table(spark, folder, "benchmark"))
    return find_contamination(read_table(spark, folder, "documents"), ngrams).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out(folds: int) -> Column:
    return in_fold(F.col("doc_id"), folds, 2).alias("held_out")


def _format_spans(spans_col: str) -> Column:
    return F.transform(
        spans_col,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )


def _digest(texts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, texts), 256)
