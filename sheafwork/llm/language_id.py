"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafwork.llm.arrays import iter_chunks, sum_by_key
from sheafwork.llm.corpus import quoted_col, text_or_empty, with_struct_fields

UNDETERMINED = "und"
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_SLICE_SIZE = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language, in descending order of frequency."""

    grams: Mapping[str, Sequence[str]]
    size: int


def learn_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    size: int = 1000,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Count the n-grams of all labelled documents and keep the ``size`` most frequent per language.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken by n-gram length, then by code point. Counts are pre-aggregated before the
    shuffle, so a dominant language does not cause skew. Raises ``ValueError`` if there are more than
    ``max_languages`` labels, which bounds the data collected to the driver and sent to the tasks.
    """
    labelled_df = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    ).filter("lang IS NOT NULL")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    rows = (
        labelled_df.mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} different values")
    return LanguageProfiles(
        {lang: [_decode_ngram(code) for code in codes] for lang, codes in rows}, size
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    document_grams: int = 300,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    N-grams are counted over the whole text, and the top ``document_grams`` are compared with each
    profile. The score is 1 if all ranks match the profile, and 0 if none of the n-grams appear in it.
    Ties are broken by language name. The result is ``und`` with score 0 if the text is null or has
    no letters, or if ``profiles`` is empty. Does not shuffle.
    """
    return with_struct_fields(
        docs,
        _predict_language(text_col, profiles, document_grams),
        ["lang_pred", "score"],
    )


def keep_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
    text_col: str = "text",
    document_grams: int = 300,
) -> DataFrame:
    """Filter to rows in one of ``languages`` (default: all profiled languages), leaving their columns unchanged.

    Drops undetermined texts and texts that score below ``min_score``, such as those in an unknown
    script. If ``profiles`` is empty, there is nothing to compare against, so every text that
    contains a letter is kept.
    """
    if not profiles.grams:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    allowed_langs = [
        lang
        for lang in (profiles.grams if languages is None else languages)
        if lang != UNDETERMINED
    ]
    scored_df = docs.select(
        F.struct("*").alias("row"),
        F.inline(F.array(_predict_language(text_col, profiles, document_grams))),
    )
    return scored_df.filter(
        F.col("lang_pred").isin(allowed_langs) & (F.col("score") >= min_score)
    ).select("row.*")


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, _SPACE)


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes and counts of within-word n-grams, padding each word with a space on both sides."""
    padded, totals = f" {text.lower()}  ", None
    for start in range(0, len(padded) - 2, _SLICE_SIZE):
        slice_bytes = padded[start : start + _SLICE_SIZE + 2].encode("utf-32-le")
        code_points = letter_table.take(np.frombuffer(slice_bytes, np.uint32)).astype(
            np.int64
        )
        unigrams = code_points[:-2]
        is_letter = code_points != _SPACE
        bigrams = unigrams << _CODE_POINT_BITS | code_points[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
        grams = np.concatenate(
            [
                unigrams[is_letter[:-2]],
                bigrams[is_letter[:-2] | is_letter[1:-1]],
                trigrams[is_letter[1:-1]],
            ]
        )
        slice_counts = np.unique(grams, return_counts=True)
        totals = (
            sum_by_key(*map(np.concatenate, zip(totals, slice_counts)))
            if totals
            else slice_counts
        )
    return totals


def _decode_ngram(code: int) -> str:
    return "".join(
        chr(code >> shift & (1 << _CODE_POINT_BITS) - 1)
        for shift in (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
    ).lstrip("\0")


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * position
        for position, char in enumerate(reversed(gram))
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for chunk in iter_chunks(batches, 8 << 20):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang)).to_pylist()
            grams, counts = _count_ngrams(" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "count": counts}
            )


def _predict_language(
    text_col: str, profiles: LanguageProfiles, document_grams: int
) -> Column:
    languages = sorted(profiles.grams)
    penalty = profiles.size
    encoded_profiles = [
        np.array([_encode_ngram(gram) for gram in profiles.grams[lang]], np.int64)
        for lang in languages
    ]

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _build_letter_table()
        vocab = np.unique(np.concatenate([*encoded_profiles, [np.iinfo(np.int64).max]]))
        ranks = np.full(
            (len(vocab), len(languages)), -penalty, np.min_scalar_type(-penalty)
        )
        for lang_idx, profile in enumerate(encoded_profiles):
            ranks[np.searchsorted(vocab, profile), lang_idx] = np.arange(len(profile))

        def classify_text(text: str) -> tuple[str, float]:
            grams, counts = _count_ngrams(text, letter_table)
            if not len(grams) or not languages:
                return UNDETERMINED, 0.0
            top_grams = grams[np.argsort(-counts, kind="stable")[:document_grams]]
            vocab_idx = np.searchsorted(vocab, top_grams)
            vocab_idx[vocab[vocab_idx] != top_grams] = -1
            distances = np.minimum(
                np.abs(ranks[vocab_idx] - np.arange(len(top_grams))[:, None]), penalty
            ).sum(axis=0)
            best_idx = distances.argmin()
            return languages[best_idx], 1 - distances[best_idx] / (
                penalty * len(top_grams)
            )

        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array([classify_text(text.as_py()) for text in texts], result_type)

    return predict_language_udf(F.make_valid_utf8(text_or_empty(text_col)))
