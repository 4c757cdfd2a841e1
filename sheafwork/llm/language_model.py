"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006) fitted by distributed Gibbs sampling.

The model uses the Chinese restaurant process representation. Each context word has a restaurant,
whose customers are the tokens that follow it and whose dishes are the distinct words among them.
Each table adds a customer to a shared parent restaurant, whose base distribution is uniform over
the vocabulary plus one unknown token. Every text ends with an end token, which also serves as the
context of its first word.

The model is partitioned, so no single task or machine holds all of it. Word pairs (bigrams) are
hash-partitioned into cells and words into buckets, and even a very frequent word or pair is
shuffled as one aggregated record. A Gibbs sweep resamples the table counts in every cell,
aggregates them by word, and resamples the parent.

Words and pairs are identified by the same 64-bit hashes during training and scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafwork.llm.arrays import (
    HASH_MULTIPLIER,
    iter_chunks,
    mix64,
    factorize_hashes,
    columns_to_numpy,
    lengths_to_offsets,
    segment_sums,
    slice_by_size,
    find_runs,
    sort_hashes,
    hash_words,
)
from sheafwork.llm.blocks import (
    BLOCK_SCHEMA,
    RecordCodec,
    bucket_count,
    assign_buckets,
    eager_shuffle_cleanup,
    map_chunks,
    shuffle_and_apply,
)
from sheafwork.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_keyed_bytes,
    restore_doc_id,
    total_text_bytes,
)
from sheafwork.llm.seating import (
    sample_opening_weights,
    sample_table_counts,
    log_stirling_numbers,
)
from sheafwork.sources.scratch import MaterializedResult, materialize

_END_TOKEN = np.uint64(0)
_BYTES_PER_WORD = 6
_CHUNK_BYTES = 8 << 20
# Bytes of text per tokenization batch, small enough that intermediate arrays fit in the CPU cache.
_CACHED_BYTES = 256 << 10
# The cell count above which cells grow in size as well as in number, and the maximum size multiplier.
_MANY_CELLS, _MOST_GROWTH = 256, 4

# Records stored and shuffled during training. A pair that occurs once always has one table, so it needs no sampling.
# During the sweeps, a word is identified by its index within a cell, or by its index within its bucket ("seat").
_PAIR_COUNTS = RecordCodec("counted", {"context": "u8", "word": "u8", "count": "u4"})
_DISHES = RecordCodec("dishes", {"context": "i4", "word": "i4", "count": "u8"})
_DISH_KEYS = RecordCodec("dish keys", {"packed_keys": "u8", "count": "u8"})
_SINGLETONS = RecordCodec("singles", {"packed_keys": "u8"})
_WORDS = RecordCodec(
    "words", {"word": "u8", "count": "i8", "as_context": "i8", "as_dish": "i8"}
)
_INITIAL_TABLE_COUNTS = RecordCodec(
    "first tallies", {"word": "u8", "as_context": "u4", "as_dish": "u4"}
)
_TABLE_COUNTS = RecordCodec(
    "tallies", {"seat": "i4", "as_context": "i8", "as_dish": "i8"}
)
_WEIGHTS = RecordCodec("weights", {"seat": "i4", "opening": "f4", "dish": "f4"})
_TABLES = RecordCodec("tables", {"tables": "u8"})
_PARENT = RecordCodec("parent", {"as_context": "f4", "seated": "f4"})
_TOTALS = RecordCodec(
    "totals", {"tokens": ">u8", "words": ">u8", "customers": ">u8", "tables": ">u8"}
)
# Records of the fitted model. Predictions hold the back-off weight and parent probability per word and sample.
_PAIRS = RecordCodec("pairs", {"packed_keys": "u8", "seated": "f4"})
_VOCABULARY = RecordCodec("vocabulary", {"word": "u8", "count": "u8"})
_PREDICTIONS = RecordCodec("predictions", {"back_off": "f4", "parent": "f4"})
# Records used for scoring: lookup requests, per-chunk state, and responses, which arrive in request order.
_WORD_LOOKUPS = RecordCodec("asked words", {"word": "u8"})
_PAIR_LOOKUPS = RecordCodec("asked pairs", {"key": "u8"})
_DOCUMENTS = RecordCodec("documents", {"place": "i8", "has_id": "?", "length": "i8"})
_TOKENS = RecordCodec("tokens", {"packed": "u1"})
_COUNTS = RecordCodec("counts", {"count": "u8"})
_SEATED = RecordCodec("seated", {"seated": "f4"})
_SCORES_SCHEMA = "place long, has_id boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for the context and parent restaurants, and the number of burn-in sweeps and retained samples."""

    discount: float = 0.85
    strength: float = 5.0
    parent_discount: float = 0.7
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        discounts = (self.discount, self.parent_discount)
        strengths = (self.strength, self.parent_strength)
        if (
            not 0 < min(discounts) <= max(discounts) < 1
            or min(strengths) <= 0
            or self.samples < 1
        ):
            raise ValueError(
                "discounts lie between 0 and 1, strengths are positive, and one sample is needed"
            )


@dataclass(frozen=True)
class _PartitionLayout:
    """Numbering of shuffle targets: pair partitions (cells) first, then word partitions (buckets)."""

    cells: int
    buckets: int

    @classmethod
    def grown(cls, cells: int, buckets: int) -> _PartitionLayout:
        """Create a layout with fewer, larger partitions at scale, since every cell emits a block per bucket."""
        growth_factor = min(max(1, math.sqrt(cells / _MANY_CELLS)), _MOST_GROWTH)
        return cls(math.ceil(cells / growth_factor), math.ceil(buckets / growth_factor))

    def cell(self, pair_keys: np.ndarray) -> np.ndarray:
        return assign_buckets(pair_keys, self.cells)

    def bucket(self, words: np.ndarray) -> np.ndarray:
        return self.cells + assign_buckets(words, self.buckets)


@dataclass(frozen=True)
class LanguageModel:
    """A materialized model with its counts of training ``tokens`` and distinct ``words``, including the end token."""

    blocks: DataFrame
    layout: _PartitionLayout
    tokens: int
    words: int
    discount: float
    strength: float
    unknown_word: list[float]


def fit_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 3,
) -> LanguageModel:
    """Fit the model on all tokens by Gibbs sampling, keeping the samples drawn after burn-in.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Null texts are treated as empty,
    and duplicate rows are counted each time. Counts are not pruned. Empty input gives an empty
    vocabulary. The samples depend only on the seed, the rows and the number of shuffle partitions.

    Args:
        passes: Number of sequential passes used to count pairs. More passes reduce peak scratch
            space without changing the result.
    """
    spark = docs.sparkSession
    estimated_tokens = total_text_bytes(docs, text_col) / _BYTES_PER_WORD
    layout = _PartitionLayout.grown(
        bucket_count(spark, estimated_tokens), bucket_count(spark, estimated_tokens / 4)
    )
    texts_df = to_keyed_bytes(docs, id_col, text_col)
    with eager_shuffle_cleanup(spark):
        partial_counts = []
        for part in range(passes):
            # The sums don't depend on how a task chunks its texts, so no sort is needed.
            pairs_df = texts_df.select("text").mapInArrow(
                partial(_count_pairs, layout, part, passes), BLOCK_SCHEMA
            )
            partial_counts.append(
                MaterializedResult(
                    shuffle_and_apply(
                        shuffle_and_apply(pairs_df, partial(_init_cell, layout)),
                        _aggregate_word_counts,
                    )
                )
            )
        counts_df = reduce(DataFrame.union, (part.rows for part in partial_counts))
        word_counts = MaterializedResult(
            shuffle_and_apply(
                _filter_by_kind(counts_df, _WORDS), _aggregate_word_counts
            )
        )
        samples = _run_sampler(counts_df, word_counts.rows, layout, sampler)

        totals = [sample.measured for sample in samples]
        scales = [
            1 / (sampler.parent_strength + total["customers"]) for total in totals
        ]
        unknown_word = [
            scale
            * (sampler.parent_strength + sampler.parent_discount * total["tables"])
            / (total["words"] + 1)
            for scale, total in zip(scales, totals)
        ]
        sample_dfs = (
            _filter_by_kind(sample.rows, _TABLES, _PARENT) for sample in samples
        )
        combined_df = reduce(
            DataFrame.union,
            sample_dfs,
            _filter_by_kind(counts_df, _DISH_KEYS).union(word_counts.rows),
        )
        averaged_df = shuffle_and_apply(
            combined_df,
            partial(_average_samples, layout, sampler, scales, unknown_word),
        )
        blocks = materialize(averaged_df.union(_filter_by_kind(counts_df, _SINGLETONS)))
    for intermediate in (*partial_counts, word_counts, *samples):
        intermediate.release()
    sizes = totals[0]["tokens"], totals[0]["words"]
    return LanguageModel(
        blocks, layout, *sizes, sampler.discount, sampler.strength, unknown_word
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text, with each token's probability averaged over the
    samples. ``base_score`` is the same under a unigram model with add-one smoothing. A null or empty
    text contains only the end token. Rows are scored independently, regardless of id, and other
    columns are ignored. The documents are split across ``passes`` sequential passes.
    """
    texts_df = to_keyed_bytes(docs, id_col, text_col)
    layout = model.layout
    scored_dfs = []
    with eager_shuffle_cleanup(docs.sparkSession):
        for part in range(passes):
            part_df = texts_df.filter(
                F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), passes) == part
            )
            lookups_df = map_chunks(
                part_df, _CHUNK_BYTES, partial(_emit_lookups, layout)
            )
            resolve_lookups = partial(
                _resolve_lookups, layout, model.discount, model.unknown_word
            )
            responses_df = shuffle_and_apply(
                lookups_df.union(model.blocks), resolve_lookups
            )
            score_chunk = partial(
                _score_chunk, model.tokens + model.words + 1, model.strength
            )
            scored_dfs.append(
                materialize(
                    shuffle_and_apply(responses_df, score_chunk, _SCORES_SCHEMA)
                )
            )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    result_df = reduce(DataFrame.union, scored_dfs)
    return result_df.select(
        restore_doc_id(), "n_tokens", "n_known", "base_score", "score", perplexity
    )


def _run_sampler(
    counts_df: DataFrame,
    words: DataFrame,
    layout: _PartitionLayout,
    sampler: SamplerConfig,
) -> list[MaterializedResult]:
    """Run the Gibbs sampler, starting from one table per dish.

    Each sweep is materialized, so losing an executor only reruns that executor's tasks.
    """
    stirling = log_stirling_numbers(sampler.discount)
    parent_stirling = log_stirling_numbers(sampler.parent_discount)
    total_exprs = {name: _TOTALS.total(name) for name in _TOTALS.fields}
    rng = np.random.default_rng(sampler.seed)
    states = []
    table_counts_df = _filter_by_kind(counts_df, _INITIAL_TABLE_COUNTS)
    parent_weight = sampler.parent_discount
    for sweep in range(sampler.burn_in + sampler.samples + 1):
        resample_parent = partial(
            _resample_parent, layout, sampler, sweep, parent_stirling, parent_weight
        )
        states.append(
            MaterializedResult(
                shuffle_and_apply(table_counts_df.union(words), resample_parent),
                **total_exprs,
            )
        )
        if len(states) > sampler.samples:
            states.pop(0).release()

        totals = states[-1].measured
        opening_weight = sample_opening_weights(
            totals["tables"], sampler.parent_discount, sampler.parent_strength, rng
        )
        parent_weight = opening_weight / (totals["words"] + 1)
        scale = 1 / (sampler.parent_strength + totals["customers"])
        resample_cell = partial(
            _resample_cell, layout, sampler, sweep + 1, stirling, scale
        )
        table_counts_df = shuffle_and_apply(
            _filter_by_kind(states[-1].rows, _WEIGHTS).union(
                _filter_by_kind(counts_df, _DISHES)
            ),
            resample_cell,
        )
    return states


def _filter_by_kind(blocks: DataFrame, *codecs: RecordCodec) -> DataFrame:
    return blocks.filter(F.col("kind").isin([codec.kind for codec in codecs]))


def _tokenize_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token hashes and per-text token counts in small batches.

    A token's context is the previous token, wrapping around at the start of the batch.
    """
    for batch_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, _CACHED_BYTES
    ):
        hashes, lengths = hash_words(texts[batch_slice])
        yield np.insert(
            hashes, lengths_to_offsets(lengths)[1:], _END_TOKEN
        ), lengths + 1


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts * HASH_MULTIPLIER + words)


def _pack_keys(keys: np.ndarray) -> np.ndarray:
    """Losslessly delta-encode and byte-shuffle all keys of a cell, so that sorted keys compress well."""
    return (
        np.diff(keys, prepend=np.uint64(0))
        .view(np.uint8)
        .reshape(-1, 8)
        .T.ravel()
        .view(np.uint64)
    )


def _unpack_keys(packed: np.ndarray) -> np.ndarray:
    return np.cumsum(packed.view(np.uint8).reshape(8, -1).T.ravel().view(np.uint64))


def _sum_by_index(
    size: int, places: np.ndarray, values: np.ndarray | None = None
) -> np.ndarray:
    """Sum ``values`` into ``size`` bins indexed by ``places``, or count occurrences if ``values`` is omitted."""
    return np.bincount(places, values, size).astype(np.int64, copy=False)


def _count_pairs(
    layout: _PartitionLayout, part: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cell_in_part = np.arange(layout.cells) % parts == part
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        pair_batches = []
        for words, _ in _tokenize_batches(chunk["text"]):
            contexts = np.roll(words, 1)
            keys = _pair_keys(contexts, words)
            selected_idx = np.flatnonzero(cell_in_part.take(layout.cell(keys)))
            pair_batches.append(
                (
                    keys.take(selected_idx),
                    contexts.take(selected_idx),
                    words.take(selected_idx),
                )
            )
        keys, contexts, words = map(np.concatenate, zip(*pair_batches))
        keys, order = sort_hashes(keys)
        starts, counts = find_runs(keys)
        if len(first_idx := order[starts]):
            yield _PAIR_COUNTS.pack(
                layout.cell(keys[starts]),
                0,
                context=contexts[first_idx],
                word=words[first_idx],
                count=counts,
            )


def _init_cell(
    layout: _PartitionLayout, cell: int, blocks: pa.Table
) -> Iterator[pa.RecordBatch]:
    pairs = _PAIR_COUNTS.unpack(blocks)
    keys, order = sort_hashes(_pair_keys(pairs.context, pairs.word))
    starts, _ = find_runs(keys)
    keys = keys[starts]
    first_idx = order[starts]
    counts = np.add.reduceat(pairs.count[order], starts, dtype=np.int64)
    words, codes = factorize_hashes(
        np.append(pairs.context[first_idx], pairs.word[first_idx])
    )
    (context_idx, word_idx), sum_by_word = codes.reshape(2, -1), partial(
        _sum_by_index, len(words)
    )
    singleton_idx = np.flatnonzero(counts == 1)
    repeated_idx = np.flatnonzero(counts > 1)
    yield _SINGLETONS.pack(cell, cell, packed_keys=_pack_keys(keys[singleton_idx]))
    yield _DISH_KEYS.pack(
        cell,
        cell,
        packed_keys=_pack_keys(keys[repeated_idx]),
        count=counts[repeated_idx],
    )
    word_counts = sum_by_word(word_idx, counts)
    as_context = sum_by_word(context_idx[singleton_idx])
    as_dish = sum_by_word(word_idx[singleton_idx])
    yield _WORDS.pack(
        layout.bucket(words),
        cell,
        word=words,
        count=word_counts,
        as_context=as_context,
        as_dish=as_dish,
    )

    context_idx = context_idx[repeated_idx]
    word_idx = word_idx[repeated_idx]
    as_context = sum_by_word(context_idx)
    as_dish = sum_by_word(word_idx)
    is_used = as_context + as_dish > 0
    compact_idx = np.cumsum(is_used) - 1
    words = words[is_used]
    yield _DISHES.pack(
        cell,
        cell,
        context=compact_idx[context_idx],
        word=compact_idx[word_idx],
        count=counts[repeated_idx],
    )
    yield _INITIAL_TABLE_COUNTS.pack(
        layout.bucket(words),
        cell,
        word=words,
        as_context=as_context[is_used],
        as_dish=as_dish[is_used],
    )


def _aggregate_word_counts(target: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sum each word's occurrences and its table counts from singleton pairs, as context and as dish."""
    yield from blocks.filter(pc.not_equal(blocks["kind"], _WORDS.kind)).to_batches()
    partial_counts = _WORDS.unpack(blocks)
    words, word_idx = factorize_hashes(partial_counts.word)
    sums = {
        name: _sum_by_index(len(words), word_idx, getattr(partial_counts, name))
        for name in ("count", "as_context", "as_dish")
    }
    yield _WORDS.pack(target, target, word=words, **sums)


def _resample_parent(
    layout: _PartitionLayout,
    sampler: SamplerConfig,
    sweep: int,
    stirling: np.ndarray,
    weight: float,
    target: int,
    blocks: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Resample the parent table counts for a bucket's words, and send new-table weights to the cells."""
    if target < layout.cells:
        yield from blocks.to_batches()
        return
    rng = np.random.default_rng([sampler.seed, sweep, target])
    vocab = _WORDS.unpack(blocks)
    table_counts = (_TABLE_COUNTS if sweep else _INITIAL_TABLE_COUNTS).unpack(blocks)
    words, counts = vocab.word, vocab.count
    word_idx = (
        table_counts.seat if sweep else _find_hash_indices(words, table_counts.word)
    )
    as_context = vocab.as_context + _sum_by_index(
        len(words), word_idx, table_counts.as_context
    )
    customers = vocab.as_dish + _sum_by_index(
        len(words), word_idx, table_counts.as_dish
    )
    tables = sample_table_counts(customers, np.full(len(words), weight), stirling, rng)
    discounted_counts = customers - sampler.parent_discount * tables

    opening_weights = sample_opening_weights(
        as_context, sampler.discount, sampler.strength, rng
    )
    dish_weights = rng.gamma(discounted_counts) + weight
    yield _WEIGHTS.pack(
        table_counts.sender,
        target,
        seat=word_idx,
        opening=opening_weights.take(word_idx),
        dish=dish_weights.take(word_idx),
    )
    yield _PARENT.pack(target, sweep, as_context=as_context, seated=discounted_counts)
    yield _TOTALS.pack(
        target,
        sweep,
        tokens=[counts.sum()],
        words=[len(words)],
        customers=[customers.sum()],
        tables=[tables.sum()],
    )


def _resample_cell(
    layout: _PartitionLayout,
    sampler: SamplerConfig,
    sweep: int,
    stirling: np.ndarray,
    scale: float,
    cell: int,
    blocks: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Resample each dish's table count in a cell, given its context's new-table weight and its parent probability."""
    dishes = _DISHES.unpack(blocks)
    weights = _WEIGHTS.unpack(blocks)
    opening_weights = weights.opening.take(dishes.context)
    dish_weights = weights.dish.take(dishes.word)
    rng = np.random.default_rng([sampler.seed, sweep, cell])
    tables = sample_table_counts(
        dishes.count, opening_weights * (scale * dish_weights), stirling, rng
    )
    if sweep > sampler.burn_in:
        yield _TABLES.pack(cell, sweep, tables=tables)
    as_context, as_dish = (
        _sum_by_index(len(weights.seat), indices, tables)
        for indices in (dishes.context, dishes.word)
    )
    yield _TABLE_COUNTS.pack(
        weights.sender, cell, seat=weights.seat, as_context=as_context, as_dish=as_dish
    )


def _average_samples(
    layout: _PartitionLayout,
    sampler: SamplerConfig,
    scales: list[float],
    unknown_word: list[float],
    target: int,
    blocks: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Reduce the samples to the terms of the predictive probability."""
    if target < layout.cells:
        dishes = _DISH_KEYS.unpack(blocks)
        discounted_counts = dishes.count - sampler.discount * _TABLES.unpack(
            blocks
        ).tables.reshape(sampler.samples, -1).mean(0)
        yield _PAIRS.pack(
            target, target, packed_keys=dishes.packed_keys, seated=discounted_counts
        )
        return
    vocab = _WORDS.unpack(blocks)
    samples = _PARENT.unpack(blocks)
    words, counts = vocab.word, vocab.count
    tables, discounted_counts = (
        values.reshape(sampler.samples, -1).T
        for values in (samples.as_context, samples.seated)
    )
    back_off = (sampler.strength + sampler.discount * tables) / (
        sampler.strength + counts[:, None]
    )
    yield _VOCABULARY.pack(target, target, word=words, count=counts)
    yield _PREDICTIONS.pack(
        target,
        target,
        back_off=back_off.ravel(),
        parent=(discounted_counts * scales + unknown_word).ravel(),
    )


def _emit_lookups(
    layout: _PartitionLayout, chunk_id: int, chunk: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    tokens, lengths = map(np.concatenate, zip(*_tokenize_batches(chunk["text"])))
    words, word_idx = factorize_hashes(tokens)
    pair_keys = np.sort(_pair_keys(np.roll(tokens, 1), tokens))
    pair_keys = pair_keys[find_runs(pair_keys)[0]]
    yield _WORD_LOOKUPS.pack(layout.bucket(words), chunk_id, word=words)
    yield _PAIR_LOOKUPS.pack(layout.cell(pair_keys), chunk_id, key=pair_keys)

    doc_keys, has_id = columns_to_numpy(chunk, "place", "has_id")
    packed = np.frombuffer(pa.compress(word_idx.tobytes(), "zstd"), np.uint8)
    yield _WORD_LOOKUPS.pack(chunk_id, chunk_id, word=words)
    yield _TOKENS.pack(chunk_id, chunk_id, packed=packed)
    yield _DOCUMENTS.pack(
        chunk_id, chunk_id, place=doc_keys, has_id=has_id, length=lengths
    )


def _find_hash_indices(
    sorted_hashes: np.ndarray, query_hashes: np.ndarray
) -> np.ndarray:
    """Return each query hash's index in the ascending ``sorted_hashes``, or ``len(sorted_hashes)`` if it is missing."""
    indices = np.full(len(query_hashes), len(sorted_hashes))
    if len(sorted_hashes):
        query_hashes, order = sort_hashes(query_hashes)
        positions = np.searchsorted(sorted_hashes, query_hashes)
        indices[order] = np.where(
            sorted_hashes.take(positions, mode="clip") == query_hashes,
            positions,
            len(sorted_hashes),
        )
    return indices


def _resolve_lookups(
    layout: _PartitionLayout,
    discount: float,
    unknown_word: list[float],
    target: int,
    blocks: pa.Table,
) -> Iterator[pa.RecordBatch]:
    if target < layout.cells:
        pairs, singletons, lookups = (
            codec.unpack(blocks) for codec in (_PAIRS, _SINGLETONS, _PAIR_LOOKUPS)
        )
        discounted_counts = np.append(pairs.seated, 0)[
            _find_hash_indices(_unpack_keys(pairs.packed_keys), lookups.key)
        ]
        discounted_counts[
            _find_hash_indices(_unpack_keys(singletons.packed_keys), lookups.key)
            < len(singletons.packed_keys)
        ] = (1 - discount)
        yield _SEATED.pack(lookups.sender, target, seated=discounted_counts)
    elif target < layout.cells + layout.buckets:
        vocab, predictions, lookups = (
            codec.unpack(blocks) for codec in (_VOCABULARY, _PREDICTIONS, _WORD_LOOKUPS)
        )
        word_idx = _find_hash_indices(vocab.word, lookups.word)
        num_samples = len(unknown_word)
        back_off = np.append(predictions.back_off, np.ones(num_samples)).reshape(
            -1, num_samples
        )[word_idx]
        parent_probs = np.append(predictions.parent, unknown_word).reshape(
            -1, num_samples
        )[word_idx]
        yield _COUNTS.pack(
            lookups.sender, target, count=np.append(vocab.count, np.uint64(0))[word_idx]
        )
        yield _PREDICTIONS.pack(
            lookups.sender.repeat(num_samples),
            target,
            back_off=back_off.ravel(),
            parent=parent_probs.ravel(),
        )
    else:
        yield from blocks.to_batches()


def _score_chunk(
    add_one_total: int, strength: float, _: int, blocks: pa.Table
) -> Iterator[pa.RecordBatch]:
    docs = _DOCUMENTS.unpack(blocks)
    words = _WORD_LOOKUPS.unpack(blocks).word
    word_idx = np.frombuffer(
        pa.decompress(_TOKENS.unpack(blocks).packed, 4 * docs.length.sum(), "zstd"),
        np.int32,
    )
    context_idx = np.roll(word_idx, 1)
    counts = _COUNTS.unpack(blocks).count
    predictions = _PREDICTIONS.unpack(blocks)
    pair_idx = factorize_hashes(
        _pair_keys(words.take(context_idx), words.take(word_idx))
    )[1]

    back_off, parent_probs = (
        values.reshape(len(words), -1)
        for values in (predictions.back_off, predictions.parent)
    )
    bigram_term = (
        _SEATED.unpack(blocks).seated[pair_idx] / (strength + counts)[context_idx]
    )
    back_off_term = (
        np.einsum(
            "ts,ts->t",
            back_off.take(context_idx, axis=0),
            parent_probs.take(word_idx, axis=0),
        )
        / back_off.shape[1]
    )
    yield pa.record_batch(
        {
            "place": docs.place,
            "has_id": docs.has_id,
            "n_tokens": docs.length,
            "n_known": segment_sums(
                (counts > 0).astype(np.int64)[word_idx], docs.length
            ),
            "base_score": segment_sums(
                np.log10((counts + 1) / add_one_total)[word_idx], docs.length
            ),
            "score": segment_sums(np.log10(bigram_term + back_off_term), docs.length),
        }
    )
