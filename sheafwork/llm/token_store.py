"""Store a tokenised corpus as directly addressable codes (DACs), with random access to every token.

A store is a folder with ``shards/*.dac``, which hold whole documents sorted by ascending id, and
the Parquet table ``index``, which records each shard's token offset in the corpus. The index is
written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheafwork.llm.arrays import (
    binary_array,
    iter_chunks,
    columns_to_numpy,
    lengths_to_offsets,
    slice_by_size,
    find_runs,
)
from sheafwork.llm.corpus import (
    DOC_KEY_COLUMNS,
    quoted_col,
    document_key,
    total_text_bytes,
    text_or_empty,
)
from sheafwork.llm.dac import DEFAULT_WIDTHS, CodeFileReader, write_codes
from sheafwork.llm.files import require_empty_folder, new_file, open_file
from sheafwork.llm.fragments import CHUNK_BYTES, FragmentCache
from sheafwork.sources.folders import Folder
from sheafwork.sources.scratch import MaterializedResult

_POSITION_BITS = 22


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_tokens_as_text: bool = False,
    shard_tokens: int = 4 << 20,
    task_bytes: int = 48 << 20,
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> None:
    """Tokenise each document in full, append ``end_id``, and write a store to a new or empty folder.

    Null text is treated as empty and yields only the end token. Rows are not deduplicated; rows
    with the same id are stored consecutively, and null ids sort last. Other columns are ignored.
    Empty input produces a store with no shards.

    Args:
        tokenizer_file: Path to a ``tokenizers`` definition file. Only the driver needs access to it.
        special_tokens_as_text: Encode special token strings in the input as ordinary text.
        shard_tokens: Roll over to a new shard once the current one reaches this many tokens.
        task_bytes: Target bytes of text per task. The text is shuffled once, to range-partition it by id.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    folder_uri = require_empty_folder(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        chunks = _tokenize_batches(batches, definition, end_id, special_tokens_as_text)
        for shard_idx, (token_ids, lengths, doc_ids, has_id) in enumerate(
            _coalesce_chunks(chunks, shard_tokens)
        ):
            shard_name = f"{partition_id:07d}-{shard_idx:05d}.dac"
            with new_file(f"{folder_uri}/shards/{shard_name}") as stream:
                write_codes(
                    stream,
                    token_ids,
                    {
                        "doc_id": doc_ids,
                        "has_id": has_id,
                        "offset": lengths_to_offsets(lengths),
                    },
                    widths,
                )
            yield pa.record_batch(
                {
                    "shard": [shard_name],
                    "part": [partition_id],
                    "before": [token_offset],
                    "n_tokens": [len(token_ids)],
                }
            )
            token_offset += len(token_ids)

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_text_bytes(docs, text_col) / task_bytes),
    )
    shards = MaterializedResult(
        docs.select(
            *document_key(id_col, text_col),
            quoted_col(id_col).isNotNull().alias("has_id"),
            F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
            # Salt the range key so that duplicates of one row can be split across partitions.
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(num_partitions, *DOC_KEY_COLUMNS, "origin")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(write_shards, "shard string, part long, before long, n_tokens long")
    )
    # This window is the only unpartitioned step, and it processes just one row per task.
    partitions = shards.rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier"),
    )
    index = shards.rows.join(partitions, "part").selectExpr(
        "shard", "earlier + before AS start", "n_tokens"
    )
    index.write.parquet(f"{folder}/index")
    shards.release()


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, the layout that training loaders memory-map.
    """
    shards_uri = f"{Folder(spark, folder).uri()}/shards"

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{shards_uri}/{entry['shard']}") as file:
                reader = CodeFileReader(file)
                token_ids, offsets = reader.all().astype(
                    "<u4", copy=False
                ), reader.array("offset")
                doc_ids = pa.array(reader.array("doc_id"), mask=~reader.array("has_id"))
            for row_slice in slice_by_size(np.diff(offsets), CHUNK_BYTES // 4):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": binary_array(
                            token_ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                        ),
                    }
                )

    index = spark.read.parquet(f"{folder}/index")
    return index.repartition(max(1, index.count() // 4)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(
    positions: DataFrame, folder: str, position_col: str = "position"
) -> DataFrame:
    """Look up the ``token`` at each corpus ``position`` without decoding any other tokens.

    Null and out-of-range positions are dropped. Duplicate positions return one row per occurrence.
    """
    spark = positions.sparkSession
    shards_uri = f"{Folder(spark, folder).uri()}/shards"

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_positions, shard_starts = columns_to_numpy(batch, "position", "start")
            for run_start, run_length in zip(*find_runs(shard_starts)):
                run_positions = batch_positions[run_start : run_start + run_length]
                with open_file(f"{shards_uri}/{batch['shard'][run_start]}") as file:
                    tokens = CodeFileReader(file).at(
                        run_positions - shard_starts[run_start]
                    )
                yield pa.record_batch(
                    {"position": run_positions, "token": tokens.astype(np.int64)}
                )

    buckets_expr = f"sequence(shiftright(start, {_POSITION_BITS}), shiftright(start + n_tokens, {_POSITION_BITS}))"
    index = spark.read.parquet(f"{folder}/index").selectExpr(
        "*", f"explode({buckets_expr}) AS stretch"
    )
    return (
        positions.select(quoted_col(position_col).cast("long").alias("position"))
        .join(index, F.shiftright("position", _POSITION_BITS) == F.col("stretch"))
        .filter("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
        .mapInArrow(lookup_batches, "position long, token long")
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    special_tokens_as_text: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's concatenated token ids, plus the token count, ``place`` and ``has_id`` of each document."""
    tokenizer = _get_cached_tokenizer(definition, special_tokens_as_text)
    cache = FragmentCache(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        no_split_mask = np.full(len(chunk), not _splits_like_byte_level_bpe(tokenizer))
        for added_token in tokenizer.get_added_tokens_decoder().values():
            no_split_mask |= pc.match_substring(
                chunk["text"], added_token.content
            ).to_numpy(zero_copy_only=False)
        token_lists = cache.encode(chunk["text"], no_split_mask)
        offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(
            token_lists.values.to_numpy().view(np.uint32), offsets[1:], end_id
        )
        yield token_ids, np.diff(offsets) + 1, *columns_to_numpy(
            chunk, "place", "has_id"
        )


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str, special_tokens_as_text: bool) -> Tokenizer:
    """Return a tokenizer shared by all tasks in the process, because every load leaks memory."""
    # Each task has one core. By default the library starts one thread per machine core, each with its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_tokens_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_like_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    expected_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        expected_config.items()
        <= json.loads(tokenizer.pre_tokenizer.__getstate__()).items()
    )


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]], tokens: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks into groups of at least ``tokens`` tokens; the last group may be smaller."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(token_ids) for token_ids, *_ in buffer) >= tokens:
            merged, buffer = [np.concatenate(arrays) for arrays in zip(*buffer)], []
            yield merged
    if buffer:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]
