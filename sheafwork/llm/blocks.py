"""Shuffle large numbers of small records as packed blocks, as Spark's ALS does with ratings.

A Spark row costs about 40 bytes in a shuffle, several times the size of a hash and a count. Tasks
therefore pack all their records for one ``target`` into a single row in columnar form, and Spark groups
these rows by target. A target is either a hash bucket or a document chunk that results are routed back to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.llm.arrays import (
    binary_array,
    iter_chunks,
    to_values_and_offsets,
    list_array,
    lengths_to_offsets,
    find_runs,
)
from sheafwork.llm.corpus import DOC_KEY_COLUMNS
from sheafwork.sources.scratch import session_settings

BLOCK_SCHEMA = "kind string, target long, sender long, columns array<binary>"
_FEWEST_KEYS, _MOST_KEYS = 1 << 16, 1 << 19


@dataclass(frozen=True)
class RecordCodec:
    """Packs and unpacks one ``kind`` of record. ``fields`` maps each field name to its NumPy dtype."""

    kind: str
    fields: Mapping[str, str]

    def pack(
        self, targets: np.ndarray | int, sender: int, **values: np.ndarray
    ) -> pa.RecordBatch:
        """Pack each run of consecutive records with the same target into one block."""
        targets = np.broadcast_to(targets, len(next(iter(values.values()))))
        starts, lengths = find_runs(targets)
        num_fields = len(self.fields)
        num_blocks = len(starts)
        by_field = pa.concat_arrays(
            [
                binary_array(
                    np.asarray(values[name], dtype), lengths_to_offsets(lengths)
                )
                for name, dtype in self.fields.items()
            ]
        )
        by_block = by_field.take(
            np.arange(num_fields * num_blocks).reshape(num_fields, num_blocks).T.ravel()
        )
        return pa.record_batch(
            {
                "kind": pa.repeat(self.kind, num_blocks),
                "target": targets[starts].astype(np.int64),
                "sender": np.full(num_blocks, sender, np.int64),
                "columns": list_array(by_block, np.arange(num_blocks + 1) * num_fields),
            }
        )

    def unpack(self, blocks: pa.Table) -> SimpleNamespace:
        """Unpack the fields and ``sender`` of all records of this kind, ordered by sender, then packing order."""
        block_indices = (
            pc.indices_nonzero(pc.equal(blocks["kind"], self.kind))
            .to_numpy()
            .astype(np.int64)
        )
        senders = blocks["sender"].to_numpy()
        block_indices = block_indices[np.argsort(senders[block_indices], kind="stable")]
        columns = blocks["columns"].combine_chunks()
        fields = {}
        for field_index, (name, dtype) in enumerate(self.fields.items()):
            fields[name], offsets = to_values_and_offsets(
                columns.values.take(
                    columns.offsets.to_numpy()[block_indices] + field_index
                ),
                dtype,
            )
        return SimpleNamespace(
            **fields, sender=np.repeat(senders[block_indices], np.diff(offsets))
        )

    def total(self, field_name: str) -> Column:
        """Return an aggregate that sums a big-endian field. Each block must hold exactly one record."""
        value = F.conv(
            F.hex(F.col("columns")[list(self.fields).index(field_name)]), 16, 10
        ).cast("long")
        return F.coalesce(F.sum(F.when(F.col("kind") == self.kind, value)), F.lit(0))


def map_chunks(
    docs: DataFrame,
    chunk_bytes: int,
    func: Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Map each document chunk to blocks. ``func`` receives the chunk's target ID, distinct from any bucket ID.

    Rows are sorted first so that a retried task produces identical chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A document's index within its chunk must fit in 16 bits.
        capped_batches = (
            batch.slice(start, 1 << 16)
            for batch in batches
            for start in range(0, len(batch), 1 << 16)
        )
        for chunk_index, chunk in enumerate(iter_chunks(capped_batches, chunk_bytes)):
            yield from filter(
                len,
                func(TaskContext.get().partitionId() + 1 << 32 | chunk_index, chunk),
            )

    return docs.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        process_partition, BLOCK_SCHEMA
    )


def shuffle_and_apply(
    blocks: DataFrame,
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle blocks by target, and call ``func`` with each target and all its blocks."""

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from filter(len, func(key[0].as_py(), pa.Table.from_batches(batches)))

    return blocks.groupBy("target").applyInArrow(process_group, schema)


def bucket_count(spark: SparkSession, expected_keys: float) -> int:
    """Choose a bucket count so that each bucket fits in task memory and all shuffle partitions are used.

    Every sender emits a block per bucket, so a minimum bucket size takes priority over the
    partition count to avoid nearly empty blocks.
    """
    parallelism = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        expected_keys / _FEWEST_KEYS,
    )
    return math.ceil(max(1, parallelism, expected_keys / _MOST_KEYS))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket ID. The mapping preserves sort order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete a job's shuffle files once its result is stored instead of waiting for GC."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
