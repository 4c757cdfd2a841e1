"""Shared streaming job logic: starting, resuming from a checkpoint, and replaying a stored feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import SCHEMAS, Source
from sheafwork.sources.scratch import create_scratch_folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Each state store partition writes files in every batch, so small feeds should use few partitions.
_ROWS_PER_STATE_PARTITION = 20_000

# Micro-batch size limit when processing a backlog, in bytes per cluster core.
_BATCH_BYTES_PER_CORE = 128 << 20


class StreamJob(ABC):
    """Base class for jobs that maintain tables under ``target`` from a single feed.

    The checkpoint is stored alongside the tables, so a job started on the same target resumes
    where the previous one stopped. ``source`` supplies the static tables.
    """

    feed: str
    """The name of the input table that is read as a stream."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings = DEFAULTS,
        target: str | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.run = Consolidation(spark, source, settings)
        self.target = target or create_scratch_folder(spark, "stream")

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the job's tables from the feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "5 minutes", or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.sink(stream_df).option(
            "checkpointLocation", f"{self.target}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def watch(
        self,
        landing_path: str,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Like :meth:`start`, but read the stream from Parquet files arriving in a landing folder.

        The number of state store ``partitions`` is fixed when the query first starts. It defaults
        to the session's number of shuffle partitions.
        """
        session = (
            self.spark
            if partitions is None
            else _clone_session_with_partitions(self.spark, partitions)
        )
        max_batch_bytes = (
            _BATCH_BYTES_PER_CORE * session.sparkContext.defaultParallelism
        )
        reader = session.readStream.schema(SCHEMAS[self.feed]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return self.start(reader.parquet(landing_path), interval)

    def replay(self, num_chunks: int = 3) -> DataFrame:
        """Backfill from the stored feed in arrival order and return the result.

        The feed is written to the landing folder in chunks of roughly equal size. The query stops
        after each chunk and restarts from its checkpoint for the next.
        """
        feed_df = self.run.inputs[self.feed]
        landing_path = f"{self.target}/landing"
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        boundaries, row_count = feed_df.agg(
            F.percentile_approx(F.unix_micros("received_at"), quantiles, 100),
            F.count("*"),
        ).first()
        target_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            row_count // _ROWS_PER_STATE_PARTITION,
        )
        partitions = (
            target_partitions
            if target_partitions < int(self.spark.conf.get(_SHUFFLE_PARTITIONS))
            else None
        )
        for lower_bound, upper_bound in pairwise(
            [None, *(boundaries or [])[:-1], None]
        ):
            chunk_df = feed_df
            if lower_bound is not None:
                chunk_df = chunk_df.filter(
                    f"received_at > timestamp_micros({lower_bound})"
                )
            if upper_bound is not None:
                chunk_df = chunk_df.filter(
                    f"received_at <= timestamp_micros({upper_bound})"
                )
            chunk_df.write.mode("append").parquet(landing_path)
            self.watch(landing_path, partitions=partitions).awaitTermination()
        return self.result()


def batch_id_to_step(batch_id: int) -> int:
    """Return the table step that a batch writes. Step 0 is reserved for the table's initial state."""
    return batch_id + 1


def _clone_session_with_partitions(
    spark: SparkSession, partitions: int
) -> SparkSession:
    """Copy the session's config to a new session with ``partitions`` shuffle partitions, leaving the original as is."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set(_SHUFFLE_PARTITIONS, partitions)
    return session
