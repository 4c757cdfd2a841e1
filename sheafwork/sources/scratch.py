"""Intermediate results, materialized to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheafwork.sources.folders import OwnedFolder

# For raw text and full records, which justify the slower codec and are never the lookup side of a join.
WIDE_CODEC = "zstd"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_owned_folder(spark, prefix).path


class MaterializedParts:
    """Materialized DataFrames that share a schema and can be read individually or together.

    Parquet is used instead of ``checkpoint()`` because it gives downstream plans accurate size
    statistics and column pruning, whereas a checkpoint inherits an estimate that every join inflates.
    Dictionary encoding is disabled because it can shrink millions of repetitive rows to below
    Spark's auto-broadcast threshold.
    """

    def __init__(
        self, spark: SparkSession, schema: StructType, codec: str = "snappy"
    ) -> None:
        self._codec = codec
        self._folder = _create_owned_folder(spark, "stage")
        self._reader = spark.read.schema(schema)
        self._paths: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new part and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/part{len(self._paths)}"
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression=self._codec
        )
        self._paths.append(path)
        return self._reader.parquet(path)

    def add_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`add`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        materialized_df = self.add(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return materialized_df, observation.get

    def read(self) -> DataFrame:
        """Read all parts written so far in a single scan."""
        return self._reader.parquet(*self._paths)

    def release(self) -> None:
        """Delete all parts. DataFrames that depend on them must not be evaluated afterwards."""
        self._folder.remove()


class MaterializedResult:
    """A materialized DataFrame (``rows``) and its observed metrics (``measured``). Can be released early."""

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        self._parts = MaterializedParts(df.sparkSession, df.schema)
        self.rows, self.measured = self._parts.add_measured(
            df, rows=F.count("*"), **metrics
        )

    def replaced_by(self, df: DataFrame, **metrics: Column) -> MaterializedResult:
        """Materialize ``df``, which may depend on this result, then release this result."""
        next_result = MaterializedResult(df, **metrics)
        self.release()
        return next_result

    def release(self) -> None:
        """Delete the result. DataFrames that depend on it must not be evaluated afterwards."""
        self._parts.release()


def materialize(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    return MaterializedParts(df.sparkSession, df.schema, codec).add(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return MaterializedParts(df.sparkSession, df.schema).add_measured(df, **metrics)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _create_owned_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    folder = OwnedFolder(spark, _get_scratch_root(spark), prefix)
    folder.remove_on_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="sheafwork-")
