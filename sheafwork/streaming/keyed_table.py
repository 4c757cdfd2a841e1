"""A streaming sink that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheafwork.operators.skew import lookup_join
from sheafwork.sources.folders import Folder
from sheafwork.sources.tables import Version, VersionedTable

_FULL, _DELTA = "full", "delta"


class KeyedTable:
    """A merge-on-read table in which each batch writes only the keys it changes.

    Each key resolves to the rows of the latest step that wrote it. Every ``compact_every`` steps the
    table is compacted into a full snapshot, which bounds the number of folders a reader merges. Writes
    are idempotent per step, so a batch that Spark retries after a restart is a no-op. Rows are
    bucketed by the first key column, so a batch only needs to read the buckets that hold its keys.

    Args:
        spark: The Spark session.
        path: The table's root folder.
        schema: The table schema as a DDL string.
        key: The key columns. All rows that share a key are replaced together.
        precedence_col: A column whose highest value wins, regardless of write order.
        compact_every: The maximum number of delta writes after a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence_col: str | None = None,
        compact_every: int = 24,
    ) -> None:
        self._columns = StructType.fromDDL(schema).names
        self._steps = VersionedTable(
            spark, path, f"{schema}, step bigint, removed boolean", ["bucket"]
        )
        self._key = key
        self._order = [precedence_col, "step"] if precedence_col else ["step"]
        self._compact_every = compact_every

    def has_step(self, step: int) -> bool:
        """Return whether this step, or a later one, has been committed."""
        current = self._steps.current()
        return current is not None and current.number >= step

    def read(self, step: int | None = None) -> DataFrame:
        """Read the table as of ``step``, or its latest state by default."""
        versions = self._versions(step)
        df = self._scan(versions)
        return (
            (self._merge(df) if len(versions) > 1 else df)
            .filter("NOT removed")
            .select(*self._columns)
        )

    def look_up(self, lookup_df: DataFrame, step: int) -> DataFrame:
        """Read the rows as of ``step`` that match ``lookup_df`` on the first key column, pruning other buckets."""
        versions = self._versions(step)
        keys_df = lookup_df.select(self._key[0]).distinct()
        buckets = (
            keys_df.select(self._bucket(_bucket_count(versions))).distinct().collect()
        )
        matched_df = lookup_join(
            self._scan(versions, {row[0] for row in buckets}),
            keys_df,
            self._key[0],
            "left_semi",
        )
        return self._merge(matched_df).filter("NOT removed").select(*self._columns)

    def written_in(self, step: int) -> DataFrame:
        """Return the rows written by the given step."""
        return (
            self._scan(self._versions(step)[:1])
            .filter(f"step = {step}")
            .select(*self._columns)
        )

    def upsert(
        self, step: int, df: DataFrame, delete_condition: Column | None = None
    ) -> None:
        """Upsert ``df`` by key. A row that matches ``delete_condition`` deletes its key."""
        versions = self._versions()
        if versions and versions[0].number >= step:
            return
        delta_df = self._stamp(step, df, delete_condition)
        if len(versions) > self._compact_every:
            compacted_df = self._merge(self._scan(versions).union(delta_df)).filter(
                "NOT removed"
            )
            self._write(compacted_df, _FULL, step, _bucket_count(versions))
        else:
            self._write(delta_df, _DELTA, step, _bucket_count(versions))

    def replace(self, step: int, df: DataFrame, buckets: int = 1) -> None:
        """Overwrite the table with ``df`` and set the bucket count that later upserts use."""
        if not self.has_step(step):
            self._write(self._stamp(step, df), _FULL, step, buckets)

    def superseded_versions(self) -> list[str]:
        """List folders that no reader or retried batch needs, so a retention policy can expire them."""
        versions = list(self._steps.versions())
        retained = (
            {*versions[:1], *self._versions(versions[0].number - 1)}
            if versions
            else set()
        )
        return [version.path for version in versions if version not in retained]

    def _versions(self, step: int | None = None) -> list[Version]:
        """Return the versions needed to reconstruct the table as of ``step``, newest first."""
        versions_by_step: dict[int, Version] = {}
        for version in self._steps.versions():
            if step is None or version.number <= step:
                versions_by_step[version.number] = version
                if version.tag.startswith(_FULL):
                    break
        return list(versions_by_step.values())

    def _scan(
        self, versions: list[Version], buckets: Collection[int] | None = None
    ) -> DataFrame:
        spark = self._steps.spark
        paths = [
            f"{version.path}/{name}"
            for version in versions
            for name in Folder(spark, version.path).names()
            if name.startswith("bucket=")
            and (buckets is None or int(name.removeprefix("bucket=")) in buckets)
        ]
        return spark.read.schema(self._steps.schema).parquet(*paths)

    def _write(self, df: DataFrame, write_type: str, step: int, buckets: int) -> None:
        bucketed_df = df.withColumn("bucket", self._bucket(buckets))
        self._steps.replace(
            bucketed_df.hint("rebalance", "bucket") if buckets > 1 else bucketed_df,
            f"{write_type}_{buckets}",
            step,
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key[0]), buckets)

    def _stamp(
        self, step: int, df: DataFrame, delete_condition: Column | None = None
    ) -> DataFrame:
        flagged_df = df.withColumn(
            "removed", F.lit(False) if delete_condition is None else delete_condition
        )
        return flagged_df.selectExpr(*self._columns, f"{step}L AS step", "removed")

    def _merge(self, df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self._key).orderBy(*map(F.desc, self._order))
        return (
            df.withColumn("age", F.rank().over(key_window))
            .filter("age = 1")
            .drop("age")
        )


def _bucket_count(versions: list[Version]) -> int:
    return int(versions[0].tag.partition("_")[2]) if versions else 1
