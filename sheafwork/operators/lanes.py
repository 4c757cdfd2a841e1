"""Keep each manifest in one partition (its lane), from reading its CSV text to writing its rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = "lane"


@dataclass(frozen=True)
class LanePartitioning:
    """A hash partitioning of manifests that splits each of a warehouse's ``buckets`` into ``per_bucket`` lanes.

    Joins, windows and aggregations whose keys include the lane need no shuffle, and a task that
    writes a lane adds files to one bucket only.
    """

    buckets: int
    per_bucket: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``lane`` column by hashing ``manifest_id``, and repartition by it."""
        lane = F.pmod(F.xxhash64("manifest_id"), self.buckets * self.per_bucket).cast(
            "int"
        )
        # Joins infer no IS NOT NULL filter on a non-nullable key, so all consumers can reuse one shuffle.
        return self.deliver(df.withColumn(LANE, F.coalesce(lane, F.lit(0))))

    def deliver(self, df: DataFrame) -> DataFrame:
        """Repartition rows using their existing ``lane`` column as the partition id."""
        return df.repartitionById(self.buckets * self.per_bucket, LANE)


def get_lane_columns(df: DataFrame) -> list[str]:
    """Return the lane column as a list to prepend to other keys, or an empty list if it is absent."""
    return [LANE] if LANE in df.columns else []
