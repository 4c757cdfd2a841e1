"""DataFrames built from driver-side values, such as settings or table names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    rows_col = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_col))
