"""Input table schemas, loading and validation."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.folders import Folder
from sheafwork.sources.literals import create_literal_table

Source = str | PathLike | Mapping[str, DataFrame | str]
"""A folder containing ``<table>.parquet``, a database given as ``catalog:<name>``, or a mapping from
table name to a DataFrame, a Parquet path or ``catalog:<table name>``."""

CATALOG_PREFIX = "catalog:"

_LOCATION_FIELDS = (
    "entity_name string, entity_type string, project_id string, parent_id string"
)
_CONTENT_FIELDS = (
    "version_number bigint, file_size bigint, file_md5 string, handle_type string, "
    "file_bucket string, file_key string"
)
_MODEL_SCHEMA = (
    "model_row bigint, attribute_name string, description string, depends_on string, "
    "valid_values string"
)

SCHEMAS = {
    "file_catalog": (
        f"entity_id string, {_LOCATION_FIELDS}, created_on timestamp, modified_on timestamp, "
        f"modified_by bigint, {_CONTENT_FIELDS}"
    ),
    "catalog_changes": (
        "change_id bigint, entity_id string, change_type string, changed_at timestamp, "
        f"received_at timestamp, changed_by bigint, {_LOCATION_FIELDS}, {_CONTENT_FIELDS}"
    ),
    "manifest_files": (
        "manifest_id string, version_number bigint, uploaded_at timestamp, "
        "received_at timestamp, uploaded_by bigint, csv_text string"
    ),
    "released_entities": "entity_id string, data_release string, cds_release string",
    "projects": "project_id string, project_name string",
    "centers": "center_name string, center_code string",
    "data_model": _MODEL_SCHEMA,
    "data_model_draft": _MODEL_SCHEMA,
    "extra_descriptions": "attribute_name string, description string",
    "cell_corrections": (
        "correction_id bigint, manifest_id string, corrected_at timestamp, attribute_name string, "
        "old_value string, new_value string"
    ),
}

# A lookup gets a broadcast hint only if all of its source tables are within these thresholds.
SMALL_TABLE_BYTES = 1 << 20
SMALL_TABLE_ROWS = 100_000


class MissingInput(ValueError):
    """Raised when an input table or one of its required columns is missing."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast an input table's declared columns, raising ``MissingInput`` if any are missing."""
    expected_types = dict(column.split() for column in SCHEMAS[table].split(", "))
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in expected_types if name not in actual_columns]
    if missing_columns:
        raise MissingInput(
            f"{table} lacks the required columns: {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
        )
    )


def locate_tables(source: Source) -> dict[str, DataFrame | str]:
    """Resolve a source to a dict keyed by table name, so individual tables can be overridden."""
    if isinstance(source, Mapping):
        return dict(source)
    if str(source).startswith(CATALOG_PREFIX):
        return {table: f"{source}.{table}" for table in SCHEMAS}
    return {table: f"{source}/{table}.parquet" for table in SCHEMAS}


class Inputs:
    """Lazily loaded input tables, each validated against its declared schema on first access."""

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._places = locate_tables(source)
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        overrides = {
            "centers": settings.centers,
            "extra_descriptions": settings.extra_descriptions,
        }
        for table, entries in overrides.items():
            if entries is not None:
                self._places[table] = create_literal_table(
                    spark, entries.items(), SCHEMAS[table]
                )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self._open(table)
        return self._frames[table]

    def __contains__(self, table: str) -> bool:
        source = self._places.get(table)
        if source is None or isinstance(source, DataFrame):
            return source is not None
        if source.startswith(CATALOG_PREFIX):
            return self._spark.catalog.tableExists(source.removeprefix(CATALOG_PREFIX))
        return bool(Folder(self._spark, source).names())

    def verify(self, *tables: str) -> None:
        """Validate tables eagerly, so a job with a missing input fails before writing any output."""
        for table in tables:
            self._frames[table] = self[table]

    def lookup(self, df: DataFrame, *tables: str) -> DataFrame:
        """Add a broadcast hint to a DataFrame if all of its source ``tables`` are small.

        Without the hint, AQE uses the DataFrame's runtime size to choose between a broadcast join
        and a shuffle join that splits skewed partitions on the other side.
        """
        return df.hint("broadcast") if all(map(self.is_small, tables)) else df

    def is_small(self, table: str) -> bool:
        """Return whether a table's measured size is within the broadcast threshold."""
        if table not in self._small:
            size_bytes = self.stored_bytes(table)
            if size_bytes is None:
                self._small[table] = (
                    self[table].limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
                )
            else:
                self._small[table] = size_bytes <= SMALL_TABLE_BYTES
        return self._small[table]

    def stored_bytes(self, table: str) -> int | None:
        """Return the total size of a table's files in bytes, or None if its source is not a path."""
        source = self._place(table)
        return (
            None
            if isinstance(source, DataFrame) or source.startswith(CATALOG_PREFIX)
            else Folder(self._spark, source).size()
        )

    def _open(self, table: str) -> DataFrame:
        source = self._place(table)
        if isinstance(source, DataFrame):
            return enforce_schema(source, table)
        try:
            if source.startswith(CATALOG_PREFIX):
                return enforce_schema(
                    self._spark.table(source.removeprefix(CATALOG_PREFIX)), table
                )
            df = self._spark.read.schema(SCHEMAS[table]).parquet(source)
            # With an explicit schema, missing columns are silently read as null. Check one footer to detect this.
            if set(df.dtypes) <= _read_footer_schema(df):
                return df
            return enforce_schema(self._spark.read.parquet(source), table)
        except AnalysisException as error:
            raise MissingInput(f"cannot read {table}: {error.getMessage()}") from error

    def _place(self, table: str) -> DataFrame | str:
        if table not in self._places:
            raise MissingInput(f"the source has no table {table}")
        return self._places[table]


def _read_footer_schema(df: DataFrame) -> set[tuple[str, str]]:
    """Read column names and types from the first input file's Parquet footer, without launching a job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return set()
    jvm_class = partial(getattr, spark._jvm)
    path = jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(files[0]))
    footer = jvm_class("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        spark._jsc.hadoopConfiguration(), path
    )
    converter = jvm_class(
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
    )
    schema = converter(spark._jsparkSession.sessionState().conf()).convert(
        footer.getFileMetaData().getSchema()
    )
    return {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromJson(json.loads(schema.json()))
    }
