"""Helpers for building input tables and comparing results as multisets of rows."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sheafwork.definitions import load_sql_definition
from sheafwork.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named input table's schema. Missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(data_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def make_submission_tables(*csv_texts, model=None, files=(), releases=()):
    """Build input tables for one center, with each CSV uploaded as manifest m0, m1, ... in its own folder."""
    model = model or {
        "Sample": "Component, Weight (g)",
        "Imaging Level 2": "Component, Filename",
    }
    uploaded_at = utc("2023-05-01T10:00")
    entity_defaults = {"entity_type": "file", "project_id": "p1"}
    return {
        "projects": [{"project_id": "p1", "project_name": "North Lab"}],
        "centers": [{"center_name": "North Lab", "center_code": "c1"}],
        "data_model": [
            {
                "model_row": row,
                "attribute_name": name,
                "depends_on": depends_on,
                "description": f"About {name}",
            }
            for row, (name, depends_on) in enumerate(model.items())
        ],
        "file_catalog": [entity_defaults | file for file in files]
        + [
            entity_defaults
            | {
                "entity_id": f"m{n}",
                "entity_name": "storage_manifest.csv",
                "parent_id": f"folder{n}",
            }
            for n in range(len(csv_texts))
        ],
        "manifest_files": [
            {
                "manifest_id": f"m{n}",
                "version_number": 1,
                "uploaded_at": uploaded_at,
                "received_at": uploaded_at,
                "csv_text": text,
            }
            for n, text in enumerate(csv_texts)
            if text is not None
        ],
        "released_entities": [
            dict(zip(("entity_id", "data_release", "cds_release"), row))
            for row in releases
        ],
    }


def run_sql_definition(name, data_dir):
    """Run the named SQL definition in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_sql_definition(name)).to_arrow_table()


def to_row_multiset(result, *columns):
    """Convert the rows of a DataFrame or Arrow table to a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in zip(*values)
    )


def assert_same_rows(actual, expected):
    """Assert that a result matches another result or a list of tuples, ignoring row order."""
    actual_rows = to_row_multiset(actual)
    expected_rows = (
        Counter(expected) if isinstance(expected, list) else to_row_multiset(expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_skew_joins(plan):
    """Return the plan lines for joins whose skewed partitions were split by AQE."""
    return "".join(line for line in plan.splitlines() if "Join(skew=true)" in line)
