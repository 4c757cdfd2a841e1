"""I/O for manifest files, at their catalog storage location or in a download folder.

The folder layout is ``<center code>/<manifest id>/storage_manifest.csv``. Spark's file sources skip
empty files and hold the full listing on the driver, and its sinks cannot set file names. Files are
therefore listed, read and written on the executors through PyArrow file systems. The task functions
are nested so that workers don't need this package installed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.files import storage_uri
from sheafwork.operators.skew import repartition_for_expansion
from sheafwork.sources.folders import Folder
from sheafwork.sources.literals import create_literal_table
from sheafwork.sources.scratch import materialize

FILE_NAME = "storage_manifest.csv"

_BYTES_PER_BATCH = 16 << 20


def resolve_storage_addresses(
    catalog_df: DataFrame, store_uri: Column | None = None
) -> DataFrame:
    """Map catalog entries to the ``manifest_files`` schema, with ``store`` and ``path`` replacing ``csv_text``.

    Entries without a storage location are dropped.

    Args:
        catalog_df: Rows of the file catalog.
        store_uri: Base URI that ``file_key`` is relative to. Defaults to the entry's bucket.
    """
    if store_uri is None:
        store_uri = storage_uri(F.col("handle_type"), "file_bucket", F.lit(""))
    return catalog_df.select(
        store_uri.alias("store"),
        F.expr("file_key AS path"),
        F.expr("entity_id AS manifest_id"),
        F.expr("coalesce(version_number, 1) AS version_number"),
        F.expr("modified_on AS uploaded_at"),
        F.expr("modified_on AS received_at"),
        F.expr("modified_by AS uploaded_by"),
    ).dropna(subset=["store", "path"])


def write_manifest_folder(
    manifests_df: DataFrame,
    root: str,
    path_columns: Sequence[str] = ("center_code", "manifest_id"),
) -> DataFrame:
    """Write each ``csv_text`` verbatim to a file, in nested folders named by the ``path_columns`` values.

    Each file is written to a temporary path and then renamed, so task failures and retries are safe.

    Returns:
        The materialized rows with a non-null ``csv_text``, with ``store`` and ``path`` replacing that column.
    """
    uri = _arrow_uri(manifests_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["csv_text"]):
                folder = f"{base_path}/{path.rpartition('/')[0]}"
                file_system.create_dir(folder)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{base_path}/{path}")
            yield batch.drop_columns("csv_text")

    files_df = manifests_df.filter("csv_text IS NOT NULL").withColumns(
        {
            "path": F.concat_ws("/", *map(_escape, path_columns), F.lit(FILE_NAME)),
            "csv_text": F.expr("binary(csv_text)"),
        }
    )
    return materialize(
        files_df.mapInArrow(write_files, files_df.drop("csv_text").schema)
    ).withColumn("store", F.lit(uri))


def read_manifest_folder(
    spark: SparkSession, root: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Read each manifest under ``root`` into a row of ``center_code``, ``manifest_id`` and ``csv_text``.

    Args:
        listing_df: The ``path`` of each file relative to the root, from :func:`write_manifest_folder`
            or a storage inventory. If omitted, each center's folder is listed by a single task,
            which is only suitable for small directory trees.
    """
    uri = _arrow_uri(spark, root)

    def list_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for center in (
            name for batch in batches for name in batch["center"].to_pylist()
        ):
            if not file_system.get_file_info(f"{base_path}/{center}").is_file:
                entries = file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{center}")
                )
                paths = [
                    f"{center}/{entry.base_name}/{FILE_NAME}"
                    for entry in entries
                    if not entry.is_file
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

    if listing_df is None:
        centers_df = create_literal_table(
            spark, zip(Folder(spark, root).names()), "center string"
        )
        listing_df = centers_df.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInArrow(list_manifests, "path string")
    files_df = read_texts(listing_df.select("path", F.lit(uri).alias("store")))
    return files_df.filter("csv_text IS NOT NULL").select(
        _unescape(F.expr("split_part(path, '/', 1)")).alias("center_code"),
        _unescape(F.expr("split_part(path, '/', 2)")).alias("manifest_id"),
        "csv_text",
    )


def read_texts(files_df: DataFrame) -> DataFrame:
    """Read the file at each row's ``store`` URI and ``path`` into ``csv_text`` (null if the file is missing)."""

    def read_bytes(
        file_system: fs.FileSystem, base_path: str, path: str
    ) -> bytes | None:
        try:
            with file_system.open_input_stream(
                f"{base_path.rstrip('/')}/{path}"
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(fs.FileSystem.from_uri)
        for batch in batches:
            offset, contents, buffered_bytes = 0, [], 0
            for store_uri, path in zip(
                batch["store"].to_pylist(), batch["path"].to_pylist()
            ):
                contents.append(
                    read_bytes(*resolve_uri(store_uri), path)
                    if store_uri and path
                    else None
                )
                buffered_bytes += len(contents[-1] or b"")
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or offset + len(contents) == batch.num_rows
                ):
                    yield batch.slice(offset, len(contents)).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    offset = offset + len(contents)
                    contents = []
                    buffered_bytes = 0

    schema = files_df.selectExpr("*", "binary(NULL) AS content").schema
    contents_df = repartition_for_expansion(
        files_df, F.xxhash64(*files_df.columns)
    ).mapInArrow(read_files, schema)
    return contents_df.selectExpr(*files_df.columns, "string(content) AS csv_text")


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return Folder(spark, path).uri().replace("s3a://", "s3://", 1)


def _escape(name: str) -> Column:
    """Percent-encode a column's values as folder names, including dots to prevent path traversal."""
    encoded = F.replace(
        F.url_encode(F.col(name).cast("string")), F.lit("+"), F.lit("%20")
    )
    return F.replace(encoded, F.lit("."), F.lit("%2E"))


def _unescape(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
