"""Write web pages to WARC archives and read them back, reassembling segmented records.

An oversized record is written as a first segment followed by ``continuation`` records, which may
end up in different files. The reader groups segments by origin id, sorts them by segment number,
validates the total length, and then decodes the response's chunked transfer encoding.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sheafwork.llm.arrays import iter_chunks
from sheafwork.llm.corpus import quoted_col, text_or_empty
from sheafwork.llm.files import require_empty_folder, new_file, open_file
from sheafwork.llm.warc_format import (
    MalformedRecordError,
    format_record,
    format_http_response,
    parse_warc_records,
    extract_response_payload,
    escape_uri,
    sha1_base32,
)
from sheafwork.operators.skew import lookup_join
from sheafwork.sources.scratch import MaterializedResult, materialize

_BATCH_BYTES = 4 << 20
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "segments": pa.int64(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int | None = 4 << 10,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new or empty folder, and return each ``file`` with its size in ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records. Null ids sort last, ties are
    broken by URL, and exactly one of any duplicate rows becomes the response. Null HTML is treated
    as empty, and the header for a null id or URL is omitted. Other columns are ignored. Empty input
    writes no archive. The file list is written last, as the Parquet table ``index``, so its
    presence marks the folder as complete.

    Args:
        segment_bytes: Records longer than this are split into segments of this size.
        chunk_bytes: Chunk size for HTTP chunked transfer encoding, or None to disable it.
        file_bytes: Roll over to a new file at this size, even between the segments of a record.
    """
    folder_uri = require_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches, _BATCH_BYTES, "payload")
            for row in chunk.to_pylist()
        )
        records = (
            record
            for row in rows
            for record in _format_page_records(row, date, segment_bytes, chunk_bytes)
        )
        gzip_members = (
            gzip.compress(record, compresslevel=3, mtime=0) for record in records
        )
        for file_idx, first_member in enumerate(gzip_members):
            file_name = f"{TaskContext.get().partitionId():07d}-{file_idx:05d}.warc.gz"
            bytes_written = 0
            with new_file(f"{folder_uri}/{file_name}") as stream:
                for member in chain([first_member], gzip_members):
                    bytes_written += stream.write(member)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "bytes": [bytes_written]})

    page_id = quoted_col(id_col)
    payload = text_or_empty(html_col).cast("binary")
    captures = pages.select(
        F.struct(
            page_id.isNull().alias("last"),
            page_id.alias("id"),
            quoted_col(url_col).cast("string").alias("url"),
        ).alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    # Keep only duplicated payloads, so the planner sees a small table when duplicates are rare.
    originals = MaterializedResult(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    files = (
        lookup_join(captures, originals.rows, "digest")
        .selectExpr(
            "page",
            "digest",
            "original",
            "IF(original <> page, X'', payload) AS payload",
        )
        # Only duplicates of an original need to be co-located; other rows are numbered per source partition.
        .withColumn(
            "origin",
            F.when(F.expr("original = page"), -1).otherwise(F.spark_partition_id()),
        )
        .withColumn(
            "repeat",
            F.row_number().over(
                Window.partitionBy("digest", "page", "origin").orderBy("digest")
            ),
        )
        .selectExpr(
            "string(page.id) AS page_id",
            "page.url",
            "digest",
            "payload",
            "concat_ws(' ', hex(digest), to_json(page), origin, repeat) AS name",
            "IF(original IS NOT NULL AND (original <> page OR repeat > 1), "
            "concat_ws(' ', hex(digest), to_json(original), -1, 1), NULL) AS original_name",
        )
        .mapInArrow(write_files, "file string, bytes long")
    )
    files.write.parquet(f"{folder}/index")
    originals.release()
    return pages.sparkSession.read.schema(files.schema).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under a folder, returning one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``page_id`` (as a string), ``url``, ``date``,
    ``refers_to``, ``payload_digest``, ``payload`` (null for a revisit), ``segments`` (a count) and
    ``problem``. Corrupt data never fails the read and is always reported: a record with a missing
    segment, a length or digest mismatch, or invalid framing has ``problem`` set and a null payload.
    An unparseable byte range gets its own row and reading resumes at the next record; only a
    decompression error ends a file early. Duplicate segments count once, and are reported if their
    contents differ.

    Files are scanned twice, for unsegmented records and for segments, so that only segments are shuffled.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("path"))
    )
    reassembled = (
        files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    return files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    ).union(reassembled)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Drop the payloads from the output of :func:`read_warc` and resolve revisits to their original records.

    ``payload_bytes`` is the size of the record's own payload or, for a revisit, of the original's.
    ``original_page_id`` is the original's page id. Both are null if the original is missing.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        metadata.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.max("payload_bytes").alias("payload_bytes"),
            F.min("page_id").alias("original_page_id"),
        )
        .where("refers_to IS NOT NULL")
    )
    revisits = lookup_join(
        metadata.where(is_revisit).drop("payload_bytes"), originals, "refers_to"
    )
    return metadata.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_records(
    row: dict, date: str, segment_bytes: int, chunk_bytes: int | None
) -> Iterator[bytes]:
    """Yield a page's serialized WARC record, or its segments if the block exceeds ``segment_bytes``."""
    original_name = row["original_name"]
    url = row["url"] and escape_uri(row["url"])
    headers = {
        "WARC-Type": "revisit" if original_name else "response",
        "WARC-Record-ID": _record_id(f"{date} {row['name']}"),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": row["page_id"] and escape_uri(row["page_id"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["digest"]).decode(),
        "WARC-Refers-To": original_name and _record_id(f"{date} {original_name}"),
        "WARC-Profile": original_name
        and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
    }
    block = format_http_response(None if original_name else row["payload"], chunk_bytes)
    if len(block) <= segment_bytes:
        yield format_record(headers, block)
        return
    yield format_record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(f"{date} {row['name']} {segment_number}"),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + segment_bytes])


def _read_raw_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(headers, block, error_message)`` for each record and each unparseable byte range in the files."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 1 << 20) as file:
            try:
                stream = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if path.endswith(".gz")
                    else file
                )
                for headers, block, error_message in parse_warc_records(stream):
                    yield headers, block, error_message and f"{path}: {error_message}"
            except (EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield {}, b"", f"{path}: {error}"


def _read_unsegmented_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    unsegmented = (
        record
        for record in _read_raw_records(batches)
        if "warc-segment-number" not in record[0]
    )
    return _to_record_batches(
        (_decode_record(*record, segments=1) for record in unsegmented),
        _RECORD_SCHEMA,
        "payload",
    )


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": headers.get("warc-segment-origin-id")
            or headers.get("warc-record-id")
            or sha1_base32(block),
            "number": (
                int(segment_number)
                if segment_number.isdecimal() and len(segment_number) < 19
                else 0
            ),
            "headers": headers,
            "block": block,
        }
        for headers, block, _ in _read_raw_records(batches)
        if (segment_number := headers.get("warc-segment-number")) is not None
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in iter_chunks(batches, _BATCH_BYTES, "block")
        for row in chunk.to_pylist()
    )
    return _to_record_batches(
        (_merge_segments(*group) for group in groupby(rows, itemgetter("origin"))),
        _RECORD_SCHEMA,
        "payload",
    )


def _merge_segments(origin_id: str, sorted_segments: Iterable[dict]) -> dict:
    segments, duplicates_match = [], True
    for _, duplicates in groupby(sorted_segments, itemgetter("number")):
        segments.append(next(duplicates))
        duplicates_match &= all(
            duplicate["block"] == segments[-1]["block"] for duplicate in duplicates
        )
    block = b"".join(segment["block"] for segment in segments)
    declared_length = dict(segments[-1]["headers"]).get("warc-segment-total-length")
    error_message = None
    if not duplicates_match:
        error_message = "the copies of a segment differ"
    elif declared_length is None or [segment["number"] for segment in segments] != list(
        range(1, len(segments) + 1)
    ):
        error_message = "a segment is missing"
    elif declared_length.lstrip("0") != str(len(block)).lstrip("0"):
        error_message = (
            f"the segments hold {len(block)} bytes instead of {declared_length}"
        )
    return _decode_record(
        dict(segments[0]["headers"]) | {"warc-record-id": origin_id},
        block,
        error_message,
        len(segments),
    )


def _decode_record(
    headers: dict[str, str], block: bytes, error_message: str | None, segments: int
) -> dict:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    digest = (
        digest.upper() if algorithm.lower() == "sha1" and len(digest) == 32 else None
    )
    payload = None
    if not error_message and headers.get("warc-type") != "revisit":
        is_http = headers.get("content-type", "").startswith("application/http")
        try:
            payload = extract_response_payload(block) if is_http else block
        except MalformedRecordError as error:
            error_message = str(error)
        else:
            declared_digest, digest = digest, sha1_base32(payload)
            if declared_digest not in (None, digest):
                payload, digest, error_message = (
                    None,
                    declared_digest,
                    "the payload doesn't match its digest",
                )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": headers.get("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
        "segments": segments,
        "problem": error_message,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, content_col: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[content_col] or b"") + 512
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
