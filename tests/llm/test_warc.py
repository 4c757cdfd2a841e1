import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafwork.llm.warc import build_capture_index, read_warc, write_warc
from sheafwork.llm.warc_format import (
    MalformedRecordError,
    format_record,
    format_http_response,
    parse_warc_records,
    extract_response_payload,
    sha1_base32,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, random_text, sorted_rows


def make_pages(spark, rows):
    schema = pa.schema(
        {"page_id": pa.int64()}
        | dict.fromkeys(["url", "html", *CONFLICTING_COLUMNS], pa.string())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@given(st.binary(), st.sampled_from([None, 1, 7, 4096]))
@settings(deadline=None)
def test_http_payload_round_trip(payload, chunk_bytes):
    assert (
        extract_response_payload(format_http_response(payload, chunk_bytes)) == payload
    )


def test_skips_chunk_extensions_and_trailers_and_rejects_malformed_chunks():
    header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert (
        extract_response_payload(
            header + b"2;x=y\r\nab\r\nA\r\n0\r\n3456789\r\n0\r\nEnd: 1\r\n\r\n"
        )
        == b"ab0\r\n3456789"
    )
    for body in (b"2\r\nab\r\n", b"5\r\nab\r\n0\r\n\r\nx", b"ff\r\nab", b"z\r\n"):
        with pytest.raises(MalformedRecordError):
            extract_response_payload(header + body)


# Each of these records is intentionally malformed.
MALFORMED_RECORDS = {
    "no version": b"noise\r\nmore noise\r\n\r\n",
    "no length": b"WARC/1.1\r\nWARC-Type: response\r\n\r\nabc\r\n\r\n",
    "negative length": b"WARC/1.1\r\nContent-Length: -1\r\n\r\nabc\r\n\r\n",
    "length beyond memory": b"WARC/1.1\r\nContent-Length: 1000000000000\r\n\r\nabc\r\n\r\n",
    "length beyond integers": b"WARC/1.1\r\nContent-Length: "
    + b"9" * 5000
    + b"\r\n\r\nabc\r\n\r\n",
    "endless head": b"WARC/1.1\r\nName: " + b"x" * (40 << 20) + b"\r\n",
}


@pytest.mark.parametrize("damage", MALFORMED_RECORDS)
def test_malformed_header_reports_one_error_and_parsing_continues(damage):
    archive = (
        format_record({}, b"before")
        + MALFORMED_RECORDS[damage]
        + format_record({}, b"after")
    )
    actual = [
        (block, bool(error))
        for _, block, error in parse_warc_records(
            io.BufferedReader(io.BytesIO(archive))
        )
    ]
    assert actual == [(b"before", False), (b"", True), (b"after", False)]


@given(st.lists(st.binary() | st.just(b"\r\nWARC/1.1\r\n\r\n")))
@settings(deadline=None)
def test_record_blocks_round_trip(blocks):
    archive = io.BytesIO(b"".join(format_record({}, block) for block in blocks))
    assert [record[1:] for record in parse_warc_records(archive)] == [
        (block, None) for block in blocks
    ]


def test_reassembles_pages_segmented_across_files(spark, tmp_path):
    rng = random.Random(7)
    archive_dir = str(tmp_path / "the archives")
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"{n} " + random_text(rng, rng.randrange(300), "de"),
        )
        for n in range(40)
    ]
    rows += [
        (50, None, "WARC/1.1\r\n\r\n0\r\n\r\n"),
        (None, "x", "\0"),
        (51, "y", random_text(rng, 20_000)),
    ]
    files_df = write_warc(
        make_pages(spark, rows),
        archive_dir,
        segment_bytes=400,
        chunk_bytes=33,
        file_bytes=3000,
    )
    records = read_warc(spark, archive_dir).collect()
    actual = [
        (row.page_id and int(row.page_id), row.url, row.payload.decode())
        for row in records
    ]
    assert sorted_rows(actual) == sorted_rows(rows)
    assert files_df.count() > 20 and max(row.segments for row in records) > 100
    assert not any(row.problem for row in records)


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, least_bytes
):
    rows = [
        (9, "a", "same"),
        (3, "b", "same"),
        (3, "b", "same"),
        (None, None, "same"),
        (10, "c\r\nX: y", "same"),
    ]
    rows += [(4, "d", None), (5, "e", ""), (6, "f", "é")]
    write_warc(make_pages(spark, rows), str(tmp_path), min_revisit_bytes=least_bytes)
    index = build_capture_index(read_warc(spark, str(tmp_path))).collect()
    duplicate_metadata = (4, sha1_base32(b"same"))
    empty_metadata = (0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")
    actual = [
        (
            r.page_id,
            r.record_type,
            r.original_page_id,
            r.payload_bytes,
            r.payload_digest,
        )
        for r in index
    ]
    assert sorted_rows(actual) == sorted_rows(
        [
            ("3", "response", None, *duplicate_metadata),
            *(
                (page_id, "revisit", "3", *duplicate_metadata)
                for page_id in ("3", "9", "10", None)
            ),
            ("4", "response", None, *empty_metadata),
            (
                ("5", "response", None, *empty_metadata)
                if least_bytes
                else ("5", "revisit", "4", *empty_metadata)
            ),
            ("6", "response", None, 2, sha1_base32("é".encode())),
        ]
    )
    assert len({row.record_id for row in index}) == len(rows) and "c%0D%0AX:%20y" in {
        row.url for row in index
    }


def test_reports_corrupt_records_without_affecting_valid_ones(spark, tmp_path):
    def make_segment(origin_id, segment_number, block, total_length=None):
        headers = (
            {"WARC-Record-ID": origin_id}
            if segment_number == 1
            else {"WARC-Segment-Origin-ID": origin_id}
        )
        return format_record(
            headers
            | {
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": total_length,
            },
            block,
        )

    # Every record except the first is intentionally corrupt.
    segments = [
        make_segment("good", 3, b"c", 3),
        make_segment("good", 2, b"b"),
        make_segment("good", 1, b"a"),
    ] * 2
    segments += [
        make_segment("gap", 1, b"a"),
        make_segment("gap", 3, b"c", 2),
        make_segment("open", 1, b"a"),
    ]
    segments += [make_segment("long", 1, b"a"), make_segment("long", 2, b"bb", 2)]
    segments += [
        make_segment("torn", 1, b"a"),
        make_segment("torn", 2, b"b", 2),
        make_segment("torn", 2, b"c", 2),
    ]
    bad_digest_record = format_record(
        {
            "WARC-Record-ID": "forged",
            "WARC-Payload-Digest": f"sha1:{sha1_base32(b'x')}",
        },
        b"y",
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(segments[::2]) + bad_digest_record + bad_digest_record[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[1::2])))
    actual = {
        row.record_id: row.payload or row.problem
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert actual.pop(None).endswith("a.warc: the archive ends within a record")
    assert actual == {
        "good": b"abc",
        "gap": "a segment is missing",
        "open": "a segment is missing",
        "long": "the segments hold 3 bytes instead of 2",
        "torn": "the copies of a segment differ",
        "forged": "the payload doesn't match its digest",
    }


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(make_pages(spark, []), str(tmp_path / "new")).count() == 0
    assert build_capture_index(read_warc(spark, str(tmp_path / "new"))).count() == 0
