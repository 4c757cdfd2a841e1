"""Test CSV parsing against handwritten dialect cases and a character-by-character reference parser."""

import io
import itertools
import random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafwork.operators.parsing import guess_types, parse_manifests
from sheafwork.settings import NULL_TOKENS

BOM = "\N{BYTE ORDER MARK}"

# Synthetic edge cases, some intentionally invalid. An expected result of None means the file is malformed.
DIALECT_CASES = {
    "plain": ("a,b\n1,2\n", (["a", "b"], [["1", "2"]])),
    "no last line end": ("a\n1", (["a"], [["1"]])),
    "byte-order mark": (f'{BOM}"a",b\n{BOM},2', (["a", "b"], [[BOM, "2"]])),
    "crlf and blank lines": ("\r\na,b\r\n\r\n1,2\r\n\n", (["a", "b"], [["1", "2"]])),
    "lone carriage return": ("a\n1\r2\r", (["a"], [["1\r2\r"]])),
    "quoted specials": (
        'a,b\n"x,""y""","1\r\n\n2"',
        (["a", "b"], [['x,"y"', "1\r\n\n2"]]),
    ),
    "backslash": ('a,b\n"x\\",\\n', (["a", "b"], [["x\\", "\\n"]])),
    "spaces and zeros": ("a, b\n007, \n ", (["a", " b"], [["007", " "], [" "]])),
    "null tokens": (
        'NA,b,c,d\nNA,"n/a",none, NA',
        (["NA", "b", "c", "d"], [[None, None, "none", " NA"]]),
    ),
    "empty records": ('a,b\n,\n""\n', (["a", "b"], [[None, None], [None]])),
    "quote inside a field": (
        'a,b\n5" disk,x\ny,z',
        (["a", "b"], [['5" disk', "x"], ["y", "z"]]),
    ),
    "header only": ("a,b\n", (["a", "b"], [])),
    "zero bytes": ("", ([], [])),
    "record too long": ("a,b\n1,2\n1,2,\n", None),
    "unclosed quote": ('a,b\n1,"2\n3,4\n', None),
    "unclosed after a doubled quote": ('a\n"x""', None),
    "unclosed header": ('"a', None),
}


def parse(spark, texts, infer_types=False):
    files_df = spark.createDataFrame(
        pa.table({"csv_text": pa.array(texts, pa.string())})
    )
    parsed_df = parse_manifests(files_df, NULL_TOKENS)
    rows = (guess_types(parsed_df) if infer_types else parsed_df).toArrow().to_pylist()
    return {
        row["csv_text"]: None if row["malformed"] else (row["header"], row["records"])
        for row in rows
    }


def reference_parse_csv(text):
    records = []
    fields = []
    field = ""
    state = "line start"
    for pos, char in enumerate(text):
        if state == "quoted":
            field, state = (
                (field, "after quote") if char == '"' else (field + char, state)
            )
        elif char == '"' and state != "plain":
            field = field + ('"' if state == "after quote" else "")
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif char == "\n":
            records += [] if state == "line start" else [[*fields, field]]
            fields, field, state = [], "", "line start"
        elif text[pos : pos + 2] != "\r\n":
            field, state = field + char, "plain"
    header, *body = records + ([] if state == "line start" else [[*fields, field]]) or [
        []
    ]
    if state == "quoted" or any(len(record) > len(header) for record in body):
        return None
    return header, [[cell or None for cell in record] for record in body]


@pytest.fixture(scope="module")
def dialect_results(spark):
    return parse(spark, [text for text, _ in DIALECT_CASES.values()])


@pytest.mark.parametrize("case", DIALECT_CASES)
def test_dialect(dialect_results, case):
    text, expected = DIALECT_CASES[case]
    assert dialect_results[text] == expected


def test_matches_reference_parser_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('x,"\r\n', repeat=length)
    ]
    assert parse(spark, texts) == {text: reference_parse_csv(text) for text in texts}


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.text(), min_size=3, max_size=3), min_size=5, max_size=40))
def test_quoted_cells_round_trip(spark, rows):
    text = "\n".join(
        ",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in rows
    )
    expected_records = [
        [None if cell in ("", *NULL_TOKENS) else cell for cell in row]
        for row in rows[1:]
    ]
    assert parse(spark, [text])[text] == (rows[0], expected_records)


def test_parses_large_cells_and_wide_rows_without_truncation(spark):
    cell = 'line, "quoted"\n' * 200_000
    long_text = 'a\n"' + cell.replace('"', '""') + '"'
    names = [f"c{n}" for n in range(20_000)]
    wide_text = ",".join(names) + "\n" + ",".join(f'"{name}"' for name in names)
    assert parse(spark, [long_text, wide_text]) == {
        long_text: (["a"], [[cell]]),
        wide_text: (names, [names]),
    }


def test_type_inference_formats_values_like_pandas(spark):
    samples = [
        "007",
        "5",
        "-0",
        "+3",
        " 4 ",
        "",
        "NA",
        "1.50",
        ".5",
        "5.",
        "68e0",
        "1E-5",
        "0.0001",
        "12345678",
        "1e16",
        "123456789012345",
        "9223372036854775807",
        "9223372036854775808",
        "99999999999999999999",
        "-1",
        "inf",
        "-Infinity",
        "TRUE",
        "false",
        " true",
        "12%",
        "<5",
        "1_000",
        "0x1F",
        "1d",
        "e5",
        "-",
    ]
    rng = random.Random(3)
    columns = [*itertools.combinations_with_replacement(samples, 2)]
    columns = [
        pair
        for pair in columns
        if not (len(max(pair, key=len)) > 18 and len(set(pair)) > 1)
    ]
    columns += [
        (f"{rng.uniform(-9, 9):.{rng.randint(0, 9)}f}e{rng.randint(-12, 12)}", "")
        for _ in range(300)
    ]
    columns += [("9223372036854775808", other) for other in ("007", "-1")]
    texts = ["x,y\n" + "".join(f"{cell},z\n" for cell in column) for column in columns]

    actual = {
        text: [record[0] for record in records]
        for text, (_, records) in parse(spark, texts, True).items()
    }
    expected = {
        text: [
            None if cell is pd.NA else cell
            for cell in pd.read_csv(io.StringIO(text))["x"].astype("string")
        ]
        for text in texts
    }
    assert actual == expected
