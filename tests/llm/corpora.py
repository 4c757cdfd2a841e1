"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th he in er an ing ed ly wh st ou".split(),
    "de": "sch ein ung ich ge keit pf tz ü ä zu".split(),
    "ru": "то на ко ст ра ов ни ль щи я".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "place variant row has_id start stop words size count score ids spans hash repeat origin page".split()


def random_text(rng, words, lang="en"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, rng.randint(1, 2))
    return " ".join(words)


def make_edge_case_rows(first_id=1000):
    """Build rows covering nulls, empty and long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(99)
    duplicate_text = random_text(rng, 60)
    shared_text = random_text(rng, 50)
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "\0" * 300,
        "ÄÖ 😀 漢字 " * 40,
        "ab" * 40_000,
        random_text(rng, 30_000),
        shared_text,
    ]
    rows = list(enumerate(texts, first_id))
    rows += [
        (first_id + 50, duplicate_text),
        (first_id + 50, duplicate_text),
        (first_id + 51, random_text(rng, 40)),
    ]
    return rows + [
        (first_id + 51, random_text(rng, 45)),
        (None, shared_text),
        (None, random_text(rng, 30)),
        (None, None),
        (-7, "a b"),
    ]


def make_documents(spark, rows, partitions=3, add_conflicting_columns=True):
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` tuples, with dummy conflicting columns by default."""
    full_rows = [
        (row[0], row[1], row[2] if row[2:] else None, None, row[1] and len(row[1]) or 0)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if add_conflicting_columns else ():
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
