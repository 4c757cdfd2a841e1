import random
import re

import duckdb
import pyarrow as pa
import pytest

from sheafwork.llm.decontamination import (
    CONTAMINATION_SQL,
    build_benchmark_ngrams,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from sheafwork.llm.queries import decontamination
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    sorted_rows,
)


def make_benchmark(spark, items):
    schema = pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "words": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, item)) for item in items], schema)
    )


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(11)
    items = [
        (n, random_text(rng, num_words))
        for n, num_words in enumerate([3, 9, 10, 11, 40, 40, 25], 7)
    ]
    items += [
        (2, items[4][1]),
        items[0],
        (None, random_text(rng, 12)),
        (20, None),
        (21, "?!"),
        (22, "É_x"),
    ]
    passages = [text for _, text in items if text]
    texts = [
        " ".join(
            apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
            for _ in range(3)
        )
        for _ in range(80)
    ]
    rows = (
        list(enumerate(texts + [texts[0].upper().replace(" ", "_\n"), "é x"]))
        + make_edge_case_rows()
        + [(0, texts[0])]
    )

    ngrams = build_benchmark_ngrams(
        make_benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    docs_df = make_documents(spark, rows)
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert sorted_rows(find_contamination(docs_df, ngrams).collect()) == sorted_rows(
        expected
    )
    clean_rows = [
        row
        for row, (_, _, num_matched_words, _) in zip(rows, expected)
        if not num_matched_words
    ]
    assert sorted_rows(
        row[:2] for row in drop_contaminated(docs_df, ngrams).collect()
    ) == sorted_rows(clean_rows)
    plan = get_executed_plan(remove_contaminated_spans(docs_df, ngrams))
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes) and not re.search(
        "Python|Cartesian|NestedLoop", plan
    )


def test_span_removal_preserves_remaining_text(spark):
    ngrams = build_benchmark_ngrams(
        make_benchmark(spark, [(1, "one two three four")]), window=3
    )
    cases = {
        "> Keep, ONE two-three four! This; two three four": "> Keep, This; ",
        "one two 3": "one two 3",
        None: None,
    }
    docs_df = make_documents(spark, list(enumerate(cases)))
    cleaned_df = remove_contaminated_spans(docs_df, ngrams)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_empty_tables(spark):
    ngrams = build_benchmark_ngrams(make_benchmark(spark, []))
    assert sorted_rows(
        find_contamination(make_documents(spark, [(1, "a b")]), ngrams).collect()
    ) == [(1, 2, 0, [])]
    assert find_contamination(make_documents(spark, []), ngrams).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(decontamination(spark, str(data_dir)), expected)
