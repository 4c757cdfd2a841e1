import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sheafwork.llm.bpe import ByteBpe, decode
from sheafwork.llm.queries import resolve_tokenizer_path
from sheafwork.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text(random.Random(18), 15)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    rng = random.Random(19)
    clean_texts = {doc_id: random_text(rng, 120) for doc_id in range(30)}
    # The email address is synthetic.
    pii_text = f"{random_text(rng, 30)} ann@example.org {random_text(rng, 30)}"
    rejected_texts = [
        "12 34",
        random_text(rng, 50, "ru"),
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        f"{random_text(rng, 50)} {BENCHMARK_ITEM}",
        None,
    ]
    rows = [
        (doc_id, text, "en") for doc_id, text in (clean_texts | {30: pii_text}).items()
    ] + list(enumerate(rejected_texts, 40))
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")

    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    texts = {
        row.doc_id: row.decoded.decode()
        for row in decode(corpus_pipeline.run(spark, folder), bpe).collect()
    }
    assert texts == clean_texts | {30: pii_text.replace("ann@example.org", "<EMAIL>")}


@pytest.mark.parametrize(
    "rows, kept", [([], 0), (make_edge_case_rows(), 10)], ids=["empty", "odd"]
)
def test_stages_preserve_schema_for_empty_and_edge_case_input(
    spark, folder, rows, kept
):
    docs_df = make_documents(spark, rows)
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
    assert docs_df.count() == kept
