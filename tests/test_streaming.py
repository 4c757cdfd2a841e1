"""Test that streaming jobs are independent of input order and batching, and recover from a mid-batch crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheafwork.cli import STREAM_JOBS
from sheafwork.concurrency import map_concurrently
from tests.helpers import assert_same_rows, run_sql_definition, to_row_multiset


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(job.target.removeprefix("file:"), "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def finished_jobs(spark, awkward, tmp_path_factory):
    """Run each streaming job on four batches of randomly ordered rows, replaying the second batch."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        landing_dir = root / f"{name}_landing"
        job_class = STREAM_JOBS[name]
        landing_dir.mkdir()
        feed = pq.read_table(f"{awkward}/{job_class.feed}.parquet")
        row_order = random.Random(name).sample(range(feed.num_rows), feed.num_rows)
        for batch_id in range(4):
            pq.write_table(
                feed.take(row_order[batch_id::4]), landing_dir / f"{batch_id}.parquet"
            )
            job = job_class(spark, awkward, target=str(root / name))
            job.watch(str(landing_dir)).awaitTermination()
            if batch_id == 1:
                delete_last_commit(job)
        return job

    return map_concurrently(spark, run_job, STREAM_JOBS, workers=4)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_matches_sql_after_out_of_order_input_and_crash(
    finished_jobs, awkward, name
):
    assert_same_rows(
        finished_jobs[name].result().result(),
        run_sql_definition(f"stream_{name}", awkward),
    )


@pytest.mark.parametrize("name", ["folder_manifests", "storage_totals"])
def test_subsequent_batches_do_not_require_catalog(spark, finished_jobs, awkward, name):
    target = finished_jobs[name].result().target
    pq.write_table(
        pq.read_table(f"{awkward}/catalog_changes.parquet").slice(0, 3),
        f"{target}_landing/again.parquet",
    )
    STREAM_JOBS[name](spark, {}, target=target).watch(
        f"{target}_landing"
    ).awaitTermination()
    assert_same_rows(
        finished_jobs[name].result().result(),
        run_sql_definition(f"stream_{name}", awkward),
    )


def test_quarantine_contains_exactly_the_rejected_uploads_with_csv_text(
    finished_jobs, awkward
):
    job = finished_jobs["upload_validation"].result()
    key = ("manifest_id", "version_number")
    assert to_row_multiset(job.quarantine(), *key, "status") == to_row_multiset(
        job.result().filter("status <> 'ok'"), *key, "status"
    )
    uploads = pq.read_table(f"{awkward}/manifest_files.parquet")
    assert to_row_multiset(job.quarantine(), *key, "csv_text") <= to_row_multiset(
        uploads, *key, "csv_text"
    )
