"""Tests that streaming jobs match batch results despite late files, restarts and replayed micro-batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termlink import adapt_feed
from termlink.streaming.backlog import RequestBacklog
from termlink.streaming.coverage import DailyCoverage
from termlink.streaming.matching import start_matching
from termlink.streaming.plumbing import read_parquet_stream
from termlink.streaming.register import DescriptionRegistry
from tests.brute_force.results import ExpectedStoreResults
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def final(sample_dir):
    return ExpectedStoreResults(sample_dir)


@pytest.fixture
def deliver(spark, sample_dir, tmp_path):
    """Provide a function that writes every other row of a sample table to one file and streams its directory."""

    def write_half_and_read_stream(table_name, offset):
        rows = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            rows.take(list(range(offset, len(rows), 2))),
            tmp_path / table_name / f"{offset}.parquet",
        )
        stream_df = read_parquet_stream(
            spark, tmp_path / table_name, table_name, files_per_batch=1
        )
        return (
            adapt_feed(stream_df, table_name) if table_name == "source_b" else stream_df
        )

    return write_half_and_read_stream


def simulate_crash_before_commit(query, store):
    """Clear the checkpoint commit log to simulate a crash between writing a micro-batch and committing it."""
    query.awaitTermination()
    (commits_dir,) = Path(store.location, "progress").glob("*/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()


def test_each_description_gets_exactly_one_outcome(sample, store, deliver, final):
    store.load(reviewed_matches=sample["reviewed_matches"])
    simulate_crash_before_commit(
        start_matching(deliver("source_b", 1), store, sample.matcher), store
    )
    start_matching(deliver("source_b", 0), store, sample.matcher).awaitTermination()
    assert_same_rows(store.outcomes().drop("run_id"), final.stream_match_descriptions())


def test_registry_does_not_double_count_replayed_rows(store, deliver, final):
    simulate_crash_before_commit(
        DescriptionRegistry(store).start(deliver("source_b", 1)), store
    )
    registry = DescriptionRegistry(store)
    registry.start(deliver("source_b", 0)).awaitTermination()
    assert_same_rows(registry.read(), final.stream_description_register())
    registry.compact()
    assert_same_rows(registry.read(), final.stream_description_register())


def test_late_rows_update_earlier_days(spark, store, deliver, final):
    outcome_rows = [
        (*key, final.m.outcome(*key).reason)
        for key in final.descriptions_of({("source_b", "s0")})
    ]
    outcomes_df = spark.createDataFrame(
        outcome_rows, "description string, form_in_text string, reason string"
    )
    simulate_crash_before_commit(
        DailyCoverage(store).start(deliver("source_b", 1), outcomes_df), store
    )
    coverage = DailyCoverage(store)
    coverage.start(deliver("source_b", 0), outcomes_df).awaitTermination()
    assert_same_rows(coverage.read(), final.stream_daily_coverage())


def test_backlog_handles_out_of_order_requests_and_responses(store, deliver, final):
    backlog = RequestBacklog(store)
    simulate_crash_before_commit(
        backlog.start(deliver("requests", 1), deliver("responses", 1)), store
    )
    assert (
        backlog.read()
        .filter("dataset_id = 'source_b' AND submission_id = 's0'")
        .count()
        == 1
    )
    backlog.start(deliver("requests", 0), deliver("responses", 0)).awaitTermination()
    assert_same_rows(backlog.read(), final.stream_request_backlog())
