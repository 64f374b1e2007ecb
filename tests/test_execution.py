"""Tests for checkpointing, size-aware joins and global ordering."""

import threading
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation

from termlink.execution.joins import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    Lookup,
    salt_hot_keys,
)
from termlink.execution.lineage import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
    get_checkpoint_dir,
)
from termlink.execution.ordering import add_running_sums
from termlink.execution.parallel import (
    locked_cached_property,
    run_concurrently,
    meanwhile,
)
from tests.helpers import assert_same_rows, physical_plan, collect_rows


def mock_cluster_session(**conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_session_uses_configured_checkpoint_dir():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session())


@pytest.mark.parametrize("count", [0, 7])
def test_checkpoint_and_count_returns_row_count(spark, count):
    checkpointed_df, row_count = checkpoint_and_count(spark.range(count))
    assert checkpointed_df.count() == row_count == count


def test_checkpoint_and_count_falls_back_when_observation_times_out(spark, monkeypatch):
    release_event = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: release_event.wait()))
    monkeypatch.setattr("termlink.execution.lineage.OBSERVATION_SECONDS", 0.1)
    assert checkpoint_and_count(spark.range(7))[1] == 7
    release_event.set()


def test_task_retry_does_not_drop_or_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    checkpointed_df, row_count = checkpoint_and_count(
        spark.range(30_000).mapInArrow(fail_first_attempt, "id long")
    )
    assert (
        row_count
        == checkpointed_df.count()
        == checkpointed_df.distinct().count()
        == 30_000
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(0, 600, numPartitions=4).selectExpr(
        "CASE WHEN id < 200 THEN 0 WHEN id >= 300 THEN id END AS k", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_broadcast_and_shuffle_joins_return_same_rows(
    spark, settings, skewed, how, null_safe
):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (None, "none"), (400, "cold"), (999, "unused")], "k long, v string"
    )
    broadcast_df = Lookup(lookup_df).join(skewed, ["k"], how, null_safe)
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    with settings(
        {
            BROADCAST_BYTES_SETTING: 10,
            HOT_KEY_ROWS_SETTING: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        shuffled_df = Lookup(lookup_df).join(skewed, ["k"], how, null_safe)
        assert "Broadcast" not in physical_plan(shuffled_df)
        assert_same_rows(shuffled_df.select(broadcast_df.columns), broadcast_df)


@pytest.mark.parametrize("limit", [0, 150, 2000])
def test_annotate_matches_left_join_across_broadcast_limits(
    spark, settings, skewed, limit
):
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS k", "string(id) AS v")
    with settings({BROADCAST_BYTES_SETTING: limit}):
        lookup = Lookup(lookup_df)
        assert not lookup.small
        assert_same_rows(
            lookup.annotate(skewed, ["k"]), skewed.join(lookup_df, "k", "left")
        )


def test_salting_splits_hot_keys_and_joins_each_pair_once(skewed):
    left, right = salt_hot_keys(skewed, skewed.toDF("k", "other"), ["k"], 25, 25)
    assert max(Counter(collect_rows(left.select("k", "cell"))).values()) < 50
    pairs_df = left.join(right, ["k", "cell"]).select("id", "other")
    assert pairs_df.count() == pairs_df.distinct().count() == 200 * 200 + 300


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 640, numPartitions=16).selectExpr("'same' AS k")
    left, _ = salt_hot_keys(duplicates_df, duplicates_df.distinct(), ["k"], 40)
    assert max(Counter(collect_rows(left)).values()) <= 160


def test_running_sums_accumulate_across_partitions(spark, settings):
    values = [None, 2**62, 2**62, *range(-20, 80)]
    df = spark.createDataFrame(list(enumerate(values))[::-1], "n int, v long")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df, totals = add_running_sums(df, ["n"], position="1", total="v")
    expected_sums = list(accumulate(value or 0 for value in values))
    assert totals == {"position": len(values), "total": expected_sums[-1]}
    assert "SinglePartition" not in physical_plan(result_df)
    assert_same_rows(
        result_df,
        [(n, value, n + 1, expected_sums[n]) for n, value in enumerate(values)],
    )


class LazyValueStub:
    def __init__(self, build):
        self.build = build

    @locked_cached_property
    def value(self):
        return self.build()


def test_locked_cached_property_is_computed_once_across_threads(spark):
    stub = LazyValueStub(Mock(side_effect=lambda: spark.range(3).count()))
    assert run_concurrently(spark, *[lambda: stub.value] * 4) == [3] * 4
    stub.build.assert_called_once()


def test_failed_prefetch_raises_on_access(spark):
    failing_stub = LazyValueStub(Mock(side_effect=KeyError("missing table")))
    with pytest.raises(KeyError), meanwhile(spark, lambda: failing_stub.value):
        assert failing_stub.value


def test_size_estimate_stays_bounded_across_repeated_joins_and_checkpoints(spark):
    df = spark.range(3)
    for _ in range(12):
        df = checkpoint(df.join(df.hint("broadcast"), "id"))
    assert (
        df.count() == 3
        and df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 1 << 256
    )
