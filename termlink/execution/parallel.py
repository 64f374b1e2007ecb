"""Parallelism helpers for workloads with few rows but a high CPU cost per row."""

import math
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

from termlink.execution.lineage import checkpoint_and_count

TASK_ROWS_SETTING = "spark.termlink.taskRows"
DEFAULT_TASK_ROWS = 20_000

# Spark's default bypass-merge threshold: shuffles with at most this many partitions skip the in-memory sort.
_UNSORTED_PARTITIONS = 200


def get_task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return a CPU-bound stage's task count: one per core, or more to stay within ``spark.termlink.taskRows``."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def repartition_by_row_count(
    df: DataFrame, *keys: str, rows: int | None = None
) -> DataFrame:
    """Checkpoint and count ``df``, then hash-partition it into ``get_task_count`` partitions.

    AQE sizes partitions by bytes and would concentrate short but expensive texts in a few
    tasks. Aggregations and windows on the same keys reuse this partitioning. If ``df`` is
    already checkpointed and counted, pass its row count as ``rows``.
    """
    spark = df.sparkSession
    if rows is None:
        df, rows = checkpoint_and_count(df)
    num_partitions = get_task_count(spark, rows)
    # Spark eliminates a repartition that matches the preceding shuffle, and then coalesces that shuffle.
    if num_partitions > 2 and str(num_partitions) == spark.conf.get(
        "spark.sql.shuffle.partitions"
    ):
        num_partitions -= 1
    return df.repartition(num_partitions, *keys)


def group_after_shuffle(df: DataFrame, *keys: str) -> GroupedData:
    """Shuffle before ``groupBy``, for keys that rarely repeat within a task.

    Map-side aggregation would not reduce the data and would spill nearly every row. Instead, rows are
    shuffled unaggregated into many partitions, which AQE coalesces based on their actual size.
    """
    num_partitions = max(
        _UNSORTED_PARTITIONS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.hint("rebalance", num_partitions, *keys).groupBy(*keys)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, *jobs: Callable[[], object]) -> Iterator[None]:
    """Precompute ``locked_cached_property`` values in background threads while the ``with`` block runs.

    A failed job leaves its property uncached, so the error is raised when the property is next accessed.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        for job in jobs:
            pool.submit(inheritable_thread_target(spark)(job))
        yield


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
