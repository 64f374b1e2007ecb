"""Globally ordered row numbers and running sums without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint
from termlink.functions.sql import array_literal


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``slice_no``. Rows in earlier slices sort first.

    If ``num_slices`` is omitted, Spark chooses the partition count. Range boundaries are sampled, so the
    result is checkpointed to keep them stable.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return checkpoint(partitioned.withColumn("slice_no", F.spark_partition_id()))


def add_running_sums(
    df: DataFrame, order_by: Sequence[str], **values: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running sum for each named SQL expression and return the result with the grand totals.

    ``order_by`` must be a unique sort key; nulls sort first. Only per-slice subtotals are collected to the driver.
    Sums use zero-scale decimals to avoid overflow when adding 64-bit values.
    """
    sliced = assign_range_slices(df, order_by)
    sums = {
        name: f"sum(CAST(coalesce({value}, 0) AS decimal(28, 0)))"
        for name, value in values.items()
    }
    subtotals = sliced.groupBy("slice_no").agg(
        *(F.expr(f"{total} AS {name}") for name, total in sums.items())
    )
    by_slice = {row.slice_no: row for row in subtotals.collect()}

    window = f"OVER (PARTITION BY slice_no ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    columns, totals = {}, {}
    for name, total in sums.items():
        slice_totals = (
            int(by_slice[n][name]) if n in by_slice else 0
            for n in range(max(by_slice, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(slice_totals, initial=0)
        columns[name] = F.get(
            array_literal(offsets, "array<decimal(37, 0)>"), "slice_no"
        ) + F.expr(f"{total} {window}")
    return sliced.withColumns(columns).drop("slice_no"), totals
