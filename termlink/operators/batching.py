"""Batch assignment for a whole queue, equivalent to packing one batch at a time.

Each batch boundary depends on all preceding requests. To compute boundaries in parallel, the ordered
queue is range-partitioned into slices, and each slice is summarised by its effect on any batch that
may still be open at its start. The summaries are stored in a table, and one row per slice is looked up
to derive the next slice's initial state. Batch numbers are then assigned independently in each slice.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from termlink.execution.lineage import checkpoint_and_measure, new_scratch_path
from termlink.execution.ordering import assign_range_slices
from termlink.operators.queue import DEFAULT_BATCH_SIZE, QUEUE_ORDER, SIZED

SLICE_ROWS = 100_000

_ARROW_ORDER = [(column, "ascending") for column in QUEUE_ORDER]


def plan_batches(
    requests: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a consecutive ``batch_no``, starting at 1, to the output of ``queue.distinct_requests``."""
    queue, metrics = checkpoint_and_measure(
        requests.selectExpr("*", SIZED),
        row_count="count(1)",
        deficit="coalesce(sum(least(distinct_records, 0)), 0)",
    )
    max_capacity = batch_size - metrics["deficit"]
    # Treat a request of unknown size as just too large to share any batch.
    queue = queue.selectExpr(
        "*", f"least(distinct_records, {max_capacity + 1}L) AS load"
    )
    num_slices = metrics["row_count"] // slice_rows + 2
    slices = assign_range_slices(queue, QUEUE_ORDER, num_slices).groupBy("slice_no")
    initial_states = _propagate_batch_state(
        _summarise_slices(slices, batch_size, max_capacity), num_slices, batch_size
    )
    columns = requests.columns

    def assign_batch_numbers(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(_ARROW_ORDER)
        batch_no, batch_load = initial_states[rows["slice_no"][0].as_py()]
        batch_numbers = []
        for load in rows["load"].to_pylist():
            if batch_load + max(load, 0) > batch_size:
                batch_no, batch_load = batch_no + 1, 0
            batch_load += load
            batch_numbers.append(batch_no)
        return rows.select(columns).append_column("batch_no", pa.array(batch_numbers))

    return slices.applyInArrow(
        assign_batch_numbers, f"{requests.schema.toDDL()}, batch_no bigint"
    )


def _summarise_slices(
    slices: GroupedData, batch_size: int, max_capacity: int
) -> DataFrame:
    """For each slice, emit a row per request that could first overflow the open batch, plus one for no overflow.

    ``peak`` is the slice's cumulative load up to that request. ``opened`` is the number of batches opened from
    that request onwards, and ``fill`` is the load of the last one.
    """

    def summarise(rows: pa.Table) -> pa.Table:
        peaks, total_load = [], 0
        batch_loads = batches_opened = np.zeros(0, np.int64)
        for load in rows.sort_by(_ARROW_ORDER)["load"].to_pylist():
            overflows = batch_loads + max(load, 0) > batch_size
            batch_loads = np.where(overflows, load, batch_loads + load)
            batches_opened = batches_opened + overflows
            peak = total_load + max(load, 0)
            total_load = total_load + load
            if not peaks or peaks[-1] < min(peak, max_capacity + 1):
                peaks.append(peak)
                batch_loads = np.append(batch_loads, load)
                batches_opened = np.append(batches_opened, 1)
        transitions = {
            "peak": [*peaks, None],
            "opened": [*batches_opened.tolist(), 0],
            "fill": [*batch_loads.tolist(), total_load],
        }
        return pa.table(
            {"slice_no": pa.repeat(rows["slice_no"][0], len(peaks) + 1), **transitions}
        )

    return slices.applyInArrow(
        summarise, "slice_no int, peak bigint, opened bigint, fill bigint"
    )


def _propagate_batch_state(
    summaries: DataFrame, num_slices: int, batch_size: int
) -> list[tuple[int, int]]:
    """Return the number and load of the open batch at the start of each slice."""
    spark = summaries.sparkSession
    path = new_scratch_path(spark, "slice-summaries")
    summaries.write.partitionBy("slice_no").parquet(path)
    stored_summaries = spark.read.schema(summaries.schema).parquet(path)
    initial_states = [(0, batch_size + 1)]
    for slice_no in range(num_slices - 1):
        batch_no, batch_load = initial_states[-1]
        candidates = stored_summaries.filter(
            f"slice_no = {slice_no} AND (peak IS NULL OR peak > {batch_size - batch_load})"
        )
        if transition := candidates.orderBy(
            candidates["peak"].asc_nulls_last()
        ).first():
            batch_no = batch_no + transition.opened
            batch_load = (
                transition.fill if transition.opened else batch_load + transition.fill
            )
        initial_states.append((batch_no, batch_load))
    return initial_states
