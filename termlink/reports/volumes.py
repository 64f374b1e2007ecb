"""Single-pass estimates over the raw feeds, using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.parallel import get_task_count
from termlink.functions.sql import utc_month
from termlink.operators.descriptions import with_description

# 2^14 HyperLogLog registers give a standard error of 0.8 percent; small groups are counted almost exactly.
_LOG2_REGISTERS = 14
# The error of a frequent-items sketch with M counters is bounded by this factor * rows / M.
_FREQUENT_ITEMS_ERROR = 3.5


def monthly_description_estimates(prescriptions: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct description counts per hospital and UTC month received."""
    # xxhash64 skips nulls, so the last argument distinguishes a null form from any other value.
    item_expr = "xxhash64(description, form_in_text, form_in_text IS NULL)"
    return (
        with_description(prescriptions.filter("raw_text IS NOT NULL"))
        .selectExpr(
            "org_code",
            f"{utc_month('received_at')} AS month_start",
            f"{item_expr} AS item",
        )
        .groupBy("org_code", "month_start")
        .agg(
            F.expr("count(1) AS row_count"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(item, {_LOG2_REGISTERS})) AS description_estimate"
            ),
        )
    )


def frequent_descriptions(
    prescriptions: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return all descriptions with a row share of at least ``min_support``, and none below ``min_support - max_error``.

    ``row_estimate`` is accurate to within ``max_error`` times the row count. Per-task sketches are merged in
    a two-level tree aggregation, so no task has to merge one sketch per input file.
    """
    num_counters = math.ceil(2 * _FREQUENT_ITEMS_ERROR / max_error)
    max_items = math.ceil(1 / (min_support - max_error))
    # Sketches store plain strings, so encode each item as length-prefixed text followed by the form, if not null.
    item_expr = "concat(length(description), ':', description, coalesce(':' || form_in_text, ''))"
    # Merging requires at least one sketch, so add a null item in case the input is empty.
    return (
        with_description(prescriptions.filter("raw_text IS NOT NULL"))
        .selectExpr(
            f"{item_expr} AS item",
            f"spark_partition_id() % {get_task_count(prescriptions.sparkSession)} AS branch",
        )
        .union(prescriptions.sparkSession.sql("SELECT NULL, 0"))
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
            F.expr("count(item) AS row_count"),
        )
        .selectExpr(
            f"approx_top_k_combine(sketch, {num_counters}) AS sketch",
            "sum(row_count) AS row_count",
        )
        .selectExpr(
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {max_items})) AS (item, row_estimate)",
        )
        .filter(
            f"item IS NOT NULL AND row_estimate >= {min_support - max_error / 2}D * row_count"
        )
        .selectExpr(
            "split(item, ':', 2) AS parts",
            "CAST(parts[0] AS int) AS text_length",
            "row_estimate",
        )
        .selectExpr(
            "left(parts[1], text_length) AS description",
            "if(length(parts[1]) > text_length, substring(parts[1], text_length + 2), NULL) AS form_in_text",
            "row_estimate",
        )
    )
