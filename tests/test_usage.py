"""Tests for prescription counts per substance and month. All test data is synthetic."""

from datetime import UTC, date, datetime

import pytest

from termlink.execution.joins import BROADCAST_BYTES_SETTING, Lookup
from termlink.reports import usage
from tests.helpers import assert_same_rows, physical_plan, collect_rows

ROW_SCHEMA = "dataset_id string, record_id long, org_code string, raw_text string, raw_form string, prescribed_at timestamp"
MAY = datetime(2024, 5, 31, 23, tzinfo=UTC)
JUNE = datetime(2024, 6, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def catalog(spark):
    concepts = [("1", "1", "alpha"), ("11", "1", "alpha gel"), ("2", "2", "beta")]
    return Lookup(
        spark.createDataFrame(
            concepts, "concept_id string, vtmid string, concept_name string"
        )
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    outcome_rows = [
        ("alpha", None, "1", 7),
        ("alpha", "gel", "11", 1),
        ("beta", None, "2", 4),
        ("other", None, None, 1),
    ]
    return spark.createDataFrame(
        outcome_rows,
        "description string, form_in_text string, match_id string, row_count long",
    )


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [
            ("a", 1, "h1", "Alpha", None, MAY),
            ("a", 1, "h1", "Alpha", None, MAY),
            ("a", 1, "h2", "alpha", "Gel", MAY),
            ("a", 1, "h3", "alpha", None, MAY),
            ("a", 1, None, "alpha", None, MAY),
            ("b", 1, "h1", "alpha", None, MAY),
            ("a", 1, None, "alpha", None, JUNE),
            ("a", 2, "h4", "alpha", None, None),
            ("a", 1, "h1", "beta", None, MAY),
            ("a", 2, "h1", "beta", None, MAY),
            ("a", None, "h1", "beta", None, MAY),
            ("a", None, "h2", "beta", None, MAY),
            ("a", 3, "h4", "other", None, MAY),
            ("a", 4, "h4", None, None, MAY),
        ],
        ROW_SCHEMA,
    )


@pytest.mark.parametrize(
    "limits", [{}, {usage.SORT_ROWS_SETTING: 2}, {BROADCAST_BYTES_SETTING: 0}]
)
def test_usage_deduplicates_records_and_counts_all_their_hospitals(
    rows, outcomes, catalog, settings, limits
):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    expected_rows = [
        ("1", may, "alpha", 2, 3),
        ("1", june, "alpha", 1, 0),
        ("2", may, "beta", 3, 2),
    ]
    with settings(limits):
        for outcomes_df in (outcomes, outcomes.drop("row_count")):
            assert_same_rows(
                usage.substance_usage(rows, outcomes_df, catalog), expected_rows
            )


def test_usage_is_empty_without_rows_or_matches(rows, outcomes, catalog):
    assert usage.substance_usage(rows.limit(0), outcomes, catalog).isEmpty()
    assert usage.substance_usage(rows, outcomes.limit(0), catalog).isEmpty()


def test_sort_and_aggregate_run_only_after_shuffle_sized_by_row_count(
    rows, outcomes, catalog, settings
):
    with settings({usage.SORT_ROWS_SETTING: 2}):
        plan = physical_plan(usage.substance_usage(rows, outcomes, catalog))
    _, shuffle, upstream_plan = plan.partition(", 6), REPARTITION_BY_NUM")
    assert shuffle and "Aggregate" not in upstream_plan and "Sort" not in upstream_plan
    assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan
    assert "Exchange hashpartitioning(record_id" not in plan


def test_skewed_substance_is_distributed_evenly_across_partitions(spark, settings):
    skewed_df = spark.range(4000).selectExpr(
        "'1' AS vtmid", "DATE '2024-05-01' AS month_start", "id AS record_id"
    )
    with settings({usage.SORT_ROWS_SETTING: 500}):
        repartitioned_df = usage._repartition_records(
            skewed_df, spark.sql("SELECT '1' AS vtmid, 4000L AS row_count")
        )
    sizes = dict(
        collect_rows(
            repartitioned_df.selectExpr("spark_partition_id() AS number")
            .groupBy("number")
            .count()
        )
    )
    assert len(sizes) == 8 and max(sizes.values()) < 600
