"""Tests for the physical plan properties that the library needs to scale."""

import pytest

from termlink.execution.joins import BROADCAST_BYTES_SETTING, Lookup
from termlink.execution.parallel import TASK_ROWS_SETTING, repartition_by_row_count
from termlink.operators.candidates import select_top_candidates
from termlink.operators.queue import unseen_descriptions
from termlink.queries.similarity import approx_similarity_join
from termlink.reports.audit import review_worklist
from termlink.reports.usage import code_prescriptions, substance_usage
from termlink.streaming.coverage import daily_counts
from tests.helpers import physical_plan


@pytest.fixture(scope="module")
def texts(sample):
    return sample.match_texts()


@pytest.fixture
def outcomes(sample):
    outcome_exprs = (
        f"description AS {name}"
        for name in ("match_id", "id_level", "match_level", "reason")
    )
    return sample.descriptions().selectExpr("*", *outcome_exprs)


def test_description_counts_use_column_pruning_and_partial_aggregation(sample):
    plan = physical_plan(sample.descriptions())
    assert (
        "ReadSchema: struct<medication_name_value:string,form_in_text:string>" in plan
    )
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_exact_and_entity_matching_use_equi_joins_without_python_udfs(sample, texts):
    for step in (sample.matcher.exact.match_texts, sample.matcher.entities.decide):
        plan = physical_plan(step(texts))
        assert "BroadcastHashJoin" in plan
        assert not any(
            operator in plan for operator in ("Python", "NestedLoop", "Cartesian")
        )


def test_candidates_are_scored_once_and_pruned_before_shuffle(sample, texts):
    resolved_df = texts.selectExpr(
        "*", "1 AS most_moieties", "match_text AS ingredient"
    )
    plan = physical_plan(
        select_top_candidates(sample.matcher.entities.candidates(resolved_df))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert (
        "Exchange" not in plan.partition("Partial")[2].partition("BroadcastHashJoin")[0]
    )


def test_similarity_join_does_not_compute_sketches_on_raw_rows(spark, sample_dir):
    plan = physical_plan(approx_similarity_join(spark, sample_dir))
    assert not any("regexp" in line for line in plan.splitlines() if "Filter" in line)


def test_code_prescriptions_does_not_shuffle(sample, outcomes):
    assert "Exchange hashpartitioning" not in physical_plan(
        code_prescriptions(sample.rows, outcomes)
    )


def test_review_worklist_applies_partial_limit_before_shuffle(sample, outcomes):
    plan = physical_plan(review_worklist(outcomes, sample["reviewed_matches"]))
    assert "100, Partial" in plan.partition("Exchange hashpartitioning(outcome")[2]


def test_partition_count_scales_with_row_count(spark, settings):
    with settings({TASK_ROWS_SETTING: 100}):
        assert [
            repartition_by_row_count(spark.range(n), "id").rdd.getNumPartitions()
            for n in (10, 1050)
        ] == [2, 11]


def test_hot_key_detection_does_not_recompute_expensive_join_input(spark, settings):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    with settings({BROADCAST_BYTES_SETTING: 0}):
        joined_df = Lookup(spark.range(9)).join(
            spark.range(50).mapInArrow(count_rows, "id long"), ["id"], costly=True
        )
        assert joined_df.count() == 9 and rows_scanned.value == 50


def test_unseen_descriptions_deduplicates_before_lowercasing(sample):
    plan = physical_plan(unseen_descriptions(sample.rows, sample["responses"]))
    assert "lower(" not in plan[plan.index("Exchange hashpartitioning(raw_text") :]


def test_substance_usage_avoids_expand_operator(sample, outcomes):
    assert "Expand" not in physical_plan(
        substance_usage(sample.rows, outcomes, sample.catalog())
    )


def test_daily_coverage_aggregates_before_join(sample, outcomes):
    df = sample.rows.selectExpr(
        "raw_text", "raw_form", "date(prescribed_at) AS prescribed_on"
    )
    plan = physical_plan(
        daily_counts(
            df,
            Lookup(outcomes.selectExpr("description", "form_in_text", "true matched")),
        )
    )
    assert plan.index("Join") < plan.index("partial_count")
