"""Evaluate matches against independent ground truth codes, expert reviews and a curated baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, null_safe_join
from termlink.execution.parallel import repartition_by_row_count
from termlink.operators import reviews as review
from termlink.similarity.measures import WEIGHTED, Measure
from termlink.similarity.pairs import score
from termlink.sources.schemas import DESCRIPTION_KEY


def label_ground_truth(ground_truth: DataFrame, catalog: Lookup) -> DataFrame:
    """Add the level, name and current id of each ``ws_id``. ``catalog`` wraps ``concept_catalog`` output."""
    return _with_concept_columns(
        ground_truth,
        "ws_id",
        catalog,
        truth_level="catalog_level",
        concept_name="concept_name",
        current_id="current_id",
    )


def join_ground_truth(
    outcomes: DataFrame, ground_truth: DataFrame, catalog: Lookup
) -> DataFrame:
    """Join each match to its text's distinct ground truth codes, ignoring case, and classify the ``mismatch``."""
    codes = (
        ground_truth.filter("ws_id IS NOT NULL")
        .selectExpr("lower(description) AS description", "ws_id")
        .distinct()
    )
    codes = _with_concept_columns(
        codes,
        "ws_id",
        catalog,
        truth_level="catalog_level",
        truth_id="current_id",
        truth_vtmid="vtmid",
    )
    matches = outcomes.filter("match_id IS NOT NULL").select(
        *DESCRIPTION_KEY, "match_id", "id_level", "match_level"
    )
    return (
        _with_concept_columns(matches, "match_id", catalog, match_vtmid="vtmid")
        .join(codes, "description", "left")
        .selectExpr(
            *DESCRIPTION_KEY,
            "ws_id",
            "match_id",
            "id_level",
            "match_level",
            "truth_level",
            """CASE WHEN ws_id IS NULL THEN 'no_truth'
                    WHEN truth_id IS NULL THEN 'unknown_truth'
                    WHEN truth_id = match_id THEN 'none'
                    WHEN truth_vtmid = match_vtmid THEN 'same_substance'
                    ELSE 'different' END AS mismatch""",
        )
    )


def accuracy_summary(comparisons: DataFrame) -> DataFrame:
    """Count the rows of ``join_ground_truth`` by level, step, ground truth level and mismatch type."""
    grouped = comparisons.groupBy("id_level", "match_level", "truth_level", "mismatch")
    return grouped.agg(F.expr("count(1) AS total_match_count"))


def baseline_accuracy(
    outcomes: DataFrame, baseline: DataFrame, catalog: Lookup
) -> DataFrame:
    """Count baseline descriptions by their agreement with ``outcomes``, per step or rejection reason.

    The baseline's text and form are case-insensitive; entries with null text are excluded. A null ``match_id``
    marks the description as unmappable, and retired ids resolve to their successors. If a description has
    multiple entries, the one with the best agreement is used.
    """
    agreement_conditions = {
        "same_concept": "match_id = coalesce(expected_id, baseline_id)",
        "both_unmappable": "outcome IS NOT NULL AND match_id IS NULL AND baseline_id IS NULL",
        "same_substance": "match_vtmid = expected_vtmid",
        "different": "match_id IS NOT NULL AND expected_id IS NOT NULL",
        "unknown_concept": "match_id IS NOT NULL AND baseline_id IS NOT NULL",
        "now_matched": "match_id IS NOT NULL",
        "now_rejected": "outcome IS NOT NULL",
        "not_in_run": "true",
    }
    lowercase_keys = (f"lower({name}) AS {name}" for name in DESCRIPTION_KEY)
    expected = baseline.filter("description IS NOT NULL").selectExpr(
        *lowercase_keys, "match_id AS baseline_id"
    )
    expected = _with_concept_columns(
        expected,
        "baseline_id",
        catalog,
        expected_id="current_id",
        expected_vtmid="vtmid",
    )
    actual = outcomes.selectExpr(
        *DESCRIPTION_KEY, "match_id", "coalesce(match_level, reason) AS outcome"
    )
    actual = _with_concept_columns(actual, "match_id", catalog, match_vtmid="vtmid")
    when_clauses = (
        f"WHEN {condition} THEN {rank}"
        for rank, condition in enumerate(agreement_conditions.values(), 1)
    )
    best_rank = f"min(CASE {' '.join(when_clauses)} END)"
    return (
        null_safe_join(expected, actual, DESCRIPTION_KEY, "left")
        .groupBy(*DESCRIPTION_KEY, "outcome")
        .agg(
            F.expr(
                f"elt({best_rank}, {', '.join(map(repr, agreement_conditions))}) AS agreement"
            )
        )
        .groupBy("outcome", "agreement")
        .agg(F.expr("count(1) AS description_count"))
    )


def review_summary(pre_veto_outcomes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarise expert review coverage and verdicts per matching step. Pass outcomes from before the veto."""
    verdict_by_column = {
        "correct_count": review.CORRECT,
        "other_level_count": review.OTHER_LEVEL,
        "wrong_count": review.WRONG,
        "identifiable_count": review.IDENTIFIABLE,
    }
    matches = pre_veto_outcomes.filter("match_id IS NOT NULL")
    return (
        null_safe_join(
            matches, review.mapping_verdicts(reviews), review.MAPPING_KEY, "left"
        )
        .groupBy("match_level")
        .agg(
            F.expr("count(1) AS match_count"),
            F.expr("count(verdict) AS reviewed_count"),
            *(
                F.expr(f"count_if(verdict = {verdict}) AS {name}")
                for name, verdict in verdict_by_column.items()
            ),
            F.expr("count(verdict) / count(1) AS reviewed_share"),
        )
    )


def threshold_sweep(reviews: DataFrame, measure: Measure = WEIGHTED) -> DataFrame:
    """Compute precision and recall on reviewed pairs for each minimum score threshold from 0 to 100."""
    pairs = repartition_by_row_count(
        review.labelled_pairs(reviews), "description", "match_term"
    )
    histogram = (
        pairs.withColumn("score", score("description", "match_term", measure))
        .groupBy("score")
        .agg(F.expr("count(1) AS pairs"), F.expr("count_if(NOT wrong) AS right_pairs"))
    )
    # Add an empty bin so every threshold appears in the result even when there are no reviews.
    return (
        histogram.union(reviews.sparkSession.sql("SELECT 0, 0L, 0L"))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold")
        .groupBy("threshold")
        .agg(
            F.expr("sum(if(score >= threshold, pairs, 0)) AS accepted"),
            F.expr("sum(if(score >= threshold, right_pairs, 0)) AS accepted_right"),
            F.expr("sum(right_pairs) AS all_right"),
        )
        .selectExpr(
            "* EXCEPT (all_right)",
            "try_divide(accepted_right, accepted) AS precision_rate",
            "try_divide(accepted_right, all_right) AS recall_rate",
        )
    )


def _with_concept_columns(
    df: DataFrame, id_column: str, catalog: Lookup, **columns_by_alias: str
) -> DataFrame:
    """Left join the catalog on ``id_column`` and add the columns given as ``alias="catalog_column"``."""
    joined = catalog.join(
        df.selectExpr("*", f"{id_column} AS concept_id"), ["concept_id"], "left"
    )
    return joined.selectExpr(
        *df.columns,
        *(f"{column} AS {alias}" for alias, column in columns_by_alias.items()),
    )
