"""Quality and usage reports based on a full matching run over the feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.joins import null_safe_join
from termlink.execution.lineage import checkpoint, new_scratch_path
from termlink.execution.parallel import run_concurrently
from termlink.learning.match_risk import learn_match_risk
from termlink.learning.substance import learn_substance
from termlink.operators.descriptions import count_descriptions
from termlink.operators.reviews import get_forbidden_mappings
from termlink.plans import evaluation, runs
from termlink.queries.inputs import Inputs
from termlink.reports import accuracy, audit, usage
from termlink.sources.schemas import DESCRIPTION_KEY, VERDICT_COLUMNS

_log = logging.getLogger(__name__)


def code_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of all prescription rows with their matched concept or rejection reason."""
    inputs = Inputs(spark, data_dir)
    coded_rows = usage.code_prescriptions(inputs.rows, inputs.outcomes())
    coded_rows = coded_rows.select(
        "dataset_id", "record_id", "submission_id", *VERDICT_COLUMNS
    )
    table = inputs.new_store().table("coded_prescriptions", coded_rows.schema)
    table.save(coded_rows)
    return table.read()


def outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descriptions and rows matched or rejected at each step."""
    return usage.outcome_funnel(Inputs(spark, data_dir).outcomes())


def hospital_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prescription mapping coverage per hospital in a single scan of the feeds."""
    inputs = Inputs(spark, data_dir)
    hospital_counts = checkpoint(count_descriptions(inputs.rows, "org_code"))
    descriptions = (
        hospital_counts.filter("description IS NOT NULL")
        .select(*DESCRIPTION_KEY)
        .distinct()
    )
    return usage.hospital_coverage(
        hospital_counts, inputs.matcher.match(descriptions, inputs["reviewed_matches"])
    )


def substance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prescriptions per substance and month, regardless of the wording or brand each hospital used."""
    inputs = Inputs(spark, data_dir)
    return usage.substance_usage(
        inputs.rows, *run_concurrently(spark, inputs.outcomes, inputs.catalog)
    )


def audit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product matches that violate a safety rule not checked by their matching step."""
    inputs = Inputs(spark, data_dir)
    return audit.audit_matches(inputs.outcomes(), inputs.dictionary)


def form_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts whose outcome depends on the submitted dose form."""
    return audit.form_conflicts(Inputs(spark, data_dir).outcomes())


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent unreviewed descriptions for each outcome."""
    inputs = Inputs(spark, data_dir)
    return audit.review_worklist(inputs.outcomes(), inputs["reviewed_matches"])


def review_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings that expert reviewers have forbidden for descriptions in the feeds."""
    inputs = Inputs(spark, data_dir)
    return null_safe_join(
        get_forbidden_mappings(inputs["reviewed_matches"]),
        inputs.descriptions(),
        DESCRIPTION_KEY,
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise expert review coverage and results for each matching step."""
    inputs = Inputs(spark, data_dir)
    return accuracy.review_summary(
        inputs.matcher.match(inputs.descriptions()), inputs["reviewed_matches"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on reviewed pairs at each threshold."""
    return accuracy.threshold_sweep(Inputs(spark, data_dir)["reviewed_matches"])


def label_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ground truth descriptions with the level, name and current ID of their code."""
    inputs = Inputs(spark, data_dir)
    return accuracy.label_ground_truth(inputs["ground_truth"], inputs.catalog())


def join_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to the ground truth codes for its text and classify any mismatch."""
    inputs = Inputs(spark, data_dir)
    outcomes, catalog = run_concurrently(spark, inputs.outcomes, inputs.catalog)
    return accuracy.join_ground_truth(outcomes, inputs["ground_truth"], catalog)


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a persisted run against the ground truth, counting matches by level, step and mismatch type."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("reviewed_matches")
    run = runs.run_batch(inputs.rows, store, inputs.matcher)
    return evaluation.record_accuracy(
        store, inputs["ground_truth"], inputs.dictionary, run.run_id
    )


def curated_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a persisted run on ``curated_baseline``, counting descriptions by step or reason and agreement type."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("reviewed_matches")
    run = runs.run_batch(inputs.rows, store, inputs.matcher)
    return evaluation.record_baseline_accuracy(
        store, inputs["curated_baseline"], inputs.dictionary, run.run_id
    )


def learned_match_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out mismatch risk for each reviewed pair. Save the model and log its ROC AUC and path."""
    fit_result = learn_match_risk(Inputs(spark, data_dir)["reviewed_matches"])
    model_path = new_scratch_path(spark, "match-risk-model")
    fit_result.model.save(spark, model_path)
    _log.info(
        "Held-out area under the ROC curve: %s. Model saved to %s",
        fit_result.quality,
        model_path,
    )
    return fit_result.predictions


def learned_substance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a held-out substance prediction for each text. Save the model and log its accuracy and path."""
    inputs = Inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "substance-model")
    fit_result = learn_substance(
        inputs.texts(), inputs["ground_truth"], inputs.catalog()
    )
    fit_result.model.save(model_path)
    _log.info(
        "Held-out accuracy: %s. Model saved to %s", fit_result.quality, model_path
    )
    return fit_result.predictions
