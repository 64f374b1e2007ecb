"""Jobs that evaluate stored results and save accuracy metrics for comparison across releases."""

from pyspark.sql import DataFrame

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint
from termlink.operators.dictionary import Dictionary
from termlink.operators.catalog import concept_catalog
from termlink.plans.runs import add_audit_columns
from termlink.reports.accuracy import (
    accuracy_summary,
    baseline_accuracy,
    join_ground_truth,
)
from termlink.sources.result_tables import StoredTable
from termlink.sources.store import Store


def record_accuracy(
    store: Store, ground_truth: DataFrame, dictionary: Dictionary, run_id: str
) -> DataFrame:
    """Compare stored matches with ground-truth codes, append the counts to ``accuracy`` and return them."""
    comparison = join_ground_truth(
        store.matches.read(), ground_truth, Lookup(concept_catalog(dictionary))
    )
    return _append_counts(accuracy_summary(comparison), store.accuracy, run_id)


def record_baseline_accuracy(
    store: Store, baseline: DataFrame, dictionary: Dictionary, run_id: str
) -> DataFrame:
    """Compare stored outcomes with curated (description, form_in_text, match_id) rows; save and return the counts."""
    counts = baseline_accuracy(
        store.outcomes(), baseline, Lookup(concept_catalog(dictionary))
    )
    return _append_counts(counts, baseline_accuracy_table(store), run_id)


def baseline_accuracy_table(store: Store) -> StoredTable:
    schema = "outcome string, agreement string, description_count bigint, match_datetime timestamp, run_id string"
    return store.table("curated_accuracy", schema)


def _append_counts(counts: DataFrame, table: StoredTable, run_id: str) -> DataFrame:
    counts = checkpoint(counts)
    table.append(add_audit_columns(counts, table, run_id))
    return counts
