"""Deduplication and normalisation of submitted rows into descriptions for matching.

The feeds contain many duplicate descriptions. Every step after the first aggregation operates on
distinct descriptions, whose count grows far more slowly than the row count.
"""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint_and_measure
from termlink.execution.parallel import repartition_by_row_count
from termlink.functions.normalise import (
    rename_drugs,
    apply_replacements,
    normalise_dose_separators,
)
from termlink.functions.safety import is_blocked
from termlink.operators.dictionary import Dictionary
from termlink.sources.schemas import DESCRIPTION_KEY

BLOCKED_REASON = "user_curated_list"

# Value of the form field when the prescriber chose none of the listed options.
_PLACEHOLDER_FORM = "other (add comment)"


class LowTextWarning(RuntimeWarning):
    """Fewer than half of the submitted rows have text, which usually indicates a broken feed."""


def with_description(rows: DataFrame) -> DataFrame:
    """Replace the raw text and form of adapted feed rows with the lower-cased description key."""
    return rows.selectExpr(
        "* EXCEPT (raw_text, raw_form)",
        "lower(raw_text) AS description",
        "lower(raw_form) AS form_in_text",
    )


def count_descriptions(rows: DataFrame, *group_columns: str) -> DataFrame:
    """Return the ``row_count`` of each description, grouped by ``group_columns``.

    Rows without text have a null description. With map-side aggregation, even the most frequent description
    shuffles one row per task. Lower-casing is applied to distinct raw values rather than to every row.
    """
    raw_counts = rows.groupBy(*group_columns, "raw_text", "raw_form").count()
    return (
        with_description(raw_counts)
        .groupBy(*group_columns, *DESCRIPTION_KEY)
        .agg(F.expr("sum(`count`) AS row_count"))
    )


def distinct_descriptions(rows: DataFrame) -> DataFrame:
    """Return one row per description with its ``row_count``. Null text is dropped; empty text is kept."""
    return count_descriptions(rows.filter("raw_text IS NOT NULL"))


def get_validated_descriptions(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``distinct_descriptions``, emitting ``LowTextWarning`` if the same scan finds mostly null text."""
    description_counts, metrics = checkpoint_and_measure(
        count_descriptions(rows),
        all_rows="coalesce(sum(row_count), 0)",
        text_rows="coalesce(sum(if(description IS NULL, 0, row_count)), 0)",
    )
    if 2 * metrics["text_rows"] < metrics["all_rows"]:
        warnings.warn(
            f"Only {metrics['text_rows']} of {metrics['all_rows']} rows have text",
            LowTextWarning,
            stacklevel=2,
        )
    return description_counts.filter("description IS NOT NULL")


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Return the distinct lower-cased texts, ignoring the form."""
    raw_texts = rows.filter("raw_text IS NOT NULL").select("raw_text").distinct()
    return raw_texts.selectExpr("lower(raw_text) AS description").distinct()


def with_description_id(descriptions: DataFrame) -> DataFrame:
    """Add a deterministic id hashed from the description key, so it is stable across runs."""
    return descriptions.withColumn(
        "description_id", F.sha2(F.to_json(F.struct(*DESCRIPTION_KEY)), 256)
    )


def prepare_descriptions(descriptions: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``base_text``, the normalised description, and ``match_text``, which also includes the form.

    The form is appended unchanged, unless it is blank, a placeholder or already in the text.
    """
    rules = dictionary.rules
    standardised_text = apply_replacements(
        "description", rules.synonyms + rules.dose_forms
    )
    standardised = repartition_by_row_count(descriptions, *DESCRIPTION_KEY).withColumn(
        "base_text", standardised_text
    )
    renamed = dictionary.name_changes.apply(standardised, "base_text", rename_drugs)
    should_append_form = f"""form_in_text NOT IN ('', ' ')
        AND NOT contains(base_text, form_in_text) AND NOT contains(form_in_text, '{_PLACEHOLDER_FORM}')"""
    return renamed.withColumn(
        "base_text",
        apply_replacements(normalise_dose_separators("base_text"), rules.units),
    ).selectExpr(
        "*",
        f"if({should_append_form}, base_text || ' ' || form_in_text, base_text) AS match_text",
    )


def preprocess(descriptions: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Run ``prepare_descriptions`` and add a ``reason`` where the match text is on the blocklist."""
    blocked = is_blocked("match_text", dictionary.rules)
    return prepare_descriptions(descriptions, dictionary).withColumn(
        "reason", F.when(blocked, BLOCKED_REASON)
    )
