"""Identify results that need expert review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import null_safe_join
from termlink.functions.quantities import numbers_agree
from termlink.functions.safety import confusable, qualifier_differs
from termlink.operators.dictionary import Dictionary
from termlink.sources.schemas import DESCRIPTION_KEY


def audit_matches(outcomes: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return product matches whose ``match_text`` and name violate a safety rule that their step did not check."""
    name_lookup = dictionary.hierarchy.view(
        "id_level", "concept_id AS match_id", "match_name"
    )
    flags = {
        "confusable": confusable("match_text", "match_name", dictionary.rules),
        "qualifier_differs": qualifier_differs(
            "match_text", "match_name", dictionary.rules
        ),
        "numbers_differ": ~numbers_agree("match_text", "match_name"),
    }
    flagged = name_lookup.join(
        outcomes.filter("id_level != 'VTMID'"), ["id_level", "match_id"]
    ).withColumns(flags)
    return flagged.filter(" OR ".join(flags)).select(
        *DESCRIPTION_KEY, "match_id", "match_level", *flags
    )


def form_conflicts(outcomes: DataFrame) -> DataFrame:
    """Return texts that map to different concepts, or are both matched and rejected, depending on the dose form."""
    return (
        outcomes.groupBy("description")
        .agg(
            F.expr("count(1) AS form_count"),
            F.expr("count(DISTINCT match_id) AS concept_count"),
            F.expr("count(reason) AS rejected_count"),
        )
        .filter("concept_count > 1 OR concept_count = 1 AND rejected_count > 0")
    )


def review_worklist(
    outcomes: DataFrame, reviews: DataFrame, limit_per_outcome: int = 100
) -> DataFrame:
    """Return the unreviewed descriptions with the highest ``row_count`` for each outcome.

    Spark applies the limit within each task before the shuffle, so a dominant outcome does not cause skew.
    """
    return (
        null_safe_join(
            outcomes,
            reviews.select(*DESCRIPTION_KEY).distinct(),
            DESCRIPTION_KEY,
            "left_anti",
        )
        .withColumn("outcome", F.coalesce("match_level", "reason"))
        .selectExpr(
            "outcome",
            "row_number() OVER (PARTITION BY outcome ORDER BY row_count DESC, description, form_in_text) AS place",
            *DESCRIPTION_KEY,
            "match_id",
            "row_count",
        )
        .filter(f"place <= {limit_per_outcome}")
    )
