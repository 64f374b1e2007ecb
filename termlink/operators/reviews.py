"""Expert reviews of proposed mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import null_safe_join
from termlink.sources.schemas import DESCRIPTION_KEY

VETO_REASON = "mapping to an incorrect medication"
MAPPING_KEY = (*DESCRIPTION_KEY, "match_id")

# Review scores: correct, right substance at another level, wrong, text identifies a patient.
CORRECT = 1
OTHER_LEVEL = 2
WRONG = 3
IDENTIFIABLE = 4


def with_verdict(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose trimmed score is 1 to 4, and add the score as the integer column ``verdict``."""
    return reviews.filter("trim(score) IN ('1', '2', '3', '4')").selectExpr(
        "*", "try_cast(score AS int) AS verdict"
    )


def mapping_verdicts(reviews: DataFrame, at_least: int = CORRECT) -> DataFrame:
    """Return the most severe ``verdict`` per reviewed mapping, so one negative review overrides all positive ones."""
    scored = with_verdict(reviews).filter(
        f"verdict >= {at_least} AND description IS NOT NULL AND match_id IS NOT NULL"
    )
    return scored.groupBy(*MAPPING_KEY).agg(F.expr("max(verdict) AS verdict"))


def get_forbidden_mappings(reviews: DataFrame) -> DataFrame:
    """Return the mappings that must not be published, flagging those whose text is patient ``identifiable``."""
    forbidden = mapping_verdicts(reviews, at_least=WRONG)
    return forbidden.selectExpr(
        *MAPPING_KEY, f"verdict = {IDENTIFIABLE} AS identifiable"
    )


def reject_forbidden_matches(outcomes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Convert each forbidden match to a reject, without falling back to another concept."""
    flagged = null_safe_join(
        outcomes, get_forbidden_mappings(reviews), MAPPING_KEY, "left"
    )
    replacements = dict.fromkeys(
        ("match_id", "match_term", "id_level", "match_level"), "NULL"
    )
    replacements["reason"] = f"'{VETO_REASON}'"
    updates = {
        name: F.expr(f"if(identifiable IS NULL, {name}, {value})")
        for name, value in replacements.items()
    }
    return flagged.withColumns(updates).drop("identifiable")


def labelled_pairs(reviews: DataFrame) -> DataFrame:
    """Return distinct (description, match_term) pairs with a ``wrong`` label, ignoring ``IDENTIFIABLE`` reviews."""
    scored = with_verdict(reviews).filter(
        f"verdict <= {WRONG} AND description IS NOT NULL AND match_term IS NOT NULL"
    )
    return scored.groupBy("description", "match_term").agg(
        F.expr(f"max(verdict) = {WRONG} AS wrong")
    )
