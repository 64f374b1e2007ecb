"""Build match and reject verdicts as SQL structs of (match_id, id_level, match_level, reason)."""

from pyspark.sql import DataFrame

UNDECIDED = "match_id IS NULL AND reason IS NULL"
DECIDED = f"NOT ({UNDECIDED})"

_NULL_STRING = "CAST(NULL AS string)"


def match_verdict_sql(match_id: str, id_level: str, step: str) -> str:
    """Return the SQL struct for a match made by ``step``. ``match_id`` and ``id_level`` are SQL expressions."""
    return f"struct({match_id} AS match_id, {id_level} AS id_level, '{step}' AS match_level, {_NULL_STRING} AS reason)"


def reject_verdict_sql(reason: str) -> str:
    return f"struct({_NULL_STRING} AS match_id, {_NULL_STRING} AS id_level, {_NULL_STRING} AS match_level, '{reason}' AS reason)"


def first_verdict(evidence: DataFrame, *steps: str) -> DataFrame:
    """Return each ``match_text`` with the first non-null verdict from ``steps``, or null fields if there is none."""
    return evidence.selectExpr(
        "match_text", f"inline(array(coalesce({', '.join(steps)})))"
    )
