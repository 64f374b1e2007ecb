"""Repair a store by rematching only the descriptions with missing, duplicate or invalid outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, null_safe_join
from termlink.operators import queue
from termlink.operators.dictionary import Dictionary
from termlink.plans.matcher import Matcher
from termlink.plans.runs import split_outcomes
from termlink.sources.schemas import DESCRIPTION_KEY, OUTCOME_COLUMNS
from termlink.sources.store import Store
from termlink.version import VERSION


def find_faults(rows: DataFrame, store: Store, dictionary: Dictionary) -> DataFrame:
    """Return the descriptions in adapted ``rows`` that have a ``fault``, with their ``stored_rows`` count.

    - 'missing': no outcome is stored, although a submission containing it is logged as finished.
    - 'doubled': multiple outcomes are stored.
    - 'withdrawn': the only stored outcome is a match to an invalid concept.
    """
    valid_concepts = Lookup(
        dictionary.current_concepts()
        .selectExpr("concept_id AS match_id", "true AS valid")
        .distinct()
    )
    stored_outcomes = valid_concepts.join(
        store.outcomes(), ["match_id"], "left"
    ).selectExpr(*DESCRIPTION_KEY, "reason IS NULL AND valid IS NULL AS withdrawn")
    fault_sql = """CASE WHEN stored_rows > 1 THEN 'doubled' WHEN withdrawn THEN 'withdrawn'
                    WHEN stored_rows = 0 AND finished THEN 'missing' END AS fault"""
    return (
        queue.description_progress(rows, store.responses.read())
        .unionByName(stored_outcomes, allowMissingColumns=True)
        .groupBy(*DESCRIPTION_KEY)
        .agg(
            F.expr("count(withdrawn) AS stored_rows"),
            F.expr("bool_or(withdrawn) AS withdrawn"),
            F.expr("bool_or(finished) AS finished"),
        )
        .filter("finished IS NOT NULL")
        .selectExpr(*DESCRIPTION_KEY, fault_sql, "stored_rows")
        .filter("fault IS NOT NULL")
    )


def repair_store(
    rows: DataFrame, store: Store, matcher: Matcher, version: str = VERSION
) -> DataFrame:
    """Rewrite each description from ``find_faults`` as exactly one new row; return these rows with their faults.

    Other rows are unchanged. Both tables are replaced together, so an interrupted repair either
    has no effect or is completed by the next job.
    """
    matcher.check_dictionary()
    store.finish_replacing()
    faults = Lookup(find_faults(rows, store, matcher.dictionary))
    if faults.measured["row_count"]:
        outcomes = matcher.match(
            faults.rows.select(*DESCRIPTION_KEY), store.reviews.read()
        )
        store.replace_outcomes(
            *(
                faults.join(
                    table.read(), DESCRIPTION_KEY, "left_anti", null_safe=True
                ).unionByName(new_rows)
                for table, new_rows in split_outcomes(
                    outcomes, store, store.next_run_id(), version
                ).items()
            )
        )
    repaired = null_safe_join(store.outcomes(), faults.hinted, DESCRIPTION_KEY)
    return repaired.select(
        *faults.rows.columns, *OUTCOME_COLUMNS[len(DESCRIPTION_KEY) :]
    )
