"""Daily match coverage of incoming prescriptions, based on the stored outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlink.execution.joins import Lookup
from termlink.functions.sql import utc_date
from termlink.operators.descriptions import count_descriptions
from termlink.sources.schemas import DESCRIPTION_KEY
from termlink.sources.store import Store
from termlink.streaming.plumbing import BatchLog, start_foreach_batch

_NAME = "daily_coverage"
_COUNT_CONDITIONS = {
    "matched_rows": "matched",
    "rejected_rows": "NOT matched",
    "undecided_rows": "description IS NOT NULL AND matched IS NULL",
    "no_text_rows": "description IS NULL",
}


def daily_counts(prescriptions_df: DataFrame, outcome_lookup: Lookup) -> DataFrame:
    """Count rows per day by match status. Pre-aggregates by description and day to avoid joining raw rows."""
    counts_df = count_descriptions(prescriptions_df, "prescribed_on")
    joined_df = outcome_lookup.join(
        counts_df, DESCRIPTION_KEY, "left", null_safe=True, costly=True
    )
    sum_exprs = (
        F.expr(f"sum(if({condition}, row_count, 0)) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return joined_df.groupBy("prescribed_on").agg(*sum_exprs)


class DailyCoverage:
    """Row counts per UTC prescription date. Each micro-batch appends its counts, so late data updates earlier days."""

    def __init__(self, store: Store):
        schema = ", ".join(
            ["prescribed_on date", *(f"{name} bigint" for name in _COUNT_CONDITIONS)]
        )
        self._store = store
        self._log = BatchLog(store, _NAME, schema)

    def start(
        self, feed_df: DataFrame, outcomes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that joins normalized feed rows to a snapshot of ``outcomes_df`` taken at startup."""
        outcome_lookup = Lookup(
            outcomes_df.selectExpr(*DESCRIPTION_KEY, "reason IS NULL AS matched")
        )

        def append_counts(batch_df: DataFrame, batch_id: int) -> None:
            self._log.add(daily_counts(batch_df, outcome_lookup), batch_id)

        prescriptions_df = feed_df.selectExpr(
            "raw_text", "raw_form", f"{utc_date('prescribed_at')} AS prescribed_on"
        )
        return start_foreach_batch(
            prescriptions_df, self._store, _NAME, append_counts, interval
        )

    def read(self) -> DataFrame:
        sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS)
        return self._log.table.read().groupBy("prescribed_on").agg(*sum_exprs)
