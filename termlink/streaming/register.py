"""Incrementally updated registry of all received descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlink.operators.descriptions import with_description
from termlink.sources.schemas import DESCRIPTION_KEY
from termlink.sources.store import Store
from termlink.streaming.plumbing import BatchLog, start_foreach_batch

_NAME = "description_register"
_SCHEMA = "description string, form_in_text string, first_received timestamp, last_received timestamp, row_count bigint"


class DescriptionRegistry:
    """Tracks the first and last received timestamps and the row count of each description.

    Spark's state store holds the running aggregates. Each micro-batch writes only the descriptions
    it updated, so its cost does not grow with the size of the registry.
    """

    def __init__(self, store: Store):
        self._store = store
        self._log = BatchLog(store, _NAME, _SCHEMA)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that updates the registry from a stream of normalized feed rows."""
        entries_df = (
            with_description(feed_df.filter("raw_text IS NOT NULL"))
            .groupBy(*DESCRIPTION_KEY)
            .agg(
                F.expr("min(received_at) AS first_received"),
                F.expr("max(received_at) AS last_received"),
                F.expr("count(1) AS row_count"),
            )
        )
        return start_foreach_batch(
            entries_df, self._store, _NAME, self._log.add, interval
        )

    def read(self) -> DataFrame:
        return self._latest().drop("batch_id")

    def compact(self) -> None:
        """Drop superseded entries to speed up reads. Call only while the stream is stopped."""
        self._log.table.replace(self._latest())

    def _latest(self) -> DataFrame:
        # Every column is monotonic, so min/max gives the latest entry for each description.
        max_exprs = (
            F.expr(f"max({name}) AS {name}")
            for name in ("last_received", "row_count", "batch_id")
        )
        grouped_entries = self._log.table.read().groupBy(*DESCRIPTION_KEY)
        return grouped_entries.agg(
            F.expr("min(first_received) AS first_received"), *max_exprs
        )
