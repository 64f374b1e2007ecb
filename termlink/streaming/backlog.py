"""Backlog of unfinished requests, updated incrementally from the request and response logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlink.execution.lineage import checkpoint
from termlink.operators.queue import SUCCESS
from termlink.sources.schemas import SUBMISSION_KEY
from termlink.sources.store import Store
from termlink.streaming.plumbing import start_foreach_batch

_NAME = "request_backlog"
_SCHEMA = "dataset_id string, submission_id string, distinct_records bigint, last_run_date timestamp"
# A reader has this many micro-batches to finish before its snapshot is deleted.
_RETAINED_SNAPSHOTS = 8


class RequestBacklog:
    """Aggregates both logs into one state row per submission, so the backlog is independent of arrival order."""

    def __init__(self, store: Store):
        self._store = store
        self._table = store.working_table(_NAME, _SCHEMA)

    def start(
        self,
        requests_df: DataFrame,
        responses_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        events_df = requests_df.selectExpr("*", "true AS is_request").unionByName(
            responses_df, allowMissingColumns=True
        )
        submissions_df = events_df.groupBy(*SUBMISSION_KEY).agg(
            F.expr("max(distinct_records) AS distinct_records"),
            F.expr("max(run_date) AS last_run_date"),
            F.expr(
                f"count(is_request) > 0 AND count_if(status = '{SUCCESS}') = 0 AS unfinished"
            ),
        )
        return start_foreach_batch(
            submissions_df, self._store, _NAME, self._merge, interval
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge(self, updates_df: DataFrame, _: int) -> None:
        """Upsert unfinished submissions into the backlog and remove finished ones. Idempotent."""
        updates_df = checkpoint(updates_df)
        unchanged_df = self.read().join(updates_df, list(SUBMISSION_KEY), "left_anti")
        self._table.replace(
            unchanged_df.union(updates_df.filter("unfinished").drop("unfinished"))
        )
        self._table.reclaim(keep=_RETAINED_SNAPSHOTS)
