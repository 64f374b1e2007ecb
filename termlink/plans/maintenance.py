"""Maintenance jobs that update existing store data. Each is safe to retry after a failure."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import null_safe_join
from termlink.execution.lineage import checkpoint, checkpoint_and_count
from termlink.execution.parallel import run_concurrently
from termlink.operators import queue
from termlink.operators.descriptions import distinct_descriptions
from termlink.operators.reviews import MAPPING_KEY, VETO_REASON, get_forbidden_mappings
from termlink.plans.matcher import Matcher
from termlink.plans.runs import log_status, split_outcomes, add_audit_columns
from termlink.sources.schemas import DESCRIPTION_KEY, SUBMISSION_KEY
from termlink.sources.store import Store
from termlink.version import VERSION

# Lifecycle states of a staged replacement of the match and reject tables.
BUILDING = "building"
READY = "ready"
APPLIED = "applied"

_DECISION_COLUMNS = (*DESCRIPTION_KEY, "match_id", "reason")


def apply_reviews(store: Store, run_id: str | None = None) -> DataFrame:
    """Move matches forbidden by the store's reviews to the reject table and return them.

    Rejects are written first, so an interruption leaves a description in both tables rather than
    in neither, and a retry removes the match. New rejects use ``run_id``, which defaults to the next run ID.
    """
    store.finish_replacing()
    matches = store.matches.read()
    forbidden = null_safe_join(
        matches, get_forbidden_mappings(store.reviews.read()), MAPPING_KEY, "left_semi"
    )
    rejects, count = checkpoint_and_count(
        forbidden.selectExpr(
            *MAPPING_KEY, "id_level", "match_level", f"'{VETO_REASON}' AS reason"
        )
    )
    if count:
        new_rejects = null_safe_join(
            rejects, store.rejects.read(), DESCRIPTION_KEY, "left_anti"
        )
        store.rejects.append(
            add_audit_columns(new_rejects, store.rejects, run_id or store.next_run_id())
        )
        store.matches.replace(
            null_safe_join(matches, rejects, DESCRIPTION_KEY, "left_anti")
        )
    return rejects


class StagedReplacement:
    """New match and reject tables, built in a staging location and swapped in together when complete."""

    def __init__(self, live_store: Store):
        self._live = live_store
        self.staged = Store(
            live_store.spark, f"{live_store.location}/replacement{live_store.suffix}"
        )
        self._status = self.staged.table("status", "status string")
        self._before = self.staged.table(
            "before", ", ".join(f"{name} string" for name in _DECISION_COLUMNS)
        )

    @property
    def status(self) -> str | None:
        row = self._status.read().first()
        return row and row.status

    def build(
        self, matcher: Matcher, version: str = VERSION, rows: DataFrame | None = None
    ) -> None:
        """Build the staged tables by running ``matcher`` on all stored descriptions and any in adapted ``rows``."""
        matcher.check_dictionary()
        self._mark(BUILDING)
        live_outcomes = self._live.outcomes().select(*_DECISION_COLUMNS)
        descriptions = live_outcomes.select(*DESCRIPTION_KEY)
        if rows is not None:
            descriptions = descriptions.union(
                distinct_descriptions(rows).select(*DESCRIPTION_KEY)
            )
        outcomes = matcher.match(descriptions.distinct(), self._live.reviews.read())
        rows_by_table = split_outcomes(
            outcomes, self.staged, self._live.next_run_id(), version
        )
        # A snapshot left by an interrupted rebuild remains the baseline, even if the live tables were swapped.
        snapshot = self._before.read()
        rows_by_table[self._before] = snapshot.union(
            null_safe_join(live_outcomes, snapshot, DESCRIPTION_KEY, "left_anti")
        )
        run_concurrently(
            self._live.spark,
            *(partial(table.replace, df) for table, df in rows_by_table.items()),
        )
        self._mark(READY)

    def changes(self) -> DataFrame:
        """Return descriptions whose concept or reject reason differs in the staged tables, with the change type."""
        old, new = (
            outcomes.selectExpr(
                *DESCRIPTION_KEY,
                f"match_id AS {prefix}_match_id",
                f"reason AS {prefix}_reason",
            )
            for prefix, outcomes in (
                ("old", self._before.read()),
                ("new", self.staged.outcomes()),
            )
        )
        return (
            null_safe_join(old, new, DESCRIPTION_KEY)
            .filter("NOT (old_match_id <=> new_match_id AND old_reason <=> new_reason)")
            .selectExpr(
                *DESCRIPTION_KEY,
                "old_match_id",
                "new_match_id",
                "old_reason",
                "new_reason",
                """CASE WHEN old_match_id IS NULL AND new_match_id IS NULL THEN 'other_reason'
                        WHEN old_match_id IS NULL THEN 'gained'
                        WHEN new_match_id IS NULL THEN 'lost'
                        ELSE 'remapped' END AS change_kind""",
            )
        )

    def apply(self) -> bool:
        """Replace the live tables if the staged tables are ready. Return whether they were replaced."""
        if self.status != READY:
            return False
        if not self.staged.unseen(self._live.outcomes()).isEmpty():
            raise RuntimeError(
                "Descriptions were stored after the replacement was built; build it again"
            )
        self._live.replace_outcomes(
            self.staged.matches.read(), self.staged.rejects.read()
        )
        self._mark(APPLIED)
        self._before.drop()
        return True

    def _mark(self, status: str) -> None:
        self._status.replace(self._live.spark.sql(f"SELECT '{status}' AS status"))


def rebuild_store(
    store: Store,
    matcher: Matcher,
    version: str = VERSION,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Rematch all descriptions after a dictionary release and return the outcomes that changed.

    Retrying after a failure at any point produces the same store and the same complete list of changes.
    """
    replacement = StagedReplacement(store)
    replacement.build(matcher, version, rows)
    changes = replacement.changes()
    replacement.apply()
    return changes


def describe_store(store: Store) -> DataFrame:
    """Return one row per column of each table's on-disk schema, with the table's ``row_count``."""

    def describe_table(name: str) -> DataFrame:
        df = store.tables[name].read_as_stored()
        stack_args = ", ".join(
            f"'{column}', {n}, '{data_type}'"
            for n, (column, data_type) in enumerate(df.dtypes, 1)
        )
        return df.selectExpr("count(1) AS row_count").selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, column_no, data_type)",
            "row_count",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            store.spark, *(partial(describe_table, name) for name in store.tables)
        ),
    )


def stuck_submissions(store: Store, unfinished_runs: int = 1) -> DataFrame:
    """Return runnable requests with at least ``unfinished_runs`` run starts since their last non-running status.

    The queue is FIFO, so a request that fails every run blocks all the others.
    """
    responses = store.responses.read()
    is_start = f"status IN ('{queue.RUNNING}', '{queue.RUNNING_FINAL}')"
    last_progress = (
        responses.filter(f"NOT {is_start}")
        .groupBy(*SUBMISSION_KEY)
        .agg(F.expr("max(run_date) AS moved_at"))
    )
    return (
        responses.filter(is_start)
        .distinct()
        .join(last_progress, list(SUBMISSION_KEY), "left")
        .filter("moved_at IS NULL OR run_date > moved_at")
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.expr("count(1) AS unfinished_runs"),
            F.expr("max(run_date) AS last_started"),
        )
        .filter(f"unfinished_runs >= {unfinished_runs}")
        .join(
            queue.runnable_submissions(store.requests.read(), responses),
            list(SUBMISSION_KEY),
        )
    )


def quarantine_submissions(store: Store, submissions: DataFrame) -> DataFrame:
    """Mark ``submissions`` as skipped by the queue and return them. They still count as pending."""
    submissions = checkpoint(submissions)
    log_status(store, submissions, queue.SKIPPED)
    return submissions


def requeue_submissions(store: Store, submissions: DataFrame | None = None) -> None:
    """Requeue quarantined submissions, limited to ``submissions`` if given."""
    skipped = queue.skipped_submissions(store.responses.read())
    if submissions is not None:
        skipped = skipped.join(submissions, list(SUBMISSION_KEY), "left_semi")
    log_status(store, skipped, queue.RESTARTED)


def get_queue_state(store: Store) -> DataFrame:
    """Return all pending requests, with a ``set_aside`` column flagging the quarantined ones."""
    responses = store.responses.read()
    skipped = queue.skipped_submissions(responses).selectExpr("*", "true AS set_aside")
    pending = queue.pending_submissions(store.requests.read(), responses)
    return pending.join(skipped, list(SUBMISSION_KEY), "left").fillna(
        {"set_aside": False}
    )
