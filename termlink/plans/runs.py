"""Incremental matching runs that write their outcomes and progress to a store.

Stored descriptions are never reprocessed, and "success" is logged only after all other writes
finish, so a job that fails at any point can be completed by rerunning it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from termlink.execution.lineage import checkpoint_and_count
from termlink.execution.parallel import run_concurrently
from termlink.functions.sql import quote
from termlink.operators import queue
from termlink.operators.descriptions import get_validated_descriptions
from termlink.plans.matcher import Matcher
from termlink.sources.feeds import adapt_feed
from termlink.sources.result_tables import StoredTable, refuse_known_keys
from termlink.sources.schemas import DESCRIPTION_KEY, SUBMISSION_KEY
from termlink.sources.store import Store
from termlink.version import VERSION

# Adapted feed rows, or a loader that reads only the tables containing the given submissions.
Deliveries = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``final`` is true when its input has no unprocessed descriptions left."""

    run_id: str
    decided: int
    final: bool


def current_timestamp_literal() -> str:
    """Return the current time as a SQL literal, so task retries and related writes use the same value."""
    return f"TIMESTAMP '{datetime.now(UTC).isoformat()}'"


def add_audit_columns(
    rows: DataFrame, table: StoredTable, run_id: str, version: str = VERSION
) -> DataFrame:
    """Project ``rows`` onto the table's schema, setting any timestamp, run ID and version columns it defines."""
    audit_exprs = {
        "match_datetime": current_timestamp_literal(),
        "run_id": quote(run_id),
        "version_id": quote(version),
    }
    return rows.selectExpr(
        *(f"{audit_exprs.get(name, name)} AS {name}" for name in table.schema.names)
    )


def split_outcomes(
    outcomes: DataFrame, store: Store, run_id: str, version: str = VERSION
) -> dict[StoredTable, DataFrame]:
    """Split ``outcomes`` into matches and rejects with audit columns, keyed by target table."""
    return {
        store.matches: add_audit_columns(
            outcomes.filter("reason IS NULL"), store.matches, run_id, version
        ),
        store.rejects: add_audit_columns(
            outcomes.filter("reason IS NOT NULL"), store.rejects, run_id
        ),
    }


def publish(
    outcomes: DataFrame,
    store: Store,
    run_id: str,
    version: str = VERSION,
    unseen_in: frozenset[str] = frozenset(),
) -> None:
    """Append matches and rejects. Nothing is appended if a description is duplicated or already in either table.

    ``unseen_in`` lists files known not to contain these descriptions. The scan is skipped if there are no other files.
    """
    store.finish_replacing()
    stored_outcomes = store.outcomes()
    can_skip_scan = unseen_in.issuperset(stored_outcomes.inputFiles())
    refuse_known_keys(
        outcomes,
        stored_outcomes.limit(0) if can_skip_scan else stored_outcomes,
        DESCRIPTION_KEY,
    )
    rows_by_table = split_outcomes(outcomes, store, run_id, version)
    run_concurrently(
        store.spark,
        *(partial(table.append, rows) for table, rows in rows_by_table.items()),
    )


def log_status(store: Store, submissions: DataFrame, status: str) -> None:
    """Append one response to the status log for each row of ``submissions``."""
    store.responses.append(
        submissions.selectExpr(
            *SUBMISSION_KEY,
            f"{current_timestamp_literal()} AS run_date",
            f"{quote(status)} AS status",
        )
    )


def read_submission_rows(source: Deliveries, submissions: DataFrame) -> DataFrame:
    """Return the adapted feed rows for ``submissions``."""
    rows = source if isinstance(source, DataFrame) else source(submissions)
    return queue.filter_submission_rows(rows, submissions)


def match_all(
    rows: DataFrame, store: Store, matcher: Matcher, version: str = VERSION
) -> RunReport:
    """Match all descriptions in adapted ``rows`` that are not yet stored.

    Also overwrite the store's ``dictionary_duplicates`` report, even if the duplicates fail the run.
    """

    def write_duplicates_report() -> None:
        duplicates = matcher.duplicate_names
        store.table("dictionary_duplicates", duplicates.schema).replace(duplicates)

    return run_concurrently(
        store.spark,
        write_duplicates_report,
        lambda: run_batch(rows, store, matcher, version=version),
    )[1]


def run_batch(
    rows: DataFrame,
    store: Store,
    matcher: Matcher,
    batch_size: int | None = None,
    version: str = VERSION,
    submissions: DataFrame | None = None,
    run_id: str | None = None,
) -> RunReport:
    """Match and store the first ``batch_size`` new descriptions in ``rows``, or all of them by default.

    The dictionary is validated before any write, and matches forbidden by the store's reviews are rejected.
    Start and end statuses are logged for each of ``submissions``. ``run_id`` defaults to the next run ID.
    """

    def log_progress(status: str) -> None:
        if submissions is not None:
            log_status(store, submissions, status)

    if matcher.stop_if_unfit:
        matcher.check_dictionary()
    with matcher.warming_up(store.spark):
        scanned_files = store.outcome_files()
        (batch, new_count), resolved_run_id, _ = run_concurrently(
            store.spark,
            lambda: checkpoint_and_count(
                store.unseen(get_validated_descriptions(rows))
            ),
            lambda: run_id or store.next_run_id(),
            matcher.check_dictionary,
        )
        is_final = batch_size is None or new_count <= batch_size
        if not is_final:
            batch = queue.assign_description_batches(batch, batch_size).filter(
                "batch_no = 1"
            )
        log_progress(queue.RUNNING_FINAL if is_final else queue.RUNNING)
        if new_count:
            outcomes = matcher.match(
                batch.select(*DESCRIPTION_KEY), store.reviews.read()
            )
            publish(outcomes, store, resolved_run_id, version, unseen_in=scanned_files)
    log_progress(queue.SUCCESS if is_final else queue.PROCESSING)
    return RunReport(resolved_run_id, new_count if is_final else batch_size, is_final)


def run_next_batch(
    rows: Deliveries,
    store: Store,
    matcher: Matcher,
    batch_size: int = queue.DEFAULT_BATCH_SIZE,
    version: str = VERSION,
) -> RunReport | None:
    """Process the oldest pending requests that fit in one batch. Return None if no request is runnable."""
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1")
    matcher.check_dictionary()
    runnable = queue.runnable_submissions(store.requests.read(), store.responses.read())
    submissions, count = checkpoint_and_count(
        queue.pack_submissions(runnable, batch_size)
    )
    if not count:
        return None
    return run_batch(
        read_submission_rows(rows, submissions),
        store,
        matcher,
        batch_size,
        version,
        submissions,
    )


def drain_queue(
    rows: Deliveries,
    store: Store,
    matcher: Matcher,
    batch_size: int = queue.DEFAULT_BATCH_SIZE,
    version: str = VERSION,
) -> list[RunReport]:
    """Call ``run_next_batch`` until every request has succeeded or is quarantined. Requests are not modified."""
    return list(
        iter(lambda: run_next_batch(rows, store, matcher, batch_size, version), None)
    )


def backfill(
    rows: DataFrame, store: Store, matcher: Matcher, version: str = VERSION
) -> RunReport:
    """Match submissions already logged as finished, for a store that inherits an existing status log."""
    finished = queue.finished_submissions(store.responses.read())
    return run_batch(
        queue.filter_submission_rows(rows, finished), store, matcher, version=version
    )


def get_adhoc_store(store: Store, table_name: str) -> Store:
    """Return a view of the store with match and reject tables specific to the named input table."""
    return store.with_suffix(f"_{table_name}")


def run_adhoc(
    table: DataFrame,
    table_name: str,
    store: Store,
    matcher: Matcher,
    batch_size: int | None = None,
    version: str = VERSION,
) -> RunReport:
    """Match a table outside the queue into the store from ``get_adhoc_store``, logging an empty submission ID."""
    submission = store.spark.sql(
        f"SELECT {quote(table_name)} AS dataset_id, '' AS submission_id"
    )
    rows = adapt_feed(table, table_name)
    return run_batch(
        rows,
        get_adhoc_store(store, table_name),
        matcher,
        batch_size,
        version,
        submission,
    )
