"""The work queue: requests for submissions to be matched, and the append-only response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint, checkpoint_and_measure
from termlink.execution.ordering import add_running_sums
from termlink.functions.sql import string_array
from termlink.operators.descriptions import with_description
from termlink.sources.schemas import DESCRIPTION_KEY, SUBMISSION_KEY

DEFAULT_BATCH_SIZE = 10_000

# A run logs RUNNING and then PROCESSING, or, if it completes all remaining work, RUNNING_FINAL and SUCCESS.
RUNNING = "running"
RUNNING_FINAL = "running_final_batch"
PROCESSING = "processing"
SUCCESS = "success"
# An operator logs these to remove a request from the queue and to requeue it.
SKIPPED, RESTARTED = "skipped", "restarted"

# Requests of unknown size sort first; each group is then ordered oldest first.
QUEUE_ORDER = ("sized", "submission_id", "dataset_id")
SIZED = "distinct_records IS NOT NULL AS sized"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by submission, keeping the largest declared size."""
    return requests.groupBy(*SUBMISSION_KEY).agg(
        F.expr("max(distinct_records) AS distinct_records")
    )


def finished_submissions(responses: DataFrame) -> DataFrame:
    """Return the submissions with at least one success, regardless of later log entries."""
    return responses.filter(f"status = '{SUCCESS}'").select(*SUBMISSION_KEY).distinct()


def pending_submissions(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return distinct_requests(requests).join(
        finished_submissions(responses), list(SUBMISSION_KEY), "left_anti"
    )


def skipped_submissions(responses: DataFrame) -> DataFrame:
    """Return the submissions that an operator skipped and has not restarted since."""
    return (
        responses.filter(f"status IN ('{SKIPPED}', '{RESTARTED}')")
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.expr(
                f"max_by(status, struct(run_date, status = '{RESTARTED}')) AS status"
            )
        )
        .filter(f"status = '{SKIPPED}'")
        .drop("status")
    )


def runnable_submissions(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the pending submissions that are not skipped."""
    pending = pending_submissions(requests, responses)
    return pending.join(
        skipped_submissions(responses), list(SUBMISSION_KEY), "left_anti"
    )


def stalled_submissions(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the runnable submissions that already have a log entry."""
    logged_keys = responses.select(*SUBMISSION_KEY).distinct()
    return runnable_submissions(requests, responses).join(
        logged_keys, list(SUBMISSION_KEY), "left_semi"
    )


def pack_submissions(
    pending: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the requests at the head of the queue that fit in one batch, with a ``running_total``.

    The first request is always included. A request of unknown size, or larger than a batch, runs on its own.
    """
    queue, _ = add_running_sums(
        pending.selectExpr("*", SIZED),
        QUEUE_ORDER,
        position="1",
        total="distinct_records",
    )
    queue, metrics = checkpoint_and_measure(
        queue, overflow=f"min(if(NOT sized OR total > {batch_size}, position, NULL))"
    )
    batch = (
        queue
        if metrics["overflow"] is None
        else queue.filter(f"position < {max(metrics['overflow'], 2)}")
    )
    return batch.selectExpr(
        *SUBMISSION_KEY,
        "distinct_records",
        "if(sized, CAST(total AS bigint), NULL) AS running_total",
    )


def filter_submission_rows(feed_rows: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the adapted feed rows that belong to ``submissions``.

    Submission ids increase with the date received, so their range is also pushed down to the scan
    to prune the files and partitions of other dates.
    """
    lookup = Lookup(
        submissions.select(*SUBMISSION_KEY),
        first="min(submission_id)",
        last="max(submission_id)",
    )
    in_range = feed_rows.filter(
        F.col("submission_id").between(
            lookup.measured["first"], lookup.measured["last"]
        )
    )
    return lookup.join(in_range, SUBMISSION_KEY, "left_semi")


def description_progress(feed_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every description, flagged ``finished`` if it appears in a finished submission.

    If the finished submissions are too large to broadcast, raw texts are deduplicated per submission
    before the shuffle join. Only distinct raw texts are lower-cased.
    """
    finished = Lookup(
        finished_submissions(responses).selectExpr("*", "true AS finished")
    )
    raw_texts = feed_rows.filter("raw_text IS NOT NULL").select(
        *SUBMISSION_KEY, "raw_text", "raw_form"
    )
    flagged = finished.join(
        raw_texts if finished.small else checkpoint(raw_texts.distinct()),
        SUBMISSION_KEY,
        "left",
    )
    distinct_texts = flagged.groupBy("raw_text", "raw_form").agg(
        F.expr("count(finished) > 0 AS finished")
    )
    return (
        with_description(distinct_texts)
        .groupBy(*DESCRIPTION_KEY)
        .agg(F.expr("bool_or(finished) AS finished"))
    )


def unseen_descriptions(feed_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the descriptions that appear in no finished submission, using a single scan of the feeds."""
    return (
        description_progress(feed_rows, responses)
        .filter("NOT finished")
        .drop("finished")
    )


def assign_description_batches(
    descriptions: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign each description a ``batch_no`` in key order and flag the ``final_batch``."""
    numbered, totals = add_running_sums(descriptions, DESCRIPTION_KEY, position="1")
    return numbered.selectExpr(
        *descriptions.columns,
        f"(position - 1) DIV {batch_size} + 1 AS batch_no",
        f"batch_no = {(totals['position'] - 1) // batch_size + 1} AS final_batch",
    )


def submission_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's latest log entry, start count and finished flag.

    Timestamp ties are broken in favour of the most advanced status.
    """
    status_rank = f"array_position({string_array((RUNNING, RUNNING_FINAL, PROCESSING, SUCCESS))}, status)"
    log_summary = (
        responses.distinct()
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.expr(
                f"min_by(status, struct(-unix_micros(run_date), -{status_rank}, status)) AS last_status"
            ),
            F.expr("max(run_date) AS last_run_date"),
            F.expr(f"count_if(status IN ('{RUNNING}', '{RUNNING_FINAL}')) AS starts"),
            F.expr(f"bool_or(status = '{SUCCESS}') AS finished"),
        )
    )
    requested_keys = requests.select(*SUBMISSION_KEY).distinct()
    return requested_keys.join(log_summary, list(SUBMISSION_KEY), "left").fillna(
        {"starts": 0, "finished": False}
    )


def validate_submissions(feed_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return row and text counts per submission, including requests without rows and rows without a request."""
    row_flags = feed_rows.selectExpr(
        *SUBMISSION_KEY, "true AS is_row", "raw_text IS NOT NULL AS has_text"
    )
    return (
        row_flags.union(requests.selectExpr(*SUBMISSION_KEY, "false", "false"))
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.expr("count_if(is_row) AS row_count"),
            F.expr("count_if(has_text) AS text_rows"),
            F.expr("2 * count_if(has_text) < count_if(is_row) AS low_text_warning"),
            F.expr("bool_or(NOT is_row) AS requested"),
        )
    )
