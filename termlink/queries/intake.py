"""Feed ingestion and work queue queries."""

from pyspark.sql import DataFrame, SparkSession

from termlink.operators import compare, queue
from termlink.operators.batching import plan_batches
from termlink.operators.descriptions import with_description_id
from termlink.queries.inputs import Inputs
from termlink.reports import volumes
from termlink.sources.schemas import DESCRIPTION_KEY, SUBMISSION_KEY


def adapt_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds into a common schema, resolving the text and form columns by name."""
    return Inputs(spark, data_dir).rows


def distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct descriptions to match, each with a stable ID and row count."""
    descriptions = with_description_id(Inputs(spark, data_dir).descriptions())
    return descriptions.select(*DESCRIPTION_KEY, "description_id", "row_count")


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submissions with too few non-null texts, no matching request, or no rows."""
    inputs = Inputs(spark, data_dir)
    return queue.validate_submissions(inputs.rows, inputs["requests"])


def pending_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that have not succeeded yet."""
    inputs = Inputs(spark, data_dir)
    return queue.pending_submissions(inputs["requests"], inputs["responses"])


def pack_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the oldest pending requests that fit in a single batch."""
    return queue.pack_submissions(pending_submissions(spark, data_dir))


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next batch's rows from both feeds into a common schema."""
    batch_rows = queue.filter_submission_rows(
        Inputs(spark, data_dir).rows, pack_submissions(spark, data_dir)
    )
    return batch_rows.selectExpr(
        *SUBMISSION_KEY, "record_id", "raw_text", "raw_form AS form_in_text"
    )


def plan_rerun_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to a batch for a full rerun."""
    return plan_batches(queue.distinct_requests(Inputs(spark, data_dir)["requests"]))


def unseen_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the descriptions that do not appear in any completed submission."""
    inputs = Inputs(spark, data_dir)
    return queue.assign_description_batches(
        queue.unseen_descriptions(inputs.rows, inputs["responses"])
    )


def submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each request from the work log."""
    inputs = Inputs(spark, data_dir)
    return queue.submission_status(inputs["requests"], inputs["responses"])


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested delivery metadata in ``source_b`` into top-level columns."""
    return compare.flatten_structs(Inputs(spark, data_dir)["source_b"])


def compare_tables(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01"
) -> DataFrame:
    """Count per-column differences between ``source_b`` and its snapshot at 00:00 UTC on ``as_of``."""
    feed = Inputs(spark, data_dir)["source_b"]
    snapshot = feed.filter(f"received_at < TIMESTAMP '{as_of} 00:00:00Z'")
    return compare.compare_tables(
        snapshot, feed, ["record_id"], distinct=True
    ).differences


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct description count per hospital and month."""
    return volumes.monthly_description_estimates(Inputs(spark, data_dir).rows)


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that each account for at least 0.5% of all rows."""
    return volumes.frequent_descriptions(Inputs(spark, data_dir).rows)
