"""Normalization of hospital feeds to a common schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.functions.sql import quote
from termlink.sources.tables import Tables

FEEDS = ("source_a", "source_b")

# Candidate names for a feed's free-text column, in order of preference.
TEXT_COLUMNS = ("description", "drug", "medication_name_value")

# Submission metadata columns, retained when present in a feed.
_METADATA_COLUMN_TYPES = {
    "submission_id": "string",
    "record_id": "bigint",
    "org_code": "string",
    "prescribed_at": "timestamp",
    "received_at": "timestamp",
}


def adapt_feed(feed_df: DataFrame, dataset_id: str) -> DataFrame:
    """Project ``feed_df`` to the common schema: submission metadata, ``raw_text`` and ``raw_form``.

    Column names are matched case-insensitively. If the feed has no form column, ``raw_form``
    defaults to a single space, the placeholder hospitals use for "no form".
    """
    columns = {name.lower(): f"`{name}`" for name in feed_df.columns}
    text_column = next(
        (columns[name] for name in TEXT_COLUMNS if name in columns), None
    )
    if text_column is None:
        raise ValueError(
            f"{dataset_id} has none of the text columns {', '.join(TEXT_COLUMNS)}"
        )
    return feed_df.selectExpr(
        f"{quote(dataset_id)} AS dataset_id",
        *(
            f"try_cast({columns.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in _METADATA_COLUMN_TYPES.items()
        ),
        f"{text_column} AS raw_text",
        f"{columns.get('form_in_text', quote(' '))} AS raw_form",
    )


def read_feeds(tables: Tables, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Read, normalize and union the named feeds. Each feed's table name is its ``dataset_id``."""
    return reduce(DataFrame.union, (adapt_feed(tables[name], name) for name in feeds))


def read_submission_tables(
    tables: Tables, submissions: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read, normalize and union per-submission tables named ``<dataset_id>_<submission_id>``."""

    def read_submission(dataset_id: str, submission_id: str) -> DataFrame:
        submission_df = tables[f"{dataset_id}_{submission_id}"]
        return adapt_feed(
            submission_df.withColumn("submission_id", F.lit(submission_id)), dataset_id
        )

    return reduce(
        DataFrame.union, (read_submission(*submission) for submission in submissions)
    )


def open_deliveries(
    tables: Tables, batch: DataFrame, table_per_submission: bool = False
) -> DataFrame:
    """Read and normalize only the tables referenced by a batch of submissions.

    A missing table raises an error, since a request with no rows would be treated as finished.
    """
    if table_per_submission:
        return read_submission_tables(
            tables, batch.select("dataset_id", "submission_id").collect()
        )
    return read_feeds(
        tables,
        [row.dataset_id for row in batch.select("dataset_id").distinct().collect()],
    )
