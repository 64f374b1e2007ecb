"""Streaming job that matches descriptions as submissions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termlink.plans.matcher import Matcher
from termlink.plans.runs import run_batch
from termlink.sources.store import Store
from termlink.streaming.plumbing import start_foreach_batch
from termlink.version import VERSION


def start_matching(
    rows: DataFrame,
    store: Store,
    matcher: Matcher,
    version: str = VERSION,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs the batch matching job on each micro-batch of normalized feed ``rows``.

    The store holds the state: only descriptions with no stored outcome are processed, so replays are idempotent.
    An invalid dictionary fails the job before it consumes any files, so no input is lost on restart.
    """
    matcher.check_dictionary()

    def match_batch(batch_df: DataFrame, _: int) -> None:
        run_batch(batch_df, store, matcher, version=version)

    return start_foreach_batch(rows, store, "matching", match_batch, interval)
