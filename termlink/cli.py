"""Command-line interface: ``python -m termlink COMMAND`` or ``spark-submit termlink/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.session import build_session
from termlink.operators.dictionary import Dictionary
from termlink.operators.queue import DEFAULT_BATCH_SIZE
from termlink.plans import evaluation, maintenance, migration, repair, runs, stages
from termlink.plans.matcher import Matcher
from termlink.queries.registry import available_queries
from termlink.reports.usage import code_prescriptions
from termlink.sources.feeds import FEEDS, adapt_feed, open_deliveries, read_feeds
from termlink.sources.store import CatalogStore, Store
from termlink.sources.tables import CatalogDatabase, ParquetFolder, Tables
from termlink.streaming.matching import start_matching
from termlink.streaming.plumbing import read_parquet_stream
from termlink.version import VERSION

_OPTIONS = {
    "--data": {"help": "a folder with one <table>.parquet per input table"},
    "--database": {"help": "a catalog database with the input tables"},
    "--store": {"help": "the folder that keeps the result tables and the work log"},
    "--store-database": {"help": "a catalog database that keeps them as named tables"},
    "--feeds": {
        "nargs": "+",
        "default": FEEDS,
        "help": "the tables with submitted rows",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "the most descriptions that one run decides",
    },
    "--at-most": {
        "type": int,
        "help": "decide no more descriptions than this; by default all are decided",
    },
    "--report-only": {
        "action": "store_true",
        "help": "list the faults and change nothing",
    },
    "--version-id": {
        "default": VERSION,
        "help": "the version stamped on stored matches",
    },
    "--table-per-submission": {
        "action": "store_true",
        "help": "read tables named <dataset_id>_<submission_id>",
    },
    "--overwrite": {"action": "store_true", "help": "empty the tables that exist"},
    "--stop-on-duplicates": {
        "action": "store_true",
        "help": "fail if valid concepts repeat a name",
    },
    "--unfinished-runs": {
        "type": int,
        "default": 2,
        "help": "how many runs must have failed on a request",
    },
    "--interval": {
        "help": "keep running and look for files this often, e.g. '10 minutes'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--output-table": {
        "metavar": "DATABASE.TABLE",
        "help": "write the result to this catalog table instead",
    },
    "--if-exists": {
        "choices": ("fail", "append", "overwrite"),
        "default": "fail",
        "help": "for --output-table",
    },
    "table": {"help": "the name of an input table"},
    "log": {"choices": ("requests", "responses", "reviewed_matches")},
    "folder": {"help": "where the feed's Parquet files arrive"},
    "name": {
        "choices": sorted(available_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
}
# A list defines a required, mutually exclusive group of options.
_INPUTS = ["--data", "--database"]
_STORE = ["--store", "--store-database"]
_OUTPUT = ("--output", "--output-table", "--if-exists")
_RUN = (_INPUTS, _STORE, "--version-id", "--stop-on-duplicates")


def _with_options(*options: str | list[str]) -> Callable:
    def decorator(command: Callable) -> Callable:
        command.options = options
        return command

    return decorator


class Commands:
    """CLI handlers, one method per command. The return value is printed or written to ``--output``."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def tables(self) -> Tables:
        if self.args.database:
            return CatalogDatabase(self.spark, self.args.database)
        return ParquetFolder(self.spark, self.args.data)

    @cached_property
    def store(self) -> Store:
        if self.args.store_database:
            return CatalogStore(self.spark, self.args.store_database)
        return Store(self.spark, self.args.store)

    @cached_property
    def matcher(self) -> Matcher:
        return Matcher(
            Dictionary(self.tables), stop_if_unfit=self.args.stop_on_duplicates
        )

    @cached_property
    def rows(self) -> DataFrame:
        return read_feeds(self.tables, self.args.feeds)

    @cached_property
    def queued(self) -> runs.Deliveries:
        return partial(
            open_deliveries,
            self.tables,
            table_per_submission=self.args.table_per_submission,
        )

    @_with_options(_STORE, "--overwrite")
    def set_up(self):
        """Create the store's tables, migrate older schemas and apply any staged replacement."""
        if self.args.overwrite:
            self.store.set_up(overwrite=True)
        else:
            migration.migrate_store(self.store)
            maintenance.StagedReplacement(self.store).apply()
        return maintenance.describe_store(self.store)

    @_with_options("log", _INPUTS, _STORE)
    def load(self):
        """Append new requests, responses or reviews to the store."""
        self.store.load(**{self.args.log: self.tables[self.args.log]})

    @_with_options(*_RUN, "--feeds")
    def match(self):
        """Match every feed description that is not yet in the store."""
        return runs.match_all(self.rows, self.store, self.matcher, self.args.version_id)

    @_with_options(*_RUN, "--table-per-submission", "--batch-size")
    def next_batch(self):
        """Run the oldest pending requests that fit one batch."""
        return runs.run_next_batch(
            self.queued,
            self.store,
            self.matcher,
            self.args.batch_size,
            self.args.version_id,
        )

    @_with_options(*_RUN, "--table-per-submission", "--batch-size")
    def drain(self):
        """Run batches until no requests are pending."""
        return runs.drain_queue(
            self.queued,
            self.store,
            self.matcher,
            self.args.batch_size,
            self.args.version_id,
        )

    @_with_options(*_RUN, "--table-per-submission")
    def resume(self):
        """Finish the requests that an earlier run started but did not complete."""
        stages.resume_stalled(
            self.queued, self.store, self.matcher, self.args.version_id
        )

    @_with_options("table", *_RUN, "--at-most")
    def adhoc(self):
        """Match one table outside the queue, writing to separate result tables."""
        name = self.args.table
        table = self.tables[name]
        return runs.run_adhoc(
            table,
            name,
            self.store,
            self.matcher,
            self.args.at_most,
            self.args.version_id,
        )

    @_with_options("table", "folder", *_RUN, "--interval")
    def stream(self):
        """Match one feed's descriptions as its files arrive."""
        stream_df = adapt_feed(
            read_parquet_stream(self.spark, self.args.folder, self.args.table),
            self.args.table,
        )
        start_matching(
            stream_df,
            self.store,
            self.matcher,
            self.args.version_id,
            self.args.interval,
        ).awaitTermination()

    @_with_options(_STORE, *_OUTPUT)
    def apply_reviews(self):
        """Move matches rejected by expert reviewers to the reject table."""
        return maintenance.apply_reviews(self.store)

    @_with_options(*_RUN, *_OUTPUT)
    def rebuild(self):
        """Rematch all descriptions after a dictionary release and list the changes."""
        return maintenance.rebuild_store(self.store, self.matcher, self.args.version_id)

    @_with_options(*_RUN, "--feeds", "--report-only", *_OUTPUT)
    def repair(self):
        """Rematch descriptions that are missing from the store, duplicated or mapped to a withdrawn concept."""
        if self.args.report_only:
            return repair.find_faults(self.rows, self.store, self.matcher.dictionary)
        return repair.repair_store(
            self.rows, self.store, self.matcher, self.args.version_id
        )

    @_with_options(_STORE, "--unfinished-runs")
    def skip_stuck(self):
        """Quarantine requests whose runs fail repeatedly."""
        return maintenance.quarantine_submissions(
            self.store,
            maintenance.stuck_submissions(self.store, self.args.unfinished_runs),
        )

    @_with_options(_STORE)
    def put_back(self):
        """Requeue all quarantined requests."""
        maintenance.requeue_submissions(self.store)

    @_with_options(_STORE)
    def compact(self):
        """Compact each table's small batches."""
        for table in self.store.tables.values():
            table.compact()

    @_with_options(["--store"])
    def superseded(self):
        """List directories with no current rows. They are safe to delete while no job is running."""
        return "\n".join(
            folder
            for table in self.store.tables.values()
            for folder in table.superseded()
        )

    @_with_options(_STORE, *_OUTPUT)
    def outcomes(self):
        """List every stored description with its matched concept or rejection reason."""
        return self.store.outcomes()

    @_with_options(_INPUTS, _STORE, "--feeds", *_OUTPUT)
    def code(self):
        """Join the stored outcomes to every prescription row."""
        return code_prescriptions(self.rows, self.store.outcomes())

    @_with_options(_INPUTS, _STORE, *_OUTPUT)
    def accuracy(self):
        """Compare the stored matches with the ground_truth table and record the counts under the latest run."""
        latest_run = str(int(self.store.next_run_id()) - 1)
        return evaluation.record_accuracy(
            self.store, self.tables["ground_truth"], self.matcher.dictionary, latest_run
        )

    @_with_options("name", ["--data"], *_OUTPUT)
    def query(self):
        """Run a built-in query."""
        return available_queries()[self.args.name](self.spark, self.args.data)

    @_with_options()
    def list(self):
        """List the built-in queries."""
        return "\n".join(
            f"{name:30}{job.__doc__}"
            for name, job in sorted(available_queries().items())
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "termlink",
        description="Link free-text medicine descriptions to dictionary concepts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not hasattr(method, "options"):
            continue
        command = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(
            run=method,
            output=None,
            output_table=None,
            store_database=None,
            stop_on_duplicates=False,
        )
        for option in method.options:
            if isinstance(option, list):
                group = command.add_mutually_exclusive_group(required=True)
                for flag in option:
                    group.add_argument(flag, **_OPTIONS[flag])
            else:
                command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termlink").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    result = args.run(Commands(args))
    if not isinstance(result, DataFrame):
        print("Done" if result is None else result)
    elif args.output:
        result.write.parquet(args.output)
    elif args.output_table:
        database, _, name = args.output_table.rpartition(".")
        tables = CatalogDatabase(result.sparkSession, database or "default")
        if args.if_exists == "append":
            tables.append(name, result)
        else:
            tables.save(name, result, overwrite=args.if_exists == "overwrite")
    else:
        result.show(50, truncate=60)
