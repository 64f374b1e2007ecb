"""End-to-end pipeline runs and individual stages, each executed against a new store."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlink.execution.lineage import new_scratch_path
from termlink.execution.parallel import run_concurrently, meanwhile
from termlink.functions.sql import quote
from termlink.operators import queue
from termlink.plans import maintenance, migration, repair, runs
from termlink.plans.stages import StagedRun
from termlink.queries.inputs import Inputs
from termlink.sources.feeds import FEEDS, read_feeds
from termlink.sources.store import CatalogStore, Store

WORK_LOG_AND_REVIEWS = ("requests", "responses", "reviewed_matches")


def match_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct description with either one dictionary concept or one rejection reason."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("reviewed_matches")
    runs.match_all(inputs.rows, store, inputs.matcher)
    return store.outcomes().drop("run_id")


def preprocess_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 1 output: distinct normalised descriptions, with a rejection reason for blocklisted ones."""
    inputs = Inputs(spark, data_dir)
    return _create_first_run(inputs).preprocess(inputs.rows)


def exact_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 2 output: exact matches on current or former names, first with the dose form and then without."""
    inputs = Inputs(spark, data_dir)
    run = _create_first_run(inputs)
    with meanwhile(spark, lambda: inputs.matcher.exact):
        run.preprocess(inputs.rows)
        return run.exact()


def entity_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 3 output: matches on ingredient and strength, rejections for ambiguity, and candidate counts."""
    inputs = Inputs(spark, data_dir)
    run = _create_first_run(inputs)
    with meanwhile(
        spark, lambda: inputs.matcher.exact, lambda: inputs.matcher.entities
    ):
        run.preprocess(inputs.rows)
        run.exact()
        return run.entity()


def fuzzy_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final stage's output: fuzzy matching outcomes for all unresolved descriptions."""
    inputs = Inputs(spark, data_dir)
    run = _create_first_run(inputs)
    with inputs.matcher.warming_up(spark):
        run.preprocess(inputs.rows)
        run.exact()
        run.entity()
        return run.fuzzy()


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill completed submissions, run the next queued batch and return the new outcomes."""
    inputs = Inputs(spark, data_dir)
    store, first_new_run_id = _create_backfilled_store(inputs)
    runs.run_next_batch(inputs.rows, store, inputs.matcher)
    return store.outcomes().filter(f"run_id = '{first_new_run_id}'")


def drain_queue(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Backfill completed submissions, drain the queue in roughly ``batches`` batches and return the new outcomes."""
    inputs = Inputs(spark, data_dir)
    store, first_new_run_id = _create_backfilled_store(inputs)
    pending = queue.pending_submissions(inputs["requests"], inputs["responses"])
    (declared_count,) = pending.selectExpr("coalesce(sum(distinct_records), 0)").first()
    runs.drain_queue(
        inputs.rows,
        store,
        inputs.matcher,
        batch_size=max(int(declared_count / (batches - 0.5)), 500),
    )
    return store.outcomes().filter(f"CAST(run_id AS bigint) >= {first_new_run_id}")


def adhoc_run(
    spark: SparkSession, data_dir: str, table_name: str = "source_a"
) -> DataFrame:
    """Match a single table outside the queue. The job runs twice to confirm that nothing is left unprocessed."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("reviewed_matches")
    source_df = inputs[table_name]
    batch_size = source_df.count()
    for _ in range(2):
        runs.run_adhoc(source_df, table_name, store, inputs.matcher, batch_size)
    return runs.get_adhoc_store(store, table_name).outcomes()


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a store, load the work log and reviews, rerun setup and return its layout and row counts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    store.set_up()
    store.load(**{name: inputs[name] for name in WORK_LOG_AND_REVIEWS})
    store.set_up()
    return maintenance.describe_store(store)


def catalog_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each feed and apply reviews in a new database, then query its catalog tables by name with Spark SQL."""
    inputs = Inputs(spark, data_dir)
    database = f"termlink_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {quote(new_scratch_path(spark, 'database'))}"
    )
    store = CatalogStore(spark, database)
    store.set_up()
    for run_no, feed in enumerate(FEEDS, 1):
        runs.run_batch(
            read_feeds(inputs, [feed]), store, inputs.matcher, run_id=str(run_no)
        )
    store.load(reviewed_matches=inputs["reviewed_matches"])
    maintenance.apply_reviews(store, run_id=str(len(FEEDS) + 1))
    return spark.sql(
        f"""SELECT stored.*, sent.row_count
            FROM (SELECT description, form_in_text, match_id, match_term, id_level, match_level, NULL AS reason, run_id
                  FROM {database}.match_lookup_final
                  UNION ALL
                  SELECT description, form_in_text, NULL, NULL, NULL, NULL, reason, run_id
                  FROM {database}.unmappable) AS stored
            JOIN {{sent}} AS sent
              ON stored.description = sent.description AND stored.form_in_text <=> sent.form_in_text""",
        sent=inputs.descriptions(),
    )


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy store and return its layout and row counts, flagging the tables that were rewritten."""
    inputs = Inputs(spark, data_dir)
    store = _create_legacy_store(inputs, "results", "requests", "responses")
    migrated_tables = migration.migrate_store(store)
    return maintenance.describe_store(store).withColumn(
        "migrated", F.col("table_name").isin(migrated_tables)
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return a legacy store's descriptions that were missing, duplicated or mapped to a withdrawn concept."""
    inputs = Inputs(spark, data_dir)
    store = _create_legacy_store(inputs, "results", "responses")
    with inputs.matcher.warming_up(spark):
        migration.migrate_store(store)
        return repair.repair_store(inputs.rows, store, inputs.matcher)


def skip_stuck_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine requests whose last run never finished and return the updated state of the full pending queue."""
    store = Inputs(spark, data_dir).new_store("requests", "responses")
    maintenance.quarantine_submissions(store, maintenance.stuck_submissions(store))
    return maintenance.get_queue_state(store)


def _create_legacy_store(inputs: Inputs, *names: str) -> Store:
    """Create a store with the reviews and, for each of ``names``, an unmodified copy of input ``earlier_<name>``."""
    store = inputs.new_store("reviewed_matches")

    def copy_legacy_table(name: str) -> None:
        legacy_df = inputs[f"earlier_{name}"]
        store.table(name, legacy_df.schema).save(legacy_df)

    run_concurrently(
        inputs.spark, *(partial(copy_legacy_table, name) for name in names)
    )
    return store


def _create_first_run(inputs: Inputs) -> StagedRun:
    return StagedRun(inputs.new_store(), inputs.matcher, run_id="1")


def _create_backfilled_store(inputs: Inputs) -> tuple[Store, str]:
    store = inputs.new_store(*WORK_LOG_AND_REVIEWS)
    runs.backfill(inputs.rows, store, inputs.matcher)
    return store, store.next_run_id()
