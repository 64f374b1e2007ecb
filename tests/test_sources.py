"""Tests for feeds, catalog tables and the result store."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from termlink import CatalogDatabase, CatalogStore, adapt_feed, read_feeds
from termlink.sources.feeds import read_submission_tables
from termlink.sources.result_tables import AppendValidationError
from tests.helpers import assert_same_rows, collect_rows

SCHEMA = "name string, form string"
KEY = ["name", "form"]


@pytest.fixture
def table(spark, store):
    table = store.table("names", SCHEMA)
    table.save(spark.createDataFrame([("a", None), ("b", "")], SCHEMA))
    return table


def test_feed_columns_are_resolved_by_name_in_priority_order(spark):
    feed_df = spark.createDataFrame(
        [("gel", "second", "first")],
        "FORM_IN_TEXT string, medication_name_value string, Drug string",
    )
    assert collect_rows(
        adapt_feed(feed_df, "it's").select("dataset_id", "raw_text", "raw_form")
    ) == [("it's", "first", "gel")]


def test_feed_without_text_column_is_rejected(spark):
    with pytest.raises(ValueError, match="text columns"):
        adapt_feed(spark.range(1), "numbers")


def test_catalog_feed_defaults_missing_form_to_single_space(spark):
    spark.createDataFrame([("Paravex",)], "description string").write.saveAsTable(
        "ward_list"
    )
    result_df = read_feeds(CatalogDatabase(spark, "default"), ["ward_list"])
    assert collect_rows(result_df.select("dataset_id", "raw_text", "raw_form")) == [
        ("ward_list", "Paravex", " ")
    ]


def test_submission_tables_are_unioned_by_name(spark):
    tables = {
        "ward_01": spark.sql(
            "SELECT 'gel' AS form_in_text, 'a' AS medication_name_value"
        ),
        "ward_02": spark.sql("SELECT 'b' AS drug"),
    }
    result_df = read_submission_tables(tables, [("ward", "01"), ("ward", "02")])
    assert_same_rows(
        result_df.select("submission_id", "raw_text", "raw_form"),
        [("01", "a", "gel"), ("02", "b", " ")],
    )


@pytest.mark.parametrize(
    ("rows", "schema", "outcome"),
    [
        ([("c", "x")], "form string, name string", "schema_mismatch"),
        ([("c", 1)], "name string, form int", "schema_mismatch"),
        ([("c", None), ("c", None), ("a", None)], SCHEMA, "key_in_target"),
        ([("c", None), ("c", None)], SCHEMA, "key_repeated"),
    ],
)
def test_rejected_append_writes_no_rows(spark, table, rows, schema, outcome):
    with pytest.raises(AppendValidationError) as exc_info:
        table.guarded_append(spark.createDataFrame(rows, schema), KEY)
    assert exc_info.value.outcome == outcome
    assert table.read().count() == 2


def test_null_and_empty_string_are_distinct_keys(spark, table):
    table.guarded_append(spark.createDataFrame([("a", ""), ("b", None)], SCHEMA), KEY)
    assert table.read().count() == 4


def test_save_to_existing_table_requires_overwrite(table):
    with pytest.raises(FileExistsError):
        table.save(table.read())
    table.save(table.read().filter("name = 'b'"), overwrite=True)
    assert collect_rows(table.read()) == [("b", "")]


def test_partial_write_is_not_visible_to_readers(spark, table):
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('lost'), 'c') AS name", "'' AS form"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.append(spark.createDataFrame([("d", "")], SCHEMA))
    assert_same_rows(table.read(), [("a", None), ("b", ""), ("d", "")])


def test_files_without_success_marker_are_ignored(table):
    table.append(table.read())
    Path(table.name, "00000002-added", "_SUCCESS").unlink()
    assert table.read().count() == 2


def test_compaction_preserves_rows_and_existing_readers(table):
    table.append(table.read())
    snapshot_df = table.read()
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read(), snapshot_df)


def test_appends_compact_incrementally_even_after_incomplete_compaction(spark, table):
    for n in range(2, 18):
        table.append(spark.sql(f"SELECT '{n}' AS name, '' AS form"))
        if n == 8:
            Path(table.name, "00000008-added-since-2", "_SUCCESS").unlink()
    active_dirs = {
        "01-full",
        *(f"0{n}-added" for n in range(2, 8)),
        "16-added-since-9",
        "17-added",
    }
    assert {
        Path(path).parent.name[6:] for path in table.read().inputFiles()
    } == active_dirs
    assert table.read().distinct().count() == table.read().count() == 2 + 15


def test_read_scans_few_directories_after_many_appends(table):
    # Simulate the appends with empty directories that follow the same naming scheme.
    for n in range(2, 1001):
        span = max(size for size in (1, 8, 64, 512) if n % size == 0)
        directory = Path(
            table.name,
            f"{n:08d}-added" + (f"-since-{max(n - span + 1, 2)}" if span > 1 else ""),
        )
        directory.mkdir()
        (directory / "_SUCCESS").touch()
    assert len(table.superseded()) == 1000 - 14 and table.read().count() == 2


def test_writer_reclaims_only_its_own_superseded_versions(store, table):
    second_writer = store.table("names", SCHEMA)
    for _ in range(3):
        second_writer.replace(second_writer.read())
    second_writer.reclaim(keep=1)
    assert [Path(directory).name for directory in table.superseded()] == [
        "00000003-full",
        "00000001-full",
    ]
    assert table.read().count() == 2


def test_catalog_store_exposes_current_rows_to_sql(spark, tmp_path):
    def create_match_df(description):
        return spark.createDataFrame([(description, *[None] * 8)], store.matches.schema)

    def query_descriptions():
        return sorted(
            row.description
            for row in spark.sql("SELECT * FROM results.match_lookup_final").collect()
        )

    spark.sql(f"CREATE DATABASE results LOCATION '{tmp_path}/a database'")
    store = CatalogStore(spark, "results")
    store.set_up()
    assert query_descriptions() == []
    for description in "ab":
        store.matches.guarded_append(
            create_match_df(description), ["description", "form_in_text"]
        )
    for invalid_df in (create_match_df("a"), create_match_df("c").drop("run_id")):
        with pytest.raises(AppendValidationError):
            store.matches.guarded_append(invalid_df, ["description", "form_in_text"])
    with pytest.raises(FileExistsError):
        store.matches.save(create_match_df("c"))
    CatalogStore(spark, "results").set_up()
    assert query_descriptions() == ["a", "b"]

    snapshot_df = store.matches.read()
    store.replace_outcomes(
        snapshot_df.filter("description = 'b'"), store.rejects.read()
    )
    assert query_descriptions() == ["b"] and snapshot_df.count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["a database"]

    spark.range(1).write.saveAsTable("results.unmappable_ward")
    with pytest.raises(AppendValidationError, match="schema_mismatch"):
        store.with_suffix("_ward").set_up()


def test_set_up_keeps_rows_unless_overwriting(sample, store):
    store.load(requests=sample["requests"])
    store.set_up()
    assert all(table.exists() for table in store.tables.values())
    assert_same_rows(store.requests.read(), sample["requests"])
    store.set_up(overwrite=True)
    assert store.requests.read().isEmpty()


def test_schema_mismatch_fails_set_up_and_read(spark, store):
    store.table("unmappable", "id long").save(spark.range(1))
    with pytest.raises(ValueError, match="schema_mismatch"):
        store.set_up()
    with pytest.raises(ValueError, match="schema_mismatch"):
        store.outcomes()


def test_next_run_id_increments_max_numeric_run_id(spark, store):
    assert store.next_run_id() == "1"
    rejects = [
        ("a", None, "why", None, run_id) for run_id in ("9", "43", None, "trial")
    ]
    store.rejects.append(spark.createDataFrame(rejects, store.rejects.schema))
    assert store.next_run_id() == "44"
