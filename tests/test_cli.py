import pytest
from pyspark.errors import AnalysisException

from termlink.cli import Commands, main
from termlink.operators.queue import DEFAULT_BATCH_SIZE
from tests.helpers import assert_same_rows


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "pending_submissions           The requests that have not succeeded yet."
        in capsys.readouterr().out
    )


def test_query_writes_result_to_parquet(spark, sample_dir, expected, tmp_path):
    main(
        [
            "query",
            "pending_submissions",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), expected.pending_submissions()
    )


def test_query_respects_if_exists_mode_for_catalog_table(spark, sample_dir, expected):
    command = [
        "query",
        "former_names",
        "--data",
        sample_dir,
        "--output-table",
        "default.former_names",
    ]
    main(command)
    with pytest.raises(FileExistsError):
        main(command)
    main([*command, "--if-exists", "append"])
    assert_same_rows(spark.table("former_names"), 2 * expected.former_names())
    main([*command, "--if-exists", "overwrite"])
    assert_same_rows(spark.table("former_names"), expected.former_names())


def test_adhoc_run_is_not_limited_by_queue_batch_size(
    spark, sample, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(Commands, "matcher", sample.matcher)
    input_df = spark.range(DEFAULT_BATCH_SIZE + 1).selectExpr(
        "'paravex' AS drug", "string(id) AS form_in_text"
    )
    input_df.write.parquet(str(tmp_path / "ward.parquet"))
    main(["adhoc", "ward", "--data", str(tmp_path), "--store", store.location])
    assert store.with_suffix("_ward").outcomes().count() == DEFAULT_BATCH_SIZE + 1


def test_next_batch_reads_only_selected_submission_tables(
    spark, sample, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(Commands, "matcher", sample.matcher)
    spark.sql("SELECT '' AS drug LIMIT 0").write.parquet(
        str(tmp_path / "ward_1.parquet")
    )
    requests = [
        ("ward", "1", 1, None),
        ("ward", "2 has not arrived", DEFAULT_BATCH_SIZE, None),
    ]
    store.load(requests=spark.createDataFrame(requests, store.requests.schema))
    main(
        [
            "next-batch",
            "--table-per-submission",
            "--data",
            str(tmp_path),
            "--store",
            store.location,
        ]
    )
    assert_same_rows(
        store.responses.read().filter("status = 'success'").select("submission_id"),
        [("1",)],
    )


def test_missing_feed_raises_without_recording_success(
    spark, sample_dir, store, capsys
):
    command = ["next-batch", "--data", sample_dir, "--store", store.location]
    main(command)
    assert capsys.readouterr().out == "Done\n"
    store.load(
        requests=spark.createDataFrame(
            [("source_z", "s1", 1, None)], store.requests.schema
        )
    )
    with pytest.raises(AnalysisException, match="source_z"):
        main(command)
    assert store.responses.read().isEmpty()


def test_end_to_end_run_records_outcomes_and_accuracy(sample_dir, expected, store):
    store_args = ["--store", store.location]
    main(["set-up", *store_args])
    main(["load", "reviewed_matches", "--data", sample_dir, *store_args])
    main(["match", "--data", sample_dir, *store_args])
    main(["accuracy", "--data", sample_dir, *store_args])
    main(["compact", *store_args])
    assert_same_rows(store.outcomes().drop("run_id"), expected.match_descriptions())
    assert_same_rows(
        store.accuracy.read().drop("match_datetime"),
        [(*row, "1") for row in expected.accuracy_summary()],
    )
