"""Tests for queued runs, failure recovery, and store maintenance jobs."""

import warnings
from unittest.mock import Mock

import pytest

from termlink import Dictionary, Matcher
from termlink.execution.lineage import checkpoint
from termlink.operators import queue
from termlink.plans import evaluation, maintenance, migration, repair, runs, stages
from termlink.plans.matcher import ReconciliationError, reconcile_outcomes
from termlink.queries.runs import init_store, migrate_store, skip_stuck_submissions
from termlink.reports import dictionary_quality
from termlink.reports.dictionary_quality import (
    DuplicateNameWarning,
    DictionaryValidationError,
)
from termlink.sources.result_tables import AppendValidationError
from termlink.streaming.matching import start_matching
from tests.brute_force.results import ExpectedStoreResults
from tests.helpers import assert_same_rows, collect_rows
from tests.sample_tables import EARLIER_RESULTS, REQUESTS, RESPONSES, REVIEWS


@pytest.fixture(scope="module")
def unreviewed(sample):
    return sample.matcher.match(sample.descriptions())


def enqueue_submissions(store, *submissions):
    store.requests.append(
        store.spark.createDataFrame(
            [(*s, 1, None) for s in submissions], store.requests.schema
        )
    )


def read_statuses(store):
    return [row.status for row in store.responses.read().orderBy("run_date").collect()]


def test_request_larger_than_batch_size_takes_two_runs(sample, expected, store):
    store.load(reviewed_matches=sample["reviewed_matches"])
    enqueue_submissions(store, ("source_b", "s3"))
    keys = sorted(
        expected.descriptions_of({("source_b", "s3")}),
        key=lambda key: (key[0], key[1] is not None, key[1]),
    )
    batch_size = len(keys) - 3

    reports = runs.drain_queue(
        sample.rows, store, sample.matcher, batch_size, version="7.7"
    )

    assert reports == [
        runs.RunReport("1", batch_size, False),
        runs.RunReport("2", 3, True),
    ]
    assert read_statuses(store) == [
        "running",
        "processing",
        "running_final_batch",
        "success",
    ]
    assert_same_rows(
        store.outcomes(),
        [
            (*expected.m.outcome_row(*key), "1" if n < batch_size else "2")
            for n, key in enumerate(keys)
        ],
    )
    assert collect_rows(
        store.matches.read()
        .selectExpr("version_id", "match_datetime <= now()")
        .distinct()
    ) == [("7.7", True)]


def test_resume_completes_run_that_wrote_only_rejects(
    sample, expected, store, monkeypatch
):
    store.load(reviewed_matches=sample["reviewed_matches"])
    enqueue_submissions(store, ("source_b", "s3"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            store.matches, "append", Mock(side_effect=OSError("storage went away"))
        )
        runs.run_next_batch(sample.rows, store, sample.matcher)
    assert read_statuses(store) == ["running_final_batch"]

    stages.resume_stalled(sample.rows, store, sample.matcher)

    assert read_statuses(store)[-1] == "success"
    rows = [
        expected.m.outcome_row(*key)
        for key in expected.descriptions_of({("source_b", "s3")})
    ]
    assert_same_rows(
        store.outcomes(), [(*row, "1" if row[-1] else "2") for row in rows]
    )
    assert runs.run_next_batch(sample.rows, store, sample.matcher) is None


def test_adhoc_run_writes_separate_tables_and_logs_under_table_name(
    spark, sample, store
):
    input_df = spark.createDataFrame(
        [("PARAVEX",), ("paravex",), (None,)], "Drug string"
    )
    assert [
        runs.run_adhoc(input_df, "ward", store, sample.matcher).decided
        for _ in range(2)
    ] == [1, 0]
    assert store.outcomes().isEmpty()
    assert collect_rows(
        runs.get_adhoc_store(store, "ward").outcomes().select("match_id", "run_id")
    ) == [("901", "1")]
    responses_df = store.responses.read().drop("run_date")
    assert_same_rows(
        responses_df, [("ward", "", "running_final_batch"), ("ward", "", "success")] * 2
    )


def test_drain_queue_runs_unknown_size_requests_separately_and_preserves_requests(
    sample, store
):
    requests = [
        ("source_b", f"empty {n}", size, None)
        for n, size in enumerate([1, None, 1, None])
    ]
    store.requests.append(store.spark.createDataFrame(requests, store.requests.schema))
    batches = []

    def read_batch(batch_df):
        batches.append(sorted(row.submission_id for row in batch_df.collect()))
        return sample.rows

    runs.drain_queue(read_batch, store, sample.matcher)
    assert batches == [["empty 1"], ["empty 3"], ["empty 0", "empty 2"]]
    assert_same_rows(store.requests.read(), requests)


@pytest.mark.parametrize(
    "run",
    [
        runs.match_all,
        runs.run_next_batch,
        stages.resume_stalled,
        start_matching,
        repair.repair_store,
        lambda rows, store, matcher: runs.run_adhoc(
            rows.selectExpr("raw_text AS drug"), "ward", store, matcher
        ),
        lambda rows, store, matcher: maintenance.rebuild_store(
            store, matcher, rows=rows
        ),
    ],
)
def test_blocking_duplicate_fails_strict_run_before_any_write(sample, store, run):
    store.load(requests=sample["requests"], responses=sample["responses"])
    with pytest.raises(
        DictionaryValidationError, match="paravex 500mg modified-release capsules"
    ):
        run(sample.rows, store, Matcher(sample.dictionary, stop_if_unfit=True))
    assert not any(
        s.matches.exists() or s.rejects.exists()
        for s in (store, runs.get_adhoc_store(store, "ward"))
    )
    assert (
        store.responses.read().count() == len(RESPONSES)
        and maintenance.StagedReplacement(store).status is None
    )


def test_invalid_dictionary_warns_once_if_lenient_and_always_raises_if_strict(
    sample, store
):
    lenient = Matcher(sample.dictionary)
    strict = Matcher(sample.dictionary, stop_if_unfit=True)
    with warnings.catch_warnings(
        record=True, action="always", category=DuplicateNameWarning
    ) as caught:
        for _ in range(2):
            runs.run_next_batch(sample.rows, store, lenient)
            with pytest.raises(DictionaryValidationError):
                runs.run_next_batch(sample.rows, store, strict)
    assert [warning.category for warning in caught].count(DuplicateNameWarning) == 1


def test_invalid_dictionary_is_validated_once_across_failed_runs(
    sample, store, monkeypatch
):
    check_spy = Mock(wraps=dictionary_quality.check_dictionary)
    monkeypatch.setattr(dictionary_quality, "check_dictionary", check_spy)
    strict = Matcher(sample.dictionary, stop_if_unfit=True)
    for _ in range(3):
        with pytest.raises(DictionaryValidationError, match="1 names are repeated"):
            runs.run_next_batch(sample.rows, store, strict)
    assert check_spy.call_count == 1 and strict.blocking_groups == 1


@pytest.mark.parametrize(
    "invalid_flags, blocking", [([], 0), ([None], 0), ([None, 0], 0), ([None, None], 1)]
)
def test_only_duplicates_among_valid_rows_block_even_with_null_substance(
    spark, sample, invalid_flags, blocking
):
    generics = [
        ("7", None, "Zedol gel", None, None, invalid) for invalid in invalid_flags
    ]
    tables = {name: sample[name].limit(0) for name in ("vtm", "amp")}
    matcher = Matcher(
        Dictionary(
            tables | {"vmp": spark.createDataFrame(generics, sample["vmp"].schema)}
        )
    )
    assert matcher.blocking_groups == blocking and matcher.check_dictionary() == (
        not blocking
    )


def test_publish_rescans_store_only_if_changed(unreviewed, store, monkeypatch):
    key_check_spy = Mock(wraps=runs.refuse_known_keys)
    monkeypatch.setattr(runs, "refuse_known_keys", key_check_spy)
    runs.publish(unreviewed.filter("reason IS NULL"), store, "1")
    scanned_files = store.outcome_files()
    rejects_df = unreviewed.filter("reason IS NOT NULL")

    runs.publish(rejects_df, store, "2", unseen_in=scanned_files)
    assert scanned_files and key_check_spy.call_args.args[1].isEmpty()
    with pytest.raises(AppendValidationError, match="key_in_target"):
        runs.publish(rejects_df, store, "3", unseen_in=scanned_files)


def test_rejected_description_cannot_be_published_as_match(unreviewed, store):
    match_df = checkpoint(unreviewed.filter("reason IS NULL").limit(1))
    runs.publish(
        match_df.selectExpr("* EXCEPT (reason)", "'why' AS reason"), store, "1"
    )
    with pytest.raises(AppendValidationError, match="key_in_target"):
        runs.publish(match_df, store, "2")


@pytest.mark.parametrize(
    "rows", [[("1", None)], [("1", None), (None, None)], [("1", None)] * 3]
)
def test_reconciliation_fails_on_missing_unresolved_or_duplicate_descriptions(
    spark, rows
):
    with pytest.raises(ReconciliationError):
        reconcile_outcomes(
            spark.createDataFrame(rows, "match_id string, reason string"), 2
        )


def test_apply_reviews_recovers_from_failure_and_is_idempotent(
    sample, sample_dir, expected, unreviewed, store, monkeypatch
):
    runs.publish(unreviewed, store, "1")
    store.load(reviewed_matches=sample["reviewed_matches"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            store.matches, "replace", Mock(side_effect=OSError("storage went away"))
        )
        maintenance.apply_reviews(store)

    assert_same_rows(
        maintenance.apply_reviews(store),
        ExpectedStoreResults(sample_dir).apply_reviews(),
    )
    assert maintenance.apply_reviews(store).isEmpty()
    assert_same_rows(store.outcomes().drop("run_id"), expected.match_descriptions())


@pytest.mark.parametrize("failing", [(), ("rejects", "matches")])
def test_rebuild_reports_all_changes_even_after_failed_swaps(
    spark, sample, expected, store, monkeypatch, failing
):
    old_rows = [
        ("paravex", " ", None, None, None, None, "why"),
        ("parrot", " ", "901", "paravex", "VTMID", "entity", None),
        ("cosopt required", " ", None, None, None, None, "why"),
        ("codrine", " ", "901", "paravex", "VTMID", "entity", None),
        ("calzium", None, "1201", "old name", "VTMID", "entity", None),
    ]
    runs.publish(
        spark.createDataFrame(old_rows, store.outcomes().drop("run_id").schema),
        store,
        "1",
    )
    new_rows = [expected.m.outcome_row(*row[:2]) for row in old_rows]
    for table_name in failing:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                getattr(store, table_name),
                "replace",
                Mock(side_effect=OSError("storage went away")),
            )
            maintenance.rebuild_store(store, sample.matcher)
        assert_same_rows(store.outcomes().drop("run_id"), new_rows)

    changes_df = maintenance.rebuild_store(store, sample.matcher)

    expected_changes = {
        "paravex": "gained",
        "parrot": "lost",
        "cosopt required": "other_reason",
        "codrine": "remapped",
    }
    assert_same_rows(
        changes_df.select("description", "change_kind"), expected_changes.items()
    )
    assert_same_rows(
        store.outcomes(), [(*row, str(2 + len(failing))) for row in new_rows]
    )
    assert store.matches.read().count() + store.rejects.read().count() == len(old_rows)
    assert not maintenance.StagedReplacement(store).apply()


def test_incomplete_staged_replacement_is_not_applied(sample, unreviewed, store):
    runs.publish(unreviewed, store, "1")
    replacement = maintenance.StagedReplacement(store)
    with pytest.raises(KeyError):
        replacement.build(
            Matcher(Dictionary({name: sample[name] for name in ("vtm", "vmp", "amp")}))
        )
    assert replacement.status == maintenance.BUILDING
    assert not replacement.apply()
    assert store.outcomes().count() == unreviewed.count()


def test_migration_renames_casts_and_adds_columns(spark, store):
    legacy_df = spark.createDataFrame(
        [("12", "s1", "source_a")],
        "size string, submission_id string, dataset_id string",
    )
    store.table("requests", legacy_df.schema).save(legacy_df)
    with pytest.raises(ValueError, match="size"):
        migration.migrate_store(store)

    assert migration.migrate_store(store, {"size": "distinct_records"}) == ["requests"]
    assert collect_rows(store.requests.read()) == [("source_a", "s1", 12, None)]
    assert migration.migrate_store(store) == []


def test_legacy_store_migration_preserves_row_counts(spark, sample_dir):
    reject_count = sum(row[5] is not None for row in EARLIER_RESULTS)
    counts = {
        "match_lookup_final": len(EARLIER_RESULTS) - reject_count,
        "unmappable": reject_count,
    }
    counts |= {"requests": len(REQUESTS), "responses": len(RESPONSES)}
    assert (
        dict(
            collect_rows(
                migrate_store(spark, sample_dir)
                .filter("migrated")
                .select("table_name", "row_count")
            )
        )
        == counts
    )


def test_migration_and_repair_recover_from_partial_failure_without_data_loss(
    sample, expected, store, monkeypatch
):
    def fail_then_retry(job):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                store.rejects, "replace", Mock(side_effect=OSError("storage went away"))
            )
            job()
        job()

    migration.get_legacy_results_table(store).save(sample["earlier_results"])
    store.load(
        responses=sample["responses"], reviewed_matches=sample["reviewed_matches"]
    )
    fail_then_retry(lambda: migration.migrate_store(store))
    faults = {row[:2]: row for row in expected.repair_store()}
    assert_same_rows(
        repair.find_faults(sample.rows, store, sample.dictionary),
        [row[:4] for row in faults.values()],
    )

    fail_then_retry(lambda: repair.repair_store(sample.rows, store, sample.matcher))

    valid_rows = [
        (*row[:3], None, *row[3:6], row[6] and str(row[6]))
        for row in EARLIER_RESULTS
        if row[:2] not in faults
    ]
    assert_same_rows(
        store.outcomes(),
        valid_rows + [(*key, *row[4:], "8") for key, row in faults.items()],
    )
    assert store.matches.read().count() + store.rejects.read().count() == len(
        valid_rows
    ) + len(faults)


def test_migration_rejects_lossy_cast(spark, store):
    legacy_df = spark.createDataFrame([("about 12",)], "distinct_records string")
    store.table("requests", legacy_df.schema).save(legacy_df)
    with pytest.raises(ValueError, match="cannot hold"):
        migration.migrate_store(store)


def test_stuck_submission_is_quarantined_until_requeued(sample, store):
    def get_runnable_keys():
        return {
            row[:2]
            for row in collect_rows(
                queue.runnable_submissions(
                    store.requests.read(), store.responses.read()
                )
            )
        }

    store.load(requests=sample["requests"], responses=sample["responses"])
    initial_keys = get_runnable_keys()
    assert maintenance.stuck_submissions(store, unfinished_runs=3).isEmpty()
    maintenance.quarantine_submissions(
        store, maintenance.stuck_submissions(store, unfinished_runs=2)
    )
    assert initial_keys - get_runnable_keys() == {("source_b", "s2")}
    maintenance.requeue_submissions(store)
    assert get_runnable_keys() == initial_keys
    assert maintenance.stuck_submissions(store).isEmpty()


def test_queue_listing_flags_quarantined_submissions(spark, sample_dir, expected):
    expected_rows = [
        (*row, row[:2] == ("source_b", "s2")) for row in expected.pending_submissions()
    ]
    assert_same_rows(skip_stuck_submissions(spark, sample_dir), expected_rows)


def test_init_store_reports_schemas_and_row_counts(spark, sample_dir):
    columns = collect_rows(init_store(spark, sample_dir))
    assert ("accuracy", "total_match_count", 5, "bigint", 0) in columns
    counts = {
        "requests": len(REQUESTS),
        "responses": len(RESPONSES),
        "reviewed_matches": len(REVIEWS),
    }
    assert {row[0]: row[4] for row in columns} == {
        "match_lookup_final": 0,
        "unmappable": 0,
        "accuracy": 0,
        **counts,
    }


def test_baseline_accuracy_records_every_agreement_category(sample, unreviewed, store):
    runs.publish(unreviewed, store, "1")
    counts_df = evaluation.record_baseline_accuracy(
        store, sample["curated_baseline"], sample.dictionary, "1"
    )
    matched_categories = (
        "same_concept",
        "same_substance",
        "different",
        "unknown_concept",
        "now_matched",
    )
    expected_counts = dict.fromkeys(
        (*matched_categories, "both_unmappable", "now_rejected", "not_in_run"), 1
    )
    assert_same_rows(
        counts_df.groupBy("agreement").sum("description_count"), expected_counts.items()
    )
    assert_same_rows(
        evaluation.baseline_accuracy_table(store).read().select(counts_df.columns),
        counts_df,
    )
