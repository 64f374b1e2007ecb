"""Tests for sketch error bounds and model accuracy on held-out data."""

import random
from collections import Counter

import pytest

from termlink.execution.joins import Lookup
from termlink.learning.match_risk import RiskModel, learn_match_risk
from termlink.learning.substance import SubstanceModel, learn_substance
from termlink.queries.inputs import Inputs
from termlink.queries.intake import (
    approx_distinct_descriptions,
    approx_frequent_descriptions,
)
from termlink.reports.volumes import frequent_descriptions
from tests.brute_force.matching import group_by
from tests.brute_force.results import Feeds
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def larger(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(params=["sample", "sf0.01"])
def folder(request, sample_dir, data_root):
    return sample_dir if request.param == "sample" else str(data_root / request.param)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    rows = (row for row in Feeds(folder).rows if row.key)
    monthly_rows = group_by(
        rows,
        lambda row: (row.record.org_code, row.record.received_at.date().replace(day=1)),
    )
    estimates = collect_rows(approx_distinct_descriptions(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(rows) for key, rows in monthly_rows.items()
    }
    for org_code, month, _, estimate in estimates:
        assert estimate == pytest.approx(
            len({row.key for row in monthly_rows[org_code, month]}), rel=0.05, abs=3
        )


def test_frequency_sketch_reports_heavy_hitters_and_excludes_rare_descriptions(
    spark, folder
):
    counts = Feeds(folder).descriptions
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(approx_frequent_descriptions(spark, folder))
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * counts.total()
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * counts.total()
        assert abs(estimate - counts[key]) <= 0.001 * counts.total()


def test_frequency_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    text_expr = """CASE WHEN id % 3 = 0 THEN '1:a:' WHEN id % 600 < 5 THEN ''
                   WHEN id % 600 < 8 THEN 'rare' ELSE string(id) END"""
    df = spark.range(0, 120_000, numPartitions=6).selectExpr(
        f"{text_expr} AS raw_text", "if(id % 3 = 0, NULL, '') AS raw_form"
    )
    estimates = {row[:2]: row[2] for row in collect_rows(frequent_descriptions(df))}
    assert estimates == {
        ("1:a:", None): pytest.approx(40_000, abs=120),
        ("", ""): pytest.approx(600, abs=120),
    }
    assert frequent_descriptions(df.filter("raw_text = 'absent'")).isEmpty()


def test_risk_model_ranks_held_out_incorrect_matches_first(spark, larger, tmp_path):
    fit = learn_match_risk(larger["reviewed_matches"])
    by_label = group_by(collect_rows(fit.predictions), lambda row: row[2])
    pair_counts = Counter(
        (pos[3] > neg[3]) + (pos[3] >= neg[3])
        for pos in by_label[True]
        for neg in by_label[False]
    )
    auc = (pair_counts[2] + pair_counts[1] / 2) / pair_counts.total()
    assert auc >= 0.8
    assert fit.quality == pytest.approx(auc, abs=0.005)
    assert_same_rows(
        learn_match_risk(larger["reviewed_matches"].repartition(3)).predictions,
        fit.predictions,
    )

    fit.model.save(spark, str(tmp_path / "model"))
    pairs = [
        ("paravex 5mg tablets", "paravex 5mg tablets"),
        ("paravex 5mg tablets", "codrine 2% cream"),
    ]
    scored_df = RiskModel.load(spark, str(tmp_path / "model")).score(
        spark.createDataFrame(pairs, ["description", "match_term"])
    )
    match_risk, mismatch_risk = (row.risk for row in scored_df.collect())
    assert 0 < match_risk < 0.5 < mismatch_risk < 1


def test_risk_scores_are_valid_with_few_reviews(sample):
    for reviews_df in (
        sample["reviewed_matches"],
        sample["reviewed_matches"].filter("description = 'paravex'"),
    ):
        risks = [row.risk for row in learn_match_risk(reviews_df).predictions.collect()]
        assert risks and all(0 <= risk <= 1 for risk in risks)


def test_substance_model_is_accurate_on_held_out_texts(
    spark, larger, data_root, tmp_path
):
    fit = learn_substance(larger.texts(), larger["ground_truth"], larger.catalog())
    feeds = Feeds(data_root / "sf0.01")
    predicted = {
        row[0]: row[1]
        for row in collect_rows(fit.predictions.filter("confidence BETWEEN 0 AND 1"))
    }
    assert sorted(predicted) == feeds.texts

    ground_truth = [
        (r.description.lower(), feeds.m.catalog.get(r.ws_id))
        for r in feeds.tables["ground_truth"]
        if r.description is not None
    ]
    labels = {
        (text, entry.vtmid)
        for text, entry in ground_truth
        if entry and entry.vtmid and text in predicted
    }
    accuracy = len(labels & predicted.items()) / len({text for text, _ in labels})
    assert accuracy >= 0.8
    assert fit.quality == pytest.approx(accuracy)

    fit.model.save(str(tmp_path / "model"))
    vtmid = Counter(predicted.values()).most_common(1)[0][0]
    unseen_df = spark.createDataFrame(
        [(feeds.m.catalog[vtmid].concept_name + "x 3mg",)], "description string"
    )
    assert (
        SubstanceModel.load(spark, str(tmp_path / "model"))
        .label(unseen_df)
        .first()
        .vtmid
        == vtmid
    )


@pytest.mark.parametrize("substances", [10, 100])
def test_substance_model_tolerates_label_noise_in_large_training_set(spark, substances):
    # Synthetic substances: ten have 10,000 labelled texts each, with about 1% label noise.
    rng = random.Random(0)
    names = {
        str(n): "".join(rng.choices("abcdefgilmnoprstuvxz", k=9))
        for n in range(substances)
    }
    labels = {
        f"{name} {dose}mg {rng.choice(['tablets', 'capsules', 'oral solution'])}": vtmid
        for vtmid, name in names.items()
        for dose in range(10_000 if int(vtmid) < 10 else 10)
    }
    noisy_labels = [
        (text, rng.choice(list(names)) if rng.random() < 0.01 else vtmid)
        for text, vtmid in labels.items()
    ]
    eval_rows = [(text,) for text in labels if len(text.split()[1]) == len("1mg")]
    catalog_df = spark.createDataFrame(
        names.items(), ["vtmid", "concept_name"]
    ).selectExpr("*", "vtmid AS concept_id")
    fit = learn_substance(
        spark.createDataFrame(eval_rows, ["description"]),
        spark.createDataFrame(noisy_labels, ["description", "ws_id"]),
        Lookup(catalog_df),
    )
    correct_counts = Counter(
        vtmid
        for text, vtmid, _ in collect_rows(fit.predictions)
        if vtmid == labels[text]
    )
    assert correct_counts == dict.fromkeys(names, 10)


def test_substance_predictions_have_no_label_leakage(spark, sample):
    ground_truth_df = spark.createDataFrame(
        [("QQQQZZZZ", "1501")], "description string, ws_id string"
    )
    texts_df = ground_truth_df.selectExpr("lower(description) AS description")
    fit = learn_substance(texts_df, ground_truth_df, sample.catalog())
    assert collect_rows(fit.predictions) == [("qqqqzzzz", "901", 0)]
    assert fit.model.label(texts_df).first().vtmid == "1501"
