"""Tests that the matching cascade prunes candidate pairs that cannot affect a result. All texts are synthetic."""

from unittest.mock import Mock

import pytest

from termlink import Dictionary, Matcher
from termlink.execution.lineage import checkpoint
from termlink.operators import entities, fuzzy
from termlink.operators.verdicts import first_verdict
from termlink.plans import matcher as cascade
from termlink.rules import Gates, Rules
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts(spark, sample):
    edge_cases_df = spark.createDataFrame(
        [(None,), ("",), (" free ",), ("paravex sugar free in glucose",)],
        "match_text string",
    )
    return checkpoint(sample.match_texts().union(edge_cases_df).distinct())


@pytest.fixture(scope="module")
def candidates(sample, texts):
    return checkpoint(
        sample.matcher.entities.candidates(
            sample.matcher.entities.resolve_ingredients(texts)
        )
    )


def test_resolved_texts_skip_scoring_in_later_steps(
    sample, texts, candidates, monkeypatch
):
    verdict_spy = Mock(wraps=first_verdict)
    monkeypatch.setattr(cascade, "first_verdict", verdict_spy)
    sample.matcher.decide_by_similarity(texts, candidates)
    unused_score_exprs = (
        f"count_if(chosen IS NOT NULL AND {fuzzy.keyword_condition(sample.rules)})",
        f"""count_if(chosen.score >= {sample.rules.gates.linked} AND chosen.agree AND match_text RLIKE '[0-9]mg'
                     AND best_generic IS NOT NULL)""",
    )
    unpruned_df = sample.matcher.names.evidence(
        texts, sample.matcher.choose(candidates)
    )
    assert all(unpruned_df.selectExpr(*unused_score_exprs).first())
    assert collect_rows(
        verdict_spy.call_args.args[0].selectExpr(*unused_score_exprs)
    ) == [(0, 0)]


# In the second case, the dictionary threshold is too low to use the similarity index.
@pytest.mark.parametrize("gates", [Gates(), Gates(dictionary=70, linked=95)])
def test_pruning_does_not_change_match_results(sample, texts, candidates, gates):
    matcher = Matcher(Dictionary(sample.tables, Rules(gates=gates)))
    chosen_df = checkpoint(sample.matcher.choose(candidates.union(candidates)))
    steps = (
        fuzzy.diluent_step,
        fuzzy.free_from_step,
        fuzzy.linked_step,
        fuzzy.dictionary_step,
    )
    pruned_df, unpruned_df = (
        first_verdict(
            matcher.names.evidence(texts, chosen_df, in_order),
            *(step(matcher.rules) for step in steps),
        )
        for in_order in (True, False)
    )
    assert_same_rows(pruned_df, unpruned_df)


def test_substance_with_matching_numbers_takes_precedence_over_candidate(spark, sample):
    tables = {name: sample[name].limit(0) for name in ("vmp", "amp")}
    substances = [
        ("1", "Zedolamine 3350", None, None),
        ("2", "Quorbitalamine", None, None),
    ]
    tables["vtm"] = spark.createDataFrame(substances, sample["vtm"].schema)
    expected_ids = {
        "zedolamin 3350": "1",
        "zedolamine 3351": "9",
        "quorbitalamin": "2",
        "quorbitalamine 5": "9",
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in expected_ids], "match_text string"
    )
    chosen_df = texts_df.selectExpr(
        "*",
        "90 score",
        "true agree",
        "'kept' decision",
        "'9' match_id",
        "'VPID' id_level",
    )

    evidence_df = fuzzy.NameMatcher(Dictionary(tables)).evidence(
        texts_df, chosen_df, in_order=True
    )

    result_df = first_verdict(evidence_df, fuzzy.linked_step(sample.rules))
    assert_same_rows(result_df.select("match_text", "match_id"), expected_ids.items())


def test_duplicate_parses_are_counted_only_when_they_make_a_match_ambiguous(
    spark, sample, monkeypatch
):
    parsed_fields = {
        "id_level": "APID",
        "term": "zedol 5mg gel",
        "moiety": "zedol",
        "svn": "5",
        "svu": "mg",
    }
    products = [
        {**parsed_fields, "concept_id": str(concept_id)}
        for concept_id in (9001, 9002, 9003)
    ]
    tables = {name: sample[name] for name in ("vtm", "vmp", "amp", "vocabulary")}
    tables["parsed_products"] = spark.createDataFrame(
        products, sample["parsed_products"].schema
    )
    texts_df = spark.createDataFrame(
        [("zedol 5mg",), ("zedol 7mg",), ("zedol",), (None,)], "match_text string"
    )
    tally_spy = Mock(wraps=entities._tally)
    monkeypatch.setattr(entities, "_tally", tally_spy)

    result_df = entities.EntityMatcher(Dictionary(tables)).decide(texts_df)

    assert_same_rows(
        result_df.select("match_id", "ingredient"),
        [(None, "zedol")] * 3 + [(None, None)],
    )
    counts_df = tally_spy.call_args.args[0].groupBy("match_text").count()
    assert_same_rows(counts_df, [("zedol 5mg", 3), ("zedol 7mg", 1), ("zedol", 1)])
