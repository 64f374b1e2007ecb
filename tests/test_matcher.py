"""Tests for the matching cascade with custom rules, reduced limits and edge-case inputs."""

from dataclasses import replace

from termlink import Dictionary, Gates, Matcher, Rules
from termlink.execution.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from termlink.operators.ingredients import ingredient_text
from termlink.operators.rule_tables import PAGE_ROWS_SETTING
from termlink.operators.strengths import extract_strengths
from termlink.queries.inputs import Inputs
from termlink.similarity.nearest import CELL_ROWS_SETTING
from termlink.sources.schemas import INPUT_SCHEMAS, OUTCOME_COLUMNS
from tests.helpers import assert_same_rows, collect_rows


def collect_outcomes(matcher, spark, *texts):
    descriptions_df = spark.createDataFrame(
        [(text, " ") for text in texts], "description string, form_in_text string"
    )
    return {
        row.description: row.match_level or row.reason
        for row in matcher.match(descriptions_df).collect()
    }


def test_outcomes_are_unchanged_with_broadcast_disabled(
    spark, sample_dir, expected, settings
):
    limits = {
        BROADCAST_BYTES_SETTING: 0,
        HOT_KEY_ROWS_SETTING: 30,
        CELL_ROWS_SETTING: 8,
    }
    with settings({**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            Inputs(spark, sample_dir).outcomes().select(*OUTCOME_COLUMNS),
            expected.match_descriptions(),
        )


def test_paginated_rule_tables_are_fully_applied(spark, sample_dir, expected, settings):
    inputs = Inputs(spark, sample_dir)
    with settings({PAGE_ROWS_SETTING: 2}):
        texts_df = inputs.match_texts()
        assert_same_rows(
            extract_strengths(texts_df, inputs.dictionary.dose_forms),
            expected.extract_strengths(),
        )
    with settings({PAGE_ROWS_SETTING: 100}):
        assert_same_rows(
            ingredient_text(texts_df, inputs.dictionary.stop_words),
            expected.ingredient_text(),
        )


def test_rules_and_thresholds_can_be_overridden(spark, sample):
    rules = replace(
        Rules(), blocked=("^test ",), diluents=(), gates=Gates(dictionary=75)
    )
    outcomes = collect_outcomes(
        Matcher(Dictionary(sample.tables, rules)),
        spark,
        "test paravex",
        "prvx 500mg tabs",
        "retirol phosphate",
    )
    assert outcomes == {
        "test paravex": "user_curated_list",
        "prvx 500mg tabs": "fuzzy_non_linked",
        "retirol phosphate": "fuzzy_moiety_no_unique_vtm",
    }


def test_supports_long_confusable_and_qualifier_lists(spark, sample):
    rules = Rules(
        confusable=(
            *((f"left{n}", f"right{n}") for n in range(99)),
            ("urgently", "tablets"),
        ),
        qualifiers=(*(f"qualifier{n}" for n in range(99)), "nightly"),
    )
    texts = [
        f"panavix 500mg tablets {suffix}" for suffix in ("today", "urgently", "nightly")
    ]
    outcomes = collect_outcomes(
        Matcher(Dictionary(sample.tables, rules)), spark, *texts
    )
    assert [outcomes[text] == "entity" for text in texts] == [True, False, False]


def test_term_normalisation_matches_qualifier_spelling_variants(spark, sample):
    text_df = spark.createDataFrame(
        [("tacrolivine hydrochloride gastro resistant",)], "match_text string"
    )
    normalising_matcher = Matcher(
        Dictionary(sample.tables, Rules(normalise_terms=True))
    )
    assert sample.matcher.entities.fullest_fits(text_df).isEmpty()
    assert collect_rows(
        normalising_matcher.entities.fullest_fits(text_df).select("concept_id")
    ) == [("2402",)]


def test_empty_dictionary_rejects_all_descriptions(spark):
    matcher = Matcher(
        Dictionary(
            {
                name: spark.createDataFrame([], schema)
                for name, schema in INPUT_SCHEMAS.items()
            }
        )
    )
    assert collect_outcomes(matcher, spark, "paravex", "", "a glucose") == {
        "paravex": "fuzzy_moiety_no_unique_vtm",
        "": "fuzzy_moiety_no_moieties",
        "a glucose": "fuzzy_diluent_low_score",
    }


def test_empty_input_returns_no_outcomes(spark, sample):
    assert collect_outcomes(sample.matcher, spark) == {}


def test_long_texts_are_matched_without_truncation(spark, sample):
    # Synthetic padding, long enough to cause a stack overflow in a recursive regex match.
    padding = " see chart" * 6000
    numbers = " 12" * 20_000
    texts = (
        f"macrogol with{padding} electrolytes",
        f"{padding} panavix 500mg tablets",
        f"{numbers} panavix calzium",
    )
    outcomes = collect_outcomes(sample.matcher, spark, *texts)
    assert [outcomes[text] for text in texts] == [
        "user_curated_list",
        "entity",
        "entity_partial_no_unique_moiety",
    ]
