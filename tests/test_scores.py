"""Tests for the scoring kernel and its upper bounds. These run without Spark."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlink.similarity import measures
from termlink.similarity.bounds import ScoreUpperBounds
from termlink.similarity.kernel import matching_blocks
from tests.brute_force import scores

MEASURE_NAMES = [
    name.lower()
    for name, value in vars(measures).items()
    if isinstance(value, measures.Measure)
]

# Use a small alphabet so that ties, duplicate tokens and shared tokens are common.
words = st.lists(st.text("abc1", min_size=0, max_size=7), max_size=7).map(" ".join)
texts = st.one_of(
    words, st.text("abé_-β ", max_size=12), st.text("abcd ", min_size=60, max_size=140)
)
thorough_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def clean_for_measure(text, measure):
    return (
        text
        if measure.cleaning == measures.RAW
        else scores.clean(text, measure.cleaning == measures.WORDS)
    )


@pytest.mark.parametrize(
    ("measure", "a", "b", "expected"),
    [
        (measures.RATIO, "dog", "def", 33),
        (measures.RATIO, "", "", 100),
        (measures.RATIO, "tide", "diet", 25),
        (measures.RATIO, "diet", "tide", 50),
        (measures.RATIO, "aaaaaaab", "bccccccc", 12),
        (measures.QUICK_RATIO, "", "", 0),
        (measures.PARTIAL_RATIO, "vex", "paravex tablets", 100),
        (measures.TOKEN_SORT, "tablets paravex", "paravex tablets", 100),
        (measures.WEIGHTED, "zinc oxide bp paste", "zinc oxide paste", 95),
        (measures.WEIGHTED, "paravex", "paravex 500mg tablets", 90),
        (measures.LITE, "paravex", "paravex 500mg tablets", 0),
    ],
)
def test_known_scores(measure, a, b, expected):
    assert measure.score(a, b) == expected


@thorough_settings
@given(texts, texts)
def test_matching_blocks_agree_with_difflib(a, b):
    assert sorted(matching_blocks(a, b)) == [
        tuple(block) for block in scores.blocks(a, b)
    ]


def test_frequent_characters_are_not_ignored_in_long_strings():
    assert measures.RATIO.score("x" + "ab" * 150, "y" + "ab" * 150) == 100


@pytest.mark.parametrize("name", MEASURE_NAMES)
@thorough_settings
@given(texts, texts, st.integers(0, 100))
def test_scores_at_or_above_cutoff_are_unchanged(name, a, b, cutoff):
    measure = getattr(measures, name.upper())
    expected = getattr(scores, name)(a, b)
    a = clean_for_measure(a, measure)
    b = clean_for_measure(b, measure)
    assert measure.score(a, b) == measure.score(a, b, expected) == expected
    assert (measure.score(a, b, cutoff) >= cutoff) == (expected >= cutoff)


@pytest.mark.parametrize("name", MEASURE_NAMES)
@thorough_settings
@given(texts, st.lists(texts, min_size=1, max_size=6))
def test_scores_do_not_exceed_upper_bounds(name, query, choices):
    measure = getattr(measures, name.upper())
    query, choices = clean_for_measure(query, measure), [
        clean_for_measure(choice, measure) for choice in choices
    ]
    bounds = ScoreUpperBounds(choices, measure, 0)
    exact_scores = [measure.score(query, choice) for choice in choices]
    component_bounds = bounds.by_part(query)
    assert all(component_bounds.max(axis=0) >= exact_scores)
    assert all(bounds.tighten(query, component_bounds, 0) >= exact_scores)
