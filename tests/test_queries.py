"""Test every built-in query that has an exact expected result against the brute-force reference on sample data."""

from functools import cache

import pytest

from termlink.queries import inputs
from termlink.queries.registry import available_queries
from tests.brute_force.results import ExpectedResults
from tests.helpers import assert_same_rows
from tests.result_columns import RESULT_COLUMNS, run_and_check_schema

REFERENCE_QUERY_NAMES = [
    name for name in vars(ExpectedResults) if not name.startswith("_")
]

# Columns with implementation-defined values; their guarantees are covered by other tests.
IGNORED_COLUMNS = {
    "distinct_descriptions": ["description_id"],
    "drain_queue": ["run_id"],
}


@pytest.fixture(scope="module", autouse=True)
def shared_work(sample):
    """Cache the indexes and full match results for this module, since all its queries read the same tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "Dictionary", lambda _: sample.dictionary)
        patch.setattr(inputs, "Matcher", lambda _: sample.matcher)
        for name in ("match_texts", "outcomes"):
            patch.setattr(
                inputs.Inputs, name, staticmethod(cache(getattr(sample, name)))
            )
        yield


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_query_matches_brute_force_reference(spark, sample_dir, expected, name):
    rows = list(getattr(expected, name)())
    assert rows, "the sample should give this job something to return"
    assert_same_rows(
        run_and_check_schema(available_queries()[name], spark, sample_dir).drop(
            *IGNORED_COLUMNS.get(name, [])
        ),
        rows,
    )


@pytest.mark.parametrize(
    "name", sorted(available_queries().keys() - REFERENCE_QUERY_NAMES)
)
def test_query_without_reference_result_has_expected_schema(spark, sample_dir, name):
    assert name in RESULT_COLUMNS
    run_and_check_schema(available_queries()[name], spark, sample_dir)


def test_sample_covers_every_outcome(expected):
    assert {row[0] for row in expected.outcome_funnel()} == {
        "user_curated_list",
        "exact_by_name",
        "exact_by_prev_name",
        "entity",
        "entity_partial_no_unique_moiety",
        "fuzzy_diluent",
        "fuzzy_diluent_low_score",
        "fuzzy_x_free",
        "fuzzy_x_free_low_score",
        "fuzzy_linked_vtm",
        "fuzzy_linked",
        "fuzzy_linked_tied_confidence_score",
        "fuzzy_non_linked",
        "fuzzy_moiety_vtm",
        "fuzzy_moiety_no_moieties",
        "fuzzy_moiety_no_unique_vtm",
        "fuzzy_moiety_low_score",
        "mapping to an incorrect medication",
    }
