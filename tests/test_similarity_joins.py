"""Tests that the indexed join and nearest-neighbour search match brute-force scoring of all pairs."""

import random
from functools import cache

import pytest

from termlink.execution.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from termlink.execution.lineage import checkpoint
from termlink.execution.parallel import TASK_ROWS_SETTING
from termlink.operators.ingredients import ingredient_queries, ingredient_text
from termlink.operators.variants import description_clusters, fuzzy_dedupe
from termlink.queries.inputs import Inputs
from termlink.similarity import measures
from termlink.similarity.index import SimilarityIndex
from termlink.similarity.join import similarity_join
from termlink.similarity.nearest import CELL_ROWS_SETTING, NearestNeighbours
from tests.brute_force import scores
from tests.helpers import assert_same_rows, physical_plan, collect_rows

NAMES = (
    "paravex 500mg tablets",
    "codrine 5 mg 5 ml oral solution sugar free",
    "a b c d e f",
    "ab",
    "чай зелёный 5",
    "x" * 70,
)


def generate_variants(seed, count):
    """Generate misspellings, reorderings, repetitions and omissions that score on both sides of the cutoffs."""
    rng = random.Random(seed)
    variants = {"", "?!", *NAMES}
    while len(variants) < count:
        text = rng.choice(NAMES)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            words = text.split() or ["q"]
            text = rng.choice(
                [
                    text[:pos] + rng.choice("aeq  -") + text[pos:],
                    text[:pos] + text[pos + 1 :],
                    text[:pos] + rng.choice(["z", " - - "]) + text[pos + 1 :],
                    " ".join(rng.sample(words, len(words))),
                    " ".join(
                        words + rng.choices([*words, "stat"], k=rng.randint(1, 2))
                    ),
                    " ".join(words[1:]),
                ]
            )
        variants.add(text)
    return sorted(variants)


QUERIES = generate_variants(1, 90)
CHOICES = generate_variants(2, 70)


@cache
def every_pair(name):
    return [(a, b, getattr(scores, name)(a, b)) for a in QUERIES for b in CHOICES]


def create_string_df(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


def run_similarity_join(spark, name, cutoff):
    queries = create_string_df(spark, "q", [*QUERIES, *QUERIES[:5], None])
    choices = create_string_df(spark, "c", [*CHOICES, None])
    return similarity_join(
        queries, "q", choices, "c", getattr(measures, name.upper()), cutoff
    )


@pytest.mark.parametrize(
    ("name", "cutoff"),
    [
        ("lite", 91),
        ("lite", 98),
        ("weighted", 91),
        ("token_sort", 84),
        ("token_set", 90),
        ("ratio", 100),
        ("weighted", 80),
    ],
)
def test_join_returns_exactly_the_pairs_at_or_above_cutoff(spark, name, cutoff):
    assert_same_rows(
        run_similarity_join(spark, name, cutoff),
        [pair for pair in every_pair(name) if pair[2] >= cutoff],
    )


def test_join_result_is_unchanged_when_index_is_too_large_to_broadcast(spark, settings):
    with settings(
        {
            BROADCAST_BYTES_SETTING: 0,
            HOT_KEY_ROWS_SETTING: 25,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        pairs_df = run_similarity_join(spark, "lite", 91)
        assert "Broadcast" not in physical_plan(pairs_df)
        assert_same_rows(
            pairs_df, [pair for pair in every_pair("lite") if pair[2] >= 91]
        )


def test_index_rejects_cutoff_reachable_by_partial_scores(spark):
    with pytest.raises(ValueError, match="too low"):
        SimilarityIndex(
            create_string_df(spark, "c", CHOICES), "c", measures.WEIGHTED, 90
        )


@pytest.mark.parametrize(
    ("name", "k", "cutoff"),
    [
        ("weighted", 1, 0),
        ("weighted", 3, 40),
        ("lite", 5, 71),
        ("token_sort", 1, 0),
        ("token_set", 1, 95),
    ],
)
def test_top_k_results_are_merged_across_cells(spark, settings, name, k, cutoff):
    with settings({CELL_ROWS_SETTING: 16}):
        neighbours = NearestNeighbours(
            create_string_df(spark, "c", CHOICES), "c", getattr(measures, name.upper())
        )
        result_df = neighbours.top(
            create_string_df(spark, "q", [*QUERIES, None]), "q", k, cutoff
        )
    ranked = sorted(
        (pair for pair in every_pair(name) if pair[2] >= cutoff),
        key=lambda pair: (-pair[2], pair[1]),
    )
    top_k_per_query = (
        [pair for pair in ranked if pair[0] == query][:k] for query in QUERIES
    )
    assert_same_rows(
        result_df,
        [
            (*pair, rank)
            for top_k in top_k_per_query
            for rank, pair in enumerate(top_k, 1)
        ],
    )


@pytest.fixture(scope="module")
def larger(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


def test_index_prunes_candidates_and_approximate_index_prunes_more_with_high_recall(
    larger,
):
    texts = checkpoint(larger.texts())
    names = checkpoint(
        larger.dictionary.current_concepts().select("concept_name").distinct()
    )
    weighted = SimilarityIndex(names, "concept_name", measures.WEIGHTED, 91)
    exact, approximate = (
        SimilarityIndex(
            names, "concept_name", measures.TOKEN_SORT, 90, approximate=flag
        )
        for flag in (False, True)
    )
    weighted_hits, approx_hits = (
        index.postings_met(texts, "description").count()
        for index in (weighted, approximate)
    )
    assert (
        approx_hits < 0.7 * weighted_hits
        and weighted_hits < 0.15 * texts.count() * names.count()
    )

    exact_pairs, approx_pairs = (
        set(collect_rows(index.search(texts, "description")))
        for index in (exact, approximate)
    )
    assert (
        {pair for pair in exact_pairs if pair[2] == 100} <= approx_pairs <= exact_pairs
    )
    assert len(approx_pairs) >= 0.98 * len(exact_pairs)


def test_most_ingredient_queries_skip_full_scan(larger, monkeypatch):
    ingredients = larger.matcher.ingredients
    scanned = []
    scan = ingredients.neighbours._scan
    monkeypatch.setattr(
        ingredients.neighbours,
        "_scan",
        lambda side, *args: scanned.append(side) or scan(side, *args),
    )
    stripped_df = ingredient_text(larger.match_texts(), larger.dictionary.stop_words)
    ingredients.best_ingredients(stripped_df)
    assert scanned[0].size < 0.5 * ingredient_queries(stripped_df).count()


def test_grouped_search_sizes_partitions_by_workload_and_splits_skewed_group(
    spark, settings
):
    rows = [(0, f"text {n}") for n in range(400)] + [
        (owner, "text") for owner in range(1, 401)
    ]
    queries = spark.createDataFrame(rows, "owner int, q string")
    choices = spark.createDataFrame(
        [(owner, "text") for owner in range(401)], "owner int, c string"
    )
    with settings({CELL_ROWS_SETTING: 200, TASK_ROWS_SETTING: 200}):
        pairs_df = NearestNeighbours(
            choices, "c", measures.RATIO, within=["owner"]
        ).search(queries, "q", 0)
    assignments = collect_rows(pairs_df.selectExpr("owner", "spark_partition_id()"))
    assert len(assignments) == len(rows)
    assert (
        {partition for _, partition in assignments}
        == {partition for owner, partition in assignments if owner == 0}
        == {0, 1, 2, 3}
    )


def test_best_match_is_null_when_choices_are_empty(spark):
    neighbours = NearestNeighbours(
        create_string_df(spark, "c", []), "c", measures.WEIGHTED
    )
    assert collect_rows(
        neighbours.best(create_string_df(spark, "q", ["paravex"]), "q")
    ) == [("paravex", None, None)]


def test_dedupe_splits_skewed_group_and_keeps_groups_independent(spark, settings):
    groups = {"big": CHOICES, None: QUERIES[:12], "small": ["paravex"]}
    input_df = spark.createDataFrame(
        [(owner, t) for owner, texts in groups.items() for t in texts],
        "owner string, t string",
    )
    with settings({CELL_ROWS_SETTING: 16}):
        result_df = fuzzy_dedupe(input_df, "t", within=["owner"])

    def get_canonical_text(t, texts):
        return min(
            (other for other in texts if other == t or scores.token_set(t, other) > 70),
            key=lambda o: (-len(o), o),
        )

    assert_same_rows(
        result_df,
        [
            (owner, t, get_canonical_text(t, texts))
            for owner, texts in groups.items()
            for t in texts
        ],
    )


def test_cluster_includes_transitively_connected_texts(spark):
    chain = ["b" * n + "a" * (24 - n) + " 5mg" for n in range(25)]
    result_df = description_clusters(
        create_string_df(spark, "description", [*chain, "a" * 24 + " 6mg"])
    )
    assert_same_rows(
        result_df,
        [
            *((t, chain[0], 25) for t in chain),
            ("a" * 24 + " 6mg", "a" * 24 + " 6mg", 1),
        ],
    )
