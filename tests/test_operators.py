"""Tests for the operators whose distributed algorithms differ most from a naive implementation."""

import random

import pytest

from termlink import Dictionary
from termlink.execution.joins import BROADCAST_BYTES_SETTING, Lookup
from termlink.execution.lineage import checkpoint
from termlink.operators import queue
from termlink.operators.batching import plan_batches
from termlink.operators.catalog import resolve_successors
from termlink.operators.compare import compare_tables, flatten_structs
from termlink.operators.components import connected_components
from termlink.operators.descriptions import (
    LowTextWarning,
    get_validated_descriptions,
    with_description_id,
)
from termlink.sources.schemas import INPUT_SCHEMAS
from tests.brute_force import results
from tests.brute_force.matching import group_by
from tests.helpers import assert_same_rows, physical_plan, collect_rows

REQUEST_SCHEMA = "dataset_id string, submission_id string, distinct_records long"


def make_requests(spark, sizes):
    sizes = {("ab"[n % 2], f"{n // 2:04d}"): size for n, size in enumerate(sizes)}
    return sizes, spark.createDataFrame(
        [(*key, size) for key, size in sizes.items()], REQUEST_SCHEMA
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [],
        [60, 40, 0, 1, 0],
        [101, 0],
        [5, None, 5, None],
        [1, 2],
        [50, 60, -30],
        [2**63 - 1] * 2,
    ],
)
def test_next_batch_is_selected_from_head_of_queue(spark, sizes):
    sizes, requests_df = make_requests(spark, sizes)
    expected = [
        (*key, sizes[key], total)
        for key, total in results.pack_next_batch(sizes, 100).items()
    ]
    assert_same_rows(queue.pack_submissions(requests_df, 100), expected)


@pytest.mark.parametrize(
    "choices", [[0, 1, 2], [None, 0, 10, 35, 50, 100, 101, 500], [-40, 0, 30, 60, 120]]
)
def test_distributed_batch_planning_matches_sequential_packing(spark, choices):
    sizes, requests_df = make_requests(spark, random.Random(3).choices(choices, k=300))
    expected = [
        (*key, sizes[key], batch_no)
        for key, batch_no in results.assign_batch_numbers(sizes, 100).items()
    ]
    assert_same_rows(plan_batches(requests_df, 100, slice_rows=25), expected)


@pytest.mark.parametrize("first_size", [1, -(10**9)])
def test_batch_planning_collects_one_row_per_slice(spark, monkeypatch, first_size):
    _, requests_df = make_requests(spark, [first_size] + [1] * 2999)
    collected, collect = [], type(requests_df).collect
    monkeypatch.setattr(
        type(requests_df),
        "collect",
        lambda df: collected.extend(rows := collect(df)) or rows,
    )
    batches_df = plan_batches(requests_df, 2000, slice_rows=1000)
    assert len(collected) <= 5
    assert batches_df.filter("batch_no = 1").count() == (
        2000 if first_size == 1 else 3000
    )


def test_full_last_batch_is_marked_final(spark):
    keys = [("a", None), ("a", ""), ("a", " "), ("b", None)]
    batches_df = queue.assign_description_batches(
        spark.createDataFrame(keys[::-1], "description string, form_in_text string"), 2
    )
    assert_same_rows(
        batches_df, [(*key, n // 2 + 1, n >= 2) for n, key in enumerate(keys)]
    )


def test_batch_read_pushes_down_submission_id_range(spark, sample, settings):
    requests_df = spark.createDataFrame(
        [("source_b", "s2", 1), ("source_b", "s3", 1)], REQUEST_SCHEMA
    )
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(
            queue.filter_submission_rows(sample.rows, requests_df).select("raw_text")
        )
    assert (
        "GreaterThanOrEqual(submission_id,s2), LessThanOrEqual(submission_id,s3)"
        in plan
    )
    assert (
        "ReadSchema: struct<submission_id:string,medication_name_value:string>" in plan
    )


def test_warns_when_most_rows_have_no_text(sample):
    with pytest.warns(LowTextWarning):
        descriptions_df = get_validated_descriptions(
            sample.rows.filter("raw_text IS NULL OR raw_text = 'parrot'")
        )
    assert {row.description for row in descriptions_df.collect()} == {"parrot"}


def test_description_ids_are_unique_and_independent_of_partitioning(sample):
    ids_df = with_description_id(sample.descriptions())
    assert ids_df.select("description_id").dropna().distinct().count() == ids_df.count()
    assert_same_rows(with_description_id(sample.descriptions().repartition(5)), ids_df)


@pytest.mark.parametrize("distinct", [False, True])
def test_difference_counts_match_pairwise_comparison(spark, distinct):
    rng = random.Random(5)
    left, right = (
        [
            (
                rng.choice([None, 0, 0, rng.randrange(60)]),
                rng.choice([None, "x", "y"]),
                rng.choice([None, "x"]),
            )
            for _ in range(120)
        ]
        + [(100, *swapped)]
        for swapped in ((None, "x"), ("x", None))
    )
    tables = (
        spark.createDataFrame(rows, "k int, `a b` string, c string")
        for rows in (left, right)
    )
    comparison = compare_tables(*tables, ["k"], distinct)
    left, right = (list(set(rows)) if distinct else rows for rows in (left, right))
    counts = results.differences(left, right, lambda row: row[0])
    assert not comparison.equal
    assert_same_rows(
        comparison.differences,
        [
            (name, *n, len(left), len(right))
            for name, n in zip(("k", "a b", "c"), counts)
        ],
    )


def test_table_equality_requires_matching_schemas_counts_and_values(spark):
    df = spark.range(3).selectExpr("id", "named_struct('x', id) AS nested")
    nullable_df = df.selectExpr("nullif(id, 9) AS id", "nested")
    assert compare_tables(df, nullable_df.repartition(2), ["id"]).equal
    assert compare_tables(df.limit(0), df.limit(0), ["id"]).equal
    assert not compare_tables(df, nullable_df, ["id"], check_nullability=True).equal
    assert not compare_tables(df, df.select("nested", "id"), ["id"]).equal
    assert not compare_tables(df, df.union(df), ["id"]).equal


def test_nested_values_are_compared_exactly(spark):
    cases = {
        "array('a', NULL)": ("array(NULL, 'a')", 1),
        "array(array(1), array(2))": ("array(array(1, 2))", 1),
        "map(1, 'a', 2, 'b')": ("map(2, 'b', 1, 'a')", 0),
        "map(1, 'a', 2, NULL)": ("map(1, NULL, 2, 'a')", 1),
        "array(struct(map(1, map(2, 3, 4, 5))))": (
            "array(struct(map(1, map(4, 5, 2, 3))))",
            0,
        ),
    }
    for left, (right, expected_diffs) in cases.items():
        comparison = compare_tables(
            *(spark.sql(f"SELECT 1 AS k, {value} AS v") for value in (left, right)),
            ["k"],
        )
        assert comparison.equal == (not expected_diffs)
        assert (
            comparison.differences.filter("column_name = 'v'").first().differing_pairs
            == expected_diffs
        )


def test_equal_tables_are_scanned_once_each(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = spark.range(50).mapInArrow(count_rows, "id long")
    assert compare_tables(df, df, ["id"]).equal and rows_scanned.value == 100


def test_comparison_shuffles_rows_once_without_partial_aggregation(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr("termlink.operators.compare.checkpoint", checkpoint_spy)
    input_df = spark.range(50).selectExpr("id", "string(id) AS text", "id / 3 AS share")
    assert compare_tables(input_df, input_df, ["id"]).equal
    assert "Aggregate" not in plans[0].rpartition("Exchange")[2]
    assert (
        sum("Exchange" in line and "c2#" in line for line in plans[0].splitlines()) == 1
    )


def test_wide_table_comparison_preserves_string_boundaries_and_nulls(spark, settings):
    texts = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("1:a", ""),
        ("", "1:a"),
        ("é", "1"),
    ]
    pairs = [(left_texts, right_texts) for left_texts in texts for right_texts in texts]
    numbers = [n if n % 3 else None for n in range(63)]
    left = [(k, *numbers, *left_texts, 0.0) for k, (left_texts, _) in enumerate(pairs)]
    right = [
        (k, *numbers, *right_texts, -0.0)
        for k, (_, right_texts) in enumerate(pairs + pairs[:7])
    ]
    columns = ["k", *(f"n{n}" for n in range(63)), "a", "b", "zero"]
    schema = ", ".join(
        [*(f"{name} int" for name in columns[:-3]), "a string, b string, zero double"]
    )
    # Equal rows must still be colocated when every partition exceeds the advisory size.
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1}):
        comparison = compare_tables(
            *(spark.createDataFrame(rows, schema) for rows in (left, right)), ["k"]
        )
    counts = results.differences(left, right, lambda row: row[0])
    assert_same_rows(
        comparison.differences,
        [(name, *n, len(left), len(right)) for name, n in zip(columns, counts)],
    )


def test_comparison_avoids_full_reshuffle_when_differing_keys_exceed_broadcast_limit(
    spark, settings, monkeypatch
):
    shuffled_row_counts = []
    original_join = Lookup.join

    def join_spy(lookup, df, *args, **kwargs):
        if not lookup.small:
            shuffled_row_counts.append(df.count())
        return original_join(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "join", join_spy)
    left, right = (
        spark.range(5000).selectExpr("nullif(id, 0) AS k", f"id < {n} AS v")
        for n in (0, 100)
    )
    with settings({BROADCAST_BYTES_SETTING: 3000}):
        differences_df = compare_tables(left, right, ["k"]).differences
    assert_same_rows(
        differences_df, [("k", 0, 0, 5000, 5000), ("v", 100, 100, 5000, 5000)]
    )
    assert 200 <= sum(shuffled_row_counts) < 1000


def test_comparison_respects_key_collation_without_broadcast(spark, settings):
    left, right = (
        spark.range(20).selectExpr(
            f"collate(concat('{letter}', id), 'UTF8_LCASE') AS k", f"'{letter}' AS v"
        )
        for letter in "aA"
    )
    with settings({BROADCAST_BYTES_SETTING: 500}):
        differences_df = compare_tables(left, right, ["k"]).differences
    assert_same_rows(differences_df, [("k", 0, 0, 20, 20), ("v", 20, 20, 20, 20)])


def test_flatten_structs_preserves_arrays_and_special_characters_in_column_names(spark):
    flat_df = flatten_structs(
        spark.sql(
            "SELECT array(1) AS `a.b`, named_struct('c d', named_struct('e', 2)) AS s"
        )
    )
    assert flat_df.first().asDict() == {"a.b": [1], "s_c d_e": 2}


def test_connected_components_of_chain_star_and_cycle(spark):
    groups = [range(200), range(200, 300), range(300, 303)]
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(n, 200) for n in groups[1]]
        + [(300, 301), (301, 302), (302, 300), (301, 300)]
    )
    labels = collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    )
    components = [
        sorted(node for node, _ in members)
        for members in group_by(labels, lambda row: row[1]).values()
    ]
    assert sorted(components) == [list(group) for group in groups]


def test_resolve_successors_handles_long_chain_ending_in_cycle(spark):
    tables = {
        name: spark.createDataFrame([], INPUT_SCHEMAS[name]) for name in ("vmp", "amp")
    }
    chain = [
        (str(n), "x", str(n + 1 if n < 21 else 15), None if n == 1 else 1)
        for n in range(1, 22)
    ]
    tables["vtm"] = spark.createDataFrame(chain, INPUT_SCHEMAS["vtm"])
    assert_same_rows(
        resolve_successors(Dictionary(tables)),
        [(str(n), "1", n - 1) for n in range(1, 22)],
    )
