import random
from collections import Counter
from fractions import Fraction
from math import log

import numpy as np
import pytest

from termlink.llm.mixing import apply_mix, plan_mix
from termlink.llm.queries import cyclic_weights
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    with_clashing_columns,
)

WEIGHTS = {
    "books": 1,
    "forum": 3,
    "news": 2,
    "tiny": 3,
    "site0": 1,
    "site1": 0.2,
    None: 1,
    "absent": 5,
}


def make_sized_rows():
    rng, rows = random.Random(4), make_document_rows(
        [["odd"] * n for n in range(1, 20)] + [["long"] * 20_000]
    )
    for source, n_docs, max_words in (
        ("books", 300, 400),
        ("forum", 500, 100),
        ("news", 400, 300),
        ("tiny", 3, 50),
    ):
        rows += [
            (len(rows) + n, "word " * rng.randint(1, max_words), "en", source)
            for n in range(n_docs)
        ]
    return rows


def water_filling_targets(sizes):
    targets, uncapped_sources = dict.fromkeys(sizes, 0), {
        source for source in sizes if source in WEIGHTS
    }
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - uncapped_sources
        )
        total_weight = sum(Fraction(WEIGHTS[source]) for source in uncapped_sources)
        targets |= {
            source: remaining_budget * Fraction(WEIGHTS[source]) / total_weight
            for source in uncapped_sources
        }
        over_cap = {
            source for source in uncapped_sources if targets[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [(source, float(weight)) for source, weight in WEIGHTS.items()],
        ["source", "weight"],
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(create_documents_df(spark, make_sized_rows()))


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights)


def test_sampling_rates_and_copies_meet_targets_within_tolerance(plan):
    rows, sizes = plan.collect(), Counter()
    for row in rows:
        sizes[row.source] += row.size
    assert len(rows) == len(make_sized_rows())
    for source, target in water_filling_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            float(target), rel=1e-5
        )
        rounding_error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert rounding_error <= (
            5 if len(source_rows) > 100 else max(row.size for row in source_rows) / 2
        )
    assert all(
        abs(row.copies - row.rate) < 1 and row.copies <= (3 if row.size else 0)
        for row in rows
    )


def test_sampling_rates_share_exponential_tilt_that_reduces_length_drift(spark, docs):
    def compute_length_drift(rows):
        log_sizes, sizes, rates = np.array(
            [(log(1 + row.size), row.size, row.rate) for row in rows]
        ).T
        return abs(
            np.average(log_sizes, weights=sizes * rates)
            - np.average(log_sizes, weights=sizes)
        )

    # Document lengths overlap across these sources, so preserving the length profile is feasible.
    sources, slopes = ("books", "forum", "news"), []
    docs = docs.filter(docs["source"].isin(*sources))
    weights = spark.createDataFrame(
        [(source, 1) for source in sources], ["source", "weight"]
    )
    rows = plan_mix(docs, weights).collect()
    assert compute_length_drift(rows) < 0.6 * compute_length_drift(
        plan_mix(docs, weights, traits=()).collect()
    )
    for source in sources:
        points = [
            (log(1 + row.size), log(row.rate / (3 - row.rate)))
            for row in rows
            if row.source == source
        ]
        assert np.corrcoef(*zip(*points))[0, 1] == pytest.approx(1)
        slopes.append(np.polyfit(*zip(*points), 1)[0])
    assert slopes == pytest.approx([slopes[0]] * 3, rel=1e-3)


def test_plan_is_independent_of_row_order_and_hot_key_splitting(
    spark, weights, plan, settings
):
    with settings(
        {"spark.termlink.broadcastBytes": 0, "spark.termlink.hotKeyRows": 100}
    ):
        rerun_plan = plan_mix(
            create_documents_df(spark, make_sized_rows()[::-1]).repartition(5), weights
        )
        assert_same_rows(rerun_plan.drop("rate", "target"), plan.drop("rate", "target"))


def test_apply_mix_emits_planned_number_of_copies(docs, plan):
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    expected = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert_same_rows(mixed.select("doc_id", "source"), expected)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a", None, source)
            for source in ("b", None, "a10", "a2", "Z", "b", "😀", "\uffff")
        ],
    )
    assert dict(collect_rows(cyclic_weights(docs))) == {
        "Z": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        "\uffff": 2,
        "😀": 3,
        None: 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs))
    assert plan.count() == len(rows) and apply_mix(docs, plan).isEmpty()
