import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlink.llm.alignment import banded_edit_distances
from termlink.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from termlink.llm.order_minhash import order_sketches
from termlink.llm.words import TokenisedTexts
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    apply_random_edits,
    create_documents_df,
    make_document_rows,
    generate_words,
    with_clashing_columns,
    words_of,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def compute_sketches(texts, n_sketches=32):
    return order_sketches(
        TokenisedTexts(pa.array(map(" ".join, texts))), 5, 2, n_sketches
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows and their expected (doc_id, class_id, class_size), found by aligning all pairs that share a sketch."""
    rng = random.Random(5)
    boilerplate = generate_words("boilerplate", 40)
    chain = [generate_words("chain", 50)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], step, 4))
    texts = [
        *chain,
        *(
            apply_random_edits(generate_words("family", 45), n, n % 13)
            for n in range(30)
        ),
    ]
    for n in range(25):
        # Near-duplicates that share only boilerplate shingles collide only in the oversized boilerplate buckets.
        body = generate_words(n, rng.randint(5, 30))
        texts += [
            boilerplate + body,
            boilerplate
            + [word if i % 4 else f"twin{n}" for i, word in enumerate(body)],
        ]
    halves = generate_words("first", 30), generate_words("second", 30)
    texts += [
        halves[0] + halves[1],
        halves[1] + halves[0],
        " ".join(chain[0]).upper(),
        "a b c d e",
        "a b c d x",
    ]
    rows = make_document_rows(texts)

    tokenized_texts = [tuple(words_of(ascii_lower((*row, None)[1]))) for row in rows]
    distinct_texts = list(set(tokenized_texts))
    classes = {words: {words} for words in distinct_texts}
    for (a, sketches_a), (b, sketches_b) in combinations(
        zip(distinct_texts, compute_sketches(distinct_texts)), 2
    ):
        if (
            b not in classes[a]
            and (sketches_a == sketches_b).any()
            and 5 * edit_distance(a, b) <= max(len(a), len(b))
        ):
            classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    expected = []
    for row, words in zip(rows, tokenized_texts):
        member_ids = [
            other_row[0]
            for other_row, other_words in zip(rows, tokenized_texts)
            if other_words in classes[words]
        ]
        expected.append(
            (
                row[0],
                min(
                    (doc_id for doc_id in member_ids if doc_id is not None),
                    default=None,
                ),
                len(member_ids),
            )
        )
    return rows, expected


sequences = st.lists(st.integers(0, 2), max_size=25)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(sequences, sequences, st.integers(0, 25)), min_size=1, max_size=6
    )
)
def test_banded_edit_distance_is_exact_within_limit(cases):
    lefts, rights, limits = zip(*cases)
    tokens_and_lengths = [
        array
        for side in (lefts, rights)
        for array in (np.array(sum(side, [])), np.array(list(map(len, side))))
    ]
    exact_distances = [edit_distance(left, right) for left, right, _ in cases]
    expected = [
        distance if distance <= limit else -1
        for distance, limit in zip(exact_distances, limits)
    ]
    assert (
        banded_edit_distances(*tokens_and_lengths, np.array(limits)).tolist()
        == expected
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_words(1, 400)
    second = generate_words(2, 400)
    original, duplicate, swapped, doubled = compute_sketches(
        [first + second] * 2 + [second + first, (first + second) * 2], 400
    )
    assert (original == duplicate).all()
    assert (
        0.4 < (original == swapped).mean() < 0.6
        and 0.15 < (original == doubled).mean() < 0.35
    )


def test_sketches_have_high_recall_at_ten_percent_edit_rate():
    originals = [generate_words(n, 40 + n) for n in range(300)]
    near_duplicates = [
        apply_random_edits(words, n, len(words) // 10)
        for n, words in enumerate(originals)
    ]
    assert (compute_sketches(originals) == compute_sketches(near_duplicates)).any(
        axis=1
    ).mean() > 0.98


def test_near_duplicate_classes_match_brute_force(
    spark, corpus, either_plan, monkeypatch
):
    monkeypatch.setattr("termlink.llm.near_duplicates._CELL_SIDE", 3)
    rows, expected = corpus
    classes = near_duplicate_classes(
        with_clashing_columns(create_documents_df(spark, rows)),
        SimilaritySettings(crowded_bucket=4),
    ).collect()
    assert_same_rows([row[:3] for row in classes], expected)
    representative_counts = Counter(
        (row.class_id, row.doc_id) for row in classes if row.kept
    )
    assert representative_counts == {(row.class_id, row.class_id): 1 for row in classes}


def test_deduplication_keeps_one_row_per_class(spark):
    long_doc_words = generate_words("long", 30_000)
    other_text = " ".join(generate_words("other", 30))
    expected = [
        (1, " ".join(long_doc_words)),
        (2, other_text),
        (2, "another text with that id"),
        (None, "no id"),
        (7, None),
    ]
    rows = [
        *expected,
        (3, " ".join(apply_random_edits(long_doc_words, 1, 300))),
        (2, other_text),
        (None, other_text),
        (8, ""),
        (None, "no id"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
