import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlink.llm.recompression import window_symbols
from termlink.llm.substrings import partition_into_blocks, remove_repeated_passages
from termlink.llm.words import TokenisedTexts
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import (
    apply_random_edits,
    create_documents_df,
    make_document_rows,
    generate_words,
    ngrams,
    with_clashing_columns,
    words_of,
)


def brute_force_dedup(rows, window_size):
    docs = [
        (row[0], math.inf if row[0] is None else row[0], words_of((*row, None)[1]))
        for row in rows
    ]
    min_rank_by_window = {}
    for _, rank, words in docs:
        for window in ngrams(words, window_size):
            min_rank_by_window[window] = min(min_rank_by_window.get(window, rank), rank)
    for doc_id, rank, words in docs:
        duplicate_starts = (
            start
            for start, window in enumerate(ngrams(words, window_size))
            if min_rank_by_window[window] < rank
        )
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


repeat_specs = st.tuples(
    st.lists(st.sampled_from("abcd"), min_size=1, max_size=4), st.integers(1, 6)
)
periodic_texts = st.lists(repeat_specs, max_size=8).map(
    lambda specs: [word for pattern, repeats in specs for word in pattern * repeats]
)


@settings(deadline=None, max_examples=300)
@given(
    periodic_texts,
    st.lists(st.tuples(periodic_texts, periodic_texts), min_size=1, max_size=5),
    st.integers(1, 15),
)
def test_equal_windows_get_same_symbol_regardless_of_context(
    passage, contexts, window_size
):
    texts = [
        passage,
        passage[1:],
        passage[:-1],
        *(prefix + passage + suffix for prefix, suffix in contexts),
    ]
    symbols = window_symbols(
        TokenisedTexts(pa.array(map(" ".join, texts))), window_size
    ).tolist()
    windows = [window for text in texts for window in ngrams(text, window_size)]
    assert len(set(zip(windows, symbols, strict=True))) == len(set(windows))


def test_symbols_have_low_cardinality_and_collision_rate():
    left_symbols, right_symbols = (
        set(
            window_symbols(
                TokenisedTexts(pa.array([" ".join(generate_words(seed, 20_000))])), 13
            ).tolist()
        )
        for seed in (1, 2)
    )
    assert (
        len(left_symbols) < 0.4 * 20_000
        and len(left_symbols & right_symbols) < len(left_symbols) / 50
    )


@pytest.mark.parametrize("size", [2, 13, 50])
def test_passage_deduplication_matches_brute_force(spark, size):
    rng = random.Random(size)
    passage = generate_words("passage", 60)
    long_text = generate_words("long", 30_000)
    texts = [
        generate_words(n, n)
        + passage[: rng.randint(10, 60)]
        + generate_words(-n - 1, n % 5)
        for n in range(40)
    ]
    texts += [rng.choices("ab", k=rng.randint(10, 90)) for _ in range(30)]
    texts += [
        ["la"] * 70,
        ["la"] * 13,
        ["la"] * 12,
        ["la", "di"] * 40,
        ["di", "la"] * 30,
        generate_words("own", 20) * 4,
    ]
    rows = make_document_rows(
        [*texts, long_text, apply_random_edits(long_text, 1, 400), *[passage] * 30]
    )
    deduplicated_rows = remove_repeated_passages(
        with_clashing_columns(create_documents_df(spark, rows)),
        size,
        block_bytes=30_000,
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, size))


def test_skewed_rows_are_balanced_across_blocks(spark, either_plan):
    passage = generate_words("passage", 20)
    rows = [
        (n, " ".join(generate_words(n, 10) + passage[: n % 20])) for n in range(500)
    ]
    rows += [(250, " ".join(passage))] * 500 + [(None, None)] * 500
    docs_df = create_documents_df(spark, rows)
    rows_per_block = Counter(
        row.block for row in partition_into_blocks(docs_df, 10_000)[0].collect()
    )
    assert rows_per_block.total() == len(rows) and max(
        rows_per_block.values()
    ) < 2 * len(rows) / len(rows_per_block)

    deduplicated_rows = remove_repeated_passages(docs_df, block_bytes=10_000).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 13))


def test_preserves_whitespace_and_shuffles_texts_once(spark):
    deduplicated_df = remove_repeated_passages(
        create_documents_df(
            spark, [(1, "a b c"), (2, " é\n\na\tb c  y z\na b c\n"), (3, "a b C")]
        ),
        3,
    )
    assert sorted(
        (row.doc_id, row.removed, row.text) for row in deduplicated_df.collect()
    ) == [
        (1, [], "a b c"),
        (2, [(1, 4), (6, 9)], " é\n\ny z\n"),
        (3, [], "a b C"),
    ]
    assert physical_plan(deduplicated_df).count("ReusedExchange") >= 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
