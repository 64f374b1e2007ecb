import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termlink.llm.batches import map_batches, pack_binary, sum_vectors, unpack_binary
from termlink.llm.words import ALPHANUMERIC, TokenisedTexts, label_occurrences
from tests.llm.corpus import ascii_lower, create_documents_df, ngrams, words_of

texts = st.lists(
    st.none() | st.text("abAB1 \t\n\x0b\x1c_.é 😀", max_size=30), max_size=6
)


def split(tokenised):
    tokens = [token.decode() for token in tokenised.strings.to_pylist()]
    return [
        tokens[start:end]
        for start, end in zip(tokenised.offsets, tokenised.offsets[1:])
    ]


@settings(deadline=None)
@given(texts)
def test_tokenisation_matches_reference_patterns(input_texts):
    column = pa.array(input_texts, pa.string())
    assert split(TokenisedTexts(column)) == list(map(words_of, input_texts))
    alphanumeric_tokens = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in input_texts
    ]
    assert (
        split(TokenisedTexts(column, ALPHANUMERIC, lower=True)) == alphanumeric_tokens
    )


@settings(deadline=None)
@given(texts, st.integers(1, 7))
def test_window_hashes_match_iff_windows_are_equal(input_texts, window_size):
    tokenised = TokenisedTexts(pa.array(input_texts, pa.string()))
    expected_windows = [
        window for text in input_texts for window in ngrams(words_of(text), window_size)
    ]
    hashes = tokenised.window_hashes(window_size)[
        tokenised.window_starts(window_size)
    ].tolist()
    assert (
        len(set(zip(hashes, expected_windows, strict=True)))
        == len(set(hashes))
        == len(set(expected_windows))
    )


def test_occurrences_are_counted_within_each_text():
    labels = label_occurrences(
        np.array([7, 8, 7, 7, 7], np.uint64), np.array([0, 0, 0, 1, 1])
    ).tolist()
    assert len(set(labels[:3])) == 3 and labels[3:] == [labels[0], labels[2]]


def test_binary_packing_round_trips():
    values, counts = unpack_binary(
        pack_binary(np.arange(5, dtype=np.uint32), [2, 0, 3]), np.uint32
    )
    assert values.tolist() == [0, 1, 2, 3, 4] and counts.tolist() == [2, 0, 3]


def test_batching_limits_batch_size_and_preserves_row_count(spark):
    docs_df = create_documents_df(
        spark, [(n, "x" * 100) for n in range(50)] + [(50, None), (51, "y" * 5000)]
    ).select("text")
    batch_sizes = map_batches(
        docs_df, lambda batch: {"rows": [batch.num_rows]}, "rows long", batch_bytes=500
    ).collect()
    assert (
        sum(size.rows for size in batch_sizes) == 52
        and max(size.rows for size in batch_sizes) <= 6
    )
    totals = sum_vectors(
        docs_df,
        lambda batches: np.array([0, sum(batch.num_rows for batch in batches)]),
        2,
    )
    assert totals.tolist() == [0, 52]
