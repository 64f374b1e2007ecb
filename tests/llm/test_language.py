from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termlink.llm.language import (
    LanguageSettings,
    fit_language_identifier,
    ngram_counts,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)

SETTINGS = LanguageSettings(feature_bits=14, sample_size=240)


def make_examples(seed, n_examples, n_words):
    langs = [*SYLLABLES, "en", "en"]
    return [
        (n, " ".join(generate_words(f"{seed}{n}", n_words, langs[n % 5])), langs[n % 5])
        for n in range(n_examples)
    ]


TRAINING_ROWS = make_examples("short", 200, 1) + make_examples("long", 200, 30)


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(1, None, "xx"), (2, "123", "xx"), (3, "no label"), (None,)]
    return fit_language_identifier(
        with_clashing_columns(create_documents_df(spark, TRAINING_ROWS + ignored_rows)),
        SETTINGS,
    )


def test_ngram_counts_match_reference():
    texts = ["Abab é😀", None, "", "aaaaa"]
    row_indices, _, counts = ngram_counts(
        pa.array(texts), LanguageSettings(feature_bits=30)
    )
    for n, padded in enumerate(f" {(text or '').lower()} " for text in texts):
        expected_counts = Counter(
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        )
        assert sorted(counts[row_indices == n]) == sorted(expected_counts.values())


def test_idf_uses_full_training_set(model):
    feature_indices = ngram_counts(
        pa.array([text for _, text, _ in TRAINING_ROWS]), SETTINGS
    ).columns
    doc_frequencies = np.bincount(feature_indices, minlength=len(model.idf))
    assert model.idf == pytest.approx(
        1 + np.log((1 + len(TRAINING_ROWS)) / (1 + doc_frequencies)), rel=1e-5
    )


def test_predictions_on_unseen_texts_are_accurate_and_calibrated(spark, model):
    rows = make_examples("unseen", 500, 2)
    predictions = {
        row.doc_id: row
        for row in model.predict(
            create_documents_df(spark, [row[:2] for row in rows])
        ).collect()
    }
    accuracy = np.mean(
        [predictions[doc_id].lang_pred == lang for doc_id, _, lang in rows]
    )
    assert accuracy > 0.97
    assert np.mean([row.score for row in predictions.values()]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_l1_penalty_produces_sparse_weights(spark, model):
    sparse_model = fit_language_identifier(
        create_documents_df(spark, TRAINING_ROWS),
        LanguageSettings(feature_bits=14, epochs=1, l1=0.5),
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_predict_handles_edge_case_rows_and_uses_full_text(spark, model):
    french_with_english_prefix = " ".join(
        generate_words(1, 2000, "en") + generate_words(2, 30_000, "fr")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "einschung"),
        (4, french_with_english_prefix),
        (4, french_with_english_prefix),
    ]
    predictions = model.predict(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    assert model.languages == ("de", "en", "fr")
    assert_same_rows(
        [row[:2] for row in predictions],
        zip([1, 2, 3, None, 4, 4], ["und"] * 3 + ["de", "fr", "fr"]),
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1
        for row in predictions
    )


def test_handles_empty_input_and_single_language(spark, model):
    docs = create_documents_df(spark, [(1, "text", "en")])
    assert_same_rows(
        fit_language_identifier(create_documents_df(spark, []), SETTINGS).predict(docs),
        [(1, "und", 0.0)],
    )
    assert_same_rows(
        fit_language_identifier(docs, SETTINGS).predict(docs), [(1, "en", 1.0)]
    )
    assert model.predict(create_documents_df(spark, [])).isEmpty()
