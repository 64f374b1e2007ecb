import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from termlink.llm.language_model import ModelSettings, fit_language_model
from termlink.llm.log_bilinear import NOISE_GROUP_SIZE, LogBilinear, ModelShape
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_document_rows,
    generate_words,
    with_clashing_columns,
    words_of,
)

# Keep head_words far below the vocabulary size so that most words are looked up through the join.
SETTINGS = ModelSettings(
    shortlist=12, ending_classes=1, head_words=30, step_tokens=128, averagings=2
)
SHAPE = ModelShape(symbols=7, dimensions=3)


def generate_sentences(seed, count):
    rng = random.Random(seed)
    template = (
        ["The", "a"],
        ["cat", "dog", "owl"],
        ["sees", "bites"],
        ["fish.", "mice."],
    )
    return [rng.choice(choices) for _ in range(count) for choices in template]


TRAINING_ROWS = make_document_rows(
    [generate_sentences(n, 20) + generate_words(n, 4) for n in range(150)]
    + [generate_sentences("long", 5000)]
)


def tokenize_row(row):
    return [*words_of(ascii_lower((*row, None)[1])), None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(create_documents_df(spark, TRAINING_ROWS)), SETTINGS
    )


def reference_scores(parameters, contexts):
    input_embeddings, position_weights, output_embeddings, biases = np.split(
        parameters, [21, 39, 60]
    )
    return (
        input_embeddings.reshape(7, 3)[contexts].reshape(-1, 6)
        @ position_weights.reshape(6, 3)
        @ output_embeddings.reshape(7, 3).T
        + biases
    )


def test_log_bilinear_probabilities_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=67)
    prior = rng.normal(size=7)
    contexts = rng.integers(0, 7, (40, 2))
    targets = rng.integers(0, 7, 40)
    noise = rng.integers(0, 7, (2, 5))
    network = LogBilinear(SHAPE, parameters)
    row_indices = np.arange(40)

    exp_scores = np.exp(reference_scores(parameters, contexts))
    expected = exp_scores[row_indices, targets] / exp_scores.sum(axis=1)
    assert np.exp(network.log_probabilities(contexts, targets)) == pytest.approx(
        expected
    )

    def nce_loss(params):
        logits = reference_scores(params, contexts) - prior
        noise_logits = logits[
            row_indices[:, None], noise[row_indices // NOISE_GROUP_SIZE]
        ]
        return (
            np.logaddexp(0, -logits[row_indices, targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    numerical_gradient = [
        (nce_loss(parameters + step) - nce_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(67)
    ]
    assert network.contrastive_gradient(
        contexts, targets, noise, prior
    ) == pytest.approx(numerical_gradient, abs=1e-4)


def test_token_counts_and_base_scores_match_reference(spark, model):
    counts = Counter(token for row in TRAINING_ROWS for token in tokenize_row(row))
    rows = [*TRAINING_ROWS, (900, "unseen WORDS and the cat")]
    expected = []
    for row in rows:
        token_frequencies = [counts[token] for token in tokenize_row(row)]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_frequencies
        )
        expected.append(
            (
                row[0],
                len(token_frequencies),
                np.count_nonzero(token_frequencies),
                round(base_score, 4),
            )
        )
    scored = model.score(with_clashing_columns(create_documents_df(spark, rows)))
    assert model.train_tokens == counts.total() and len(model.head.hashes) <= 30
    assert_same_rows(
        scored.selectExpr("doc_id", "n_tokens", "n_known", "round(base_score, 4)"),
        expected,
    )


def test_model_learns_word_order(spark, model):
    fluent = generate_sentences("unseen", 50)
    shuffled = random.Random(1).sample(fluent, len(fluent))
    fluent_row, shuffled_row = (
        model.score(
            create_documents_df(spark, [(1, " ".join(fluent)), (2, " ".join(shuffled))])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        shuffled_row.score < fluent_row.base_score < fluent_row.score
        and fluent_row.perplexity < 3
    )


def test_word_probabilities_sum_to_class_probability(spark, model):
    counts = Counter(
        token for row in TRAINING_ROWS for token in tokenize_row(row) if token
    )
    class_words = [word for word, _ in counts.most_common()[9:]]
    scores = model.score(
        create_documents_df(spark, list(enumerate([*class_words, "unseen"])))
    ).collect()

    network = LogBilinear(
        ModelShape(len(model.shares), SETTINGS.dimensions), model.parameters
    )
    symbols = [1, *range(2 + 9, len(model.shares))]
    single_symbol_log_probs = [
        network.log_probabilities(np.array([[0, 0], [0, s]]), np.array([s, 0])).sum()
        for s in symbols
    ]
    assert sum(10**row.score for row in scores) == pytest.approx(
        np.exp(single_symbol_log_probs).sum(), rel=1e-4
    )


def test_handles_empty_training_or_scoring_input(spark, model):
    assert model.score(create_documents_df(spark, [])).isEmpty()
    (row,) = (
        fit_language_model(create_documents_df(spark, []), SETTINGS)
        .score(create_documents_df(spark, [(1, "two words")]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -3 < row.score < 0
