import random
import re
from collections import Counter

import numpy as np
import pytest

from termlink.llm.quality import (
    estimate_beta_prior,
    filter_quality,
    evaluate_hosts,
    evaluate_quality,
    compute_text_measures,
)
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    generate_words,
    ngrams,
    with_clashing_columns,
    words_of,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", "\n", "é|"], k=size))
        for size in range(1, 60)
    ]
    rows = make_document_rows(
        [
            *random_texts,
            ["a"] * 5,
            ["a"] * 6,
            generate_words(1, 30_000) + generate_words(1, 9),
            "same\nsame\n \n \nsame\r",
        ]
    )
    evaluated = evaluate_quality(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        evaluated.select("doc_id", *METRIC_COLUMNS),
        [(row[0], *expected_metrics((*row, None)[1])) for row in rows],
    )


def test_drops_all_pages_from_low_quality_host_unless_host_is_small(spark, either_plan):
    def make_pages(host, n_passing, n_failing):
        return [
            (
                " ".join(generate_words(f"{host}{n}", 30 if n < n_passing else 3)),
                "en",
                host,
            )
            for n in range(n_passing + n_failing)
        ]

    baseline_pages = [
        page for n in range(30) for page in make_pages(f"usual{n}", 18, 2)
    ]
    all_pages = [
        *baseline_pages,
        *make_pages("spam", 10, 90),
        *make_pages("tiny", 1, 2),
        *make_pages(None, 2, 50),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [(n, *page) for n, page in enumerate(all_pages)])
    )
    filtered = filter_quality(docs)
    assert filtered.columns == docs.columns
    expected = {f"usual{n}": 18 for n in range(30)} | {"tiny": 1, None: 2}
    assert Counter(row.source for row in filtered.collect()) == expected


def test_evaluate_hosts_counts_failures_by_rule(spark):
    texts = [
        generate_words(1, 30),
        generate_words(2, 3),
        generate_words(3, 6) * 5,
        [f"{word}##" for word in generate_words(4, 30)],
    ]
    texts += [
        ["y" * 900, *generate_words(5, 12)],
        "\n".join([" ".join(generate_words(6, 60)), *["menu"] * 4]),
    ]
    evaluated = evaluate_quality(
        create_documents_df(
            spark,
            [(*row[:3], "host") for row in make_document_rows(texts)[: len(texts)]],
        )
    )
    (host,) = evaluate_hosts(evaluated).collect()
    assert (host.n_docs, host.n_failed, host.host_rejected) == (6, 5, True)
    assert host.n_too_short == host.n_repetitive == host.n_symbol_heavy == 1
    assert host.n_odd_word_length == host.n_duplicate_lines == 1


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    passing_rows = [
        (doc_id, " ".join(generate_words(n, 20)), None, None, None)
        for n, doc_id in enumerate([None, 1, 2])
    ]
    docs = create_documents_df(
        spark,
        [*passing_rows, passing_rows[2], (None, "short"), (1, "short"), (3, None)],
    )
    assert_same_rows(filter_quality(docs), [*passing_rows, passing_rows[2]])


def test_estimate_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 100_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    assert estimate_beta_prior(
        rates.mean(), rates.var(), (1 / sizes).mean()
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_input_returns_no_rows_and_metrics_use_no_python_udfs(spark):
    assert filter_quality(create_documents_df(spark, [])).isEmpty()
    assert not re.search(
        "Python|Pandas|InArrow",
        physical_plan(compute_text_measures(create_documents_df(spark, [(1, "a")]))),
    )
