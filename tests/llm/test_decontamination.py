import math
import random
import re

import pytest

from termlink.llm.decontamination import (
    OverlapSettings,
    decontaminate,
    find_contamination,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    apply_random_edits,
    create_documents_df,
    make_document_rows,
    generate_words,
    ngrams,
    with_clashing_columns,
)

QUESTION = generate_words("question", 30)
ANSWER = generate_words("answer", 13)
# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:] + ANSWER)),
    (10, " ".join(QUESTION[5:] + ANSWER)),
    (3, "Four WORDS, no more!"),
    (4, "lonely"),
    (5, "just two"),
    (6, "la " * 20),
    (7, None),
    (8, " ... "),
    (None, "an item without a name"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(rows, containment):
    tokenized_items = [(item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS]
    item_windows = {
        (item_id, window)
        for item_id, words in tokenized_items
        if words
        for window in ngrams(words, min(len(words), 13))
    }
    for doc_id, text, *_ in ((*row, None) for row in rows):
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in item_windows:
            shingle_size = min(len(window), 3)
            window_shingles, doc_shingles = ngrams(window, shingle_size), ngrams(
                words, shingle_size
            )
            for start in range(len(words) - len(window) + 1):
                overlap = sum(
                    shingle == doc_shingles[start + n]
                    for n, shingle in enumerate(window_shingles)
                )
                if overlap >= math.ceil(containment * len(window_shingles)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        non_null_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), non_null_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.fixture
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    excerpts = [QUESTION[rng.randint(0, 12) : rng.randint(15, 30)] for _ in range(20)]
    texts = [
        generate_words(n, n % 4) + excerpt + generate_words(n, n % 3)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [apply_random_edits(QUESTION + ANSWER, n, 3) for n in range(10)]
    texts += [
        ANSWER + generate_words(1, 247),
        ANSWER + generate_words(1, 248),
        generate_words(2, 5000) + QUESTION,
        ["la"] * 12,
        ["la"] * 40,
    ]
    texts += [
        "FOUR-words_no\nmore",
        "four words no",
        "just lonely two",
        "just two",
        "lonelyé",
    ]
    return make_document_rows(
        [
            *texts,
            "An item without a name.",
            QUESTION[::-1],
            QUESTION[:12],
            QUESTION[12:],
        ]
    )


def run_decontamination(docs, items, containment):
    result = find_contamination(docs, items, OverlapSettings(containment=containment))
    return result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_contamination_matches_brute_force(spark, rows, items, either_plan):
    assert_same_rows(
        run_decontamination(
            with_clashing_columns(create_documents_df(spark, rows)), items, 1.0
        ),
        expected_contamination(rows, 1),
    )


def test_prefix_filter_finds_all_partial_matches(spark, rows, items):
    assert_same_rows(
        run_decontamination(create_documents_df(spark, rows), items, 0.5),
        expected_contamination(rows, 0.5),
    )


def test_removes_only_contaminated_rows(spark, items):
    clean_rows = [
        (1, " ".join(ANSWER + generate_words(1, 30_000))),
        (2, None),
        (None, "clean"),
        (3, "clean"),
        (3, "clean"),
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*clean_rows, (3, "lonely"), (None, " ".join(QUESTION))]
        )
    )
    decontaminated = decontaminate(docs, items)
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean_rows)


def test_handles_empty_documents_or_benchmark(spark, items):
    assert decontaminate(create_documents_df(spark, []), items).isEmpty()
    assert_same_rows(
        run_decontamination(
            create_documents_df(spark, [(1, "lonely")]), items.limit(0), 1.0
        ),
        [(1, 1, 0, [], False)],
    )
