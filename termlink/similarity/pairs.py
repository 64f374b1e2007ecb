"""Similarity scoring for pairs of text columns in the same row."""

import math
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from termlink.functions.patterns import WORD_CHARACTERS
from termlink.similarity.measures import (
    RAW,
    SORTED,
    TEXT,
    WORDS_WITHOUT_LATIN1,
    Measure,
)


def clean_text(text: Column | str, measure: Measure) -> Column:
    """Apply the measure's cleaning rules to a text column."""
    if measure.cleaning == RAW:
        return F.col(text) if isinstance(text, str) else text
    if measure.cleaning == WORDS_WITHOUT_LATIN1:
        text = F.regexp_replace(text, r"[\x80-\xff]", "")
    return F.trim(F.lower(F.regexp_replace(text, f"[^{WORD_CHARACTERS}]", " ")))


def canonicalize_text(text: Column | str, measure: Measure) -> Column:
    """Clean the text, then sort and deduplicate its words where doing so cannot change the score."""
    cleaned = clean_text(text, measure)
    views = {part.view for part in measure.parts}
    if (
        measure.cleaning == RAW
        or TEXT in views
        or any(part.lengths != (1, math.inf) for part in measure.parts)
    ):
        return cleaned
    words = F.sort_array(F.array_remove(F.split(cleaned, " "), ""))
    return F.array_join(words if SORTED in views else F.array_distinct(words), " ")


def score(query: Column | str, choice: Column | str, measure: Measure) -> Column:
    """Return the similarity of two text columns, from 0 to 100. Null inputs score 0."""
    return score_cleaned(
        clean_text(query, measure), clean_text(choice, measure), measure
    )


def score_cleaned(
    query: Column | str, choice: Column | str, measure: Measure, min_score: int = 0
) -> Column:
    """Like ``score``, but for already cleaned text. Only scores of at least ``min_score`` are exact."""

    def score_pairs(pairs: set[tuple]) -> dict[tuple, int]:
        return {pair: measure.score(*pair, min_score) for pair in pairs}

    return _score_distinct_rows(score_pairs, query, choice)


def score_for_best(
    query: Column | str, choice: Column | str, measure: Measure
) -> Column:
    """Like ``score``, but exact only for each query's top choices. Others may be underestimated to save work."""

    def score_pairs(rows: set[tuple]) -> dict[tuple, int]:
        scores, best_scores = {}, defaultdict(int)
        # Score choices with the fewest words absent from the query first, as they tend to raise the pruning threshold.
        for raw_query, a, b in sorted(
            rows, key=lambda row: len(set(row[2].split()).difference(row[1].split()))
        ):
            scores[raw_query, a, b] = measure.score(a, b, best_scores[raw_query])
            best_scores[raw_query] = max(
                best_scores[raw_query], scores[raw_query, a, b]
            )
        return scores

    return _score_distinct_rows(
        score_pairs, query, clean_text(query, measure), clean_text(choice, measure)
    )


def _score_distinct_rows(
    score_rows: Callable[[set[tuple]], dict[tuple, int]], *columns: Column | str
) -> Column:
    """Apply ``score_rows`` to the distinct rows of each Arrow batch. Rows containing a null score 0."""

    @F.arrow_udf(IntegerType())
    def similarity(*batch: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in batch)))
        scores = score_rows({row for row in rows if None not in row})
        return pa.array([scores.get(row, 0) for row in rows], pa.int32())

    # Mark the UDF nondeterministic so the optimizer does not inline it into score filters and evaluate it twice.
    return similarity.asNondeterministic()(*columns)
