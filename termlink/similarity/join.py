"""Similarity join for any measure and cutoff."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from termlink.execution.parallel import run_concurrently, repartition_by_row_count
from termlink.similarity.index import SimilarityIndex, can_index
from termlink.similarity.measures import Measure
from termlink.similarity.nearest import NearestNeighbours

# Takes distinct query rows and their text column. Joins them to each choice that reaches the cutoff, adding ``score``.
Search = Callable[[DataFrame, str], DataFrame]


def prepare_search(
    choices: DataFrame,
    column: str,
    measure: Measure,
    cutoff: int,
    approximate: bool = False,
) -> Search:
    """Build a reusable search function over distinct ``choices``. Results are exact unless ``approximate`` is set."""
    if can_index(measure, cutoff):
        return SimilarityIndex(
            choices, column, measure, cutoff, approximate=approximate
        ).search
    return partial(NearestNeighbours(choices, column, measure).search, cutoff=cutoff)


def similarity_join(
    queries: DataFrame,
    query_col: str,
    choices: DataFrame,
    choice_col: str,
    measure: Measure,
    cutoff: int,
    approximate: bool = False,
) -> DataFrame:
    """Return all distinct pairs of ``query_col`` and ``choice_col`` values with a ``score`` of at least ``cutoff``."""
    distinct_queries, search = run_concurrently(
        queries.sparkSession,
        lambda: repartition_by_row_count(
            queries.select(query_col).distinct(), query_col
        ),
        lambda: prepare_search(
            repartition_by_row_count(choices.select(choice_col).distinct(), choice_col),
            choice_col,
            measure,
            cutoff,
            approximate,
        ),
    )
    return search(distinct_queries, query_col)
