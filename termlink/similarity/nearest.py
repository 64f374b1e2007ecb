"""Exact nearest-neighbour search at any similarity score.

Queries are deduplicated by their canonical form under the measure. A query with a close match gets its best
choice from the similarity index, by an equi-join. Only the rest are scanned, since below the index's cutoff no
join key can exclude a pair, except a length band when the measure limits the length ratio.

For the scan, Spark partitions both sides into cells of bounded size. Within a cell, each query visits choices in
descending order of upper bound and stops once none can improve the result, so only a few are scored. A cell
emits only its best matches; other pairs are never materialised as rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import (
    Lookup,
    add_salt_cells,
    null_safe_join,
    salt_hot_keys,
)
from termlink.execution.lineage import checkpoint, checkpoint_and_count
from termlink.execution.parallel import (
    locked_cached_property,
    meanwhile,
    repartition_by_row_count,
    get_task_count,
)
from termlink.similarity.bounds import ScoreUpperBounds
from termlink.similarity.index import SimilarityIndex, can_index
from termlink.similarity.measures import RAW, Measure
from termlink.similarity.pairs import canonicalize_text

CELL_ROWS_SETTING = "spark.termlink.cellRows"
DEFAULT_CELL_ROWS = 4096
_MIN_QUERIES_PER_CELL = 32
# Cost per query varies by key, so each key is split finely enough to distribute over several tasks and limit skew.
_KEYED_CELLS_PER_TASK = 4
_INDEX_CUTOFFS = range(86, 101)
_BAND_RATIO = 1.2

# A matcher takes a cell's queries and choices as (text, cleaned text) and yields (query index, choice index, score).
_Texts = list[tuple[str, str]]
_ScoredPairs = Iterator[tuple[int, int, int]]


class _Side(NamedTuple):
    """One side of a join: checkpointed rows of (``within`` columns, text, cleaned, row)."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "_Side":
        # Filter after the checkpoint so Spark cannot push the predicate and its text transformations into the scan.
        checkpointed, row_count = checkpoint_and_count(df)
        return cls(checkpointed.filter("text IS NOT NULL"), row_count)


class NearestNeighbours:
    """Nearest-neighbour search over choices that are distinct in ``column``, cleaned and counted once for reuse.

    Rows are compared only if their ``within`` columns match, using null-safe equality. Queries must be
    distinct in the same way as choices. Other columns from both sides are passed through to the results.
    """

    def __init__(
        self,
        choices: DataFrame,
        column: str,
        measure: Measure,
        within: Sequence[str] = (),
    ):
        self._column = column
        self._measure = measure
        self._within = list(within)
        self._cell_rows = int(
            choices.sparkSession.conf.get(CELL_ROWS_SETTING, str(DEFAULT_CELL_ROWS))
        )
        self._choices = self._prepare(
            choices, column, canonicalize_text(column, measure)
        )

    @locked_cached_property
    def index(self) -> SimilarityIndex | None:
        """An index of the cleaned choices at the lowest practical cutoff, or None if the measure is not indexable."""
        raw_measure = replace(self._measure, cleaning=RAW)
        if cutoff := next(
            filter(partial(can_index, raw_measure), _INDEX_CUTOFFS), None
        ):
            return SimilarityIndex(
                self._choices.rows.drop("text"),
                "cleaned",
                raw_measure,
                cutoff,
                self._within,
            )
        return None

    def search(self, queries: DataFrame, column: str, cutoff: int) -> DataFrame:
        """Return every pair with a ``score`` of at least ``cutoff``."""
        return self._scan(
            self._prepare(queries, column, canonicalize_text(column, self._measure)),
            None,
            cutoff,
        )

    def top(
        self, queries: DataFrame, column: str, k: int, cutoff: int = 0
    ) -> DataFrame:
        """Return each query's top ``k`` choices that reach ``cutoff``, with ``score`` and rank (``place``).

        Ties are broken by choice value in ascending order.
        """
        join_keys = [*self._within, "_form"]
        # Few queries have several close matches, so the index would rarely resolve a query when k > 1.
        with meanwhile(queries.sparkSession, lambda: k == 1 and self.index):
            keyed_queries, query_count = checkpoint_and_count(
                queries.withColumn("_form", canonicalize_text(column, self._measure))
            )
        forms = keyed_queries.filter("_form IS NOT NULL").select(*join_keys)
        index_results = []
        if k == 1 and self.index:
            forms = repartition_by_row_count(forms, "_form", rows=query_count)
            index_matches = self.index.search(forms.distinct(), "_form").select(
                *join_keys, "row.*", "score"
            )
            index_results = [checkpoint(index_matches)]
            forms = null_safe_join(
                forms,
                index_results[0].select(*join_keys).hint("merge"),
                join_keys,
                "left_anti",
            )
        scan_matches = self._scan(
            self._prepare(forms.distinct(), "_form", F.col("_form")), k, cutoff
        )

        window_spec = (
            f"PARTITION BY {', '.join(join_keys)} ORDER BY score DESC, {self._column}"
        )
        ranked = reduce(DataFrame.union, index_results, scan_matches).selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS place"
        )
        top_matches = ranked.filter(f"place <= {k} AND score >= {cutoff}")
        return null_safe_join(keyed_queries, top_matches.hint("merge"), join_keys).drop(
            "_form"
        )

    def best(self, queries: DataFrame, column: str) -> DataFrame:
        """Return each query with its best choice and ``score``, both null if it has no choices."""
        matches = self.top(queries, column, k=1).drop("place")
        if self._choices.size and not self._within:
            return matches
        return null_safe_join(
            queries.filter(f"{column} IS NOT NULL"), matches, queries.columns, "left"
        )

    def fullest(self, cutoff: int) -> DataFrame:
        """Map each value to a ``canonical`` value: its longest match scoring at least ``cutoff``, or itself.

        Values with the same cleaned text have the same matches, so only the longest of them is searched.
        Candidates are processed in length tiers, longest first. A value is dropped from the search once it has
        a match or its own tier has been processed, so most values are compared with few of the candidates.
        """
        group_keys = [*self._within, "cleaned", "apart"]
        can_deduplicate_sql = (
            "cleaned != ''" if self._measure.score("a", "a") >= cutoff else "false"
        )
        values = self._choices.rows.selectExpr(
            "*", f"if({can_deduplicate_sql}, NULL, text) AS apart"
        )
        longest = values.groupBy(*group_keys).agg(
            F.expr("min_by(row, struct(-length(text), text)) AS row")
        )
        deduplicated = _Side.of(longest.selectExpr("*", f"row.{self._column} AS text"))
        matches = self._longest_partners(
            _Side(deduplicated.rows.drop("apart"), deduplicated.size), cutoff
        )
        canonical_lookup = null_safe_join(
            deduplicated.rows, matches, [*self._within, "text"]
        ).select(*group_keys, "canonical")
        return null_safe_join(values, canonical_lookup, group_keys).selectExpr(
            *self._within, f"text AS {self._column}", "canonical"
        )

    def _longest_partners(self, values: _Side, cutoff: int) -> DataFrame:
        keys = [*self._within, "text"]
        matcher = partial(_find_longest_matches, self._measure, cutoff)
        tiered, last_tier = self._length_tiers(values)
        unmatched = _Side(tiered, values.size)
        results = [tiered.selectExpr(*keys, "text AS partner")]
        for tier in range(last_tier + 1):
            candidates = (
                _Side.of(tiered.filter(f"tier = {tier}")) if last_tier else unmatched
            )
            pairs = self._in_cells(unmatched, candidates, self._within, matcher)
            pairs = pairs.selectExpr(
                *self._within, f"query.{self._column} AS text", f"choice.{self._column}"
            )
            if tier < last_tier:
                pairs = checkpoint(pairs)
                unmatched = _Side.of(
                    null_safe_join(
                        unmatched.rows.filter(f"tier > {tier}"),
                        pairs,
                        keys,
                        "left_anti",
                    )
                )
            results.append(pairs)
        return (
            reduce(DataFrame.union, results)
            .groupBy(*keys)
            .agg(
                F.expr(
                    "min_by(partner, struct(-length(partner), partner)) AS canonical"
                )
            )
        )

    def _length_tiers(self, values: _Side) -> tuple[DataFrame, int]:
        """Return the values with a ``tier`` column, and the last tier. Tiers start at about one cell and double."""
        df = values.rows
        if values.size <= self._cell_rows:
            return df.selectExpr("*", "0 AS tier"), 0
        df = df.selectExpr("*", "length(text) AS text_length")
        keys = [*self._within, "text_length"]
        window_spec = (
            f"PARTITION BY {', '.join(['0', *self._within])} ORDER BY text_length DESC"
        )
        longer_count_sql = f"sum(`count`) OVER ({window_spec}) - `count`"
        tier_sql = f"floor(log2(1 + ({longer_count_sql}) / {self._cell_rows})) AS tier"
        tier_lookup = Lookup(
            df.groupBy(*keys).count().selectExpr(*keys, tier_sql), last="max(tier)"
        )
        return (
            tier_lookup.join(df, keys, null_safe=True).drop("text_length"),
            tier_lookup.measured["last"],
        )

    def _prepare(self, df: DataFrame, column: str, cleaned: Column) -> _Side:
        row = F.struct(
            *(name for name in df.columns if name not in self._within)
        ).alias("row")
        return _Side.of(
            df.select(
                *self._within,
                F.expr(f"{column} AS text"),
                cleaned.alias("cleaned"),
                row,
            )
        )

    def _scan(self, queries: _Side, k: int | None, cutoff: int) -> DataFrame:
        choices, keys = self._choices, self._within
        max_ratio = max(
            (part.lengths[1] for part in self._measure.parts_reaching(cutoff)),
            default=1,
        )
        if cutoff > 0 and not math.isinf(max_ratio):
            band_sql = f"floor(log({_BAND_RATIO}D, greatest({{}}, 1)))".format
            band_range = f"{band_sql(f'floor(length(cleaned) / {max_ratio}D)')}, {band_sql(f'ceil(length(cleaned) * {max_ratio}D)')}"
            queries = _Side(
                queries.rows.selectExpr("*", f"{band_sql('length(cleaned)')} AS band"),
                queries.size,
            )
            choices = _Side(
                choices.rows.selectExpr(
                    "*", f"explode(sequence({band_range})) AS band"
                ),
                choices.size,
            )
            keys = [*keys, "band"]
        matches = self._in_cells(
            queries,
            choices,
            keys,
            partial(_find_top_k_matches, self._measure, max(cutoff, 0), k),
        )
        return matches.select(*self._within, "query.*", "choice.*", "score")

    def _in_cells(
        self,
        queries: _Side,
        choices: _Side,
        within: list[str],
        matcher: Callable[[_Texts, _Texts], _ScoredPairs],
    ) -> DataFrame:
        search_count = self._count_searches(queries, choices, within)
        task_count = get_task_count(queries.rows.sparkSession, search_count)
        cell_count = task_count * (_KEYED_CELLS_PER_TASK if within else 1)
        queries_per_cell = min(
            max(math.ceil(search_count / cell_count), _MIN_QUERIES_PER_CELL),
            self._cell_rows,
        )
        sides = queries.rows.withColumnRenamed(
            "row", "query"
        ), choices.rows.withColumnRenamed("row", "choice")
        if within:
            left, right = salt_hot_keys(
                *sides, within, queries_per_cell, self._cell_rows
            )
        else:
            salt_counts = math.ceil(queries.size / queries_per_cell), math.ceil(
                choices.size / self._cell_rows
            )
            left, right = add_salt_cells(
                *sides, *(max(count, 1) for count in salt_counts)
            )

        def search_cell(cell: pa.Table) -> pa.Table:
            return _select_cell_pairs(cell, within, matcher)

        cells = left.unionByName(right, allowMissingColumns=True)
        return (
            cells.selectExpr(
                "*",
                f"CAST(pmod(hash({', '.join(['0', *within])}) + cell, {task_count}) AS int) AS task",
            )
            .repartitionById(task_count, "task")
            .groupBy("task", "cell", *within)
            .applyInArrow(
                search_cell,
                cells.selectExpr(*within, "query", "choice", "0 AS score").schema,
            )
        )

    def _count_searches(self, queries: _Side, choices: _Side, within: list[str]) -> int:
        """Count (query, cell of choices) pairs, or return an upper bound if that requires no extra tasks."""
        spark = queries.rows.sparkSession
        max_searches = queries.size * math.ceil(choices.size / self._cell_rows)
        if not within or get_task_count(spark, max_searches) == get_task_count(spark):
            return max_searches
        sides = queries.rows.selectExpr(*within, "true AS asks").union(
            choices.rows.selectExpr(*within, "false")
        )
        searches_per_key = F.expr(
            f"count_if(asks) * ceil(count_if(NOT asks) / {self._cell_rows}) AS searches"
        )
        return (
            sides.groupBy(*within)
            .agg(searches_per_key)
            .selectExpr("coalesce(sum(searches), 0)")
            .first()[0]
        )


def _select_cell_pairs(
    cell: pa.Table, within: list[str], matcher: Callable[[_Texts, _Texts], _ScoredPairs]
) -> pa.Table:
    """Run ``matcher`` on one cell and return its matches as (``within`` columns, query, choice, score)."""
    query_rows, choice_rows = (
        cell.filter(cell[side].is_valid()) for side in ("query", "choice")
    )
    queries, choices = (
        list(zip(side["text"].to_pylist(), side["cleaned"].to_pylist()))
        for side in (query_rows, choice_rows)
    )
    matches = list(matcher(queries, choices)) if queries and choices else []
    query_indices, choice_indices, scores = np.array(matches, np.int32).reshape(-1, 3).T
    pairs = query_rows.select([*within, "query"]).take(query_indices)
    return pairs.append_column(
        "choice", choice_rows["choice"].take(choice_indices)
    ).append_column("score", pa.array(scores))


def _find_top_k_matches(
    measure: Measure, cutoff: int, k: int | None, queries: _Texts, choices: _Texts
) -> _ScoredPairs:
    sorted_indices = sorted(range(len(choices)), key=choices.__getitem__)
    cleaned = [choices[i][1] for i in sorted_indices]
    bounds = ScoreUpperBounds(cleaned, measure, cutoff)
    for query_index, (_, query) in enumerate(queries):
        bounds_by_part = bounds.by_part(query)
        upper_bounds = bounds_by_part.max(axis=0)
        top_k, floor, is_tightened = [], cutoff, not bounds.can_tighten
        while upper_bounds[i := int(upper_bounds.argmax())] >= floor and (
            len(top_k) != k or (-upper_bounds[i], i) < top_k[-1]
        ):
            upper_bounds[i] = -1
            if (score := measure.score(query, cleaned[i], floor)) >= floor:
                top_k = sorted([*top_k, (-score, i)])[:k]
                floor = -top_k[-1][0] if len(top_k) == k else cutoff
            if not is_tightened:
                # Tightening is expensive, so defer it until the most promising choice has set a score threshold.
                upper_bounds = np.minimum(
                    upper_bounds, bounds.tighten(query, bounds_by_part, floor)
                )
                is_tightened = True
        yield from (
            (query_index, sorted_indices[i], -negated_score)
            for negated_score, i in top_k
        )


def _find_longest_matches(
    measure: Measure, cutoff: int, queries: _Texts, choices: _Texts
) -> _ScoredPairs:
    sorted_choices = sorted(
        (-len(text), text, i) for i, (text, _) in enumerate(choices)
    )
    cleaned = [choices[i][1] for _, _, i in sorted_choices]
    bounds = ScoreUpperBounds(cleaned, measure, cutoff)
    for query_index, (text, query) in enumerate(queries):
        for i in np.flatnonzero(bounds.by_part(query).max(axis=0) >= cutoff).tolist():
            if sorted_choices[i] >= (-len(text), text):
                break
            if (score := measure.score(query, cleaned[i], cutoff)) >= cutoff:
                yield query_index, sorted_choices[i][2], score
                break
