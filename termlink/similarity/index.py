"""An exact similarity join for high cutoffs: an equi-join on groups of character counts, then verification.

1. Generate join keys. A pair that reaches the cutoff has at most *d* unmatched characters, so its bit-encoded
   character counts differ in at most *d* bits. At least one of *d* + 1 groups of those bits must therefore be
   equal, and each group is a join key (Norouzi, Punjani and Fleet, 2012). As *d* depends on a choice's length,
   the key also includes a length band. Pairs where one string contains all the other's words are joined on a
   whole word instead.
2. Prune. Inside the join, a ``Sketch`` of each string filters out most candidate pairs.
3. Score. The scoring kernel runs once per remaining pair.

No step drops a true match. Temporary columns are prefixed with ``a_`` for queries and ``b_`` for choices.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from termlink.execution.joins import Lookup
from termlink.similarity.measures import SORTED, TEXT, WORD_SET, Measure
from termlink.similarity.pairs import clean_text, score_cleaned
from termlink.similarity.sketch import (
    Sketch,
    bit_groups,
    max_difference_rate,
    char_counts_sql,
)

MIN_CUTOFF = 84

# The number of groups in each length band. Strings that need more go in a final band with a single key.
_BAND_GROUPS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 17, 20, 24, 36)
# The false-negative rate an approximate index allows for pairs exactly at the cutoff.
_MISS_RATE_AT_CUTOFF = 0.04

# SQL templates for a string with the same characters and length as each view.
_VIEW_EXPRESSIONS = {
    TEXT: "{side}_clean",
    SORTED: "array_join(array_remove(split({side}_clean, ' '), ''), ' ')",
    WORD_SET: "array_join({side}_words, ' ')",
}


def can_index(measure: Measure, cutoff: int) -> bool:
    """Return whether pairs at this cutoff are guaranteed to have nearly the same characters or words."""
    return cutoff >= MIN_CUTOFF and not any(
        part.partial for part in measure.parts_reaching(cutoff)
    )


class SimilarityIndex:
    """An index on ``column`` over the distinct rows of ``choices``. Join keys are computed independently per row.

    Rows are compared only if their ``within`` columns are equal and non-null. An ``approximate`` index has
    fewer, more selective keys; it misses a few pairs near the cutoff, but none that scores 100.
    """

    def __init__(
        self,
        choices: DataFrame,
        column: str,
        measure: Measure,
        cutoff: int,
        within: Sequence[str] = (),
        approximate: bool = False,
    ):
        if not can_index(measure, cutoff):
            raise ValueError(
                f"A cutoff of {cutoff} is too low to index for this measure; use Neighbours"
            )
        approximate = approximate and cutoff < 100
        self._measure = measure
        self._cutoff = cutoff
        self._keys = [*within, "_group"]
        self._sketch = Sketch(measure, cutoff)
        self._columns = [name for name in choices.columns if name not in within]
        self._widest_ratio = 1 + max_difference_rate(min(cutoff, 100))
        # An approximate index only allows for the maximum distance between equal-length strings.
        self._rate = (self._widest_ratio - 1) * (
            (cutoff - 0.5) / 100 if approximate else 1
        )
        self._bands = _bands_by_distance(_MISS_RATE_AT_CUTOFF if approximate else 0)
        sketches = self._sketched(choices.distinct(), column, "b")
        self._postings = Lookup(
            sketches.selectExpr(
                "* EXCEPT (b_words)", f"{self._keys_of('b')} AS _group"
            ),
            "_group",
        )

    def search(self, queries: DataFrame, column: str, where: str = "true") -> DataFrame:
        """Return every distinct (query, choice) pair that reaches the cutoff, with its ``score``.

        ``where`` is a SQL predicate on the columns of both sides, applied before scoring. If the
        queries are partitioned by their text, no candidate pair is shuffled.
        """
        # Without the coalesce, Spark infers null checks on the sketch and recomputes it for each check in the scan.
        return (
            self.postings_met(queries, column)
            .filter(f"coalesce(({self._sketch.condition()}) AND ({where}), false)")
            .select(*queries.columns, *self._columns, "a_clean", "b_clean")
            .distinct()
            .withColumn(
                "score",
                score_cleaned("a_clean", "b_clean", self._measure, self._cutoff),
            )
            .filter(f"score >= {self._cutoff}")
            .drop("a_clean", "b_clean")
        )

    def postings_met(self, queries: DataFrame, column: str) -> DataFrame:
        """Return one row per join key shared by a query and a choice. The row count measures the join's cost."""
        probes = self._sketched(queries, column, "a").selectExpr(
            "*", f"explode({self._keys_of('a')}) AS _group"
        )
        return self._postings.probe(probes, self._keys)

    def _sketched(self, df: DataFrame, column: str, side: str) -> DataFrame:
        """Add columns for the cleaned text, its distinct words and its sketch."""
        return (
            df.withColumn(f"{side}_clean", clean_text(column, self._measure))
            .selectExpr(
                "*",
                f"array_distinct(array_remove(split({side}_clean, ' '), '')) AS {side}_words",
            )
            .selectExpr("*", *self._sketch.columns(side))
        )

    def _keys_of(self, side: str) -> str:
        views = sorted(
            {part.view for part in self._measure.parts_reaching(self._cutoff)} or {TEXT}
        )
        views_sql = ", ".join(
            _VIEW_EXPRESSIONS[view].format(side=side) for view in views
        )
        key_exprs = [
            f"flatten(transform(array_distinct(array({views_sql})), shown -> {self._group_keys(side)}))"
        ]
        if self._sketch.compares_word_sets:
            essential_word = (
                f"slice({self._sketch.essential_words(f'{side}_words')}, 1, 1)"
            )
            join_words = (
                f"if(size({essential_word}) > 0, {essential_word}, {side}_words)"
            )
            key_exprs.append(f"transform({join_words}, word -> hash(word, '{side}'))")
            key_exprs.append(
                f"transform({side}_words, word -> hash(word, '{'b' if side == 'a' else 'a'}'))"
            )
        return f"array_distinct(concat({', '.join(key_exprs)}))"

    def _group_keys(self, side: str) -> str:
        """Build SQL for the join keys of ``shown``. Choices use their own band; queries use all compatible bands."""
        masks = [mask for count in _BAND_GROUPS for mask in bit_groups(count)]
        word_indices = range(len(masks[0]))
        masks = [
            [*mask, mask_id]
            for mask_id, mask in enumerate([*masks, [0] * len(word_indices)])
        ]
        band_starts = list(accumulate((*_BAND_GROUPS, 1), initial=1))

        def band_start_sql(length: str, band_offset: int) -> str:
            starts_sql = ", ".join(
                str(band_starts[band + band_offset]) for band in self._bands
            )
            return f"array({starts_sql})[CAST(least({self._rate}D * {length}, {len(self._bands) - 1}) AS int)]"

        max_ratio = self._widest_ratio if side == "a" else 1
        start = band_start_sql(f"ceil(length(shown) / {max_ratio}D)", 0)
        end = band_start_sql(f"floor(length(shown) * {max_ratio}D)", 1)
        masks_sql = f"slice(from_json('{json.dumps(masks)}', 'array<array<bigint>>'), {start}, {end} - {start})"
        key_sql = f"hash(mask[{len(word_indices)}], {', '.join(f'counts[{i}] & mask[{i}]' for i in word_indices)})"
        counts_sql = f"array({', '.join(char_counts_sql('shown'))})"
        return f"transform(array({counts_sql}), counts -> transform({masks_sql}, mask -> {key_sql}))[0]"


def _bands_by_distance(max_miss_rate: float) -> list[int]:
    """For each Hamming distance, return the first band where P(all groups differ) is at most ``max_miss_rate``."""

    def has_enough_groups(groups: int, distance: int) -> bool:
        miss_count = sum(
            (-1) ** n * math.comb(groups, n) * (groups - n) ** distance
            for n in range(groups + 1)
        )
        return miss_count <= max_miss_rate * groups**distance

    bands, last_band = [], len(_BAND_GROUPS)
    while last_band not in bands:
        bands.append(
            next(
                (
                    band
                    for band, groups in enumerate(_BAND_GROUPS)
                    if has_enough_groups(groups, len(bands))
                ),
                last_band,
            )
        )
    return bands
