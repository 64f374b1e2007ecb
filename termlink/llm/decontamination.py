"""Detects benchmark contamination with a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, 2006).

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains
enough of that set must contain one of its rarest shingles (the prefix), so only prefixes are joined.
Documents are scanned twice and never shuffled: once to count the benchmark's shingles, and once to extract
the context around each candidate prefix shingle. Candidates are verified by comparing the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, left_merge_join
from termlink.llm.batches import to_list_array, map_batches, concat_ranges
from termlink.llm.documents import (
    DOC_ID,
    TEXT,
    TEXT_KEY,
    build_lookup,
    with_row_ids,
    drop_rejected,
)
from termlink.llm.words import ALPHANUMERIC, TokenisedTexts

_FILTER_BITS_PER_SHINGLE = 4096
_MAX_FILTER_BITS = 1 << 28
_PROBE_SCHEMA = (
    "struct<shingle: long, position: long, context_start: long, context: array<binary>>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for detecting benchmark text in a document.

    Each item yields sliding windows of ``window`` words, or one window if it is shorter. A document span of equal
    length is a hit if at least the ``containment`` fraction of the window's shingles match at the same offsets;
    1 requires an exact match. A document is contaminated if hits cover at least ``hit_percent`` of its words.
    """

    window: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_percent: float = 5

    def __post_init__(self):
        if not 0 < self.containment <= 1 or not 1 <= self.shingle_words <= self.window:
            raise ValueError(
                "Containment must be above 0 and at most 1, and a shingle must fit in a window"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``hits`` (word ranges), ``item_ids`` and ``contaminated`` for each input row.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lower-cased. Null text in either input is treated as empty. ``item_ids`` is deduplicated, and
    items with a null id can produce hits but are not listed. If ``items`` is empty, there are no hits.
    """
    prefix_index = _build_prefix_index(
        docs.selectExpr(TEXT), _build_item_windows(items, settings), settings
    )
    doc_probes = with_row_ids(
        _build_probes(
            docs.selectExpr(DOC_ID, TEXT_KEY, TEXT),
            _ShingleFilter(prefix_index.rows),
            settings,
        )
    )

    candidates = prefix_index.probe(
        doc_probes.selectExpr("row_id", "n_words", "inline(probes)"), ["shingle"]
    )
    spans = candidates.selectExpr(
        "*", "position - offset AS start", "position - offset + size(words) AS end"
    )
    valid_spans = spans.filter(
        "size(words) <= n_words AND start >= context_start AND end <= n_words"
    )
    match_sql = "slice(context, CAST(start - context_start AS int) + n, width) = slice(words, n, width)"
    hits = valid_spans.filter(
        f"size(filter(sequence(1, size(words) - width + 1), n -> {match_sql})) >= required"
    )
    hits_by_row = hits.groupBy("row_id").agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS hits"),
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
    )

    covered_words_sql = (
        "aggregate(hits, struct(0L AS total, 0L AS reached), (seen, hit) -> struct("
        "seen.total + greatest(hit.end - greatest(hit.start, seen.reached), 0) AS total, "
        "greatest(hit.end, seen.reached) AS reached), seen -> seen.total)"
    )
    return (
        left_merge_join(doc_probes.drop("probes"), hits_by_row, "row_id")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hits", "item_ids")}
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "n_words",
            f"{covered_words_sql} AS n_hit",
            "hits",
            "item_ids",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {settings.hit_percent} * n_words"),
        )
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    return drop_rejected(
        docs, find_contamination(docs, items, settings).filter("contaminated")
    )


class _ShingleFilter:
    """A broadcast single-hash Bloom filter of at most 32 MiB, with no false negatives and few false positives."""

    def __init__(self, shingles: DataFrame):
        counts_by_width = dict(shingles.groupBy("width").count().collect())
        self._widths = sorted(counts_by_width)
        target_bits = max(sum(counts_by_width.values()), 1) * _FILTER_BITS_PER_SHINGLE
        self._mask = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS) - 1
        nonzero_blocks = (
            shingles.groupBy(F.expr(f"shiftright(shingle & {self._mask}, 6) AS index"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(shingle & 63 AS int))) AS bits"))
            .toArrow()
        )
        bits = np.zeros((self._mask + 1) // 64, np.uint64)
        bits[nonzero_blocks["index"].to_numpy()] = (
            nonzero_blocks["bits"].to_numpy().view(np.uint64)
        )
        self._bits = shingles.sparkSession.sparkContext.broadcast(bits)

    def passing(
        self, words: TokenisedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hashes, start positions and widths of shingles that pass the filter, in at least one chunk."""
        yield np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        for width in self._widths:
            starts = words.window_starts(width)
            shingles = words.window_hashes(width, seed=width)[starts]
            matches = np.flatnonzero(
                (self._bits.value[(shingles & self._mask) >> 6] >> (shingles & 63)) & 1
            )
            yield shingles[matches], starts[matches], np.full(len(matches), width)


def _build_item_windows(items: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return each item's distinct windows, with their ``words`` and their ``shingles`` of ``width`` words."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = TokenisedTexts(batch["text"], ALPHANUMERIC, lower=True)
        is_short = (words.counts > 0) & (words.counts < settings.window)
        starts = np.concatenate(
            [words.window_starts(settings.window), words.offsets[:-1][is_short]]
        )
        item_indices = words.text_numbers[starts]
        lengths = np.minimum(words.counts[item_indices], settings.window)
        widths = np.minimum(lengths, settings.shingle_words)
        counts = lengths - widths + 1
        positions = concat_ranges(starts, counts)
        shingle_widths = np.repeat(widths, counts)
        shingles = np.empty(len(positions), np.uint64)
        for width in np.unique(widths):
            width_mask = shingle_widths == width
            shingles[width_mask] = words.window_hashes(width, seed=width)[
                positions[width_mask]
            ]
        return {
            "item_id": batch["item_id"].take(item_indices),
            "words": to_list_array(
                words.strings.take(concat_ranges(starts, lengths)), lengths
            ),
            "width": widths,
            "shingles": to_list_array(shingles, counts),
        }

    item_texts = items.selectExpr("CAST(item_id AS string) AS item_id", TEXT)
    schema = "item_id string, words array<binary>, width int, shingles array<long>"
    return with_row_ids(
        map_batches(
            item_texts, extract_windows, schema, batch_bytes=256 * 1024
        ).distinct()
    )


def _build_prefix_index(
    texts: DataFrame, windows: DataFrame, settings: OverlapSettings
) -> Lookup:
    """Build a lookup with one row per window and prefix shingle, choosing the shingles least frequent in the corpus."""
    window_shingles = windows.selectExpr(
        "row_id", "width", "posexplode(shingles) AS (offset, shingle)"
    )
    shingle_filter = _ShingleFilter(window_shingles)

    def count_shingles(batch: pa.RecordBatch) -> dict:
        chunks = shingle_filter.passing(
            TokenisedTexts(batch["text"], ALPHANUMERIC, lower=True)
        )
        shingles, counts = np.unique(
            np.concatenate([hashes for hashes, _, _ in chunks]), return_counts=True
        )
        return {"shingle": shingles, "uses": counts}

    frequencies = (
        map_batches(texts, count_shingles, "shingle long, uses long")
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    ranked_shingles = (
        build_lookup(frequencies)
        .join(window_shingles, ["shingle"], "left")
        .groupBy("row_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coalesce(uses, 0) AS uses, shingle, offset))) AS by_rarity"
            )
        )
    )
    min_matches = F.expr(
        f"greatest(CAST(ceil(size(shingles) * {settings.containment}D - 1e-9) AS int), 1)"
    )
    windows_with_threshold = left_merge_join(
        windows, ranked_shingles, "row_id"
    ).withColumn("required", min_matches)
    prefix_sql = "inline(slice(by_rarity, 1, size(shingles) - required + 1))"
    return build_lookup(
        windows_with_threshold.selectExpr(
            "item_id", "words", "width", "required", prefix_sql
        ).drop("uses")
    )


def _build_probes(
    texts: DataFrame, prefix_filter: _ShingleFilter, settings: OverlapSettings
) -> DataFrame:
    """Return each document's candidate prefix shingles, with enough context to cover any window containing them."""

    def extract_probes(batch: pa.RecordBatch) -> dict:
        words = TokenisedTexts(batch["text"], ALPHANUMERIC, lower=True)
        shingles, positions, widths = map(
            np.concatenate, zip(*prefix_filter.passing(words))
        )
        order = np.argsort(positions, kind="stable")
        shingles = shingles[order]
        positions = positions[order]
        widths = widths[order]
        # A shingle shorter than shingle_words covers an entire item, so it needs no surrounding context.
        margins = np.where(
            widths == settings.shingle_words, settings.window - widths, 0
        )
        doc_indices = words.text_numbers[positions]
        doc_starts = words.offsets[doc_indices]
        starts = np.maximum(positions - margins, doc_starts)
        lengths = (
            np.minimum(positions + widths + margins, words.offsets[doc_indices + 1])
            - starts
        )
        contexts = to_list_array(
            words.strings.take(concat_ranges(starts, lengths)), lengths
        )
        probes = pa.StructArray.from_arrays(
            [
                shingles.view(np.int64),
                positions - doc_starts,
                starts - doc_starts,
                contexts,
            ],
            ["shingle", "position", "context_start", "context"],
        )
        return {
            "n_words": words.counts,
            "probes": to_list_array(probes, words.count_by_text(positions)),
        }

    return map_batches(
        texts,
        extract_probes,
        f"doc_id long, text_key long, n_words long, probes array<{_PROBE_SCHEMA}>",
    )
