"""Recompression (Jeż, 2016): merge runs and pairs of symbols into new symbols, level by level.

A symbol's id is a hash of its parts, so ids are consistent across tasks without a shared dictionary.

Merge order is determined by word boundaries (``seams``). A boundary's priority is a hash of its two adjacent
words, and it is merged only when no neighbouring boundary has a lower priority. A span whose two outer
boundaries have higher priorities than all inner ones is therefore compressed independently of its context.
Its symbol is called *sealed*: identical passages have the same sealed symbols between their first and last words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from termlink.llm.batches import concat_ranges
from termlink.llm.words import TokenisedTexts, combine_hashes

_TEXT_END = np.iinfo(np.uint32).max


class SymbolLevel(NamedTuple):
    """Texts encoded as symbols at one recompression level.

    Symbol ``i`` starts at word ``bounds[i]`` and has boundary priorities ``seams[i]`` and ``seams[i + 1]``.
    """

    names: np.ndarray
    bounds: np.ndarray
    seams: np.ndarray


def window_symbols(words: TokenisedTexts, window_size: int) -> np.ndarray:
    """Return the id of the longest sealed symbol inside each window of ``words.window_starts(window_size)``.

    Ties resolve to the rightmost symbol, and windows with no multi-word symbol fall back to a single word.
    The result depends only on the window's words, so identical windows get the same id.
    """
    max_length = window_size - 2
    empty = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    symbol_ids, starts, lengths = map(
        np.concatenate, zip(empty, *sealed_symbols(words, max_length))
    )

    # best[i] indexes the top-ranked symbol within ``length`` words from word i. ``ranked`` is in ascending rank order.
    best = np.arange(len(words))
    ranked = [words.hashes]
    for length in range(2, max_length + 1):
        best = np.maximum(best[:-1], best[1:])
        indices = np.flatnonzero(lengths == length)
        indices = indices[np.argsort(starts[indices], kind="stable")]
        best[starts[indices]] = sum(map(len, ranked)) + np.arange(len(indices))
        ranked.append(symbol_ids[indices])
    return np.concatenate(ranked)[
        best[words.window_starts(window_size) + (window_size > 1)]
    ]


def sealed_symbols(
    words: TokenisedTexts, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, start positions and lengths of sealed symbols of 2 to ``max_length`` words, level by level."""
    priorities = np.empty(len(words) + 1, np.uint32)
    left, right = words.hashes[:-1], words.hashes[1:]
    priorities[1:-1] = np.where(
        left == right, 0, (combine_hashes(left, right) >> 33) + 1
    )
    priorities[words.offsets] = _TEXT_END
    level = SymbolLevel(words.hashes, np.arange(len(words) + 1), priorities)

    # Each sealed span has fewer than ``max_length`` inner boundaries, and every level merges at least one that remains.
    for _ in range(max_length - 1):
        for find_spans in (_find_runs, _find_pairs):
            starts, ends, symbol_ids = find_spans(level)
            lengths = level.bounds[ends] - level.bounds[starts]
            is_sealed = level.seams[starts + 1] < np.minimum(
                level.seams[starts], level.seams[ends]
            )
            emit_mask = is_sealed & (lengths <= max_length)
            yield symbol_ids[emit_mask], level.bounds[starts[emit_mask]], lengths[
                emit_mask
            ]
            level = _replace_spans(level, starts, ends, symbol_ids)


def _find_runs(level: SymbolLevel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find maximal runs of a repeated symbol with no lower-priority boundary at either end."""
    is_repeat = np.concatenate([[False], level.names[1:] == level.names[:-1], [False]])
    is_repeat[1:-1] &= level.seams[1:-1] != _TEXT_END
    transitions = np.flatnonzero(is_repeat[1:] != is_repeat[:-1])
    starts = transitions[::2]
    ends = transitions[1::2] + 1
    can_merge = level.seams[starts + 1] <= np.minimum(
        level.seams[starts], level.seams[ends]
    )
    starts, ends = starts[can_merge], ends[can_merge]
    return (
        starts,
        ends,
        combine_hashes(level.names[starts], (ends - starts).astype(np.uint64)),
    )


def _find_pairs(level: SymbolLevel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find adjacent symbol pairs whose boundary priority is a local minimum. These pairs never overlap."""
    inner = level.seams[1:-1]
    starts = np.flatnonzero((inner < level.seams[:-2]) & (inner <= level.seams[2:]))
    return (
        starts,
        starts + 2,
        combine_hashes(level.names[starts], level.names[starts + 1]),
    )


def _replace_spans(
    level: SymbolLevel, starts: np.ndarray, ends: np.ndarray, symbol_ids: np.ndarray
) -> SymbolLevel:
    if not len(starts):
        return level
    keep_mask = np.ones(len(level.seams), np.bool_)
    keep_mask[concat_ranges(starts + 1, ends - starts - 1)] = False
    keep_indices = np.flatnonzero(keep_mask)
    updated_ids = level.names.copy()
    updated_ids[starts] = symbol_ids
    return SymbolLevel(
        updated_ids[keep_indices[:-1]],
        level.bounds[keep_indices],
        level.seams[keep_indices],
    )
