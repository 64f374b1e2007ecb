"""Vectorised banded alignment of sequence pairs, using the diagonal transition algorithm (Ukkonen, 1985)."""

import numpy as np

from termlink.llm.batches import counts_to_offsets

_COMPARISONS_PER_CHUNK = 1 << 20
_UNREACHED = -(1 << 40)


def banded_edit_distances(
    left: np.ndarray,
    left_counts: np.ndarray,
    right: np.ndarray,
    right_counts: np.ndarray,
    max_distances: np.ndarray,
) -> np.ndarray:
    """Return the exact edit distance of each pair, or -1 where it exceeds the pair's maximum distance.

    ``left`` and ``right`` hold concatenated sequences. After ``e`` edits only diagonals ``-e`` to ``e`` are
    reachable, and the wavefront stores the furthest position in the left sequence reached on each.
    Similar pairs are therefore cheap regardless of length, and memory use is one band per pair.
    """
    distances = np.full(len(max_distances), -1)
    left_starts = counts_to_offsets(left_counts)
    right_starts = counts_to_offsets(right_counts)
    target_diagonals = right_counts - left_counts
    active = np.flatnonzero(np.abs(target_diagonals) <= max_distances)
    wavefront = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        ends = np.minimum(
            left_counts[active, None], right_counts[active, None] - diagonals
        )
        wavefront = np.minimum(wavefront, ends)
        left_pos = left_starts[active, None] + wavefront
        right_pos = right_starts[active, None] + wavefront + diagonals
        match_lengths = _common_prefix_lengths(
            left, left_pos.ravel(), right, right_pos.ravel(), (ends - wavefront).ravel()
        )
        wavefront += match_lengths.reshape(wavefront.shape)

        target_pos = wavefront[
            np.arange(len(active)),
            np.clip(edits + target_diagonals[active], 0, 2 * edits),
        ]
        is_aligned = (np.abs(target_diagonals[active]) <= edits) & (
            target_pos == left_counts[active]
        )
        distances[active[is_aligned]] = edits
        still_active = ~is_aligned & (edits < max_distances[active])
        padded = np.pad(
            wavefront[still_active], ((0, 0), (2, 2)), constant_values=_UNREACHED
        )
        wavefront = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
        active, edits = active[still_active], edits + 1
    return distances


def _common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, up to ``max_lengths``, using increasing strides."""
    lengths = np.zeros(len(max_lengths), np.int64)
    if not len(left) or not len(right):
        return lengths
    active = np.flatnonzero(
        (max_lengths > 0)
        & (left.take(left_pos, mode="clip") == right.take(right_pos, mode="clip"))
    )
    stride = 1
    while len(active):
        stride = max(min(4 * stride, _COMPARISONS_PER_CHUNK // len(active)), 1)
        offsets = lengths[active, None] + np.arange(stride)
        left_values = left.take(left_pos[active, None] + offsets, mode="clip")
        right_values = right.take(right_pos[active, None] + offsets, mode="clip")
        matches = (left_values == right_values) & (offsets < max_lengths[active, None])
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
    return lengths
