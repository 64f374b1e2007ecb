"""Vectorised upper bounds on one query's scores against a few thousand choices.

Matching blocks form a common subsequence, so the longest common subsequence (LCS) bounds every score.
It is computed with Hyyrö's bit-parallel recurrence, using one 64-bit lane per 64 characters of a choice.
For a choice that spans several lanes, the bound is the sum over its lanes.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from termlink.similarity.measures import SORTED, TEXT, WORD_SET, Measure

_LANE_BITS = 64
_ALL_BITS = np.uint64(2**_LANE_BITS - 1)

# Sliding-window bounds are quadratic in query length, so longer queries keep the looser bound.
_LONGEST_WINDOWED_QUERY = 512


def _apply_view(text: str, view: str) -> str:
    if view == TEXT:
        return text
    return " ".join(sorted(text.split() if view == SORTED else set(text.split())))


def _percent_scores(matched: np.ndarray, total_length: np.ndarray) -> np.ndarray:
    return np.rint(100 * (2 * matched / np.maximum(total_length, 1))).astype(np.intp)


def _advance_lcs_state(state: np.ndarray, positions: np.ndarray) -> None:
    """Update ``state`` in place for a character that occurs at ``positions``. Zero bits mark matched characters."""
    matches = state & positions
    carried = state + matches
    state ^= matches
    state |= carried


class _CharBitmasks:
    """Bitmasks of each character's positions in a list of strings."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts])
        lane_counts = self.lengths // _LANE_BITS + 1
        self._first_lane = np.cumsum(lane_counts) - lane_counts
        self._owner = np.repeat(np.arange(len(texts)), lane_counts)
        padded = "".join(
            text.ljust(count * _LANE_BITS, "\0")
            for text, count in zip(texts, lane_counts.tolist())
        )
        self._codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self._known = {}

    def compare(self, text: str) -> tuple[np.ndarray, np.ndarray | int]:
        """Return, per string, an upper bound on characters matched in ``text`` and the length of shared words."""
        state = np.full(len(self._owner), _ALL_BITS)
        for character in text:
            _advance_lcs_state(state, self._positions(character))
        return self._matched(state), 0

    def best_window(self, text: str, indices: np.ndarray) -> np.ndarray:
        """Return an upper bound on the partial ratio between ``text`` and each string at ``indices``."""
        bounds = np.full(len(indices), 100)
        lengths = self.lengths[indices]
        for slide, mask in (
            (self._along_text, lengths < len(text)),
            (self._along_strings, lengths >= len(text)),
        ):
            mask &= (lengths > 0) & (lengths < _LANE_BITS)
            if mask.any():
                lanes = self._first_lane[indices[mask]]
                positions = np.array(
                    [self._positions(character)[lanes] for character in text]
                )
                state, window_lengths = slide(positions, lengths[mask])
                total_length = np.minimum(lengths[mask], len(text)) + window_lengths
                bounds[mask] = _percent_scores(
                    np.bitwise_count(~state).astype(np.intp), total_length
                ).max(axis=0)
        return bounds

    @staticmethod
    def _along_text(
        positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCS state and window length for each (offset in the text, string)."""
        text_length = len(positions)
        state = np.full(positions.shape, _ALL_BITS)
        for step in range(lengths.max()):
            _advance_lcs_state(
                state[: text_length - step], positions[step:] * (step < lengths)
            )
        return state, np.minimum(lengths, text_length - np.arange(text_length)[:, None])

    @staticmethod
    def _along_strings(
        positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCS state and window length for each (offset in the string, string)."""
        text_length = len(positions)
        offsets = np.arange(lengths.max())[:, None]
        window_masks = np.uint64(2**text_length - 1) << offsets.astype(np.uint64)
        state = np.full((len(offsets), len(lengths)), _ALL_BITS)
        for char_mask in positions:
            _advance_lcs_state(state, char_mask & window_masks)
        return state, np.clip(lengths - offsets, 0, text_length)

    def _positions(self, character: str) -> np.ndarray:
        if character not in self._known:
            self._known[character] = np.packbits(
                self._codes == ord(character), bitorder="little"
            ).view("<u8")
        return self._known[character]

    def _matched(self, state: np.ndarray) -> np.ndarray:
        return np.bincount(self._owner, np.bitwise_count(~state)).astype(np.intp)


class _WordSetBitmasks(_CharBitmasks):
    """Bitmasks for the word-set view. Shared words count as fully matched and the rest are compared by LCS."""

    def __init__(self, texts: Sequence[str]):
        super().__init__(texts)
        word_masks = defaultdict(list)
        for text, lane in zip(texts, self._first_lane.tolist()):
            position = lane * _LANE_BITS
            for word in text.split():
                mask_with_space = 2 ** (len(word) + 1) - 1
                word_masks[word].append(
                    (
                        position // _LANE_BITS,
                        (mask_with_space << position % _LANE_BITS) % 2**_LANE_BITS,
                    )
                )
                position += len(word) + 1
        self._places = {
            word: np.array(masks, np.uint64).T for word, masks in word_masks.items()
        }

    def compare(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        shared_length = np.zeros_like(self.lengths)
        unshared_mask = np.full(len(self._owner), _ALL_BITS)
        state = unshared_mask.copy()
        for word in self._places.keys() & text.split():
            lanes, bits = self._places[word]
            unshared_mask[lanes] &= ~bits
            shared_length[self._owner[lanes]] += len(word) + 1
        for word in text.split():
            matchable_mask = unshared_mask.copy()
            if word in self._places:
                matchable_mask[self._places[word][0]] = 0
            for character in word + " ":
                _advance_lcs_state(state, self._positions(character) & matchable_mask)
        return shared_length + self._matched(state), np.maximum(shared_length - 1, 0)


class ScoreUpperBounds:
    """Upper bounds on scores against cleaned ``choices``, valid for scores of at least ``cutoff``."""

    def __init__(self, choices: Sequence[str], measure: Measure, cutoff: int):
        self._both_empty = measure.both_empty
        self._parts = [
            (part, np.array(part.scale)) for part in measure.parts_reaching(cutoff)
        ]
        self._lengths = np.array([len(choice) for choice in choices])
        self._lanes = {
            view: (_WordSetBitmasks if view == WORD_SET else _CharBitmasks)(
                [_apply_view(choice, view) for choice in choices]
            )
            for view in {part.view for part, _ in self._parts}
        }
        self.can_tighten = any(part.partial for part, _ in self._parts)

    def by_part(self, query: str) -> np.ndarray:
        """Return an upper bound for each (measure component, choice).

        An extra row holds the score from shared words alone, or from two empty strings.
        """
        upper_bounds = np.zeros((len(self._parts) + 1, len(self._lengths)), np.int8)
        if not query:
            upper_bounds[-1, self._lengths == 0] = self._both_empty
            return upper_bounds
        length_ratio = np.maximum(self._lengths, len(query)) / np.clip(
            self._lengths, 1, len(query)
        )
        stats_by_view = {}
        for part_bounds, (part, scale) in zip(upper_bounds, self._parts):
            in_range = (part.lengths[0] <= length_ratio) & (
                length_ratio <= part.lengths[1]
            )
            if not in_range.any():
                continue
            if part.view not in stats_by_view:
                stats_by_view[part.view] = self._compare(query, part.view)
            matched, shared_length, min_length, total_length = stats_by_view[part.view]
            # A window truncated at the end of the longer string can be as short as the match itself.
            part_bounds[:] = (
                scale[
                    _percent_scores(
                        matched, min_length + matched if part.partial else total_length
                    )
                ]
                * in_range
            )
            if part.view == WORD_SET and shared_length.any():
                overlap_score = (
                    100 * (shared_length > 0)
                    if part.partial
                    else _percent_scores(shared_length, shared_length + min_length)
                )
                upper_bounds[-1] = np.maximum(
                    upper_bounds[-1], scale[overlap_score] * in_range
                )
        return upper_bounds

    def tighten(self, query: str, upper_bounds: np.ndarray, floor: int) -> np.ndarray:
        """Refine partial components' bounds that reach ``floor`` with sliding windows; return each choice's bound."""
        for part_bounds, (part, scale) in zip(upper_bounds, self._parts):
            candidates = np.flatnonzero(part_bounds >= max(floor, 1))
            if (
                part.partial
                and len(candidates)
                and len(query) <= _LONGEST_WINDOWED_QUERY
            ):
                raw_bounds = self._lanes[part.view].best_window(
                    _apply_view(query, part.view), candidates
                )
                part_bounds[candidates] = np.minimum(
                    part_bounds[candidates], scale[raw_bounds]
                )
        return upper_bounds.max(axis=0)

    def _compare(
        self, query: str, view: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (maximum matched characters, shared-word length, shorter length, total length) per choice."""
        bitmasks = self._lanes[view]
        text = _apply_view(query, view)
        min_length = np.minimum(bitmasks.lengths, len(text))
        matched, shared_length = bitmasks.compare(text)
        return (
            np.minimum(matched, min_length),
            shared_length,
            min_length,
            bitmasks.lengths + len(text),
        )
