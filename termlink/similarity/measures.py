"""Similarity measures, declared as data so that joins can derive their bounds from them.

A measure's score is the maximum over its components. Each component compares one view of the two strings,
in full or against the best window, and may be discounted or limited to a range of length ratios.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import cached_property

from termlink.similarity.kernel import partial_ratio, percent_score, ratio

# Views: the string itself, its sorted words, and its distinct words with the shared ones first.
TEXT = "text"
SORTED = "sorted"
WORD_SET = "word_set"

# Cleaning modes: none; lower-case words only; lower-case words after removing code points 128 to 255.
RAW = "raw"
WORDS = "words"
WORDS_WITHOUT_LATIN1 = "words_without_latin1"


@dataclass(frozen=True)
class MeasureComponent:
    """A single comparison, applied when the length ratio (longer / shorter) is within ``lengths``."""

    view: str
    partial: bool = False
    discounts: tuple[float, ...] = ()
    lengths: tuple[float, float] = (1, math.inf)

    @cached_property
    def scale(self) -> tuple[int, ...]:
        """A lookup table of the discounted score for each raw score from 0 to 100."""
        return tuple(round(math.prod(self.discounts, start=raw)) for raw in range(101))

    def raw_cutoff(self, cutoff: int) -> int:
        """Return the lowest raw score that reaches ``cutoff`` after discounts, or 101 if none does."""
        return bisect_left(self.scale, cutoff)

    def raw_score(self, a: str, b: str, floor: int) -> int:
        """Return the undiscounted score of two non-empty strings."""
        scorer = partial_ratio if self.partial else ratio
        if self.view == TEXT:
            return scorer(a, b, floor)
        if self.view == SORTED:
            return scorer(
                " ".join(sorted(a.split())), " ".join(sorted(b.split())), floor
            )

        words_a, words_b = set(a.split()), set(b.split())
        shared = sorted(words_a & words_b)
        if shared and self.partial:
            return 100
        a = " ".join(shared + sorted(words_a - words_b))
        b = " ".join(shared + sorted(words_b - words_a))
        # The shared words are a prefix of both views, so their score can be computed from lengths alone.
        prefix_length = len(" ".join(shared))
        overlap_score = percent_score(
            prefix_length, prefix_length + min(len(a), len(b))
        )
        return max(overlap_score, scorer(a, b, max(floor, overlap_score + 1)))


@dataclass(frozen=True)
class Measure:
    """A similarity measure with scores from 0 to 100. It may be asymmetric, so pass the query first."""

    parts: tuple[MeasureComponent, ...]
    cleaning: str = WORDS_WITHOUT_LATIN1
    both_empty: int = 0

    def parts_reaching(self, cutoff: int) -> list[MeasureComponent]:
        """Return the components whose maximum discounted score is at least ``cutoff``."""
        return [part for part in self.parts if part.scale[-1] >= cutoff]

    def score(self, a: str, b: str, floor: int = 0) -> int:
        """Score two cleaned strings. The result is exact if it is at least ``floor``."""
        if not a or not b:
            return self.both_empty if a == b else 0
        length_ratio = max(len(a), len(b)) / min(len(a), len(b))
        best_score = 0
        for part in self.parts:
            if part.lengths[0] <= length_ratio <= part.lengths[1]:
                raw_floor = part.raw_cutoff(max(floor, best_score + 1))
                if raw_floor <= 100:
                    best_score = max(
                        best_score, part.scale[part.raw_score(a, b, raw_floor)]
                    )
        return best_score


# Length-ratio ranges for strings of similar, different and very different lengths.
_ALIKE = (1, math.nextafter(1.5, 0))
_UNLIKE = (1.5, 8)
_VERY_UNLIKE = (math.nextafter(8, math.inf), math.inf)

RATIO = Measure((MeasureComponent(TEXT),), RAW, both_empty=100)
PARTIAL_RATIO = Measure((MeasureComponent(TEXT, partial=True),), RAW, both_empty=100)
QUICK_RATIO = Measure((MeasureComponent(TEXT),))
QUICK_RATIO_UNICODE = replace(QUICK_RATIO, cleaning=WORDS)
TOKEN_SORT = Measure((MeasureComponent(SORTED),), both_empty=100)
PARTIAL_TOKEN_SORT = Measure((MeasureComponent(SORTED, partial=True),), both_empty=100)
TOKEN_SET = Measure((MeasureComponent(WORD_SET),))
PARTIAL_TOKEN_SET = Measure((MeasureComponent(WORD_SET, partial=True),))
LITE = Measure(
    (
        MeasureComponent(TEXT, lengths=(1, 1.5)),
        MeasureComponent(WORD_SET, discounts=(0.95,), lengths=(1, 1.5)),
    )
)
# Components most likely to score highest come first, so that later ones can terminate early.
WEIGHTED = Measure(
    (
        MeasureComponent(TEXT, lengths=_ALIKE),
        MeasureComponent(WORD_SET, discounts=(0.95,), lengths=_ALIKE),
        MeasureComponent(SORTED, discounts=(0.95,), lengths=_ALIKE),
        MeasureComponent(
            WORD_SET, partial=True, discounts=(0.95, 0.9), lengths=_UNLIKE
        ),
        MeasureComponent(TEXT, partial=True, discounts=(0.9,), lengths=_UNLIKE),
        MeasureComponent(SORTED, partial=True, discounts=(0.95, 0.9), lengths=_UNLIKE),
        MeasureComponent(
            WORD_SET, partial=True, discounts=(0.95, 0.6), lengths=_VERY_UNLIKE
        ),
        MeasureComponent(TEXT, partial=True, discounts=(0.6,), lengths=_VERY_UNLIKE),
        MeasureComponent(
            SORTED, partial=True, discounts=(0.95, 0.6), lengths=_VERY_UNLIKE
        ),
        MeasureComponent(TEXT, lengths=(1.5, math.inf)),
    )
)
WEIGHTED_UNICODE = replace(WEIGHTED, cleaning=WORDS)
