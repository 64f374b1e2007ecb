"""Compact integer sketches of strings that let a join cheaply prune pairs that cannot reach a score cutoff.

The two sides of the join are called "a" and "b". Each side has the columns ``<side>_clean``
and ``<side>_words`` (its distinct words), and the sketch columns use the same prefix.
"""

import math
from functools import cache

from termlink.functions.sql import string_array
from termlink.similarity.measures import WORD_SET, Measure

# Added to bounds so that floating-point error never prunes a valid pair.
_EPSILON = 1e-9

# Characters whose counts are compared: eight per 64-bit word, each count unary-encoded and capped at eight.
_CHAR_GROUPS = ("abcdefgh", "ijklmnop", "qrstuvwx", "yz012345", "6789")
# The same characters, in roughly descending order of frequency in medicine names.
_CHARS_BY_FREQUENCY = "etaoinsrlm0cdupg5b1fh2vyxz3k46w78j9q"


def max_difference_rate(cutoff: int) -> float:
    """Return the maximum ratio of unmatched characters to either string's length for a pair reaching ``cutoff``."""
    return 2 * (100.5 - cutoff) / (cutoff - 0.5) + _EPSILON


def char_counts_sql(text: str) -> list[str]:
    """Build SQL that packs character counts into 64-bit words. An unmatched character changes at most one bit."""
    count_sql = (
        f"least(octet_length({text}) - octet_length(replace({text}, letter)), 8)"
    )
    merge_sql = f"(bits, letter) -> (bits << 8) | ((1L << {count_sql}) - 1)"
    return [
        f"aggregate({string_array(chars)}, 0L, {merge_sql})" for chars in _CHAR_GROUPS
    ]


@cache
def bit_groups(count: int) -> list[list[int]]:
    """Split the ``char_counts_sql`` bits into ``count`` disjoint masks, in zigzag order to balance selectivity."""
    masks = [[0] * len(_CHAR_GROUPS) for _ in range(count)]
    for word_index, chars in enumerate(_CHAR_GROUPS):
        for byte_index, char in enumerate(reversed(chars)):
            cycle, offset = divmod(_CHARS_BY_FREQUENCY.index(char), count)
            for bit in range(8):
                masks[(bit + (~offset if cycle % 2 else offset)) % count][
                    word_index
                ] |= (1 << 8 * byte_index + bit)
    return [[bits - (bits >> 63 << 64) for bits in mask] for mask in masks]


class Sketch:
    """Join prefilter that bounds both ways in which a pair can reach the cutoff.

    Either the strings have nearly the same character counts or, for measures that compare
    word sets, one string's words are nearly a subset of the other's.
    """

    def __init__(self, measure: Measure, cutoff: int):
        parts = measure.parts_reaching(cutoff)
        self._unmatched_share = (100.5 - cutoff) / 100 + _EPSILON
        self._widest_ratio = (
            max((part.lengths[1] for part in parts), default=1) + _EPSILON
        )
        self._word_cutoff = min(
            (part.raw_cutoff(cutoff) for part in parts if part.view == WORD_SET),
            default=None,
        )

    @property
    def compares_word_sets(self) -> bool:
        return self._word_cutoff is not None

    def columns(self, side: str) -> list[str]:
        """Return the SQL expressions for one join side's sketch columns."""
        text, words = f"{side}_clean", f"{side}_words"
        # The slack is this string's contribution to the number of unmatched characters allowed for a pair.
        sketch = {
            "length": f"length({text})",
            "slack": f"length({text}) * {self._unmatched_share}D",
        }
        sketch |= {
            f"counts_{n}": counts for n, counts in enumerate(char_counts_sql(text))
        }
        if self.compares_word_sets:
            duplicate_word_chars = (
                f"length(replace({text}, ' ')) - length(array_join({words}, ''))"
            )
            sketch["slack"] += f" + {duplicate_word_chars}"
            sketch |= {
                "word_bits": _word_bitmask_sql(words),
                "essential_bits": _word_bitmask_sql(self.essential_words(words)),
            }
        return [f"{expr} AS {side}_{name}" for name, expr in sketch.items()]

    def condition(self) -> str:
        """Return a SQL predicate on both sides' sketches that holds for every pair that reaches the cutoff."""
        hamming_distance = " + ".join(
            f"bit_count(a_counts_{n} ^ b_counts_{n})" for n in range(len(_CHAR_GROUPS))
        )
        predicate = f"{hamming_distance} <= a_slack + b_slack"
        if self.compares_word_sets:
            predicate += " OR a_essential_bits & ~b_word_bits = 0 OR b_essential_bits & ~a_word_bits = 0"
        if math.isinf(self._widest_ratio):
            return predicate
        return f"greatest(a_length, b_length) <= {self._widest_ratio}D * least(a_length, b_length) AND ({predicate})"

    def essential_words(self, words: str) -> str:
        """Build SQL that selects the words too long to be missing from the other string in a containment match."""
        max_unmatched = f"{max_difference_rate(self._word_cutoff)}D * length(array_join({words}, ' '))"
        # The outer transform only binds ``spare``, so that it is not recomputed for every word.
        return f"transform(array({max_unmatched}), spare -> filter({words}, word -> length(word) + 1 > spare))[0]"


def _word_bitmask_sql(words: str) -> str:
    return f"aggregate({words}, 0L, (bits, word) -> bits | (1L << (hash(word) & 63)))"
