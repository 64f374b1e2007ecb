"""Safety checks that block a text from matching entirely, or from matching a dangerously similar product.

Each pairwise check encodes a string as a bitmask, stored as a struct of as many integers as its rules need. Joins
compute the masks once per string and compare integers instead of evaluating every pattern on every pair.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from termlink.functions.patterns import unicode_boundaries
from termlink.functions.sql import quote
from termlink.rules import Rules

_BITS_PER_WORD = 63


def is_blocked(text: str, rules: Rules) -> Column:
    """Check whether the text matches a blocklist pattern."""
    return F.expr(
        " OR ".join(
            ["false", *(_rlike_sql(text, pattern) for pattern in rules.blocked)]
        )
    )


def qualifier_mask(text: str, rules: Rules) -> Column:
    """Return a bitmask of the essential qualifiers present in the text."""
    return _bit_mask(
        [f"contains({text}, {quote(qualifier)})" for qualifier in rules.qualifiers]
    )


def confusable_term_mask(text: str, rules: Rules) -> Column:
    """Return a bitmask of the confusable terms present in the text, with one bit per side of each pair."""
    return _bit_mask(
        [_rlike_sql(text, pattern) for pair in rules.confusable for pattern in pair]
    )


def excluded_term_mask(text: str, rules: Rules) -> Column:
    """Return the ``confusable_term_mask`` bits that must be unset in any candidate match for this text."""
    return _bit_mask(
        [
            _rlike_sql(text, pattern)
            for pair in rules.confusable
            for pattern in reversed(pair)
        ]
    )


def confusable(left: str, right: str, rules: Rules) -> Column:
    """Check whether the two texts contain opposite terms of a confusable pair, such as vial and ampoule."""
    return has_term_conflict(
        confusable_term_mask(left, rules), excluded_term_mask(right, rules), rules
    )


def has_term_conflict(term_mask: Column, excluded_mask: Column, rules: Rules) -> Column:
    """Check whether one text's ``confusable_term_mask`` overlaps another's ``excluded_term_mask``."""
    fields = (
        f"bits_{offset}" for offset in _word_bit_offsets(2 * len(rules.confusable))
    )
    return reduce(
        or_,
        (term_mask[field].bitwiseAND(excluded_mask[field]) != 0 for field in fields),
    )


def qualifier_differs(left: str, right: str, rules: Rules) -> Column:
    """Check whether an essential qualifier, such as "sugar free", appears in only one of the texts."""
    return qualifier_mask(left, rules) != qualifier_mask(right, rules)


def _rlike_sql(text: str, pattern: str) -> str:
    return f"{text} RLIKE {quote(unicode_boundaries(pattern))}"


def _bit_mask(conditions: Sequence[str]) -> Column:
    def pack_word(offset: int) -> Column:
        bit_conditions = enumerate(conditions[offset : offset + _BITS_PER_WORD])
        return F.expr(
            " | ".join(
                [
                    "0L",
                    *(
                        f"if({condition}, {1 << bit}L, 0L)"
                        for bit, condition in bit_conditions
                    ),
                ]
            )
        )

    return F.struct(
        *(
            pack_word(offset).alias(f"bits_{offset}")
            for offset in _word_bit_offsets(len(conditions))
        )
    )


def _word_bit_offsets(num_bits: int) -> range:
    return range(0, max(num_bits, 1), _BITS_PER_WORD)
