"""Expressions for extracting, comparing and removing quantities in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number with its leading non-letter, followed by an optional unit. The quantifier is possessive so
# that a long list of numbers cannot overflow the stack.
QUANTITY = r"((?:[^a-zA-Z]\d?\.?\d+)++)\s?([a-zA-Z]*/?\.?[a-zA-Z]*-?%?\.?)"


def extract_numbers(text: str) -> Column:
    """Extract each sequence of digits and dots as a string, in order. A leading dot is prefixed with a zero."""
    matches = rf"regexp_extract_all({text}, r'\.?[0-9][0-9.]*', 0)"
    return F.expr(f"transform({matches}, n -> if(startswith(n, '.'), '0' || n, n))")


def extract_number_set(text: str) -> Column:
    """Return the sorted, distinct numbers in the text, suitable for use as a key."""
    return F.sort_array(F.array_distinct(extract_numbers(text)))


def numbers_agree(left: str, right: str) -> Column:
    """Check whether two texts have the same numbers, ignoring units, order and duplicates. "0.5" != "0.50"."""
    return extract_number_set(left) == extract_number_set(right)


def strip_quantities(text: Column | str) -> Column:
    """Remove every number along with its unit."""
    return F.regexp_replace(text, QUANTITY, "")
