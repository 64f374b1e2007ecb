"""Text tokenisation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation and stop words that carry no meaning in a product name.
_SEPARATORS = r"[\[\]()+&/\-|]| in | for | x "
_NUMBER = r"[0-9]+\.?,?[0-9]*"

# Token pattern for ingredient matching. Hyphens do not split tokens.
INGREDIENT_TOKEN = "[a-z0-9-]+"


def token_signature(text: Column | str) -> Column:
    """Build a key ignoring token order, duplicates and most punctuation: "zed 2.5% (gel)" -> "%,2.5,gel,zed"."""
    spaced = F.regexp_replace(F.regexp_replace(text, _SEPARATORS, " "), _NUMBER, " $0 ")
    return F.array_join(
        F.sort_array(F.array_distinct(F.array_remove(F.split(spaced, " "), ""))), ","
    )


def extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    """Return the distinct matches of ``pattern`` in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))


def strip_brackets(text: Column | str) -> Column:
    """Remove everything from the first "(" to the last ")" on each line."""
    return F.regexp_replace(text, r"\(.*\)", "")


def maximal_phrases(phrases: str) -> Column:
    """Drop phrases that are proper substrings of another phrase in the array."""
    return F.expr(
        f"filter({phrases}, p -> NOT exists({phrases}, q -> q != p AND contains(q, p)))"
    )
