"""Ordered regex replacements that normalise hospital text to the dictionary's terminology."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from termlink.functions.patterns import unicode_boundaries, whole_word
from termlink.functions.sql import array_literal
from termlink.rules import StringPairs

# Two quantities separated by a hyphen.
_HYPHENATED_DOSES = (r"(\d+\s*[\w%]+)\s*-+\s*(\d+\s*\.*[\w%]+)", "$1/$2")


def apply_replacements(text: Column | str, replacements: StringPairs) -> Column:
    """Apply each (pattern, replacement) pair in order, to the output of the previous one."""
    text = F.col(text) if isinstance(text, str) else text
    for pattern, replacement in replacements:
        text = F.regexp_replace(text, unicode_boundaries(pattern), replacement)
    return text


def normalise_dose_separators(text: Column | str) -> Column:
    """Convert "4%-0.3%-0.6%" to "4%/0.3%/0.6%". Regex matches cannot overlap, so chained doses need two passes."""
    return apply_replacements(text, (_HYPHENATED_DOSES, _HYPHENATED_DOSES))


def rename_drugs(text: Column | str, name_changes: Iterable[Row]) -> Column:
    """Apply (old_name, new_name, whole_word) rows in the given order, so renames can chain.

    Folding over an array literal of rules keeps the plan size constant regardless of the rule count.
    Each rule's regex runs only on texts that contain its old name.
    """
    rules = [
        {
            "old": change.old_name,
            "pattern": _rename_pattern(change),
            "new": re.sub(r"([\\$])", r"\\\1", change.new_name),
        }
        for change in name_changes
        if change.old_name
    ]

    def apply(acc: Column, rule: Column) -> Column:
        renamed = F.regexp_replace(acc, rule["pattern"], rule["new"])
        return F.when(F.contains(acc, rule["old"]), renamed).otherwise(acc)

    return F.aggregate(
        array_literal(
            rules, "array<struct<old: string, pattern: string, new: string>>"
        ),
        text,
        apply,
    )


def _rename_pattern(change: Row) -> str:
    """Build a regex matching the old name except within the new name, to avoid corrupting up-to-date text."""
    old, new = change.old_name, change.new_name
    not_in_new_name = "".join(
        f"(?!(?<={re.escape(new[:start])}){re.escape(new[start:])})"
        for start in range(len(new))
        if new.startswith(old, start)
    )
    pattern = not_in_new_name + re.escape(old)
    return whole_word(pattern) if change.whole_word else pattern
