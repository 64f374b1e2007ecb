"""Extract strengths from text into the columns used by the parsed dictionary."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termlink.functions.quantities import QUANTITY
from termlink.functions.sql import array_literal
from termlink.operators.rule_tables import RuleTable

# Maps (value column, unit column) to its source (segment index, quantity index).
# Segment indexes are 0-based; quantity indexes are 1-based, with -1 meaning the last.
_SLOT_SOURCES = {
    ("svn", "svu"): (0, 1),
    ("svd", "sdu"): (2, -1),
    ("svn_2", "svu_2"): (0, 2),
    ("svd_2", "sdu_2"): (1, -1),
    ("svn_3", "svu_3"): (0, 3),
}
TEXT_SLOTS = tuple(slot for pair in _SLOT_SOURCES for slot in pair)

# A slash or a hyphenated name indicates multiple ingredients, and such text is not split. Otherwise split
# on "+" or, failing that, on " in " (inserting an empty segment) unless the text mentions a dose form.
_TEXT_SEGMENTS = r"""
    CASE WHEN match_text RLIKE '/|[a-z]{2}-+[a-z]{3}' THEN array(match_text)
    ELSE transform(
        CASE WHEN contains(match_text, '+') THEN split(match_text, r'\+')
             WHEN names_form THEN array(match_text)
             ELSE flatten(transform(split(match_text, r'\sin\s'), piece -> array(piece, '')))
        END,
        piece -> regexp_replace(piece, r'\d+\s*(rd|st|th|nd)', ''))
    END"""


def extract_strengths(texts: DataFrame, dose_forms: RuleTable) -> DataFrame:
    """Add the ``TEXT_SLOTS`` columns parsed from ``match_text``. Values are strings and units may be empty.

    If a quantity appears after segment 2, the text is treated as unparseable and all these columns are null.
    """

    def contains_dose_form(flag_column: str, rule_batch: list[Row]) -> Column:
        forms = array_literal([row.form for row in rule_batch], "array<string>")
        return F.col(flag_column) | F.exists(
            forms, lambda form: F.contains("match_text", form)
        )

    slot_exprs = [
        f"if(understood, try_element_at(get({array_column}, {segment_index}), {quantity_index}), NULL) AS {slot}"
        for pair, (segment_index, quantity_index) in _SLOT_SOURCES.items()
        for slot, array_column in zip(pair, ("numbers", "units"))
    ]
    return (
        dose_forms.apply(
            texts.selectExpr("*", "false AS names_form"),
            "names_form",
            contains_dose_form,
        )
        .withColumn("pieces", F.expr(_TEXT_SEGMENTS))
        .withColumns(
            {"numbers": _extract_quantity_group(1), "units": _extract_quantity_group(2)}
        )
        .withColumn(
            "understood", F.expr("size(flatten(slice(numbers, 4, size(numbers)))) = 0")
        )
        .selectExpr(*texts.columns, *slot_exprs)
    )


def _extract_quantity_group(group: int) -> Column:
    """Extract a regex group from each segment's first three quantities, removing separators and outer whitespace."""
    captures_sql = f"slice(regexp_extract_all(piece, r'{QUANTITY}', {group}), 1, 3)"
    clean_sql = r"regexp_replace(translate(capture, '()/-', ''), r'(?U)^\s+|\s+\z', '')"
    return F.expr(
        f"transform(pieces, piece -> transform({captures_sql}, capture -> {clean_sql}))"
    )
