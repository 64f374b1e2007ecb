"""Detect licences by normalising and hashing texts, then joining them to the digests of known licences.

Only exact matches of the normalised text count. Since notices are usually embedded in larger documents,
each paragraph and line is also looked up separately. Licences with modified clauses, or that are only
mentioned within a sentence, do not match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlink.execution.joins import left_merge_join
from termlink.llm.documents import DOC_ID, TEXT, TEXT_KEY, build_lookup, with_row_ids
from termlink.llm.license_texts import EQUIVALENT_SPELLINGS, standard_texts

SCOPES = ("text", "paragraph", "line")
# Ordered from least to most restrictive; a document gets the most restrictive category among its licences.
CATEGORIES = ("permissive", "copyleft", "restricted")

_LINE_PADDING = r"[^\p{L}\p{N}\n(©]*+"
# Require a copyright symbol or year to avoid matching wrapped lines that start with "copyright notice".
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:©|\(c\)|\d{4}|[<\[](?:year|yyyy))|©|\(c\)[ \t]*+\d{4})[^\n]*+"
_RIGHTS_RESERVED = rf"\n{_LINE_PADDING}all rights reserved{_LINE_PADDING}(?=\n)"
_LIST_MARK = r"\(?[1-9][.)](?=[ \t]++\p{L})"
_IGNORED = (
    rf"\n{_LINE_PADDING}(?:{_COPYRIGHT}(?:{_RIGHTS_RESERVED}(?=\s*+\S))?|{_LIST_MARK})"
)


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the default catalogue (``license_id``, ``category``, ``text``). Append rows to detect other licences."""
    return spark.createDataFrame(
        pa.table(list(zip(*standard_texts())), ["license_id", "category", "text"])
    )


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return the sorted ``license_ids``, strictest ``category`` and widest ``scope`` for each input row.

    A full-text match suppresses paragraph and line matches. Unmatched documents, including null and empty
    ones, get an empty ID list and a null category and scope. Catalogue entries with a null ID or without
    any letters or digits are ignored; one text may map to several IDs. Empty input yields empty output.
    """
    digests = known_licenses.select(
        _digest(_normalise_lines(F.col("text"))).alias("digest"),
        "license_id",
        "category",
    )
    catalogue = build_lookup(
        digests.filter("license_id IS NOT NULL")
        .filter(F.col("digest") != _digest(F.lit("")))
        .distinct()
    )

    doc_digests = with_row_ids(
        _compute_part_digests(docs.selectExpr(DOC_ID, TEXT_KEY, TEXT))
    )
    matches = catalogue.join(
        doc_digests.selectExpr("row_id", "inline(parts)"), ["digest"]
    )
    matches_by_row = matches.groupBy("row_id").agg(
        F.min("scope_no").alias("widest"),
        F.collect_set(F.struct("scope_no", "license_id", "category")).alias("found"),
    )
    reported_matches = F.expr(
        "filter(found, match -> widest > 0 OR match.scope_no = 0)"
    )

    def rank_category(category: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(CATEGORIES)), category).alias("rank"),
            category.alias("name"),
        )

    return left_merge_join(doc_digests.drop("parts"), matches_by_row, "row_id").select(
        "doc_id",
        F.coalesce(
            F.sort_array(F.array_distinct(reported_matches["license_id"])), F.array()
        ).alias("license_ids"),
        F.array_max(F.transform(reported_matches["category"], rank_category))[
            "name"
        ].alias("category"),
        F.get(F.lit(list(SCOPES)), "widest").alias("scope"),
        "text_key",
    )


def _compute_part_digests(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``parts``: digests of the full text, and of its paragraphs and lines if it has several."""
    lines = F.col("lines")

    def hash_parts(scope: str, parts: Column) -> Column:
        scope_no = F.lit(SCOPES.index(scope)).alias("scope_no")
        return F.transform(
            parts, lambda part: F.struct(scope_no, _digest(part).alias("digest"))
        )

    def split_distinct(separator: str) -> Column:
        return F.when(
            lines.contains(separator), F.array_distinct(F.split(lines, separator))
        ).otherwise(F.array())

    part_digests = F.concat(
        hash_parts("text", F.array(lines)),
        hash_parts("paragraph", split_distinct("\f")),
        hash_parts("line", split_distinct("\n")),
    )
    normalised = texts.select(
        "doc_id", "text_key", _normalise_lines(F.col("text")).alias("lines")
    )
    return normalised.select("doc_id", "text_key", part_digests.alias("parts"))


def _normalise_lines(text: Column) -> Column:
    """Reduce text to lowercase letters and digits, removing copyright lines and list numbering.

    Line feeds are preserved, and each blank line is marked with a form feed.
    """
    lines = F.concat(F.lit("\n"), F.lower(text))
    for old, new in (("\r\n", "\n"), ("\r", "\n"), ("&", "and")):
        lines = F.replace(lines, F.lit(old), F.lit(new))
    marked = F.regexp_replace(lines, r"\n[ \t]*+(?=\n)", "\n\f")
    stripped = F.regexp_replace(
        F.regexp_replace(marked, _IGNORED, "\n"), r"[^\p{L}\p{N}\n\f]++", ""
    )
    return F.btrim(stripped, F.lit("\n\f"))


def _digest(lines: Column) -> Column:
    """Remove line breaks, normalise spellings and return the first 128 bits of the SHA-256 hash."""
    spellings = (
        (old.replace(" ", ""), new.replace(" ", ""))
        for old, new in EQUIVALENT_SPELLINGS.items()
    )
    for old, new in (("\n", ""), ("\f", ""), *spellings):
        lines = F.replace(lines, F.lit(old), F.lit(new))
    return F.unhex(F.left(F.sha2(lines, 256), F.lit(32)))
