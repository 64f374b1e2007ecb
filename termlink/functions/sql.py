"""Helpers for embedding Python values in Spark expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(value: str) -> str:
    """Quote ``value`` as a SQL string literal, protected from escape processing and variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    """Format a short list of strings as a SQL array."""
    return f"CAST(array({', '.join(map(quote, values))}) AS array<string>)"


def array_literal(value: list, data_type: str) -> Column:
    """Encode a long list as a single constant-folded literal instead of one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def min_concept_id(column: str) -> str:
    """Return a SQL aggregate for the numerically lowest concept id. Ids have up to 18 digits and no leading zero."""
    return f"CAST(min(CAST({column} AS bigint)) AS string)"


def utc_date(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"
