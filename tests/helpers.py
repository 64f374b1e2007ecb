from collections import Counter

from pyspark.sql import DataFrame


def collect_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of hashable tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if hasattr(result, "column_names"):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))
    unexpected = sorted(actual - expected, key=str)[:5]
    missing = sorted(expected - actual, key=str)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 10) if isinstance(value, float) else value
