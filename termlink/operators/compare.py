"""Schema and data comparison between two versions of a table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint, checkpoint_and_measure
from termlink.execution.parallel import group_after_shuffle
from termlink.functions.sql import string_array

_SIDES = ("left_rows", "right_rows")
_MASK_BITS = 63


@dataclass(frozen=True)
class Comparison:
    """A comparison result. ``differences`` has one row per flattened column, or is None if the schemas differ."""

    equal: bool
    differences: DataFrame | None


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into leaf columns, named by joining each field path with underscores."""
    return df.selectExpr(
        *(
            f"{'.'.join(map(_quote_identifier, path))} AS {_quote_identifier('_'.join(path))}"
            for path in _iter_leaf_paths(df.schema)
        )
    )


def schemas_match(
    left: StructType, right: StructType, check_nullability: bool = False
) -> bool:
    """Return whether column names, order, types and, optionally, nullability match."""
    if check_nullability and [field.nullable for field in left] != [
        field.nullable for field in right
    ]:
        return False
    return left.simpleString() == right.simpleString()


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    distinct: bool = False,
    check_nullability: bool = False,
) -> Comparison:
    """Match rows on ``key`` using null-safe equality, and count the pairs that differ in each column.

    As in a full outer join, duplicate keys produce every combination of rows, and unmatched rows are paired
    with nulls. With ``distinct``, duplicate rows within a table count once.

    Values are compared directly, never by hash, and map entry order is ignored.
    One scan of each table handles every key whose rows are all identical; a second runs only if other
    keys remain. Their pairs are counted by multiplying group sizes and never materialised, so the cost of
    a hot key is linear in its row count.
    """
    if not schemas_match(left.schema, right.schema, check_nullability):
        return Comparison(equal=False, differences=None)
    left = flatten_structs(left)
    right = flatten_structs(right)
    original_names = left.columns
    columns = [f"c{n}" for n in range(len(original_names))]
    keys = [columns[original_names.index(name)] for name in key]
    combined = (
        left.selectExpr("*", "1L", "0L")
        .union(right.selectExpr("*", "0L", "1L"))
        .toDF(*columns, *_SIDES)
    )
    combined = combined.select(
        *(
            _to_comparable(F.col(field.name), field.dataType).alias(field.name)
            for field in combined.schema
        )
    )
    count_aggs = [
        F.expr(f"{'max' if distinct else 'sum'}({side}) AS {side}") for side in _SIDES
    ]

    counts, multi_version_keys = _count_single_version_keys(
        _count_versions(combined, columns, keys, count_aggs), columns, keys
    )
    if multi_version_keys.measured["row_count"]:
        versions = (
            multi_version_keys.restrict(combined, keys)
            .groupBy(*columns)
            .agg(*count_aggs)
        )
        counts = counts.unionByName(
            _count_differing_pairs(versions, columns, keys), allowMissingColumns=True
        )
    zero_counts = left.sparkSession.range(
        len(original_names), numPartitions=1
    ).selectExpr("id AS column_no", "0L AS partnered")
    differences, metrics = checkpoint_and_measure(
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("partnered", "unpartnered", *_SIDES)
            )
        )
        .selectExpr(
            f"{string_array(original_names)}[int(column_no)] AS column_name",
            "partnered + unpartnered AS differing_pairs",
            "partnered AS differing_partnered",
            *_SIDES,
        ),
        equal="bool_and(differing_pairs = 0 AND left_rows = right_rows)",
    )
    return Comparison(metrics["equal"], differences)


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays, because Spark cannot order maps."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(_to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_comparable(element, data_type.elementType)
        )
    fields = (
        _to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _count_versions(
    combined: DataFrame, columns: list[str], keys: list[str], count_aggs: list[Column]
) -> DataFrame:
    """Return each distinct row's key, its count on each side and bitmasks of its non-null columns (``filled_<n>``).

    Non-key string columns are packed into one string to reduce shuffle size. The encoding is null flags
    followed by length-prefixed values, so distinct rows cannot collide.
    """
    string_columns = [
        column
        for column, data_type in combined.dtypes
        if data_type == "string" and column not in keys
    ]
    other_columns = [column for column in columns if column not in string_columns]
    not_null_flags = (
        F.expr(f"if({column} IS NULL, '0', '1')") for column in string_columns
    )
    prefixed_values = (
        F.expr(f"concat(octet_length({column}), ':', {column})")
        for column in string_columns
    )
    packed = combined.select(
        *other_columns,
        F.concat_ws("", *not_null_flags, *prefixed_values).alias("texts"),
        *_SIDES,
    )

    not_null_checks = (
        (
            f"substr(texts, {string_columns.index(column) + 1}, 1) = '1'"
            if column in string_columns
            else f"{column} IS NOT NULL"
        )
        for column in columns
    )
    masks = (
        " | ".join(f"if({check}, {1 << bit}L, 0L)" for bit, check in enumerate(checks))
        + f" AS filled_{n}"
        for n, checks in enumerate(batched(not_null_checks, _MASK_BITS))
    )
    return (
        group_after_shuffle(packed, *other_columns, "texts")
        .agg(*count_aggs)
        .selectExpr(*keys, *_SIDES, *masks)
    )


def _count_single_version_keys(
    versions: DataFrame, columns: list[str], keys: list[str]
) -> tuple[DataFrame, Lookup]:
    """Return per-column counts for keys with a single row version, and a lookup of the remaining keys."""
    unmatched_rows_sql = (
        "if(least(left_rows, right_rows) = 0, left_rows + right_rows, 0)"
    )
    unmatched_sums = (
        f"sum(bit_get(filled_{n // _MASK_BITS}, {n % _MASK_BITS}) * {unmatched_rows_sql})"
        for n in range(len(columns))
    )
    summary = checkpoint(
        versions.groupBy(*keys)
        .agg(
            *_sum_columns(_SIDES),
            F.expr("count(1) > 1 AS contested"),
            *(
                F.expr(f"bit_or({mask}) AS {mask}")
                for mask in versions.columns
                if mask.startswith("filled_")
            ),
        )
        .groupBy(
            "contested",
            *(F.expr(f"if(contested, {key}, NULL) AS {key}") for key in keys),
        )
        .agg(
            *_sum_columns(_SIDES), F.expr(f"array({', '.join(unmatched_sums)}) AS lone")
        )
    )
    counts = summary.filter("NOT contested").selectExpr(
        *_SIDES, "posexplode(lone) AS (column_no, unpartnered)"
    )
    return counts, Lookup(summary.filter("contested").select(*keys))


def _count_differing_pairs(
    versions: DataFrame, columns: list[str], keys: list[str]
) -> DataFrame:
    """Count differing pairs per key and column by subtracting the equal pairs from the total."""
    value_columns = [f"value_{n}" for n in range(len(columns))]
    value_exprs = (
        F.expr(f"if(column_no = {n}, {column}, NULL) AS value_{n}")
        for n, column in enumerate(columns)
    )
    not_null_sql = " OR ".join(f"{column} IS NOT NULL" for column in value_columns)
    pair_count_sql = "sum(left_rows) * sum(right_rows)"
    return (
        versions.selectExpr(
            "*", f"explode(sequence(0, {len(columns) - 1})) AS column_no"
        )
        .groupBy(*keys, "column_no", *value_exprs)
        .agg(*_sum_columns(_SIDES))
        .groupBy(*keys, "column_no")
        .agg(
            F.expr(f"{pair_count_sql} - sum(left_rows * right_rows) AS partnered"),
            F.expr(
                f"if({pair_count_sql} = 0, sum(if({not_null_sql}, left_rows + right_rows, 0)), 0) AS unpartnered"
            ),
            *_sum_columns(_SIDES),
        )
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
