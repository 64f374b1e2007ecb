"""Join helpers that broadcast based on measured size and otherwise salt hot keys."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from termlink.execution.lineage import checkpoint, checkpoint_and_measure

BROADCAST_BYTES_SETTING = "spark.termlink.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.termlink.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 4_000_000

# The size that Lookup computes for a row with two numeric columns.
_BITMAP_ROW_BYTES = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Hash join (inner, left, semi or anti) with null-safe equality, keeping one copy of the join keys."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in renamed.items()
    )
    return left.join(right.withColumnsRenamed(renamed), F.expr(condition), how).drop(
        *renamed.values()
    )


def left_merge_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join two tables that each have one row per key and grow with the data.

    Forces a sort-merge join, which reuses their partitioning and avoids a broadcast based on a size estimate.
    """
    return left.join(right.hint("merge"), key, "left")


class Lookup:
    """A lookup table that is checkpointed and measured once, then joined to larger tables.

    If it fits within ``spark.termlink.broadcastBytes`` it is broadcast, so the larger side is not shuffled
    and its skew does not matter. Otherwise both sides are shuffled with their hot keys salted.
    Additional SQL ``aggregates`` are evaluated in the same pass and stored in ``measured``.

    ``explode`` names an array column to explode; it is checkpointed unexploded.
    ``max_bytes`` lowers the broadcast threshold for this table.
    """

    def __init__(
        self,
        df: DataFrame,
        explode: str | None = None,
        max_bytes: int | None = None,
        **aggregates: str,
    ):
        row_bytes = " + ".join(
            [
                "32L",
                *(
                    _field_size_sql(field)
                    for field in df.schema
                    if field.name != explode
                ),
            ]
        )
        fanout = f"size({explode})" if explode else "1"
        rows, self.measured = checkpoint_and_measure(
            df,
            row_count="count(1)",
            byte_count=f"coalesce(sum({fanout} * ({row_bytes})), 0)",
            **aggregates,
        )
        self.rows = (
            rows.withColumn(explode, F.explode_outer(explode)) if explode else rows
        )
        configured_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self._limit = (
            configured_limit if max_bytes is None else min(configured_limit, max_bytes)
        )
        self.small = self.measured["byte_count"] <= self._limit

    def view(self, *columns: str) -> "Lookup":
        """Return a copy of the lookup projected to ``columns``, which may be aliased with ``AS``."""
        projected = copy(self)
        projected.rows = self.rows.selectExpr(*columns)
        return projected

    @property
    def hinted(self) -> DataFrame:
        """The rows with a broadcast hint if they fit within the threshold, or a merge hint otherwise."""
        return self.rows.hint("broadcast" if self.small else "merge")

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
        costly: bool = False,
    ) -> DataFrame:
        """Join ``df`` (the left side) to a lookup with few rows per key.

        Detecting hot keys takes an extra pass. Set ``costly`` to checkpoint an expensive ``df`` before that pass.
        """
        right, keys = self.hinted, list(keys)
        if not self.small:
            df, right = salt_hot_keys(
                checkpoint(df) if costly else df,
                self.rows,
                keys,
                _get_hot_key_threshold(df),
            )
            right, keys = right.hint("merge"), [*keys, "cell"]
        joined = (
            null_safe_join(df, right, keys, how)
            if null_safe
            else df.join(right, keys, how)
        )
        return joined if self.small else joined.drop("cell")

    def annotate(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Null-safe left join for a ``facts`` table that has many rows per key and is too large to shuffle.

        If the full lookup is too large to broadcast, its most frequent keys are still broadcast. Only rows
        with less frequent keys are shuffled, at the cost of scanning ``facts`` more than once.
        """
        if self.small:
            return self.join(facts, keys, "left", null_safe=True)
        hot_keys = self._most_used_keys(facts, keys).selectExpr("*", "true AS _common")
        flagged = Lookup(null_safe_join(hot_keys, self.rows, keys, "left")).join(
            facts, keys, "left", null_safe=True
        )
        cold_df = flagged.filter("_common IS NULL").select(facts.columns)
        return (
            flagged.filter("_common")
            .drop("_common")
            .unionByName(self.join(cold_df, keys, "left", null_safe=True))
        )

    def restrict(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Null-safe semi join for a ``facts`` table that has few matching rows and is too large to shuffle.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only rows
        that pass the filter are shuffled for the exact join.
        """
        return self.join(
            facts if self.small else self._may_match(facts, keys),
            keys,
            "left_semi",
            null_safe=True,
        )

    def probe(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner-join ``df`` to an inverted index, where keys may be skewed on both sides."""
        if self.small:
            return df.join(self.hinted, list(keys))
        rows_per_side = max(int(_get_hot_key_threshold(df) ** 0.5), 1)
        left, right = salt_hot_keys(df, self.rows, keys, rows_per_side, rows_per_side)
        return left.join(right.hint("merge"), [*keys, "cell"]).drop("cell")

    def _may_match(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``facts`` with a Bloom filter (two bits in one word per key). False positives are possible."""
        # Equal values may hash differently under a collation or across types.
        shared_dtypes = set(facts.dtypes) & set(self.rows.dtypes)
        hash_keys = sorted(
            name
            for name, data_type in shared_dtypes
            if name in keys and " collate " not in data_type
        )
        key_hash = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in hash_keys)])})"
        word_index = f"pmod(shiftright({key_hash}, 12), {max(self._limit // (2 * _BITMAP_ROW_BYTES), 1)})"
        mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
        bitmap = Lookup(
            self.rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
                F.expr(f"bit_or({mask}) AS _bits")
            )
        )
        if not bitmap.small:
            return facts
        joined = bitmap.join(facts.withColumn("_word", F.expr(word_index)), ["_word"])
        return joined.filter(f"(_bits & {mask}) = {mask}").drop("_word", "_bits")

    def _most_used_keys(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the most frequent keys, in whole log2 frequency buckets, up to half the broadcast threshold."""
        key_budget = (
            self._limit
            * self.measured["row_count"]
            // (2 * self.measured["byte_count"])
        )
        frequencies = facts.groupBy(*keys).agg(
            F.expr("floor(log2(count(1))) AS _magnitude")
        )
        frequencies = checkpoint(frequencies.filter("_magnitude > 0"))
        for magnitude, key_count in sorted(
            frequencies.groupBy("_magnitude").count().collect(), reverse=True
        ):
            key_budget -= key_count
            if key_budget < 0:
                return frequencies.filter(f"_magnitude > {magnitude}").select(*keys)
        return frequencies.select(*keys)


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_rows: int,
    right_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key into cells of about ``left_rows`` by ``right_rows`` rows; see ``add_salt_cells``.

    If ``right_rows`` is omitted, left rows are not replicated, as required for outer, semi and anti joins.
    """
    # Cast to string so that equal keys of different numeric types get the same hash.
    key_hash = F.xxhash64(*(F.expr(f"string(`{key}`)") for key in keys))
    left = left.withColumn("_key", key_hash)
    right = right.withColumn("_key", key_hash)
    right_buckets = (
        f"greatest(ceil(count_if(NOT is_left) / {right_rows}), 1)"
        if right_rows
        else "1"
    )
    hot_keys = Lookup(
        left.selectExpr("_key", "true AS is_left")
        .union(right.selectExpr("_key", "false"))
        .groupBy("_key")
        .agg(
            F.expr(f"ceil(count_if(is_left) / {left_rows}) AS _left"),
            F.expr(f"{right_buckets} AS _right"),
        )
        .filter("_left * _right > 1")
    ).hinted
    bucket_counts = "coalesce(_left, 1)", "coalesce(_right, 1)" if right_rows else 1
    sides = add_salt_cells(
        left.join(hot_keys, "_key", "left"),
        right.join(hot_keys, "_key", "left"),
        *bucket_counts,
    )
    return tuple(side.drop("_key", "_left", "_right") for side in sides)


def add_salt_cells(
    left: DataFrame, right: DataFrame, left_buckets: int | str, right_buckets: int | str
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``cell`` to both sides so that each left/right row pair shares exactly one cell.

    Bucket counts are integers or SQL expressions. A row's bucket depends on its content and input
    partition, which spreads out exact duplicates and stays deterministic across task retries.
    """

    def bucket_sql(num_buckets: int | str) -> str:
        return f"pmod(xxhash64(spark_partition_id(), *), {num_buckets}) AS _part"

    width = right_buckets
    left_cells = (
        "_part"
        if width == 1
        else f"explode(sequence(_part * {width}, (_part + 1) * {width} - 1))"
    )
    right_cells = f"explode(sequence(_part, {left_buckets} * {width} - 1, CAST({width} AS bigint)))"
    return (
        left.selectExpr("*", bucket_sql(left_buckets))
        .withColumn("cell", F.expr(left_cells))
        .drop("_part"),
        right.selectExpr("*", bucket_sql(right_buckets))
        .withColumn("cell", F.expr(right_cells))
        .drop("_part"),
    )


def _field_size_sql(field: StructField) -> str:
    """Return SQL estimating a field's size in a hash table, in bytes. Nested types use their string length."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"32 + 2 * coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
    return "8"


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
