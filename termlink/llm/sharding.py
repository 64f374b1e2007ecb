"""Deterministic shuffling and sharding with a Feistel permutation, using only built-in Spark functions."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.llm.documents import add_row_numbers

FEISTEL_STEPS = 8


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` within it, replacing existing columns of those names.

    Rows are numbered by ``doc_id`` (nulls first) and content hash, then permuted and assigned round-robin.
    Shard sizes therefore differ by at most one row, and the result depends on the rows and the seed but not
    on input order or partitioning. Duplicate rows each get their own slot. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    # Identical rows are interchangeable, so breaking ties by input partition does not change the result.
    keyed = docs.drop("shard", "slot").selectExpr(
        "doc_id",
        "xxhash64(CAST(struct(*) AS string)) AS content",
        "spark_partition_id() AS origin",
        "struct(*) AS document",
    )
    numbered, row_count = add_row_numbers(keyed, "doc_id", "content", "origin")
    permuted = numbered.select(
        "document", permute(F.col("row_no"), row_count, seed).alias("place")
    )
    return permuted.selectExpr(
        "document.*",
        f"CAST(place % {n_shards} AS int) AS shard",
        f"place DIV {n_shards} AS slot",
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to a new ``path``, partitioned as ``shard=S/part=P``. Part P starts at slot P * rows_per_file."""
    with_part = sharded.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").mode("errorifexists").parquet(path)


def permute(index: Column, count: int, seed: int = 0, inverse: bool = False) -> Column:
    """Apply a seeded permutation of the integers in [0, ``count``) (Black and Rogaway, 2002).

    The Feistel network's domain size is the smallest square that covers the range. Out-of-range results are
    mapped back by cycle walking, which takes at most as many steps as there are out-of-range values.
    With ``inverse``, map ``slot * n_shards + shard`` back to the row number.
    """
    radix = isqrt(max(count - 1, 0)) + 1
    round_keys = list(range(FEISTEL_STEPS))

    def apply_round(value: Column, key: Column) -> Column:
        high = F.call_function("div", value, F.lit(radix))
        low = value % radix
        if inverse:
            return (
                F.pmod(low - F.xxhash64(F.lit(seed), key, high) % radix, radix) * radix
                + high
            )
        return low * radix + F.pmod(
            high + F.xxhash64(F.lit(seed), key, low) % radix, radix
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.lit(round_keys[::-1] if inverse else round_keys), value, apply_round
        )

    def cycle_walk(value: Column) -> Column:
        steps = F.sequence(F.lit(0), F.lit(radix * radix - count))
        return F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < count, acc).otherwise(apply_feistel(acc)),
        )

    initial = F.array(apply_feistel(index.cast("long")))
    return F.transform(
        initial, lambda x: F.when(x < count, x).otherwise(cycle_walk(x))
    )[0]
