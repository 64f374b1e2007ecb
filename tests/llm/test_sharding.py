from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termlink.llm.sharding import assign_shards, permute, write_shards
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    generate_words,
    with_clashing_columns,
)

ROWS = (
    make_document_rows([generate_words(n, 5) for n in range(60)])
    + [(5, "a third of the rows are this one")] * 36
)


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1000])
def test_permutation_is_bijective_and_inverse_round_trips(spark, count):
    permuted = spark.range(count).withColumn(
        "place", permute(F.col("id"), count, seed=3)
    )
    rows = permuted.withColumn(
        "back", permute(F.col("place"), count, seed=3, inverse=True)
    ).collect()
    assert sorted(row.place for row in rows) == list(range(count))
    assert all(row.back == row.id for row in rows)


def test_permutation_is_uncorrelated_with_input_order_neighbors_and_other_seeds(spark):
    permuted = spark.range(20_000).select(
        *(permute(F.col("id"), 20_000, seed) for seed in (0, 1))
    )
    positions, reseeded_positions = np.array(collect_rows(permuted.toDF("a", "b"))).T
    for other in (np.arange(20_000), np.roll(positions, 1), reseeded_positions):
        assert abs(np.corrcoef(positions, other)[0, 1]) < 0.03


def test_shards_are_balanced_and_slots_are_contiguous(spark):
    docs = with_clashing_columns(create_documents_df(spark, ROWS))
    sharded = assign_shards(docs.withColumn("shard", F.lit("old")), 7)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(sharded.drop("shard", "slot"), docs)
    assert_same_rows(
        sharded.select("shard", "slot"), [(n % 7, n // 7) for n in range(len(ROWS))]
    )


def test_shard_assignment_is_independent_of_row_order_and_partitioning(spark, settings):
    expected = collect_rows(assign_shards(create_documents_df(spark, ROWS), 5))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            assign_shards(create_documents_df(spark, ROWS[::-1]).repartition(5), 5),
            expected,
        )


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ROWS), 3),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    text_counts = Counter()
    for shard in range(3):
        parts = [
            pq.ParquetFile(path).read()
            for path in sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        ]
        assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
            range(len(ROWS) // 3)
        )
        text_counts.update(text for part in parts for text in part["text"].to_pylist())
    assert text_counts == Counter((*row, None)[1] for row in ROWS)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 4).isEmpty()
