from collections import Counter

import corpus_pipeline
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    apply_random_edits,
    create_documents_df,
    make_document_rows,
    generate_words,
    with_clashing_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_words("item", 20)
CLEAN_DOCS = [generate_words(n, 40 + n) for n in range(30)]
FLAWED_DOCS = [
    generate_words("short", 4),
    generate_words("loop", 5) * 9,
    CLEAN_DOCS[3],
    apply_random_edits(CLEAN_DOCS[4], 1, 2),
    generate_words("leak", 30) + BENCHMARK_ITEM,
]


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame(
        [(1, " ".join(BENCHMARK_ITEM)), (None, None)], "item_id long, text string"
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rows = make_document_rows(
        [*CLEAN_DOCS, generate_words("long", 20_000), *FLAWED_DOCS]
    )
    docs, counts = with_clashing_columns(create_documents_df(spark, rows)), {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        counts[name] = Counter(row.text for row in docs.collect())
        assert docs.columns[: len(input_columns)] == input_columns and (
            name == "sharding" or len(docs.columns) == len(input_columns)
        )

    too_short, repetitive, duplicate, near_duplicate, contaminated = map(
        " ".join, FLAWED_DOCS
    )
    assert not {too_short, repetitive, None, ""} & counts["quality_rules"].keys()
    edge_case_duplicates = {" ".join(CLEAN_DOCS[0]): 1, " ".join(CLEAN_DOCS[1]): 1}
    assert counts["quality_rules"] - counts["near_dedup"] == {
        duplicate: 1,
        near_duplicate: 1,
        **edge_case_duplicates,
    }
    assert counts["near_dedup"] - counts["decontamination"] == {contaminated: 1}
    assert set(map(" ".join, CLEAN_DOCS)) <= counts["decontamination"].keys()
    assert (
        counts["mixing"].keys() <= counts["decontamination"].keys()
        and max(counts["mixing"].values()) == 3
    )
    assert counts["sharding"] == counts["mixing"]
    assert_same_rows(
        docs.select("shard", "slot"),
        [(n % 24, n // 24) for n in range(counts["mixing"].total())],
    )


def test_empty_corpus_produces_no_shards(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
