import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from termlink.llm import queries, queries_sql
from tests.helpers import assert_same_rows

REFERENCE_SQL = {
    queries.quality_rules: queries_sql.TEXT_MEASURES,
    queries.substring_dedup: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    columns, rows = run_reference_sql(REFERENCE_SQL[query], data_dir)
    assert_same_rows(query(spark, data_dir).select(columns), rows)


def test_language_model_matches_sql_counts_and_beats_unigram_baseline(spark, data_dir):
    scored = queries.lm_scores(spark, data_dir).orderBy("doc_id").collect()
    expected = sorted(run_reference_sql(queries_sql.UNIGRAM_SCORES, data_dir)[1])
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert [row.base_score for row in scored] == pytest.approx(
        [row[5] for row in expected]
    )
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.8


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, documents):
    predictions = queries.language_id(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in documents],
    )
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_shard_manifest_lists_size_and_checksum_of_every_document(
    spark, data_dir, documents
):
    manifest = queries.shard_manifest(spark, data_dir)
    assert manifest.dtypes[3:] == [
        ("law", "string"),
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    payloads = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload))
        for doc_id, payload in payloads.items()
    ]
    assert_same_rows(manifest.select(manifest.columns[:3]), expected)


def test_license_scan_detects_mit_notice_lines(spark, data_dir, documents):
    detected_ids = {
        row.doc_id
        for row in queries.license_scan(spark, data_dir)
        .filter("licenses LIKE '%MIT%'")
        .collect()
    }
    expected_ids = {
        doc_id
        for doc_id, row in documents.items()
        if "Released under the MIT License." in row["text"].split("\n")
    }
    assert detected_ids == expected_ids != set()
