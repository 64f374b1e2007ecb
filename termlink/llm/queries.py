"""Predefined corpus jobs over a directory of Parquet tables. Each job takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlink.llm.decontamination import find_contamination
from termlink.llm.documents import WORDS, add_row_numbers
from termlink.llm.language import fit_language_identifier
from termlink.llm.language_model import fit_language_model
from termlink.llm.licenses import scan_licenses, standard_licenses
from termlink.llm.mixing import plan_mix
from termlink.llm.near_duplicates import near_duplicate_classes
from termlink.llm.quality import evaluate_quality
from termlink.llm.sharding import assign_shards
from termlink.llm.substrings import remove_repeated_passages
from termlink.sources.tables import ParquetFolder

SHARDS = 24
RECORD_HEADER_BYTES = 8


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (``held_out``) from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences from the default catalogue as a comma-separated string, or null if none match."""
    scanned = scan_licenses(_load_documents(spark, data_dir), standard_licenses(spark))
    return scanned.selectExpr(
        "doc_id",
        "nullif(array_join(license_ids, ','), '') AS licenses",
        "category",
        "scope",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using ``source`` as the host."""
    return evaluate_quality(_load_documents(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "too_short OR repetitive AS base_failed",
        *("kept", "rule_failed", "host", "host_failure_rate", "host_rejected"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position across 24 shuffled shards balanced by row count."""
    return shard_records(
        with_record_columns(_load_documents(spark, data_dir)).select(
            "doc_id", "size", "text_crc32"
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(_load_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(array_join({WORDS}, ' '), 256) AS kept_sha256",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, excluding one of seven folds (``held_out``) from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_duplicate_classes(_load_documents(spark, data_dir)).drop("text_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` table and a digest of the matched item ids."""
    tables = ParquetFolder(spark, data_dir)
    return find_contamination(tables["documents"], tables["benchmark"]).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``cyclic_weights``, capped at three copies."""
    docs = _load_documents(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources in code point order, nulls last."""
    numbered, _ = add_row_numbers(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    return numbered.selectExpr("source", "row_no % 3 + 1 AS weight")


def with_record_columns(docs: DataFrame) -> DataFrame:
    """Add each document's length-prefixed record ``size`` and text checksum, treating null text as empty."""
    payload = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    size = F.length(payload).cast("long") + RECORD_HEADER_BYTES
    return docs.withColumns({"size": size, "text_crc32": F.crc32(payload)})


def shard_records(records: DataFrame) -> DataFrame:
    """Assign records to ``SHARDS`` shards.

    ``law`` records that shards are balanced by row count. Changing the shard count requires full resharding,
    so ``grown_shard``, a row's target for incremental resharding, is always null.
    """
    sharded = assign_shards(records.withColumn("law", F.lit("rows")), SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir)["documents"]


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
