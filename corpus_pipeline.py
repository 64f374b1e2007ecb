"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.lineage import new_scratch_path
from termlink.llm.decontamination import decontaminate
from termlink.llm.mixing import apply_mix, plan_mix
from termlink.llm.near_duplicates import drop_near_duplicates
from termlink.llm.quality import filter_quality
from termlink.llm.queries import cyclic_weights, shard_records, with_record_columns
from termlink.sources.tables import ParquetFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or fail a quality rule, and all documents from a failing source."""
    return filter_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact copies, near duplicates and repeated rows, keeping one row (the lowest id) per cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps ``benchmark`` by 5% or more. Documents with no words are kept."""
    return decontaminate(docs, ParquetFolder(spark, sf_dir)["benchmark"])


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that every source, including null, reaches its target word share."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs)))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the size, checksum, shard and slot columns. Copies of a document are placed separately."""
    return shard_records(with_record_columns(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read back."""
    docs = ParquetFolder(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
