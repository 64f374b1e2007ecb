"""Shared DataFrame helpers for tokenising text, numbering rows and applying decisions to documents.

Decisions are joined to documents on ``doc_id`` and ``text_key``, so they match the correct rows even when ids
are null or duplicated.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint
from termlink.functions.sql import array_literal

DOC_ID = "CAST(doc_id AS bigint) AS doc_id"
TEXT = "CAST(text AS string) AS text"
TEXT_KEY = "xxhash64(CAST(text AS string)) AS text_key"
WORDS = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"

# An operator holds several lookups in memory at once, alongside batches of long texts.
_BROADCAST_BYTES = 32 * 1024 * 1024
# monotonically_increasing_id stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def build_lookup(df: DataFrame, **aggregates: str) -> Lookup:
    """Materialise and measure a join side. It is broadcast up to 32 MiB; above that, its hot keys are split."""
    return Lookup(df, max_bytes=_BROADCAST_BYTES, **aggregates)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to distinguish duplicate rows, and checkpoint ``df`` to keep the ids stable."""
    return checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))


def add_row_numbers(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive, zero-based ``row_no`` in global sort order, and the total row count.

    Requires one range shuffle. Only per-partition counts are collected to the driver.
    """
    sorted_df = with_row_ids(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    partition_id = F.shiftright("row_id", _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    *offsets, total = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0) + 1)), initial=0
    )
    row_no = F.get(array_literal(offsets, "array<bigint>"), partition_id) + F.col(
        "row_id"
    ) % (1 << _ROW_BITS)
    return sorted_df.withColumn("row_no", row_no).drop("row_id"), total


def drop_rejected(docs: DataFrame, rejected: DataFrame, *keys: str) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on id, text hash and any extra ``keys``, preserving the original columns."""
    rejected_keys = rejected.select("doc_id", "text_key", *keys).distinct()
    return join_decisions(docs, rejected_keys, keys, "left_anti").select("document.*")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join one decision per document to ``docs``, nesting the original columns in a ``document`` struct."""
    keyed_docs = docs.selectExpr(DOC_ID, TEXT_KEY, *keys, "struct(*) AS document")
    return build_lookup(decisions).join(
        keyed_docs, ["doc_id", "text_key", *keys], how, null_safe=True
    )
