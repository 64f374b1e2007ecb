"""Substring deduplication: use recompression to remove passages that appear in an earlier document.

Documents are partitioned once into blocks of a few megabytes. Two shuffle rounds then run over the corpus:

1. Each block emits the high-level symbol of each window; about three windows share one. Equal windows have
   the same symbol, so only symbols shared by several documents can belong to a duplicate passage.
2. The windows containing those symbols are hashed in full, and the earliest document is found for each hash.

Hashes are deduplicated within each block before the shuffle, so even a passage in a third of all documents
costs one entry per block. They are shuffled as packed binary values, one row per block and bucket.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint
from termlink.execution.parallel import get_task_count
from termlink.llm.batches import to_list_array, pack_binary, unpack_binary
from termlink.llm.documents import DOC_ID, TEXT, build_lookup
from termlink.llm.recompression import window_symbols
from termlink.llm.words import TokenisedTexts, changes

BLOCK_BYTES = 4 * 1024 * 1024

_BLOCKS_PER_BUCKET = 4
_SYMBOLS_SCHEMA = "bucket long, block long, names binary"
_MATCHES_SCHEMA = "block long, names binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Returns one row per input row: ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, end
    exclusive) and the remaining ``text`` with its original spacing. Windows are matched against the original
    input, and duplicates within one document are kept. Null text is treated as empty. Rows with the same id are
    not deduplicated against each other, and a null id sorts last. Empty input produces empty output.

    Windows are considered equal if they share a 64-bit hash and a bucket, which is chosen by a second hash.
    The bucket count grows with the corpus, so the false positive rate stays near 1e-13 per window at any size.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    partitioned_docs, num_buckets = partition_into_blocks(docs, block_bytes)

    def cogroup_with_docs(matches: DataFrame):
        return partitioned_docs.groupBy("block").cogroup(
            matches.repartition(num_buckets, "block").groupBy("block")
        )

    def group_by_bucket(entries: DataFrame):
        return entries.repartition(num_buckets, "bucket").groupBy("bucket")

    symbols = partitioned_docs.groupBy("block").applyInArrow(
        lambda rows: _Block(rows, window).symbols(num_buckets), _SYMBOLS_SCHEMA
    )
    shared_symbols = group_by_bucket(symbols).applyInArrow(
        _find_cross_block_hashes, _MATCHES_SCHEMA
    )
    windows = cogroup_with_docs(shared_symbols).applyInArrow(
        lambda rows, matches: _Block(rows, window).windows_around(matches, num_buckets),
        f"{_SYMBOLS_SCHEMA}, doc_ids binary",
    )
    seen_earlier = group_by_bucket(windows).applyInArrow(
        _find_hashes_seen_earlier, _MATCHES_SCHEMA
    )
    return cogroup_with_docs(seen_earlier).applyInArrow(
        lambda rows, matches: _Block(rows, window).cut(matches), _RESULT_SCHEMA
    )


def partition_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return documents partitioned by a ``block`` hashed from ``doc_id`` and ``text``, and the partition count.

    Duplicate rows that would overflow a block are counted per input partition, and each copy is salted with its
    sequence number. Unlike a random salt, this assigns the same blocks when a task is retried.
    """
    texts = docs.selectExpr(DOC_ID, TEXT).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    hot_keys = build_lookup(
        texts.groupBy("key")
        .agg(
            F.expr("count(1) AS repeats"),
            F.expr("sum(coalesce(octet_length(text), 0) + 64L) AS bytes"),
        )
        .groupBy(F.expr(f"if(repeats > 1 AND bytes > {block_bytes}, key, NULL) AS key"))
        .agg(F.sum("bytes").alias("bytes")),
        total_bytes="coalesce(sum(bytes), 0)",
        key_count="count(key)",
    )
    num_tasks = get_task_count(docs.sparkSession)
    num_blocks = max(ceil(hot_keys.measured["total_bytes"] / block_bytes), num_tasks)
    num_partitions = max(num_blocks // _BLOCKS_PER_BUCKET, num_tasks)

    if hot_keys.measured["key_count"]:
        hot_rows = hot_keys.join(texts, ["key"], "left_semi").withColumn(
            "origin", F.spark_partition_id()
        )
        duplicate_counts = checkpoint(
            hot_rows.groupBy(hot_rows.columns)
            .count()
            .repartition(num_partitions, "key", "origin")
        )
        numbered_rows = duplicate_counts.selectExpr(
            "*", "explode(sequence(1, `count`)) AS repeat_no"
        )
        salted_rows = numbered_rows.selectExpr(
            "doc_id", "text", "xxhash64(key, origin, repeat_no) AS key"
        )
        texts = hot_keys.join(texts, ["key"], "left_anti").unionByName(salted_rows)
    docs_with_block = texts.selectExpr(
        "doc_id", "text", f"pmod(key, {num_blocks}) AS block"
    )
    return docs_with_block.repartition(num_partitions, "block"), num_partitions


class _Block:
    """Sliding word windows over one block of documents."""

    def __init__(self, rows: pa.Table, window: int):
        self._rows, self._window = rows, window
        self._words = TokenisedTexts(rows["text"])
        self._starts = self._words.window_starts(window)
        doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self._doc_ids = doc_ids[self._words.text_numbers[self._starts]]

    def symbols(self, num_buckets: int) -> pa.Table:
        symbols = window_symbols(self._words, self._window)
        hashes = pc.unique(symbols[changes(symbols)]).to_numpy()
        return self._addressed(hashes % num_buckets, names=hashes)

    def windows_around(self, shared_symbols: pa.Table, num_buckets: int) -> pa.Table:
        """Return distinct windows whose symbol occurs in another block, each with its minimum local ``doc_id``."""
        is_candidate = _is_matched(
            window_symbols(self._words, self._window), shared_symbols
        )
        starts = self._starts[is_candidate]
        hashes, codes, min_doc_ids = _min_doc_id_per_hash(
            self._words.window_hashes(self._window)[starts], self._doc_ids[is_candidate]
        )
        bucket_hashes = np.empty_like(hashes)
        bucket_hashes[codes] = self._words.window_hashes(self._window, seed=1)[starts]
        return self._addressed(
            bucket_hashes % num_buckets, names=hashes, doc_ids=min_doc_ids
        )

    def cut(self, seen_earlier: pa.Table) -> pa.Table:
        """Remove windows that appear in an earlier document, whether in this block or another."""
        words = self._words
        hashes, codes, min_doc_ids = _min_doc_id_per_hash(
            words.window_hashes(self._window)[self._starts], self._doc_ids
        )
        duplicate_starts = self._starts[
            _is_matched(hashes, seen_earlier)[codes]
            | (min_doc_ids[codes] < self._doc_ids)
        ]

        is_span_start = changes(words.text_numbers[duplicate_starts])
        is_span_start[1:] |= np.diff(duplicate_starts) > self._window
        starts = duplicate_starts[is_span_start]
        ends = duplicate_starts[np.roll(is_span_start, -1)] + self._window
        text_indices = words.text_numbers[starts]
        text_offsets = words.offsets[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    text_indices, ends - starts, len(words.counts)
                ).astype(np.int64),
                "removed": to_list_array(spans, words.count_by_text(starts)),
                "text": words.texts_without(starts, ends).cast(pa.string()),
            }
        )

    def _addressed(self, bucket_ids: np.ndarray, **values: np.ndarray) -> pa.Table:
        packed = _group_and_pack("bucket", bucket_ids.astype(np.int64), **values)
        return packed.add_column(
            1, "block", pa.repeat(self._rows["block"][0], packed.num_rows)
        )


def _find_cross_block_hashes(entries: pa.Table) -> pa.Table:
    hashes, counts = unpack_binary(entries["names"], np.uint64)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    return _group_and_pack(
        "block",
        np.repeat(entries["block"].to_numpy(), counts)[is_shared],
        names=hashes[is_shared],
    )


def _find_hashes_seen_earlier(entries: pa.Table) -> pa.Table:
    hashes, counts = unpack_binary(entries["names"], np.uint64)
    doc_ids, _ = unpack_binary(entries["doc_ids"], np.int64)
    _, codes, min_doc_ids = _min_doc_id_per_hash(hashes, doc_ids)
    is_duplicate = min_doc_ids[codes] < doc_ids
    return _group_and_pack(
        "block",
        np.repeat(entries["block"].to_numpy(), counts)[is_duplicate],
        names=hashes[is_duplicate],
    )


def _min_doc_id_per_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, each input's index into them, and the minimum ``doc_id`` per distinct hash."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary.to_numpy(), codes, min_doc_ids


def _is_matched(hashes: np.ndarray, matches: pa.Table) -> np.ndarray:
    matched_hashes, _ = unpack_binary(matches["names"], np.uint64)
    return pc.is_in(hashes, value_set=pa.array(matched_hashes)).to_numpy(
        zero_copy_only=False
    )


def _group_and_pack(key: str, keys: np.ndarray, **values: np.ndarray) -> pa.Table:
    """Return one row per distinct key, with that key's elements of each array packed into a binary value."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, counts = np.unique(keys[order], return_counts=True)
    return pa.table(
        {
            key: distinct_keys,
            **{
                name: pack_binary(array[order], counts)
                for name, array in values.items()
            },
        }
    )
