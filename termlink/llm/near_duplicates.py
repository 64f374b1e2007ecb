"""Near-duplicate clustering: Order MinHash generates candidate pairs and banded alignment verifies them.

Two texts are linked if they share a sketch and their edit similarity, 1 - word edit distance / longer word
count, meets the threshold. Clusters are exactly the connected components of that graph, computed without
enumerating all pairs in a large bucket:

1. Deduplicate identical word sequences into a single node.
2. Align each node with the pivot (lowest node) of each of its buckets. This resolves a group of mutually
   similar texts of any size.
3. In buckets that still span several components, compare only cross-component pairs. Oversized buckets,
   such as those caused by boilerplate, are first split by rare words, which loses no similar pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, add_salt_cells, salt_hot_keys
from termlink.execution.lineage import checkpoint, checkpoint_and_measure
from termlink.llm.alignment import banded_edit_distances
from termlink.llm.batches import (
    to_list_array,
    map_batches,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    sum_vectors,
    unpack_binary,
)
from termlink.llm.documents import (
    DOC_ID,
    TEXT,
    TEXT_KEY,
    build_lookup,
    with_row_ids,
    drop_rejected,
)
from termlink.llm.housekeeping import releasing_intermediates
from termlink.llm.order_minhash import order_sketches, text_digests
from termlink.llm.words import TokenisedTexts, label_occurrences
from termlink.operators.components import connected_components

_BAG_LONGS = 8
_WORD_COUNTERS = 1 << 20
_CELL_SIDE = 1000
_MAX_TRACKED_KEYS = 32
_ALIGNMENTS_PER_CELL = 20_000
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Texts whose shingles have Jaccard similarity J and appear in the same order share a given sketch with
    probability about J ** picks. The default false negative rate is 1e-14 at J = 0.8, 1e-4 at 0.5 and 0.05 at 0.3.
    ``crowded_bucket`` affects only the search strategy, never the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 2
    sketches: int = 32
    crowded_bucket: int = 16

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes must be positive"
            )

    @property
    def edit_share(self) -> float:
        """Maximum edit distance as a fraction of the longer text's word count."""
        return 1 - self.threshold + _ROUNDING_TOLERANCE


@releasing_intermediates
def near_duplicate_classes(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each input row's ``class_id`` (the smallest ``doc_id`` in its cluster), ``class_size`` and ``kept`` flag.

    Exactly one row per cluster is kept, even among duplicate rows: the one with the smallest id, nulls last.
    Whitespace and ASCII case are normalised, so null, empty and blank texts form one cluster. Empty input
    produces empty output.
    """
    texts = docs.selectExpr(DOC_ID, TEXT_KEY, TEXT)
    sketched = with_row_ids(_sketch(texts, likeness))
    digest_groups = sketched.groupBy("digest").agg(
        F.min("row_id").alias("node"), F.count("*").alias("copies")
    )
    members = build_lookup(digest_groups.filter("copies > 1").drop("copies")).join(
        sketched, ["digest"], "left"
    )
    members = members.withColumn("node", F.coalesce("node", "row_id"))

    labelled = members.select("row_id", "doc_id", "text_key", "node")
    for components in _merge_similar(
        members.filter("node = row_id AND n_words > 0"), texts, likeness
    ):
        labelled = (
            _with_component(labelled, components)
            .drop("node")
            .withColumnRenamed("component", "node")
        )
    labelled = checkpoint(labelled)

    clusters = labelled.groupBy("node").agg(
        F.expr(
            "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key, row_id)) AS keeper"
        ),
        F.count("*").alias("class_size"),
    )
    return (
        build_lookup(clusters.filter("class_size > 1"))
        .join(labelled, ["node"], "left")
        .selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(keeper.row_id = row_id, true) AS kept",
            "text_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_classes`` cluster, preserving all columns."""
    grouped = (
        near_duplicate_classes(docs, likeness)
        .filter("class_size > 1")
        .groupBy("doc_id", "text_key")
    )
    rejected = checkpoint(
        grouped.agg(
            F.bool_or("kept").alias("some"), F.bool_and("kept").alias("each")
        ).filter("NOT each")
    )
    retained = drop_rejected(docs, rejected)
    restore_keys = build_lookup(rejected.filter("some").select("doc_id", "text_key"))
    if not restore_keys.measured["row_count"]:
        return retained
    # Dropping by key also removes a kept row that shares its key with duplicates, so restore one row per such key.
    packed = docs.selectExpr(DOC_ID, TEXT_KEY, "struct(*) AS document")
    duplicates = restore_keys.join(
        packed, ["doc_id", "text_key"], "left_semi", null_safe=True
    ).groupBy("doc_id", "text_key")
    restored = duplicates.agg(
        F.expr("min_by(document, xxhash64(CAST(document AS string))) AS document")
    )
    return retained.union(restored.select("document.*"))


def _merge_similar(
    nodes: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> tuple[Lookup, Lookup]:
    """Return two ``node`` to ``component`` lookups that, applied in order, map each node to its cluster."""
    postings = nodes.select("node", F.explode("sketches").alias("key"))
    buckets = postings.groupBy("key").agg(
        F.min("node").alias("pivot"), F.count("*").alias("bucket_size")
    )
    postings = checkpoint(
        build_lookup(buckets.filter("bucket_size > 1")).join(postings, ["key"])
    )
    candidate_nodes = build_lookup(postings.select("node").distinct()).join(
        nodes, ["node"]
    )
    encoded = checkpoint(_encode_nodes(candidate_nodes, texts, likeness))
    signatures = build_lookup(encoded.select("node", "n_words", "bag"))

    pivot_pairs = checkpoint(
        postings.filter("node != pivot")
        .selectExpr("node AS a", "pivot AS b")
        .distinct()
    )
    filtered_pairs = (
        _join_pair_attributes(pivot_pairs, signatures)
        .filter(_bag_filter_sql(likeness))
        .select("a", "b")
    )
    components = build_lookup(
        connected_components(_verify_pairs(filtered_pairs, encoded, likeness))
    )

    keys = _build_candidate_keys(
        _with_component(postings, components), encoded, signatures, likeness
    )
    pairs = _find_cross_component_pairs(checkpoint(keys), likeness)
    edges = checkpoint(
        _verify_pairs(
            pairs.join(pivot_pairs, ["a", "b"], "left_anti"), encoded, likeness
        )
    )
    component_edges = _join_pair_attributes(edges, components, "left").selectExpr(
        "coalesce(component_a, a)", "coalesce(component_b, b)"
    )
    return components, build_lookup(connected_components(component_edges))


def _sketch(texts: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        words = TokenisedTexts(batch["text"], lower=True)
        return {
            "digest": text_digests(words),
            "n_words": words.counts,
            "sketches": _build_sketch_array(words, likeness),
        }

    return map_batches(
        texts,
        sketch_batch,
        "doc_id long, text_key long, digest binary, n_words long, sketches array<long>",
    )


def _build_sketch_array(
    words: TokenisedTexts, likeness: SimilaritySettings
) -> pa.Array:
    sketches = order_sketches(
        words, likeness.shingle_words, likeness.picks, likeness.sketches
    )
    return to_list_array(sketches.ravel(), np.full(len(sketches), likeness.sketches))


def _encode_nodes(
    nodes: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Encode each node's words as 32-bit ``codes`` and a ``bag`` bitmap with a bit set per occurrence-labelled word."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        words = TokenisedTexts(batch["text"], lower=True)
        bits = np.zeros((batch.num_rows, 64 * _BAG_LONGS), np.bool_)
        bits[
            words.text_numbers,
            label_occurrences(words.hashes, words.text_numbers) % bits.shape[1],
        ] = True
        return {
            "n_words": words.counts,
            "bag": to_list_array(
                np.packbits(bits).view(np.int64), np.full(batch.num_rows, _BAG_LONGS)
            ),
            "sketches": _build_sketch_array(words, likeness),
            "codes": pack_binary(words.hashes.astype(np.uint32), words.counts),
        }

    node_texts = build_lookup(nodes.select("doc_id", "text_key", "node")).join(
        texts, ["doc_id", "text_key"], null_safe=True
    )
    schema = (
        "node long, n_words long, bag array<long>, sketches array<long>, codes binary"
    )
    return map_batches(
        node_texts.select("node", "text"), encode_batch, schema
    ).dropDuplicates(["node"])


def _build_candidate_keys(
    postings: DataFrame,
    encoded: DataFrame,
    signatures: Lookup,
    likeness: SimilaritySettings,
) -> DataFrame:
    """Build blocking keys so that similar nodes in a multi-component bucket share a key.

    The output schema matches ``_select_rarest_words``.
    """
    mixed_buckets = (
        postings.groupBy("key")
        .agg(F.expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    unresolved = checkpoint(
        build_lookup(mixed_buckets.select("key")).join(postings, ["key"])
    )
    is_oversized = F.col("bucket_size") > likeness.crowded_bucket
    oversized_bucket_nodes = build_lookup(
        unresolved.filter(is_oversized).select("node", "component").distinct()
    )
    prefix_keys = _select_rarest_words(
        oversized_bucket_nodes.join(encoded.drop("sketches"), ["node"]), likeness
    )
    sketch_keys = signatures.join(
        unresolved.filter(~is_oversized), ["node"]
    ).selectExpr("*", "0L n_rarer", "array() rarer")
    return prefix_keys.union(sketch_keys.select(prefix_keys.columns))


def _select_rarest_words(nodes: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Emit each node's rarest occurrence-labelled words as ``key`` rows for prefix filtering.

    The prefix length is the node's edit limit plus one. Each row also has the count of the node's rarer
    words and the last few of them. Under any global word ordering, similar texts share a prefix word
    (Chaudhuri, Ganti and Kaushik, 2006), so approximate counts from a fixed-size hash table are sufficient.
    """

    def label_words(batch: pa.RecordBatch):
        codes, counts = unpack_binary(batch["codes"], np.uint32)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        labelled = label_occurrences(codes.astype(np.uint64), text_indices)
        return (
            labelled,
            (labelled % _WORD_COUNTERS).astype(np.int64),
            text_indices,
            counts,
        )

    def count_words(batches) -> np.ndarray:
        frequencies = np.zeros(_WORD_COUNTERS, np.int64)
        for batch in batches:
            np.add.at(frequencies, label_words(batch)[1], 1)
        return frequencies

    frequencies = nodes.sparkSession.sparkContext.broadcast(
        sum_vectors(nodes, count_words, _WORD_COUNTERS).astype(np.float32)
    )

    def extract_prefixes(batch: pa.RecordBatch) -> dict:
        labelled, counter_indices, text_indices, counts = label_words(batch)
        by_rarity = np.lexsort(
            (labelled, frequencies.value[counter_indices], text_indices)
        )
        prefix_lengths = np.minimum(
            (counts * likeness.edit_share).astype(np.int64) + 1, counts
        )
        keys = labelled[
            by_rarity[concat_ranges(counts_to_offsets(counts)[:-1], prefix_lengths)]
        ]
        n_rarer = concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
        n_tracked = np.minimum(n_rarer, _MAX_TRACKED_KEYS)
        row_indices = np.repeat(np.arange(batch.num_rows), prefix_lengths)
        return {
            **{
                name: batch[name].take(row_indices)
                for name in ("node", "component", "n_words", "bag")
            },
            "key": keys,
            "n_rarer": n_rarer,
            "rarer": to_list_array(
                keys[concat_ranges(np.arange(len(keys)) - n_tracked, n_tracked)],
                n_tracked,
            ),
        }

    schema = "key long, node long, component long, n_words long, bag array<long>, n_rarer long, rarer array<long>"
    return map_batches(nodes, extract_prefixes, schema)


def _find_cross_component_pairs(
    keys: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return cross-component pairs ``a > b`` that share a key and pass cheap edit distance bounds.

    Each key's largest component is excluded from one side of the self-join, so its members are never paired
    with each other. Hot keys are salted into cells.
    """
    key_stats = (
        keys.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr(f"ceil((sum(count) - max(count)) / {_CELL_SIDE}) AS outsider_parts"),
            F.expr(f"ceil(sum(count) / {_CELL_SIDE}) AS parts"),
        )
    )
    entries = build_lookup(key_stats.filter("outsider_parts > 0")).join(keys, ["key"])
    entries, metrics = checkpoint_and_measure(entries, hot="count_if(parts > 1)")
    entries = entries.withColumns(
        {"outsider": F.expr("component != largest"), "cell": F.lit(0)}
    )
    sides = [entries.filter("parts = 1 AND outsider"), entries.filter("parts = 1")]
    if metrics["hot"]:
        skewed = entries.filter("parts > 1")
        sides = map(
            DataFrame.union,
            sides,
            add_salt_cells(
                skewed.filter("outsider"), skewed, "outsider_parts", "parts"
            ),
        )
    columns = [*keys.columns[1:], "outsider"]
    left, right = (
        side.selectExpr(
            "key", "cell", *(f"{name} AS {name}_{suffix}" for name in columns)
        )
        for side, suffix in zip(sides, "ab")
    )

    # A pair only needs checking at its rarest shared word, where all rarer words in either text are unmatched.
    max_words = "greatest(n_words_a, n_words_b)"
    min_edits = f"{max_words} - least(n_words_a - n_rarer_a, n_words_b - n_rarer_b)"
    return (
        left.join(right.hint("merge"), ["key", "cell"])
        .filter("NOT outsider_b OR component_a < component_b")
        .filter(
            f"{min_edits} <= {likeness.edit_share}D * {max_words} AND {_bag_filter_sql(likeness)}"
        )
        .filter("NOT arrays_overlap(rarer_a, rarer_b)")
        .selectExpr("greatest(node_a, node_b) AS a", "least(node_a, node_b) AS b")
        .distinct()
    )


def _bag_filter_sql(likeness: SimilaritySettings) -> str:
    """Build a SQL filter with no false negatives: a bit set in only one bitmap implies a word the other text lacks."""

    def max_overlap_sql(side: str, other: str) -> str:
        n_missing = " + ".join(
            f"bit_count(bag_{side}[{i}] & ~bag_{other}[{i}])" for i in range(_BAG_LONGS)
        )
        return f"n_words_{side} - ({n_missing})"

    max_words = "greatest(n_words_a, n_words_b)"
    return f"{max_words} - least({max_overlap_sql('a', 'b')}, {max_overlap_sql('b', 'a')}) <= {likeness.edit_share}D * {max_words}"


def _verify_pairs(
    pairs: DataFrame, encoded: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the pairs (a, b) that share a sketch and are within the edit distance limit."""

    def align_batch(batch: pa.RecordBatch) -> dict:
        (left, left_counts), (right, right_counts) = (
            unpack_binary(batch[f"codes_{endpoint}"], np.uint32) for endpoint in "ab"
        )
        max_edits = (
            np.maximum(left_counts, right_counts) * likeness.edit_share
        ).astype(np.int64)
        is_similar = (
            banded_edit_distances(left, left_counts, right, right_counts, max_edits)
            >= 0
        )
        return {endpoint: batch[endpoint].filter(is_similar) for endpoint in "ab"}

    # Word sequences grow with the corpus, so they are always shuffled. Semi-join first to shuffle only those needed.
    enriched = pairs = checkpoint(pairs)
    sides = {}
    for endpoint in "ab":
        side = encoded.selectExpr(
            f"node AS {endpoint}",
            f"sketches AS sketches_{endpoint}",
            f"codes AS codes_{endpoint}",
        )
        referenced = build_lookup(pairs.select(endpoint).distinct()).join(
            side, [endpoint], "left_semi"
        )
        salted = salt_hot_keys(enriched, referenced, [endpoint], _ALIGNMENTS_PER_CELL)
        enriched, sides[endpoint] = (
            df.withColumnRenamed("cell", f"cell_{endpoint}") for df in salted
        )
    for endpoint, side in sides.items():
        enriched = enriched.join(side.hint("merge"), [endpoint, f"cell_{endpoint}"])
    candidates = enriched.filter("arrays_overlap(sketches_a, sketches_b)").select(
        "a", "b", "codes_a", "codes_b"
    )
    return map_batches(candidates, align_batch, "a long, b long")


def _join_pair_attributes(
    pairs: DataFrame, node_lookup: Lookup, how: str = "inner"
) -> DataFrame:
    """Join ``node_lookup`` to both endpoints of each pair, suffixing its columns with ``_a`` and ``_b``."""
    for endpoint in "ab":
        aliases = (
            f"{name} AS {name}_{endpoint}"
            for name in node_lookup.rows.columns
            if name != "node"
        )
        pairs = node_lookup.view(f"node AS {endpoint}", *aliases).join(
            pairs, [endpoint], how
        )
    return pairs


def _with_component(df: DataFrame, components: Lookup) -> DataFrame:
    return components.join(df, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
