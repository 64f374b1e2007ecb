"""Fuzzy deduplication and clustering of spelling variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint
from termlink.execution.parallel import repartition_by_row_count
from termlink.functions.quantities import extract_number_set
from termlink.operators.components import connected_components
from termlink.similarity.index import SimilarityIndex
from termlink.similarity.measures import TOKEN_SET, TOKEN_SORT, Measure
from termlink.similarity.nearest import NearestNeighbours
from termlink.similarity.pairs import clean_text


def fuzzy_dedupe(
    entries: DataFrame,
    column: str,
    within: Sequence[str] = (),
    threshold: int = 70,
    measure: Measure = TOKEN_SET,
) -> DataFrame:
    """Set ``canonical`` for each distinct entry to the longest one in its group with similarity above ``threshold``.

    The mapping is not resolved transitively: a canonical entry may itself map to another entry.
    """
    return NearestNeighbours(
        entries.select(*within, column).distinct(), column, measure, within
    ).fullest(threshold + 1)


def lookalike_ingredients(substances: DataFrame, cutoff: int = 90) -> DataFrame:
    """Return pairs of ``unique_substance`` rows with similar spellings but different substances."""
    resolved = checkpoint(
        repartition_by_row_count(
            substances.filter("vtmid IS NOT NULL").select("ingredient", "vtmid"),
            "ingredient",
        )
    )
    index = SimilarityIndex(
        resolved.toDF("ingredient_b", "vtmid_b"), "ingredient_b", TOKEN_SORT, cutoff
    )
    queries = repartition_by_row_count(
        resolved.toDF("ingredient_a", "vtmid_a"), "ingredient_a"
    )
    pairs = index.search(
        queries,
        "ingredient_a",
        where="ingredient_a < ingredient_b AND vtmid_a != vtmid_b",
    )
    return pairs.select("ingredient_a", "ingredient_b", "vtmid_a", "vtmid_b", "score")


def description_clusters(texts: DataFrame, cutoff: int = 95) -> DataFrame:
    """Cluster distinct ``description`` values into connected components, each labelled with its minimum text.

    Two texts share an edge if they have the same numbers and the one that sorts first has a token-sort
    score of at least ``cutoff`` against the other. Texts with the same numbers and tokens are collapsed
    into a single node first, which avoids comparing every pair of word-order variants.
    """
    token_key = F.array_join(
        F.sort_array(
            F.array_remove(F.split(clean_text("description", TOKEN_SORT), " "), "")
        ),
        " ",
    )
    number_key = F.array_join(extract_number_set("description"), " ")
    keyed = checkpoint(
        repartition_by_row_count(texts, "description").withColumns(
            {"numbers": number_key, "words": token_key}
        )
    )
    nodes = checkpoint(
        keyed.groupBy("numbers", "words").agg(
            F.expr("min(description) AS node"),
            F.expr("max(description) AS last"),
            F.expr("count(1) AS size"),
        )
    )

    targets = nodes.selectExpr(
        "numbers", "words AS other_words", "node AS other", "last"
    )
    index = SimilarityIndex(
        repartition_by_row_count(targets, "other"),
        "other_words",
        TOKEN_SORT,
        cutoff,
        within=["numbers"],
    )
    # The score is asymmetric: a node is the query side if any of its texts sorts before one of the other node's.
    edges = index.search(
        repartition_by_row_count(nodes.select("numbers", "words", "node"), "node"),
        "words",
        "node < last AND node != other",
    )
    members = checkpoint(
        nodes.join(
            connected_components(edges.select("node", "other")), "node", "left"
        ).selectExpr(
            "numbers", "words", "node", "size", "coalesce(component, node) AS component"
        )
    )
    clusters = Lookup(
        members.groupBy("component").agg(
            F.expr("min(node) AS cluster_text"), F.expr("sum(size) AS cluster_size")
        )
    )
    labels = Lookup(
        clusters.join(members, ["component"]).select(
            "numbers", "words", "cluster_text", "cluster_size"
        )
    )
    return labels.join(keyed, ["numbers", "words"]).select(
        "description", "cluster_text", "cluster_size"
    )
