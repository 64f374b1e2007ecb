"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint, checkpoint_and_count

# Edges often point to a component's smallest node. Ranking by node id first contracts such a star in one pass.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with a ``component``, identified by one of its member nodes.

    Each pass merges every node into its lowest-ranked neighbour, which may be itself. After the initial passes,
    ranks come from a new hash each time. This removes a constant fraction of the nodes regardless of graph shape,
    so even a long chain takes a logarithmic number of passes. Nodes with only self-loops are excluded.
    """
    mappings = []
    edges, edge_count = checkpoint_and_count(_to_undirected(edges))
    while edge_count:
        mapping = Lookup(_find_min_neighbours(edges, seed=len(mappings)))
        partially_mapped = mapping.join(edges.toDF("node", "b"), ["node"]).selectExpr(
            "component AS a", "b AS node"
        )
        edges, edge_count = checkpoint_and_count(
            _to_undirected(
                mapping.join(partially_mapped, ["node"]).select("a", "component")
            )
        )
        mappings.append(mapping)

    labels = (mappings[0].rows if mappings else edges).toDF("origin", "node")
    for mapping in mappings[1:]:
        labels = mapping.join(labels, ["node"], "left").selectExpr(
            "origin", "coalesce(component, node) AS node"
        )
        if not mapping.small:
            labels = checkpoint(labels)
    return labels.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        endpoint: f"xxhash64({seed}, {endpoint})" if seed >= _ORDERED_PASSES else "0"
        for endpoint in "ab"
    }
    ranked_a, ranked_b = (
        f"struct({rank} AS rank, {endpoint} AS id)" for endpoint, rank in ranks.items()
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({ranked_a}, {ranked_b}) AS lower_end"
    )
    return endpoints.groupBy("node").agg(F.expr("min(lower_end).id AS component"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("x", "y")
        .filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
