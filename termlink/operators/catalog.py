"""Concept lookup by current or former id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.lineage import checkpoint, checkpoint_and_count
from termlink.operators.dictionary import Dictionary


def former_ids(dictionary: Dictionary) -> DataFrame:
    """Return each former id of a valid substance or generic product, with its current id and name."""
    replacements = dictionary.entries.filter("valid AND former_id IS NOT NULL")
    return replacements.select(
        "id_level", "former_id", "concept_id", dictionary.match_name("concept_name")
    )


def concept_catalog(dictionary: Dictionary) -> DataFrame:
    """Return one row per current or former id of a valid concept, with its level, name, current id and substance.

    If an id is one concept's current id and another's former id, the current id takes precedence.
    """
    valid_entries = dictionary.entries.filter("valid")
    substances = valid_entries.filter("id_level = 'VTMID'").selectExpr(
        "concept_id AS substance"
    )
    generics = (
        valid_entries.filter("id_level = 'VPID'")
        .selectExpr("concept_id AS generic", "parent_id AS substance")
        .join(substances, "substance", "left_semi")
    )
    return (
        valid_entries.selectExpr(
            "*", "if(id_level = 'APID', parent_id, concept_id) AS generic"
        )
        .join(generics, "generic", "left")
        .selectExpr(
            "explode(array_compact(array(concept_id, former_id))) AS claimed_id",
            "catalog_level",
            "concept_id AS current_id",
            "concept_name",
            "if(id_level = 'VTMID', concept_id, substance) AS vtmid",
        )
        .groupBy("claimed_id")
        .agg(
            F.expr(
                """min_by(struct(catalog_level, current_id, concept_name, vtmid),
                          struct(current_id != claimed_id, CAST(current_id AS bigint))) AS owner"""
            )
        )
        .selectExpr("claimed_id AS concept_id", "owner.*")
    )


def resolve_successors(dictionary: Dictionary) -> DataFrame:
    """Return the nearest current id and its distance in ``hops`` for each ``concept_id`` whose replacements reach one.

    Each row has at most one former id, so traversing backwards from a current id follows a single path.
    Pointer jumping doubles the step size in each iteration, so even long chains need few iterations. The
    search stops when an iteration finds no new ids, so it also terminates on cycles.
    """
    entries = dictionary.entries
    edges = entries.filter("former_id IS NOT NULL").select("concept_id", "former_id")
    visited, count = checkpoint_and_count(
        entries.filter("valid").selectExpr(
            "concept_id", "concept_id AS current_id", "0 AS hops"
        )
    )
    step = 1
    while True:
        predecessors = visited.join(edges, "concept_id").selectExpr(
            "former_id", "current_id", f"hops + {step}"
        )
        nearest = F.expr(
            "min_by(struct(current_id, hops), struct(hops, CAST(current_id AS bigint))) AS nearest"
        )
        new_visited, new_count = checkpoint_and_count(
            visited.union(predecessors)
            .groupBy("concept_id")
            .agg(nearest)
            .select("concept_id", "nearest.*")
        )
        if new_count == count:
            return visited
        next_edges = edges.toDF("former_id", "earlier_id")
        edges = checkpoint(
            edges.join(next_edges, "former_id").selectExpr(
                "concept_id", "earlier_id AS former_id"
            )
        )
        visited = new_visited
        count = new_count
        step = 2 * step
