"""Selection of one concept from the candidates that share a text's ingredients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.functions.quantities import numbers_agree
from termlink.functions.sql import min_concept_id
from termlink.similarity.measures import WEIGHTED
from termlink.similarity.pairs import score_for_best


def select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose ``term`` has the best weighted ``score`` per text across both levels, including ties."""
    return (
        candidates.withColumn("score", score_for_best("match_text", "term", WEIGHTED))
        .selectExpr(
            "*", "rank() OVER (PARTITION BY match_text ORDER BY score DESC) AS place"
        )
        .filter("place = 1")
        .drop("place")
    )


def resolve_ties(top_candidates: DataFrame, hierarchy: Lookup) -> DataFrame:
    """Resolve each text to its single top candidate, or to the lowest common ancestor of its tied candidates.

    Supplier products are tried first, then generic products. If neither level resolves the tie, every
    result column except ``score`` is null. ``hierarchy`` is the dictionary's concept hierarchy.
    """
    return resolve_ties_with_evidence(top_candidates, hierarchy).select(
        "match_text", "score", "match_id", "id_level", "vtmid", "term"
    )


def resolve_ties_with_evidence(
    top_candidates: DataFrame, hierarchy: Lookup
) -> DataFrame:
    """Like ``resolve_ties``, but add the top candidate count per level and the ``tied_level`` that resolved the tie."""

    def unique_id_or_null(column: str) -> Column:
        numeric_id = f"CAST({column} AS bigint)"
        return F.expr(
            f"if(min({numeric_id}) = max({numeric_id}), {min_concept_id(column)}, NULL) AS {column}"
        )

    resolved_match_sql = """CASE
        WHEN concept_id IS NOT NULL THEN struct(concept_id AS match_id, id_level, vtmid, term)
        WHEN vpid IS NOT NULL THEN struct(vpid AS match_id, 'VPID' AS id_level, vtmid, term)
        WHEN vtmid IS NOT NULL THEN struct(vtmid AS match_id, 'VTMID' AS id_level, vtmid, term) END"""
    return (
        hierarchy.view("id_level", "concept_id", "vpid", "vtmid")
        .join(top_candidates, ["id_level", "concept_id"], "left", costly=True)
        .groupBy("match_text", "score", "id_level")
        .agg(
            unique_id_or_null("concept_id"),
            unique_id_or_null("vpid"),
            unique_id_or_null("vtmid"),
            F.expr("min(term) AS term"),
            F.expr("count(1) AS tied"),
        )
        .withColumn("settled", F.expr(resolved_match_sql))
        .groupBy("match_text", "score")
        .agg(
            F.expr(
                "max_by(settled, id_level = 'APID') FILTER (WHERE settled IS NOT NULL) AS winner"
            ),
            F.expr(
                "max_by(id_level, id_level = 'APID') FILTER (WHERE settled IS NOT NULL) AS tied_level"
            ),
            F.expr("sum(if(id_level = 'APID', tied, 0)) AS top_apids"),
            F.expr("sum(if(id_level = 'VPID', tied, 0)) AS top_vpids"),
        )
        .selectExpr("* EXCEPT (winner)", "winner.*")
    )


def choose_candidate(resolved: DataFrame) -> DataFrame:
    """Fall back from a product to its substance when the product's numbers do not match those in the text."""
    return resolved.withColumn("agree", numbers_agree("match_text", "term")).selectExpr(
        "match_text",
        "score",
        "agree",
        """CASE WHEN match_id IS NULL THEN 'tied'
                WHEN NOT agree AND vtmid IS NOT NULL THEN 'substance_only'
                ELSE 'kept' END AS decision""",
        "if(decision = 'substance_only', vtmid, match_id) AS match_id",
        "if(decision = 'substance_only', 'VTMID', id_level) AS id_level",
    )
