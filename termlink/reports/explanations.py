"""Explain matching decisions for expert reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, left_merge_join
from termlink.execution.lineage import checkpoint
from termlink.functions.sql import string_array
from termlink.operators.candidates import choose_candidate, resolve_ties_with_evidence
from termlink.operators.dictionary import Dictionary
from termlink.operators.exact import LEVEL_PRIORITY
from termlink.operators.fuzzy import (
    DILUENT_REJECT,
    FREE_FROM_KEYWORD,
    FREE_FROM_REJECT,
    TIED_REJECT,
)
from termlink.similarity.measures import LITE
from termlink.similarity.nearest import NearestNeighbours
from termlink.sources.schemas import DESCRIPTION_KEY

# Explanation for each tie-breaking rule, keyed by (candidate level, resolved level).
TIE_REASONS = {
    ("APID", "APID"): "unique max confidence APID",
    ("APID", "VPID"): "tied max confidence APID, unique max confidence VPID",
    ("APID", "VTMID"): "tied max confidence APID/VPID, unique max confidence VTMID",
    ("VPID", "VPID"): "unique max confidence VPID",
    ("VPID", "VTMID"): "tied max confidence VPID, unique max confidence VTMID",
}
STRENGTH_MISMATCH = "Strength mismatch so map to VTMID"


def explain_choices(top_candidates: DataFrame, hierarchy: Lookup) -> DataFrame:
    """Return the chosen concept, tie counts per level and deciding rule for each text from ``select_top_candidates``.

    If a strength mismatch caused a fallback to the substance, ``explanation`` reports that instead of the rule.
    """
    resolved = checkpoint(resolve_ties_with_evidence(top_candidates, hierarchy))
    when_clauses = (
        f"WHEN tied_level = '{tied_level}' AND id_level = '{resolved_level}' THEN '{reason}'"
        for (tied_level, resolved_level), reason in TIE_REASONS.items()
    )
    reasons = resolved.selectExpr(
        "match_text",
        "top_apids",
        "top_vpids",
        "term",
        f"CASE {' '.join(when_clauses)} ELSE '{TIED_REJECT}' END AS tie_reason",
    )
    name_lookup = hierarchy.view("id_level", "concept_id AS match_id", "match_name")
    chosen = name_lookup.join(
        choose_candidate(resolved), ["id_level", "match_id"], "left"
    )
    return left_merge_join(chosen, reasons, "match_text").selectExpr(
        *(
            "match_text",
            "score",
            "match_id",
            "id_level",
            "top_apids",
            "top_vpids",
            "tie_reason",
        ),
        f"if(decision = 'substance_only', '{STRENGTH_MISMATCH}', tie_reason) AS explanation",
        "if(decision = 'substance_only', match_name, term) AS explained_term",
    )


def explain_keyword_rejects(outcomes: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the nearest name, at any score, for each description rejected by the diluent or free-from step.

    ``outcomes`` is the output of ``Matcher.match``, with a ``row_count``. Each text is compared only with names
    that share its keyword. If there are none, the nearest concept and its score are null.
    """
    diluents = string_array(dictionary.rules.diluents)
    free_from = string_array([FREE_FROM_KEYWORD])
    rejects = outcomes.filter(F.col("reason").isin(DILUENT_REJECT, FREE_FROM_REJECT))
    text_diluents = f"filter({diluents}, word -> contains(match_text, word) AND NOT startswith(match_text, word))"
    texts = rejects.selectExpr(
        "match_text",
        f"explode(if(reason = '{DILUENT_REJECT}', {text_diluents}, {free_from})) keyword",
    )

    name_keywords = f"filter(array_union({diluents}, {free_from}), word -> contains(match_name, word))"
    preferred_concept = f"min(struct({LEVEL_PRIORITY} AS priority, CAST(concept_id AS bigint), concept_id, id_level))"
    names = (
        dictionary.concepts.selectExpr("*", f"explode({name_keywords}) AS keyword")
        .groupBy("keyword", "match_name")
        .agg(F.expr(f"{preferred_concept} AS concept"))
        .selectExpr("keyword", "match_name", "concept.concept_id", "concept.id_level")
    )
    # Ties are broken by level before name, so find the nearest name for each level first.
    queries = texts.distinct().selectExpr(
        "*", "explode(array('VTMID', 'VPID', 'APID')) AS id_level"
    )
    neighbours = NearestNeighbours(
        names, "match_name", LITE, ["keyword", "id_level"]
    ).top(queries, "match_text", k=1)
    neighbour_struct = (
        "struct(concept_id AS nearest_id, id_level, match_name AS nearest_name, score)"
    )
    nearest = neighbours.groupBy("match_text").agg(
        F.expr(
            f"min_by({neighbour_struct}, struct(-score, {LEVEL_PRIORITY}, match_name)) AS nearest"
        )
    )
    explained = Lookup(nearest).join(rejects, ["match_text"], "left")
    return explained.select(*DESCRIPTION_KEY, "reason", "row_count", "nearest.*")
