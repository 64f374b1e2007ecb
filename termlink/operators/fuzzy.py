"""Fuzzy matching steps that compare a whole text with dictionary names.

A single similarity join at the lowest threshold collects the inputs for all steps in one row per
text. Each step is an expression over that row that returns a verdict or null, so a ``coalesce``
applies the steps in order. None of these steps applies the veto rules; ``reports.audit`` lists the
matches those rules would have rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, left_merge_join
from termlink.execution.parallel import locked_cached_property, repartition_by_row_count
from termlink.functions.quantities import extract_number_set, numbers_agree
from termlink.functions.sql import min_concept_id, quote
from termlink.operators.dictionary import Dictionary
from termlink.operators.exact import LEVEL_PRIORITY
from termlink.operators.verdicts import match_verdict_sql, reject_verdict_sql
from termlink.rules import Rules
from termlink.similarity.join import prepare_search
from termlink.similarity.measures import LITE

# The evidence column that holds each level's closest name, most general level first.
_BEST_OF_LEVEL = {
    "VTMID": "best_substance",
    "VPID": "best_generic",
    "APID": "best_supplied",
}

DICTIONARY_STEP = "fuzzy_non_linked"
DILUENT_REJECT = "fuzzy_diluent_low_score"
FREE_FROM_REJECT = "fuzzy_x_free_low_score"
TIED_REJECT = "fuzzy_linked_tied_confidence_score"
FREE_FROM_KEYWORD = "free"
FREE_FROM_CONDITION = f"contains(match_text, ' {FREE_FROM_KEYWORD} ')"


def diluent_condition(rules: Rules, also_in: str = "match_text") -> str:
    """Build a SQL predicate: the text contains, but does not start with, a diluent that ``also_in`` contains."""
    conditions = (
        f"contains(match_text, {diluent}) AND NOT startswith(match_text, {diluent}) AND contains({also_in}, {diluent})"
        for diluent in map(quote, rules.diluents)
    )
    return f"({' OR '.join(['false', *conditions])})"


def keyword_condition(rules: Rules) -> str:
    """Build a SQL predicate for texts handled by the diluent or free-from step."""
    return f"({diluent_condition(rules)} OR {FREE_FROM_CONDITION})"


class NameMatcher:
    """Matches texts to an index of distinct dictionary names by lite score. A name shared by levels is scored once."""

    def __init__(self, dictionary: Dictionary):
        self._dictionary = dictionary
        self._rules = dictionary.rules
        names = (
            repartition_by_row_count(dictionary.concepts, "match_name")
            .groupBy("match_name", "id_level")
            .agg(F.expr(f"{min_concept_id('concept_id')} AS match_id"))
            .groupBy("match_name")
            .agg(
                F.expr("sort_array(collect_list(struct(id_level, match_id))) AS levels")
            )
        )
        self._search = prepare_search(
            names, "match_name", LITE, self._rules.gates.lowest_for_names
        )

    def closest_names(self, texts: DataFrame) -> DataFrame:
        """Return the best per-level, diluent and free-from matches for each text that has a similar name."""
        return self._closest_names(
            repartition_by_row_count(texts.select("match_text"), "match_text")
        )

    def _closest_names(self, texts: DataFrame) -> DataFrame:
        filters = {
            column: f"id_level = '{level}'" for level, column in _BEST_OF_LEVEL.items()
        }
        filters["best_diluent"] = diluent_condition(self._rules, also_in="match_name")
        filters["best_free_from"] = f"contains(match_name, '{FREE_FROM_KEYWORD}')"
        best_sql = f"""min_by(struct(id_level, match_id, match_name, score, agree),
                          struct(-score, {LEVEL_PRIORITY}, match_name))"""
        return (
            self._search(texts, "match_text")
            .withColumn("agree", numbers_agree("match_text", "match_name"))
            .selectExpr("*", "inline(levels)")
            .groupBy("match_text")
            .agg(
                *(
                    F.expr(f"{best_sql} FILTER (WHERE {condition}) AS {name}")
                    for name, condition in filters.items()
                )
            )
        )

    def best_concepts(self, texts: DataFrame) -> DataFrame:
        """Return the closest concept for each text and level, if it meets the dictionary threshold."""
        unpivot_sql = f"inline(array({', '.join(_BEST_OF_LEVEL.values())}))"
        closest = self.closest_names(texts).selectExpr("match_text", unpivot_sql)
        return closest.filter(f"score >= {self._rules.gates.dictionary}").drop("agree")

    def best_with_keyword(self, texts: DataFrame) -> DataFrame:
        """Return each text's closest concept for the diluent or free-from ``step``, including near misses."""
        free_from_sql = f"if({FREE_FROM_CONDITION}, best_free_from, NULL)"
        unpivot_sql = f"stack(2, 'diluent', best_diluent, 'free_from', {free_from_sql}) AS (step, best)"
        closest = self.closest_names(
            texts.filter(f"{diluent_condition(self._rules)} OR {FREE_FROM_CONDITION}")
        )
        return (
            closest.selectExpr("match_text", unpivot_sql)
            .filter("best IS NOT NULL")
            .select("match_text", "step", "best.*")
        )

    def evidence(
        self, texts: DataFrame, chosen: DataFrame | None = None, in_order: bool = False
    ) -> DataFrame:
        """Join every text to its ``closest_names`` and to its ``choose_candidate`` row as the struct ``chosen``.

        If the steps will run ``in_order``, the name search skips texts that their candidate alone decides.
        """
        df = texts.select("match_text")
        needs_search = "true"
        if chosen is not None:
            if in_order:
                with_numbers = df.withColumn(
                    "numbers", extract_number_set("match_text")
                )
                df = self._substance_numbers.join(
                    with_numbers, ["numbers"], "left", costly=True
                ).drop("numbers")
                # Only a keyword step, or a substance name with matching numbers, takes precedence over the candidate.
                needs_search = f"{keyword_condition(self._rules)} OR of_substance OR {_candidate_verdict(self._rules)} IS NULL"
            chosen_structs = chosen.selectExpr(
                "match_text", "struct(* EXCEPT (match_text)) AS chosen"
            )
            df = left_merge_join(df, chosen_structs, "match_text")
        df = repartition_by_row_count(df, "match_text")
        closest = self._closest_names(df.filter(needs_search).select("match_text"))
        return left_merge_join(df.drop("of_substance"), closest, "match_text")

    @locked_cached_property
    def _substance_numbers(self) -> Lookup:
        """The distinct number sets in substance names. Most names have no numbers, while most texts have a strength."""
        substances = self._dictionary.concepts.filter("id_level = 'VTMID'")
        number_sets = substances.select(
            extract_number_set("match_name").alias("numbers")
        ).distinct()
        return Lookup(number_sets.selectExpr("numbers", "true AS of_substance"))


def diluent_step(rules: Rules) -> str:
    """Build SQL that matches a text mentioning a diluent only to a near-identical name with that diluent."""
    return _terminal_step(
        diluent_condition(rules),
        "best_diluent",
        rules.gates.diluent,
        "fuzzy_diluent",
        DILUENT_REJECT,
    )


def free_from_step(rules: Rules) -> str:
    """Build SQL that matches a text with "free" in mid-sentence only to a name that also contains "free"."""
    return _terminal_step(
        FREE_FROM_CONDITION,
        "best_free_from",
        rules.gates.free_from,
        "fuzzy_x_free",
        FREE_FROM_REJECT,
    )


def linked_step(rules: Rules) -> str:
    """Build SQL that matches a text with candidates to a near-identical substance name, else its chosen candidate."""
    return f"""CASE
        WHEN chosen IS NOT NULL AND best_substance.score >= {rules.gates.linked_substance} AND best_substance.agree
            THEN {_match_verdict("best_substance", "fuzzy_linked_vtm")}
        ELSE {_candidate_verdict(rules)} END"""


def dictionary_winner(rules: Rules) -> str:
    """Build SQL for the most general per-level best match that meets the threshold and has the text's numbers.

    Lower-ranked names within a level are not considered.
    """
    threshold = rules.gates.dictionary
    cases = (
        f"WHEN {best}.score >= {threshold} AND {best}.agree THEN {best}"
        for best in _BEST_OF_LEVEL.values()
    )
    return f"(CASE {' '.join(cases)} END)"


def dictionary_step(rules: Rules) -> str:
    """Build SQL that matches a text to its ``dictionary_winner``. This step never rejects a text."""
    best_match_sql = dictionary_winner(rules)
    return f"if({best_match_sql} IS NULL, NULL, {_match_verdict(best_match_sql, DICTIONARY_STEP)})"


def _candidate_verdict(rules: Rules) -> str:
    """Build SQL for the chosen candidate's verdict, which is null if undecided."""
    return f"""(CASE
        WHEN chosen.decision = 'tied'
            THEN {reject_verdict_sql(TIED_REJECT)}
        WHEN chosen.score >= {rules.gates.linked} AND (chosen.agree OR chosen.id_level = 'VTMID')
            THEN {_match_verdict("chosen", "fuzzy_linked")} END)"""


def _terminal_step(
    condition: str, best_col: str, threshold: int, step: str, reason: str
) -> str:
    """Build SQL that matches or rejects every text meeting ``condition``, because a looser match would be unsafe."""
    return f"if({condition}, if({best_col}.score >= {threshold}, {_match_verdict(best_col, step)}, {reject_verdict_sql(reason)}), NULL)"


def _match_verdict(concept_sql: str, step: str) -> str:
    return match_verdict_sql(f"{concept_sql}.match_id", f"{concept_sql}.id_level", step)
