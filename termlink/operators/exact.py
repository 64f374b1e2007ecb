"""Exact matching of texts to current and former dictionary names by token signature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.functions.tokens import token_signature
from termlink.operators.dictionary import Dictionary

# Tie-breaker for otherwise equal concepts; the lowest value takes precedence.
LEVEL_PRIORITY = "CASE id_level WHEN 'VTMID' THEN 1 WHEN 'APID' THEN 2 ELSE 3 END"


def name_signatures(dictionary: Dictionary) -> DataFrame:
    """Return every current and ``former`` name with its token ``signature``."""
    current_names = dictionary.concepts.selectExpr(
        "id_level", "concept_id", "match_name", "false AS former"
    )
    names = current_names.union(dictionary.former_names().selectExpr("*", "true"))
    return names.withColumn("signature", token_signature("match_name"))


class ExactMatcher:
    """Matches texts against the dictionary deduplicated by signature, so that each lookup is a single join."""

    def __init__(self, dictionary: Dictionary):
        best_match_sql = f"""min_by(
            struct(concept_id AS match_id, id_level, if(former, 'exact_by_prev_name', 'exact_by_name') AS match_level),
            struct(former, {LEVEL_PRIORITY}, match_name, CAST(concept_id AS bigint))) AS winner"""
        self._winners = Lookup(
            name_signatures(dictionary).groupBy("signature").agg(F.expr(best_match_sql))
        )

    def match_texts(self, texts: DataFrame) -> DataFrame:
        """Return each ``match_text`` that has an exact match, with its match columns."""
        return (
            self._look_up(texts, "match_text")
            .filter("winner IS NOT NULL")
            .select("match_text", "winner.*")
        )

    def match_descriptions(
        self, descriptions: DataFrame, eligible: str = "true"
    ) -> DataFrame:
        """Add the match columns, populated where ``eligible`` is true. The text including its form is tried first."""
        with_form_match = self._look_up(descriptions, "match_text").withColumnRenamed(
            "winner", "with_form"
        )
        return (
            self._look_up(with_form_match, "base_text")
            .withColumn(
                "winner", F.expr(f"if({eligible}, coalesce(with_form, winner), NULL)")
            )
            .select(*descriptions.columns, "winner.*")
        )

    def _look_up(self, df: DataFrame, text_col: str) -> DataFrame:
        with_signature = df.withColumn("signature", token_signature(text_col))
        return self._winners.join(with_signature, ["signature"], "left").drop(
            "signature"
        )
