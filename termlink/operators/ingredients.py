"""Final fallback step that matches a text to a substance using only its ingredient words."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.functions.quantities import strip_quantities
from termlink.functions.sql import min_concept_id, quote
from termlink.functions.tokens import strip_brackets
from termlink.operators.dictionary import Dictionary
from termlink.operators.rule_tables import RuleTable
from termlink.operators.verdicts import (
    first_verdict,
    match_verdict_sql,
    reject_verdict_sql,
)
from termlink.similarity.measures import TOKEN_SORT
from termlink.similarity.nearest import NearestNeighbours
from termlink.sources.schemas import MOIETY_COLUMNS


def strip_stop_words(df: DataFrame, text_col: str, stop_words: RuleTable) -> DataFrame:
    """Add ``without_stop_words``: the text with brackets, stop words and duplicate words removed."""

    def filter_stop_words(words_col: str, page: list[Row]) -> Column:
        stop_words_sql = ", ".join(quote(row.word) for row in page)
        return F.expr(f"filter({words_col}, word -> word NOT IN ({stop_words_sql}))")

    tokenised = df.withColumn(
        "without_stop_words", F.array_distinct(F.split(strip_brackets(text_col), " "))
    )
    filtered = stop_words.apply(tokenised, "without_stop_words", filter_stop_words)
    return filtered.withColumn(
        "without_stop_words", F.array_join("without_stop_words", " ")
    )


def ingredient_text(texts: DataFrame, stop_words: RuleTable) -> DataFrame:
    """Add ``stripped_text``, the part of ``match_text`` that may name an ingredient. Whitespace is not trimmed."""
    return (
        strip_stop_words(texts, "match_text", stop_words)
        .withColumn("stripped_text", strip_quantities("without_stop_words"))
        .selectExpr("*", "stripped_text != '' AS has_ingredient")
    )


def ingredient_queries(stripped_texts: DataFrame) -> DataFrame:
    """Deduplicate the non-empty ``stripped_text`` values, since many texts share the same one."""
    return stripped_texts.filter("has_ingredient").select("stripped_text").distinct()


def dictionary_ingredients(dictionary: Dictionary) -> DataFrame:
    """Return each product's ``ingredient`` words and its substance (``vtmid``, ``vtm_name``), if valid.

    Parsed products use their moieties; the rest fall back to their name without stop words.
    """
    key_cols = ["id_level", "concept_id"]
    products = dictionary.hierarchy.rows.filter(
        "id_level = 'VPID' OR id_level = 'APID' AND first_of_name"
    ).selectExpr(
        *key_cols,
        "match_name",
        "if(vtm_name IS NULL, NULL, vtmid) AS vtmid",
        "vtm_name",
    )
    parsed = dictionary.parsed_concepts().selectExpr(
        *key_cols, f"concat_ws(' ', {', '.join(MOIETY_COLUMNS)}) AS moieties"
    )
    per_product = (
        products.unionByName(parsed, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.expr("collect_set(moieties) AS parses"),
            F.expr("if(count(moieties) = 0, max(match_name), NULL) AS unparsed_name"),
            F.expr("max(vtmid) AS vtmid"),
            F.expr("max(vtm_name) AS vtm_name"),
        )
    )
    raw_ingredients = F.expr(
        "if(unparsed_name IS NULL, parses, array(without_stop_words))"
    )
    cleaned = F.transform(
        raw_ingredients, lambda text: strip_brackets(F.trim(strip_quantities(text)))
    )
    stripped = strip_stop_words(per_product, "unparsed_name", dictionary.stop_words)
    return stripped.select(
        *key_cols,
        F.explode(F.array_distinct(cleaned)).alias("ingredient"),
        "vtmid",
        "vtm_name",
    )


def unique_substance(ingredients: DataFrame) -> DataFrame:
    """Count the distinct substance names per ingredient string, and set ``vtmid`` if there is exactly one."""
    return ingredients.groupBy("ingredient").agg(
        F.expr("count(DISTINCT vtm_name) AS substance_count"),
        F.expr(
            f"if(min(vtm_name) = max(vtm_name), {min_concept_id('vtmid')}, NULL) AS vtmid"
        ),
    )


class IngredientMatcher:
    """Matches texts to the dictionary's ingredient strings by nearest-neighbour search, ignoring word order."""

    def __init__(self, dictionary: Dictionary):
        self._dictionary = dictionary
        substances = unique_substance(dictionary_ingredients(dictionary)).drop(
            "substance_count"
        )
        self.neighbours = NearestNeighbours(substances, "ingredient", TOKEN_SORT)

    def best_ingredients(self, stripped_texts: DataFrame) -> DataFrame:
        """Return the closest ingredient and its ``vtmid`` for ``ingredient_text`` rows, with no score threshold."""
        return self.neighbours.best(ingredient_queries(stripped_texts), "stripped_text")

    def decide(self, texts: DataFrame) -> DataFrame:
        """Return a match or reject verdict for every text."""
        stripped_texts = ingredient_text(
            texts.select("match_text"), self._dictionary.stop_words
        )
        best_matches = Lookup(self.best_ingredients(stripped_texts))
        verdict_sql = f"""CASE
            WHEN NOT has_ingredient THEN {reject_verdict_sql("fuzzy_moiety_no_moieties")}
            WHEN vtmid IS NULL THEN {reject_verdict_sql("fuzzy_moiety_no_unique_vtm")}
            WHEN score < {self._dictionary.rules.gates.ingredient} THEN {reject_verdict_sql("fuzzy_moiety_low_score")}
            ELSE {match_verdict_sql("vtmid", "'VTMID'", "fuzzy_moiety_vtm")} END"""
        return first_verdict(
            best_matches.join(stripped_texts, ["stripped_text"], "left", costly=True),
            verdict_sql,
        )
