"""Similarity scoring, similarity joins and nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.parallel import run_concurrently, repartition_by_row_count
from termlink.operators import variants
from termlink.operators.descriptions import with_description
from termlink.operators.ingredients import ingredient_queries, ingredient_text
from termlink.queries.inputs import Inputs
from termlink.similarity import join, measures
from termlink.similarity.nearest import NearestNeighbours
from termlink.similarity.pairs import score
from termlink.sources.feeds import read_feeds


def score_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed pairs by full and partial character-level similarity."""
    return _score_reviewed(
        Inputs(spark, data_dir),
        ratio=measures.RATIO,
        partial_ratio=measures.PARTIAL_RATIO,
    )


def score_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed pairs with measures that ignore case, punctuation, token order or extra tokens."""
    return _score_reviewed(
        Inputs(spark, data_dir),
        quick_ratio=measures.QUICK_RATIO,
        token_sort=measures.TOKEN_SORT,
        token_set=measures.TOKEN_SET,
        partial_token_sort=measures.PARTIAL_TOKEN_SORT,
        partial_token_set=measures.PARTIAL_TOKEN_SET,
    )


def score_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviewed pairs with the composite measures that the match thresholds are tuned for."""
    return _score_reviewed(
        Inputs(spark, data_dir),
        weighted=measures.WEIGHTED,
        lite=measures.LITE,
        weighted_unicode=measures.WEIGHTED_UNICODE,
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (text, dictionary name) pairs with a weighted score of at least 91."""
    return _join_to_names(Inputs(spark, data_dir), measures.WEIGHTED, 91)


def approx_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearly all (text, name) pairs with a token-sort score of at least 90, including all that score 100."""
    return _join_to_names(
        Inputs(spark, data_dir), measures.TOKEN_SORT, 90, approximate=True
    )


def top_k_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five generic product names with a lite score above 70 for each match text."""
    inputs = Inputs(spark, data_dir)
    texts, name_search = run_concurrently(
        spark,
        inputs.match_texts,
        lambda: _build_level_search(inputs, "VPID", measures.LITE),
    )
    return name_search.top(texts, "match_text", k=5, cutoff=71).select(
        "match_text", "place", "match_name", "score"
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the substance name most similar to each text's ingredient tokens, with no minimum score."""
    inputs = Inputs(spark, data_dir)
    texts, name_search = run_concurrently(
        spark,
        lambda: _get_ingredient_texts(inputs),
        lambda: _build_level_search(inputs, "VTMID", measures.WEIGHTED),
    )
    return name_search.best(ingredient_queries(texts), "stripped_text")


def best_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dictionary ingredient string most similar to each text's ingredient tokens, ignoring token order."""
    inputs = Inputs(spark, data_dir)
    texts, ingredient_matcher = run_concurrently(
        spark, lambda: _get_ingredient_texts(inputs), lambda: inputs.matcher.ingredients
    )
    return ingredient_matcher.best_ingredients(texts).drop("vtmid")


def fuzzy_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entry in a hospital's drug list to its most complete near-duplicate in the same list."""
    entries = with_description(read_feeds(Inputs(spark, data_dir), ["source_a"]))
    return variants.fuzzy_dedupe(entries, "description", within=["org_code"])


def description_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants across all hospitals so that one review can cover a whole cluster."""
    return variants.description_clusters(Inputs(spark, data_dir).texts())


def _score_reviewed(inputs: Inputs, **named_measures: measures.Measure) -> DataFrame:
    pairs = repartition_by_row_count(
        inputs.reviewed_pairs(), "description", "match_term"
    )
    return pairs.withColumns(
        {
            name: score("description", "match_term", measure)
            for name, measure in named_measures.items()
        }
    )


def _join_to_names(
    inputs: Inputs, measure: measures.Measure, cutoff: int, approximate: bool = False
) -> DataFrame:
    concepts = inputs.dictionary.current_concepts()
    return join.similarity_join(
        inputs.texts(),
        "description",
        concepts,
        "concept_name",
        measure,
        cutoff,
        approximate,
    )


def _build_level_search(
    inputs: Inputs, id_level: str, measure: measures.Measure
) -> NearestNeighbours:
    names = (
        inputs.dictionary.current_concepts()
        .filter(f"id_level = '{id_level}'")
        .select("match_name")
        .distinct()
    )
    return NearestNeighbours(names, "match_name", measure)


def _get_ingredient_texts(inputs: Inputs) -> DataFrame:
    return ingredient_text(inputs.match_texts(), inputs.dictionary.stop_words)
