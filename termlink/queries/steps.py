"""Run each matching step in isolation over all match texts to inspect its decisions and their reasons."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.lineage import checkpoint
from termlink.execution.parallel import run_concurrently
from termlink.operators import candidates, entities, fuzzy
from termlink.operators.verdicts import DECIDED, first_verdict
from termlink.queries.inputs import Inputs
from termlink.reports import explanations


def exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each text to the concept whose current or former name has exactly the same tokens."""
    inputs = Inputs(spark, data_dir)
    texts, exact_index = _compute_texts_and_index(inputs, lambda: inputs.matcher.exact)
    return exact_index.match_texts(texts)


def ingredient_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose ingredients all appear in a text, preferring those with the most ingredients."""
    texts, product_index = _compute_texts_and_product_index(Inputs(spark, data_dir))
    return product_index.fullest_fits(texts)


def entity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique product per level that matches a text's ingredients, site, dose form and strengths."""
    texts, product_index = _compute_texts_and_product_index(Inputs(spark, data_dir))
    return product_index.match_per_level(texts)


def resolve_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each text to a single ingredient, or flag it as ambiguous."""
    texts, product_index = _compute_texts_and_product_index(Inputs(spark, data_dir))
    return product_index.resolve_ingredients(texts).drop("most_moieties")


def ingredient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate products for each unambiguous text, or one null candidate if there are none."""
    texts, product_index = _compute_texts_and_product_index(Inputs(spark, data_dir))
    resolved = checkpoint(product_index.resolve_ingredients(texts))
    unmatched_texts = texts.join(resolved, "match_text", "left_anti")
    return product_index.candidates(resolved).unionByName(
        unmatched_texts, allowMissingColumns=True
    )


def maximal_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct ingredients and brands mentioned in each text."""
    inputs = Inputs(spark, data_dir)
    return entities.find_entity_phrases(inputs.match_texts(), inputs.dictionary)


def top_scoring_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring candidates for each text, including ties."""
    return candidates.select_top_candidates(_find_candidates(Inputs(spark, data_dir)))


def resolve_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ties among the top candidates to their common generic product or substance."""
    inputs = Inputs(spark, data_dir)
    pairs, hierarchy = run_concurrently(
        spark, lambda: _find_candidates(inputs), lambda: inputs.dictionary.hierarchy
    )
    return candidates.resolve_ties(candidates.select_top_candidates(pairs), hierarchy)


def choose_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one concept per text with candidates, falling back to the substance on a strength mismatch."""
    return candidates.choose_candidate(resolve_ties(spark, data_dir))


def explain_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each text's top candidates led to a supplier's product, a generic product, a substance or a tie."""
    inputs = Inputs(spark, data_dir)
    pairs, hierarchy = run_concurrently(
        spark, lambda: _find_candidates(inputs), lambda: inputs.dictionary.hierarchy
    )
    return explanations.explain_choices(
        candidates.select_top_candidates(pairs), hierarchy
    )


def explain_keyword_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest name, at any score, for each description rejected by the diluent or free-from step."""
    inputs = Inputs(spark, data_dir)
    return explanations.explain_keyword_rejects(
        inputs.matcher.match(inputs.descriptions()), inputs.dictionary
    )


def best_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's most similar concept at each level."""
    inputs = Inputs(spark, data_dir)
    texts, name_index = _compute_texts_and_index(inputs, lambda: inputs.matcher.names)
    return name_index.best_concepts(texts)


def best_concept_with_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest concept scoring at least 91 for each diluent and free-from verdict, for threshold tuning."""
    inputs = Inputs(spark, data_dir)
    texts, name_index = _compute_texts_and_index(inputs, lambda: inputs.matcher.names)
    return name_index.best_with_keyword(texts)


def diluent_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each text that mentions a diluent."""
    inputs = Inputs(spark, data_dir)
    texts, name_index = _compute_texts_and_index(inputs, lambda: inputs.matcher.names)
    diluent_texts = texts.filter(fuzzy.diluent_condition(inputs.rules))
    return first_verdict(
        name_index.evidence(diluent_texts), fuzzy.diluent_step(inputs.rules)
    )


def free_from_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each text that describes a product as free from something."""
    inputs = Inputs(spark, data_dir)
    texts, name_index = _compute_texts_and_index(inputs, lambda: inputs.matcher.names)
    return first_verdict(
        name_index.evidence(texts.filter(fuzzy.FREE_FROM_CONDITION)),
        fuzzy.free_from_step(inputs.rules),
    )


def linked_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts for texts that can be decided from their ingredient candidates."""
    inputs = Inputs(spark, data_dir)
    matcher = inputs.matcher
    resolved, name_index, _ = run_concurrently(
        spark,
        lambda: _resolve_ingredients(inputs),
        lambda: matcher.names,
        lambda: inputs.dictionary.hierarchy,
    )
    evidence = name_index.evidence(
        resolved, matcher.choose(matcher.entities.candidates(resolved))
    )
    return first_verdict(evidence, fuzzy.linked_step(inputs.rules)).filter(DECIDED)


def dictionary_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match texts against the whole dictionary and return the matches with their scores."""
    inputs = Inputs(spark, data_dir)
    texts, name_index = _compute_texts_and_index(inputs, lambda: inputs.matcher.names)
    best_matches = name_index.closest_names(texts).selectExpr(
        "match_text", f"inline(array({fuzzy.dictionary_winner(inputs.rules)}))"
    )
    return best_matches.filter("match_id IS NOT NULL").selectExpr(
        "match_text",
        "match_id",
        "id_level",
        f"'{fuzzy.DICTIONARY_STEP}' AS match_level",
        "score",
    )


def ingredient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each text to a substance using only its ingredient words, or return the rejection reason."""
    inputs = Inputs(spark, data_dir)
    texts, ingredient_index = _compute_texts_and_index(
        inputs, lambda: inputs.matcher.ingredients
    )
    return ingredient_index.decide(texts)


def _compute_texts_and_index(inputs: Inputs, index: Callable) -> list:
    """Compute the match texts and an index concurrently."""
    return run_concurrently(inputs.spark, inputs.match_texts, index)


def _compute_texts_and_product_index(inputs: Inputs) -> list:
    return _compute_texts_and_index(inputs, lambda: inputs.matcher.entities)


def _resolve_ingredients(inputs: Inputs) -> DataFrame:
    texts, product_index = _compute_texts_and_product_index(inputs)
    return checkpoint(product_index.resolve_ingredients(texts))


def _find_candidates(inputs: Inputs) -> DataFrame:
    resolved = _resolve_ingredients(inputs)
    return inputs.matcher.entities.candidates(resolved)
