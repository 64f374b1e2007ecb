"""Dictionary views and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from termlink.execution.lineage import checkpoint
from termlink.operators import catalog, ingredients, variants
from termlink.queries.inputs import Inputs
from termlink.reports import dictionary_quality


def current_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid concepts at all three levels, with the names used for matching."""
    return Inputs(spark, data_dir).dictionary.current_concepts()


def former_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return former product names that are still eligible for matching."""
    return Inputs(spark, data_dir).dictionary.former_names()


def former_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the former IDs of valid concepts to their current ID and name."""
    return catalog.former_ids(Inputs(spark, data_dir).dictionary)


def parsed_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed product names eligible for ingredient matching."""
    return Inputs(spark, data_dir).dictionary.parsed_concepts()


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate supplier products by name."""
    return Inputs(spark, data_dir).dictionary.distinct_products()


def dedupe_parsed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate supplier products by term and parsed fields."""
    return Inputs(spark, data_dir).dictionary.distinct_parsed_products()


def stop_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop words excluded from ingredient names."""
    return Inputs(spark, data_dir).dictionary.stop_vocabulary()


def lift_to_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supplier product to the concept reported for its matches: itself or its generic parent."""
    return Inputs(spark, data_dir).dictionary.lift_to_generic()


def concept_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, name, current ID and substance for every current or former ID."""
    return catalog.concept_catalog(Inputs(spark, data_dir).dictionary)


def resolve_retired_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ground truth code to its current concept, following ID replacements transitively."""
    inputs = Inputs(spark, data_dir)
    codes = inputs["ground_truth"].select("ws_id").dropna().distinct()
    return codes.join(
        catalog.resolve_successors(inputs.dictionary).withColumnRenamed(
            "concept_id", "ws_id"
        ),
        "ws_id",
        "left",
    )


def dictionary_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate generic product names within a substance. Warn if the release is unsuitable for matching."""
    duplicates = checkpoint(
        dictionary_quality.duplicate_names(Inputs(spark, data_dir).dictionary)
    )
    dictionary_quality.check_dictionary(duplicates)
    return duplicates.filter("id_level = 'VPID'").drop("id_level")


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid products with a broken parent reference or a missing, unusable, duplicate or stale parse."""
    return dictionary_quality.dictionary_gaps(Inputs(spark, data_dir).dictionary)


def signature_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct names that share a token signature, so exact matching cannot distinguish them."""
    return dictionary_quality.signature_collisions(Inputs(spark, data_dir).dictionary)


def dictionary_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient tokens and substance for each product."""
    return ingredients.dictionary_ingredients(Inputs(spark, data_dir).dictionary)


def unique_substance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each ingredient string resolves to exactly one substance."""
    return ingredients.unique_substance(dictionary_ingredients(spark, data_dir))


def lookalike_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredient and brand names with near-identical spellings that map to different substances."""
    return variants.lookalike_ingredients(unique_substance(spark, data_dir))
