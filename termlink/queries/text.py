"""Normalise and parse the submitted texts, one rule set at a time."""

from pyspark.sql import DataFrame, SparkSession

from termlink.functions import quantities, safety, tokens
from termlink.functions.normalise import (
    rename_drugs,
    apply_replacements,
    normalise_dose_separators,
)
from termlink.operators import ingredients, strengths
from termlink.queries.inputs import Inputs
from termlink.reports import dictionary_quality


def normalise_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace synonyms for release types, coatings and similar terms with their canonical wording."""
    inputs = Inputs(spark, data_dir)
    return inputs.texts().withColumn(
        "normalised", apply_replacements("description", inputs.rules.synonyms)
    )


def normalise_dose_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand and pluralise the dose forms in each text, and strip leftover markup."""
    inputs = Inputs(spark, data_dir)
    return inputs.texts().withColumn(
        "normalised", apply_replacements("description", inputs.rules.dose_forms)
    )


def normalise_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace former drug names in each text with their current names."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.texts().selectExpr("description", "description AS normalised")
    return inputs.dictionary.name_changes.apply(texts, "normalised", rename_drugs)


def normalise_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise dose separators to slashes, then units to the dictionary's spellings."""
    inputs = Inputs(spark, data_dir)
    slash_separated = inputs.texts().withColumn(
        "with_slashes", normalise_dose_separators("description")
    )
    return slash_separated.withColumn(
        "normalised", apply_replacements("with_slashes", inputs.rules.units)
    )


def prepare_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fully normalised description, both without and with its dose form."""
    return Inputs(spark, data_dir).prepared().drop("row_count")


def block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag texts that are known to be unmappable."""
    inputs = Inputs(spark, data_dir)
    return inputs.texts().withColumn(
        "blocked", safety.is_blocked("description", inputs.rules)
    )


def token_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's token signature, the join key for exact matching."""
    return (
        Inputs(spark, data_dir)
        .texts()
        .withColumn("signature", tokens.token_signature("description"))
    )


def extract_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each match text's strengths and units into the fields used by the parsed dictionary."""
    inputs = Inputs(spark, data_dir)
    return strengths.extract_strengths(
        inputs.match_texts(), inputs.dictionary.dose_forms
    )


def ingredient_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip brackets, stop words and strengths from each match text."""
    inputs = Inputs(spark, data_dir)
    return ingredients.ingredient_text(
        inputs.match_texts(), inputs.dictionary.stop_words
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words in hospital descriptions that appear in neither the dictionary nor the rules."""
    inputs = Inputs(spark, data_dir)
    return dictionary_quality.unknown_words(inputs.prepared(), inputs.dictionary)


def confusable_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviewed pairs that mix up confusable terms, such as vial and ampoule."""
    inputs = Inputs(spark, data_dir)
    is_vetoed = safety.confusable("description", "match_term", inputs.rules)
    return inputs.reviewed_pairs().dropna().withColumn("vetoed", is_vetoed)


def required_term_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviewed pairs where a required qualifier appears on only one side."""
    inputs = Inputs(spark, data_dir)
    is_vetoed = safety.qualifier_differs("description", "match_term", inputs.rules)
    return inputs.reviewed_pairs().dropna().withColumn("vetoed", is_vetoed)


def numbers_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbers from both sides of each reviewed pair and check whether they match."""
    columns = {
        "description_numbers": quantities.extract_numbers("description"),
        "term_numbers": quantities.extract_numbers("match_term"),
        "agree": quantities.numbers_agree("description", "match_term"),
    }
    return Inputs(spark, data_dir).reviewed_pairs().dropna().withColumns(columns)
