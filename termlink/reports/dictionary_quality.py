"""Data quality checks for a dictionary release and its coverage of hospital descriptions."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.functions.tokens import extract_distinct_matches
from termlink.operators.dictionary import Dictionary
from termlink.operators.exact import name_signatures


class DictionaryValidationError(ValueError):
    """Raised when duplicate names among valid concepts make matching ambiguous."""


class DuplicateNameWarning(RuntimeWarning):
    """Issued instead of ``DictionaryValidationError`` when the run continues despite duplicate names."""


def duplicate_names(dictionary: Dictionary) -> DataFrame:
    """Find duplicate substances by id and name, and duplicate generic products by substance and name.

    A group is ``blocking`` if more than one of its rows is valid.
    """
    substance_id = F.expr("if(id_level = 'VTMID', concept_id, parent_id) AS vtmid")
    return (
        dictionary.entries.filter("id_level != 'APID'")
        .groupBy("id_level", substance_id, dictionary.match_name("concept_name"))
        .agg(F.expr("count(1) AS row_count"), F.expr("count_if(valid) AS valid_rows"))
        .filter("row_count > 1")
        .selectExpr("*", "valid_rows > 1 AS blocking")
    )


def check_dictionary(duplicates: DataFrame, stop: bool = False) -> bool:
    """Return whether ``duplicate_names`` found no blocking groups. Warn if any exist, or raise if ``stop`` is set."""
    blocking_count, example = (
        duplicates.filter("blocking").selectExpr("count(1)", "min(match_name)").first()
    )
    if blocking_count:
        message = f"{blocking_count} names are repeated among valid concepts, such as {example!r}"
        if stop:
            raise DictionaryValidationError(message)
        warnings.warn(message, DuplicateNameWarning, stacklevel=2)
    return not blocking_count


def dictionary_gaps(dictionary: Dictionary) -> DataFrame:
    """Report parent link and parsing issues that degrade matching, with one row per valid product and ``fault``."""
    join_keys = ["id_level", "concept_id"]
    parents = dictionary.entries.filter("id_level != 'APID'").selectExpr(
        "if(id_level = 'VTMID', 'VPID', 'APID') AS id_level",
        "concept_id AS parent_id",
        "valid AS parent_valid",
    )
    parsed = (
        dictionary.tables["parsed_products"]
        .select(*join_keys)
        .distinct()
        .withColumn("parsed", F.lit(True))
    )
    usable_parses = (
        dictionary.parsed_concepts()
        .groupBy(*join_keys)
        .agg(
            F.expr("count(1) AS usable"),
            F.expr("min(lower(term)) AS first_term"),
            F.expr("max(lower(term)) AS last_term"),
        )
    )
    fault_conditions = {
        "parent_missing": "parent_id IS NOT NULL AND parent_valid IS NULL",
        "parent_invalid": "NOT parent_valid",
        "unparsed": "parsed IS NULL",
        "parse_unusable": "parsed AND usable IS NULL",
        "parse_repeated": "usable > 1",
        "parse_stale": "first_term != concept_name OR last_term != concept_name",
    }
    fault_exprs = ", ".join(
        f"if({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    products = dictionary.entries.filter("valid AND id_level != 'VTMID'")
    return (
        Lookup(parents)
        .join(products, ["id_level", "parent_id"], "left")
        .join(parsed, join_keys, "left")
        .join(usable_parses, join_keys, "left")
        .selectExpr(
            *join_keys,
            f"explode(array_compact(array({fault_exprs}))) AS fault",
            "concept_name",
        )
    )


def signature_collisions(dictionary: Dictionary) -> DataFrame:
    """Return signatures shared by different names, which exact matching cannot distinguish."""
    return (
        name_signatures(dictionary)
        .groupBy("signature")
        .agg(
            F.expr("count(DISTINCT match_name) AS name_count"),
            F.expr("count(DISTINCT id_level, concept_id) AS concept_count"),
            F.expr("min(match_name) AS first_name"),
            F.expr("max(match_name) AS last_name"),
        )
        .filter("name_count > 1")
    )


def unknown_words(prepared: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return prepared description words absent from all names and stop words, as candidates for new rewrite rules."""

    def explode_words(column: str):
        return F.explode(extract_distinct_matches(column, "[a-z]+")).alias("word")

    names = (
        dictionary.current_concepts()
        .select("match_name")
        .union(dictionary.former_names().select("match_name"))
    )
    vocabulary = names.select(explode_words("match_name")).union(
        dictionary.stop_vocabulary()
    )
    return (
        prepared.select(explode_words("match_text"), "match_text", "row_count")
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.expr("count(1) AS description_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(match_text) AS example"),
            F.expr("bool_or(match_text IS NULL) AS known"),
        )
        .filter("NOT known")
        .drop("known")
    )
