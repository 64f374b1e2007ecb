"""Views of the three-level dictionary: substance (vtm), generic product (vmp) and supplier product (amp)."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup
from termlink.execution.lineage import checkpoint
from termlink.execution.parallel import locked_cached_property
from termlink.functions.normalise import apply_replacements
from termlink.functions.sql import min_concept_id, string_array
from termlink.operators.rule_tables import RuleTable
from termlink.rules import Rules
from termlink.sources.schemas import PARSED_FIELDS
from termlink.sources.tables import Tables


class Level(NamedTuple):
    """Column mapping for one level's table, as SQL expressions; NULL where the table has no such column."""

    table: str
    id_level: str
    concept_id: str
    parent_id: str
    former_name: str
    former_id: str


LEVELS = (
    Level("vtm", "VTMID", "vtmid", "NULL", "NULL", "vtmidprev"),
    Level("vmp", "VPID", "vpid", "vtmid", "nmprev", "vpidprev"),
    Level("amp", "APID", "apid", "vpid", "nm_prev", "NULL"),
)


class Dictionary:
    """A dictionary release and its matching rules.

    ``tables`` supplies vtm, vmp, amp, parsed_products, vocabulary and name_changes. Each is read
    only when a view needs it.
    """

    def __init__(self, tables: Tables, rules: Rules = Rules()):
        self.tables, self.rules = tables, rules

    def match_name(self, name_col: str) -> Column:
        """Normalise a name column for matching by lower-casing it and replacing synonyms."""
        return apply_replacements(F.lower(name_col), self.rules.synonyms).alias(
            "match_name"
        )

    @locked_cached_property
    def entries(self) -> DataFrame:
        """The union of all three levels in a common schema. A row is ``valid`` only if ``invalid`` is null, not 0."""
        level_dfs = (
            self.tables[level.table].selectExpr(
                f"'{level.id_level}' AS id_level",
                f"'{level.table.upper()}' AS catalog_level",
                *(
                    f"CAST({getattr(level, field)} AS string) AS {field}"
                    for field in Level._fields[2:]
                ),
                "lower(nm) AS concept_name",
                "invalid IS NULL AS valid",
            )
            for level in LEVELS
        )
        return reduce(DataFrame.union, level_dfs)

    def current_concepts(self) -> DataFrame:
        """Return the valid concepts. ``parent_id`` is kept even if that parent is invalid or missing."""
        valid_entries = self.entries.filter("valid")
        return valid_entries.select(
            "id_level",
            "concept_id",
            "concept_name",
            self.match_name("concept_name"),
            "parent_id",
        )

    @locked_cached_property
    def concepts(self) -> DataFrame:
        """``current_concepts``, checkpointed once for reuse by downstream views."""
        return checkpoint(self.current_concepts())

    def former_names(self) -> DataFrame:
        """Return the former names of valid products for matching, excluding known misleading names."""
        return (
            self.entries.filter("valid AND former_name IS NOT NULL")
            .select("id_level", "concept_id", self.match_name("former_name"))
            .filter(
                f"NOT array_contains({string_array(self.rules.misleading_names)}, match_name)"
            )
        )

    @locked_cached_property
    def hierarchy(self) -> Lookup:
        """``concepts`` enriched with hierarchy and reporting columns.

        - ``vpid``, ``vtmid``: a product's ancestors; ``vtm_name`` is set if that substance is valid.
        - ``first_of_name``: whether the concept has the lowest id for its level and name.
        - ``reported_id``, ``reported_level``, ``match_term``: the values published for a match. A name
          shared by several supplier products (``same_name_count``), or equal to the generic name,
          does not identify a supplier, so it is rolled up to the generic product.
        """
        concepts = self.concepts
        generics = concepts.filter("id_level = 'VPID'").selectExpr(
            "concept_id AS vpid",
            "struct(concept_name, match_name, parent_id) AS generic",
        )
        substances = concepts.filter("id_level = 'VTMID'").selectExpr(
            "concept_id AS vtmid", "match_name AS vtm_name"
        )
        name_window = "PARTITION BY id_level, match_name"
        numeric_id = "CAST(concept_id AS bigint)"
        should_roll_up = "id_level = 'APID' AND (same_name_count > 1 OR match_name <=> generic.match_name)"
        return Lookup(
            concepts.selectExpr(
                "*",
                "if(id_level = 'APID', parent_id, NULL) AS vpid",
                f"count(1) OVER ({name_window}) AS same_name_count",
                f"{numeric_id} = min({numeric_id}) OVER ({name_window}, concept_name) AS first_of_name",
            )
            .join(generics, "vpid", "left")
            .selectExpr(
                "*", "if(id_level = 'VPID', parent_id, generic.parent_id) AS vtmid"
            )
            .join(substances, "vtmid", "left")
            .selectExpr(
                "* EXCEPT (generic, parent_id)",
                f"if({should_roll_up}, vpid, concept_id) AS reported_id",
                f"if({should_roll_up}, 'VPID', id_level) AS reported_level",
                f"if({should_roll_up}, generic.concept_name, concept_name) AS match_term",
            )
        )

    def distinct_products(self) -> DataFrame:
        """Deduplicate supplier products by name so that a shared name is scored once."""
        deduplicated = self.hierarchy.rows.filter("id_level = 'APID' AND first_of_name")
        return deduplicated.selectExpr(
            "concept_id AS apid", "vpid", "concept_name", "match_name"
        )

    def lift_to_generic(self) -> DataFrame:
        """Map each supplier product to the concept reported when it is matched."""
        return self.hierarchy.rows.filter("id_level = 'APID'").selectExpr(
            "concept_id AS apid",
            "same_name_count",
            "reported_id AS match_id",
            "reported_level AS id_level",
        )

    def parsed_concepts(self) -> DataFrame:
        """Return parsed products for ingredient matching: not invalid, with a non-null, non-flavour first moiety."""
        invalid_products = self.entries.filter("NOT valid AND id_level != 'VTMID'")
        is_flavour = (
            f"array_contains({string_array(self.rules.flavours)}, lower(moiety))"
        )
        return (
            self.tables["parsed_products"]
            .filter(
                f"id_level IN ('VPID', 'APID') AND moiety IS NOT NULL AND NOT {is_flavour}"
            )
            .join(invalid_products, ["concept_id", "id_level"], "left_anti")
        )

    def distinct_parsed_products(self) -> DataFrame:
        """Deduplicate supplier products by term and parsed fields, keeping the lowest id."""
        products = self.parsed_concepts().filter("id_level = 'APID'")
        deduplicated = products.groupBy(*PARSED_FIELDS).agg(
            F.expr(f"{min_concept_id('concept_id')} AS concept_id")
        )
        return deduplicated.select("concept_id", *PARSED_FIELDS)

    def stop_vocabulary(self) -> DataFrame:
        """Return each ``word`` that never names an ingredient, including parts of compounds and plural forms."""
        entries = self.tables["vocabulary"].selectExpr("lower(entry) AS phrase")
        curated_words = string_array(self.rules.filler_words + self.rules.flavours)
        compound_parts = (
            "if(phrase RLIKE '[-/]', array_remove(split(phrase, '[-/ ]'), ''), array())"
        )
        return (
            entries.union(
                entries.sparkSession.range(1, numPartitions=1).selectExpr(
                    f"explode({curated_words})"
                )
            )
            .selectExpr(f"explode(array_prepend({compound_parts}, phrase)) AS stem")
            .selectExpr("explode(array(stem, stem || 's', stem || 'es')) AS word")
            .distinct()
        )

    @locked_cached_property
    def stop_words(self) -> RuleTable:
        return RuleTable(self.stop_vocabulary(), "word")

    @locked_cached_property
    def dose_forms(self) -> RuleTable:
        forms = (
            self.tables["vocabulary"]
            .filter("kind = 'form'")
            .selectExpr("lower(entry) AS form")
        )
        return RuleTable(forms, "form")

    @locked_cached_property
    def name_changes(self) -> RuleTable:
        return RuleTable(self.tables["name_changes"], "rule_no")
