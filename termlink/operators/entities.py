"""Entity matching on the ingredients, dose form and strengths mentioned in a text.

A phrase *occurs* in a text if it is a substring of the text and its tokens are a subset of the text's.
A parsed product is *compatible* with a text if all its ingredients (moieties) occur and no veto rule
applies. All of a product's tokens must occur, so any one of them is a lossless join key.

Each function takes a DataFrame of distinct ``match_text`` values and repartitions it by text. When
the products are broadcast, text-product pairs are aggregated within each partition without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlink.execution.joins import Lookup, left_merge_join
from termlink.execution.parallel import repartition_by_row_count
from termlink.functions.safety import (
    confusable_term_mask,
    excluded_term_mask,
    qualifier_mask,
    has_term_conflict,
)
from termlink.functions.sql import string_array
from termlink.functions.tokens import (
    INGREDIENT_TOKEN,
    extract_distinct_matches,
    maximal_phrases,
    strip_brackets,
)
from termlink.operators.dictionary import Dictionary
from termlink.operators.strengths import TEXT_SLOTS, extract_strengths
from termlink.sources.schemas import MOIETY_COLUMNS, PARSED_FIELDS

AMBIGUOUS_REASON = "entity_partial_no_unique_moiety"


def _phrase_array_sql(*columns: str) -> str:
    return (
        f"array_compact(array({', '.join(f'lower({column})' for column in columns)}))"
    )


def _tokenise_phrases(phrases_sql: str) -> Column:
    """Tokenise phrases into one flat array. A phrase with no tokens yields an empty token, which never matches."""
    tokens_sql = f"regexp_extract_all(phrase, '{INGREDIENT_TOKEN}', 0)"
    return F.expr(
        f"flatten(transform({phrases_sql}, phrase -> if(phrase RLIKE '{INGREDIENT_TOKEN}', {tokens_sql}, array(''))))"
    )


def _contains_all_sql(phrases_sql: str, tokens_sql: str) -> str:
    return f"""(forall({tokens_sql}, token -> array_contains(text_tokens, token))
        AND forall({phrases_sql}, phrase -> contains(match_text, phrase)))"""


def _explode_tokens(texts: DataFrame) -> DataFrame:
    tokenised = texts.withColumn(
        "text_tokens", extract_distinct_matches("match_text", INGREDIENT_TOKEN)
    )
    return tokenised.selectExpr("*", "explode_outer(text_tokens) AS anchor")


def _build_product_index(dictionary: Dictionary) -> DataFrame:
    """Build the index of parsed products that texts are joined to.

    - ``anchor``, ``qualifiers``: the join key, made up of the first ingredient token and the qualifier mask.
    - ``moieties``, ``setting``: the ingredients, and the site and dose form, each with a token column.
    - ``excluded``: the mask of confusable terms that a text must not contain.
    - ``representative``: false for all but the lowest id among supplier products with identical parsed fields.
    """
    rules = dictionary.rules
    numeric_id = "CAST(concept_id AS bigint)"
    has_lowest_id = f"{numeric_id} = min({numeric_id}) OVER (PARTITION BY id_level, {', '.join(PARSED_FIELDS)})"
    products = repartition_by_row_count(
        dictionary.parsed_concepts(), "term"
    ).selectExpr(
        "id_level",
        "concept_id",
        "term",
        f"{_phrase_array_sql(*MOIETY_COLUMNS)} AS moieties",
        f"{_phrase_array_sql('site', 'doseform')} AS setting",
        f"struct({', '.join(TEXT_SLOTS)}) AS strength",
        f"id_level = 'VPID' OR {has_lowest_id} AS representative",
    )
    text_columns = {
        "moiety_tokens": _tokenise_phrases("moieties"),
        "setting_tokens": _tokenise_phrases("setting"),
        "vetoed_as": (
            dictionary.match_name("term") if rules.normalise_terms else F.col("term")
        ),
    }
    index_columns = {
        "anchor": F.expr("moiety_tokens[0]"),
        "moiety_count": F.expr("size(moieties)"),
        "qualifiers": qualifier_mask("vetoed_as", rules),
        "excluded": excluded_term_mask("vetoed_as", rules),
    }
    return (
        products.withColumns(text_columns).withColumns(index_columns).drop("vetoed_as")
    )


def _tally(
    fits: DataFrame, in_setting: str = "false", same_strength: str = "false"
) -> DataFrame:
    """Aggregate compatible pairs to one row per text, for both ingredient resolution and matching.

    - ``most_moieties``: the highest ingredient count of any compatible product.
    - ``named``: the ingredients of the compatible single-ingredient products.
    - ``apid``, ``vpid``: among a level's ``in_setting`` products with the most ingredients, the one
      that satisfies ``same_strength``, if unique. Both arguments are SQL predicates on a pair.
    """
    best_id_template = "CAST(max_by(only_id, moiety_count) FILTER (WHERE in_setting AND id_level = '{}') AS string)"
    return (
        fits.selectExpr("*", f"{in_setting} AS in_setting")
        .selectExpr(
            "*",
            f"if(in_setting AND {same_strength}, CAST(concept_id AS bigint), NULL) AS id",
        )
        .groupBy("match_text", "id_level", "moiety_count")
        .agg(
            F.expr("bool_or(in_setting) AS in_setting"),
            F.expr("if(count(id) = 1, min(id), NULL) AS only_id"),
            F.expr("collect_set(moieties[0]) FILTER (WHERE moiety_count = 1) AS named"),
        )
        .groupBy("match_text")
        .agg(
            F.expr("max(moiety_count) AS most_moieties"),
            F.expr("array_distinct(flatten(collect_list(named))) AS named"),
            F.expr(f"{best_id_template.format('APID')} AS apid"),
            F.expr(f"{best_id_template.format('VPID')} AS vpid"),
        )
    )


class EntityMatcher:
    """Matches texts to compatible parsed products, using one product index shared by all steps."""

    def __init__(self, dictionary: Dictionary):
        self._dictionary = dictionary
        self._rules = dictionary.rules
        self._products = Lookup(_build_product_index(dictionary))

    def fullest_fits(self, texts: DataFrame) -> DataFrame:
        """Return the compatible concepts with the most ingredients for each text and level."""
        return (
            self._fits(repartition_by_row_count(texts, "match_text"))
            .groupBy("match_text", "id_level", "concept_id", "moiety_count")
            .agg(F.expr("min(term) AS term"))
            .selectExpr(
                "*",
                "rank() OVER (PARTITION BY match_text, id_level ORDER BY moiety_count DESC) AS place",
            )
            .filter("place = 1")
            .select("match_text", "id_level", "concept_id", "term", "moiety_count")
        )

    def match_per_level(self, texts: DataFrame) -> DataFrame:
        """Return the unique product matching on ingredients, site, form and strengths for each text and level.

        The products with the most ingredients are selected before strengths are compared. The text
        must specify a strength; slots that are null for the text are ignored.
        """
        unpivot_sql = "stack(2, 'APID', apid, 'VPID', vpid) AS (id_level, match_id)"
        summary = self._tally_with_strengths(
            repartition_by_row_count(texts, "match_text")
        )
        return summary.selectExpr("match_text", unpivot_sql).filter(
            "match_id IS NOT NULL"
        )

    def resolve_ingredients(self, texts: DataFrame) -> DataFrame:
        """Resolve each text's single-ingredient candidates to one ``ingredient``.

        Diluents are dropped first, then ingredients that appear only in brackets or inside a longer one.
        ``resolution`` records the deciding rule. It is "multiple" if a multi-ingredient product is
        compatible (with ``most_moieties`` ingredients) and "rejected" if no rule leaves exactly one.
        """
        summary = _tally(self._fits(repartition_by_row_count(texts, "match_text")))
        return self._resolve(summary).select(
            "match_text", "resolution", "ingredient", "most_moieties"
        )

    def candidates(self, resolved: DataFrame) -> DataFrame:
        """Return the candidate concepts to score for the output of ``resolve_ingredients`` or ``decide``.

        Supplier products with identical parsed fields are deduplicated.
        """
        return (
            self._fits(
                repartition_by_row_count(
                    resolved.select("match_text", "most_moieties", "ingredient"),
                    "match_text",
                )
            )
            .filter(
                "representative AND moiety_count = most_moieties AND (moiety_count > 1 OR moieties[0] = ingredient)"
            )
            .groupBy("match_text", "id_level", "concept_id")
            .agg(F.expr("min(term) AS term"))
        )

    def decide(self, texts: DataFrame) -> DataFrame:
        """Return one row per text with its verdict (all null if undecided) and the columns ``candidates`` needs.

        A supplier product takes precedence over a generic one, and any match over an ambiguous-ingredient reject.
        """
        texts = repartition_by_row_count(texts, "match_text")
        resolved = self._resolve(self._tally_with_strengths(texts))
        return left_merge_join(texts, resolved, "match_text").selectExpr(
            "match_text",
            "coalesce(apid, vpid) AS match_id",
            "CASE WHEN apid IS NOT NULL THEN 'APID' WHEN vpid IS NOT NULL THEN 'VPID' END AS id_level",
            "if(match_id IS NOT NULL, 'entity', NULL) AS match_level",
            f"if(match_id IS NULL AND resolution = 'rejected', '{AMBIGUOUS_REASON}', NULL) AS reason",
            "most_moieties",
            "ingredient",
        )

    def _tally_with_strengths(self, texts: DataFrame) -> DataFrame:
        has_strength = f"coalesce({', '.join(TEXT_SLOTS)}) IS NOT NULL"
        slot_conditions = (
            f"({slot} IS NULL OR {slot} <=> strength.{slot})" for slot in TEXT_SLOTS
        )
        same_strength = " AND ".join([has_strength, *slot_conditions])
        # A product with a duplicate parse affects the result only if its strength matches, making the match ambiguous.
        is_relevant = f"representative IS NOT FALSE OR ({same_strength})"
        compatible_pairs = self._fits(
            extract_strengths(texts, self._dictionary.dose_forms), is_relevant
        )
        return _tally(
            compatible_pairs,
            _contains_all_sql("setting", "setting_tokens"),
            same_strength,
        )

    def _resolve(self, summary: DataFrame) -> DataFrame:
        active_ingredients = F.expr(
            f"array_except(named, {string_array(self._rules.diluents)})"
        )
        return (
            summary.withColumns(
                {
                    "active": active_ingredients,
                    "unbracketed": strip_brackets("match_text"),
                }
            )
            .withColumn(
                "visible",
                F.expr("filter(active, phrase -> contains(unbracketed, phrase))"),
            )
            .withColumn("longest", maximal_phrases("visible"))
            .selectExpr(
                "*",
                """CASE WHEN most_moieties > 1 THEN 'multiple'
                        WHEN size(named) = 1 THEN 'single'
                        WHEN size(active) = 1 THEN 'without_diluent'
                        WHEN size(longest) = 1 THEN 'longest'
                        ELSE 'rejected' END AS resolution""",
                """CASE resolution WHEN 'single' THEN named[0]
                                   WHEN 'without_diluent' THEN active[0]
                                   WHEN 'longest' THEN longest[0] END AS ingredient""",
            )
        )

    def _fits(self, texts: DataFrame, where: str = "true") -> DataFrame:
        with_masks = texts.withColumns(
            {
                "qualifiers": qualifier_mask("match_text", self._rules),
                "wordings": confusable_term_mask("match_text", self._rules),
            }
        )
        pairs = self._products.probe(
            _explode_tokens(with_masks), ["anchor", "qualifiers"]
        )
        has_conflict = has_term_conflict(
            F.col("wordings"), F.col("excluded"), self._rules
        )
        return pairs.filter(
            F.expr(where)
            & ~has_conflict
            & F.expr(_contains_all_sql("moieties", "moiety_tokens"))
        )


def find_entity_phrases(texts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Find the ingredient and brand ``phrases`` that occur in each text, and the ``maximal`` ones among them.

    ``several`` flags multiple maximal phrases, which suggest a mixture that no single concept covers.
    """
    moiety_lookup = Lookup(
        dictionary.parsed_concepts()
        .selectExpr(f"explode({_phrase_array_sql(*MOIETY_COLUMNS)}) AS moiety")
        .distinct()
        .withColumn("tokens", _tokenise_phrases("array(moiety)"))
        .selectExpr("*", "tokens[0] AS anchor")
    )
    texts = repartition_by_row_count(texts, "match_text")
    matched_phrases = (
        moiety_lookup.probe(_explode_tokens(texts), ["anchor"])
        .filter(_contains_all_sql("array(moiety)", "tokens"))
        .groupBy("match_text")
        .agg(F.expr("sort_array(collect_set(moiety)) AS found"))
    )
    return (
        left_merge_join(texts, matched_phrases, "match_text")
        .selectExpr("match_text", "coalesce(found, array()) AS phrases")
        .withColumn("maximal", maximal_phrases("phrases"))
        .selectExpr("*", "size(maximal) > 1 AS several")
    )
