"""DuckDB SQL equivalents of the ``text`` queries, over views named after the input tables."""

from termlink import rules
from termlink.queries import rewrites_sql as sql
from termlink.queries.dictionary_sql import SIGNED_NAMES, STOP_VOCABULARY
from termlink.queries.intake_sql import DESCRIPTIONS

_TEXTS = f"(SELECT DISTINCT description FROM ({DESCRIPTIONS}))"
_PAIRS = "(SELECT DISTINCT description, match_term FROM reviewed_matches WHERE description || match_term IS NOT NULL)"

NORMALISE_SYNONYMS = f"SELECT *, {sql.apply_rewrites('description', rules.SYNONYMS)} AS normalised FROM {_TEXTS}"

NORMALISE_DOSE_FORMS = f"SELECT *, {sql.apply_rewrites('description', rules.DOSE_FORMS)} AS normalised FROM {_TEXTS}"

NORMALISE_DRUG_NAMES = (
    f"SELECT *, {sql.rename_drugs('description')} AS normalised FROM {_TEXTS}"
)

NORMALISE_QUANTITIES = f"""
    SELECT *, {sql.normalize_strength_separators("description")} AS with_slashes,
           {sql.apply_rewrites("with_slashes", rules.UNITS)} AS normalised
    FROM {_TEXTS}"""

PREPARE_DESCRIPTIONS = f"""
    WITH reworded AS MATERIALIZED (
            SELECT *, {sql.apply_rewrites("description", rules.SYNONYMS + rules.DOSE_FORMS)} AS words FROM ({DESCRIPTIONS})),
         rewritten AS MATERIALIZED (
            SELECT description, form_in_text,
                   {sql.apply_rewrites(sql.normalize_strength_separators(sql.rename_drugs("words")), rules.UNITS)} AS base_text
            FROM reworded)
    SELECT *, if(coalesce(form_in_text, '') IN ('', ' ') OR contains(base_text, form_in_text)
                 OR contains(form_in_text, 'other (add comment)'),
                 base_text, base_text || ' ' || form_in_text) AS match_text
    FROM rewritten"""

BLOCK_LIST = f"SELECT *, {sql.blocked('description')} AS blocked FROM {_TEXTS}"

TOKEN_SIGNATURE = (
    f"SELECT *, {sql.token_signature('description')} AS signature FROM {_TEXTS}"
)

UNKNOWN_WORDS = f"""
    WITH uses AS (SELECT unnest(list_distinct(regexp_extract_all(match_text, '[a-z]+'))) AS word, match_text, row_count
                  FROM ({PREPARE_DESCRIPTIONS}) p JOIN ({DESCRIPTIONS}) d
                    ON p.description = d.description AND p.form_in_text IS NOT DISTINCT FROM d.form_in_text),
         known AS (FROM ({STOP_VOCABULARY})
                   UNION SELECT unnest(regexp_extract_all(match_name, '[a-z]+')) FROM ({SIGNED_NAMES}))
    SELECT word, count(*) AS description_count, sum(row_count)::bigint AS row_count, min(match_text) AS example
    FROM uses ANTI JOIN known USING (word) GROUP BY word"""

CONFUSABLE_VETO = (
    f"SELECT *, {sql.confusable('description', 'match_term')} AS vetoed FROM {_PAIRS}"
)

REQUIRED_TERM_VETO = f"SELECT *, {sql.qualifier_differs('description', 'match_term')} AS vetoed FROM {_PAIRS}"

NUMBERS_AGREE = f"""
    SELECT *, list_sort(list_distinct(description_numbers)) = list_sort(list_distinct(term_numbers)) AS agree
    FROM (SELECT *, {sql.extract_numbers("description")} AS description_numbers, {sql.extract_numbers("match_term")} AS term_numbers
          FROM {_PAIRS})"""
