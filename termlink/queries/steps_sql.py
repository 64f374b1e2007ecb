"""DuckDB SQL equivalents of the ``steps`` queries that need no similarity score."""

from termlink.queries import rewrites_sql as sql
from termlink.queries.dictionary_sql import PARSED_CONCEPTS, SIGNED_NAMES
from termlink.queries.text_sql import PREPARE_DESCRIPTIONS

_MATCH_TEXTS = f"SELECT DISTINCT match_text FROM ({PREPARE_DESCRIPTIONS})"

_OCCURRING = f"""
    texts AS MATERIALIZED ({_MATCH_TEXTS}),
    parsed AS MATERIALIZED (
        SELECT *, [lower(m) FOR m IN [moiety, moiety_2, moiety_3, moiety_4, moiety_5] IF m IS NOT NULL] AS moieties
        FROM ({PARSED_CONCEPTS})),
    inside AS MATERIALIZED (
        FROM texts JOIN (SELECT DISTINCT unnest(moieties) AS phrase FROM parsed) ON contains(match_text, phrase)),
    occurring AS (
        SELECT match_text, list(phrase ORDER BY phrase) AS found FROM inside
        WHERE regexp_matches(phrase, '[a-z0-9-]')
          AND list_has_all(regexp_extract_all(match_text, '[a-z0-9-]+'), regexp_extract_all(phrase, '[a-z0-9-]+'))
        GROUP BY match_text)"""

EXACT_MATCH = f"""
    SELECT match_text, concept_id AS match_id, id_level,
           if(former, 'exact_by_prev_name', 'exact_by_name') AS match_level
    FROM (SELECT *, {sql.token_signature("match_text")} AS signature FROM ({_MATCH_TEXTS}))
    JOIN ({SIGNED_NAMES}) USING (signature)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_text
        ORDER BY former, list_position(['VTMID', 'APID', 'VPID'], id_level), match_name, concept_id::bigint)"""

INGREDIENT_JOIN = f"""
    WITH {_OCCURRING}
    SELECT match_text, id_level, concept_id, min(term) AS term, len(moieties)::int AS moiety_count
    FROM (SELECT *, unnest(found) AS phrase FROM occurring) JOIN parsed ON phrase = moieties[1]
    WHERE list_has_all(found, moieties)
      AND NOT {sql.confusable("match_text", "term")} AND NOT {sql.qualifier_differs("match_text", "term")}
    GROUP BY match_text, id_level, concept_id, moiety_count
    QUALIFY moiety_count = max(moiety_count) OVER (PARTITION BY match_text, id_level)"""

MAXIMAL_PHRASES = f"""
    WITH {_OCCURRING},
         listed AS (SELECT match_text, coalesce(found, []) AS phrases FROM texts LEFT JOIN occurring USING (match_text))
    SELECT *, len(maximal) > 1 AS several
    FROM (SELECT *, [p FOR p IN phrases IF len([q FOR q IN phrases IF contains(q, p)]) = 1] AS maximal FROM listed)"""
