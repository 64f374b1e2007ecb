"""DuckDB SQL equivalents of the ``dictionary`` queries, run against views named after the input tables."""

from termlink import rules
from termlink.queries.rewrites_sql import (
    match_name,
    token_signature,
    string_list_literal,
)

CURRENT_CONCEPTS = f"""
    SELECT id_level, concept_id, lower(nm) AS concept_name, {match_name("nm")} AS match_name, parent_id
    FROM (SELECT 'VTMID' AS id_level, vtmid AS concept_id, nm, NULL AS parent_id, invalid FROM vtm
          UNION ALL SELECT 'VPID', vpid, nm, vtmid, invalid FROM vmp
          UNION ALL SELECT 'APID', apid, nm, vpid, invalid FROM amp)
    WHERE invalid IS NULL"""

FORMER_NAMES = f"""
    SELECT id_level, concept_id, {match_name("former")} AS match_name
    FROM (SELECT 'VPID' AS id_level, vpid AS concept_id, nmprev AS former, invalid FROM vmp
          UNION ALL SELECT 'APID', apid, nm_prev, invalid FROM amp)
    WHERE invalid IS NULL AND NOT list_contains({string_list_literal(rules.MISLEADING_NAMES)}, match_name)"""

PARSED_CONCEPTS = f"""
    SELECT * FROM parsed_products
    WHERE NOT list_contains({string_list_literal(rules.FLAVOURS)}, lower(moiety))
      AND (id_level = 'VPID' AND concept_id NOT IN (SELECT vpid FROM vmp WHERE invalid IS NOT NULL)
           OR id_level = 'APID' AND concept_id NOT IN (SELECT apid FROM amp WHERE invalid IS NOT NULL))"""

DEDUPE_PRODUCTS = f"""
    SELECT apid, vpid, lower(nm) AS concept_name, {match_name("nm")} AS match_name
    FROM amp WHERE invalid IS NULL
    QUALIFY row_number() OVER (PARTITION BY lower(nm) ORDER BY apid::bigint) = 1"""

DEDUPE_PARSED_PRODUCTS = f"""
    SELECT min(concept_id::bigint)::varchar AS concept_id, * EXCLUDE (concept_id, id_level)
    FROM ({PARSED_CONCEPTS}) WHERE id_level = 'APID' GROUP BY ALL"""

STOP_VOCABULARY = f"""
    WITH phrases AS (SELECT lower(entry) AS stem FROM vocabulary
                     UNION SELECT unnest({string_list_literal(rules.FILLER_WORDS + rules.FLAVOURS)})),
         stems AS (FROM phrases
                   UNION SELECT unnest(regexp_extract_all(stem, '[^-/ ]+'))
                         FROM phrases WHERE regexp_matches(stem, '[-/]'))
    SELECT DISTINCT unnest([stem, stem || 's', stem || 'es']) AS word FROM stems"""

LIFT_TO_GENERIC = f"""
    WITH concepts AS ({CURRENT_CONCEPTS}),
         supplied AS (
            SELECT a.concept_id AS apid, a.parent_id, count(*) OVER (PARTITION BY a.match_name) AS same_name_count,
                   same_name_count > 1 OR a.match_name = g.match_name AS lifted
            FROM concepts a LEFT JOIN concepts g ON g.concept_id = a.parent_id AND g.id_level = 'VPID'
            WHERE a.id_level = 'APID')
    SELECT apid, same_name_count, if(lifted, parent_id, apid) AS match_id, if(lifted, 'VPID', 'APID') AS id_level
    FROM supplied"""

CONCEPT_CATALOG = """
    WITH s AS (FROM vtm WHERE invalid IS NULL),
         g AS (SELECT vpid, vmp.nm, vpidprev, s.vtmid FROM vmp LEFT JOIN s USING (vtmid) WHERE vmp.invalid IS NULL),
         owners AS (SELECT 'VTM' AS catalog_level, vtmid AS current_id, vtmidprev AS former_id, nm, vtmid FROM s
                    UNION ALL SELECT 'VMP', vpid, vpidprev, nm, vtmid FROM g
                    UNION ALL SELECT 'AMP', apid, NULL, amp.nm, vtmid
                              FROM amp LEFT JOIN g USING (vpid) WHERE invalid IS NULL)
    SELECT concept_id, catalog_level, current_id, lower(nm) AS concept_name, vtmid
    FROM (SELECT *, unnest([current_id, former_id]) AS concept_id FROM owners)
    WHERE concept_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY concept_id != current_id, current_id::bigint) = 1"""

RESOLVE_RETIRED_IDS = f"""
    WITH RECURSIVE
        codes AS (SELECT DISTINCT ws_id FROM ground_truth WHERE ws_id IS NOT NULL),
        links AS (SELECT vtmidprev AS former, vtmid AS own FROM vtm UNION ALL SELECT vpidprev, vpid FROM vmp),
        walks AS (SELECT ws_id, ws_id AS concept_id, [ws_id] AS visited FROM codes
                  UNION ALL
                  SELECT ws_id, own, list_append(visited, own)
                  FROM walks JOIN links ON former = concept_id WHERE NOT list_contains(visited, own)),
        nearest AS (SELECT ws_id, concept_id AS current_id, (len(visited) - 1)::int AS hops
                    FROM walks SEMI JOIN ({CURRENT_CONCEPTS}) USING (concept_id)
                    QUALIFY row_number() OVER (PARTITION BY ws_id ORDER BY hops, try_cast(concept_id AS bigint)) = 1)
    FROM codes LEFT JOIN nearest USING (ws_id)"""

DICTIONARY_DUPLICATES = f"""
    SELECT *, valid_rows > 1 AS blocking
    FROM (SELECT vtmid, {match_name("nm")} AS match_name, count(*) AS row_count, count(*) - count(invalid) AS valid_rows
          FROM vmp GROUP BY ALL)
    WHERE row_count > 1"""

SIGNED_NAMES = f"""
    SELECT *, {token_signature("match_name")} AS signature
    FROM (SELECT id_level, concept_id, match_name, false AS former FROM ({CURRENT_CONCEPTS})
          UNION ALL SELECT *, true FROM ({FORMER_NAMES}))"""

SIGNATURE_COLLISIONS = f"""
    SELECT signature, count(DISTINCT match_name) AS name_count, count(DISTINCT (id_level, concept_id)) AS concept_count,
           min(match_name) AS first_name, max(match_name) AS last_name
    FROM ({SIGNED_NAMES}) GROUP BY signature HAVING name_count > 1"""
