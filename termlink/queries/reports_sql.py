"""DuckDB SQL equivalents of the ``reports`` queries that do not require matching."""

from termlink.queries.dictionary_sql import CONCEPT_CATALOG
from termlink.queries.intake_sql import DESCRIPTIONS

REVIEW_VETO = f"""
    SELECT d.description, d.form_in_text, match_id, bool_or(trim(score, ' ') = '4') AS identifiable, row_count
    FROM reviewed_matches r
    JOIN ({DESCRIPTIONS}) d ON r.description = d.description AND r.form_in_text IS NOT DISTINCT FROM d.form_in_text
    WHERE trim(score, ' ') IN ('3', '4') AND match_id IS NOT NULL
    GROUP BY ALL"""

LABEL_GROUND_TRUTH = f"""
    SELECT description, ws_id, catalog_level AS truth_level, concept_name, current_id
    FROM ground_truth LEFT JOIN ({CONCEPT_CATALOG}) ON concept_id = ws_id"""
