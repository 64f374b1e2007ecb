"""Schemas of all tables that the library reads or writes."""

# Key columns for descriptions and submissions.
DESCRIPTION_KEY = ("description", "form_in_text")
SUBMISSION_KEY = ("dataset_id", "submission_id")

# Match result for a description: the concept and the step that matched it, or a rejection reason.
VERDICT_COLUMNS = ("match_id", "id_level", "match_level", "reason")
OUTCOME_COLUMNS = (
    *DESCRIPTION_KEY,
    "match_id",
    "match_term",
    "id_level",
    "match_level",
    "reason",
)

MOIETY_COLUMNS = ("moiety", "moiety_2", "moiety_3", "moiety_4", "moiety_5")
STRENGTH_COLUMNS = (
    "svn",
    "svu",
    "svn2",
    "svu2",
    "svd",
    "sdu",
    "svn_2",
    "svu_2",
    "svd_2",
    "sdu_2",
    "svn_3",
    "svu_3",
)
PARSED_FIELDS = ("term", *MOIETY_COLUMNS, "site", "doseform", *STRENGTH_COLUMNS)


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def _feed_schema(*text_columns: str) -> str:
    return (
        f"record_id bigint, {_string_columns_ddl('submission_id', 'org_code', *text_columns)}, "
        "prescribed_at timestamp, received_at timestamp, "
        "meta struct<event_id: string, feed: struct<system_name: string, release_no: int>>"
    )


INPUT_SCHEMAS = {
    "source_a": _feed_schema("drug"),
    "source_b": _feed_schema("medication_name_value", "form_in_text"),
    "vtm": f"{_string_columns_ddl('vtmid', 'nm', 'vtmidprev')}, invalid bigint",
    "vmp": f"{_string_columns_ddl('vpid', 'vtmid', 'nm', 'nmprev', 'vpidprev')}, invalid bigint",
    "amp": f"{_string_columns_ddl('apid', 'vpid', 'nm', 'nm_prev')}, invalid bigint",
    "parsed_products": _string_columns_ddl("concept_id", "id_level", *PARSED_FIELDS),
    "vocabulary": _string_columns_ddl("entry", "kind"),
    "name_changes": "rule_no bigint, old_name string, new_name string, whole_word boolean",
    "requests": f"{_string_columns_ddl(*SUBMISSION_KEY)}, distinct_records bigint, submission_date date",
    "responses": f"{_string_columns_ddl(*SUBMISSION_KEY)}, run_date timestamp, status string",
    "reviewed_matches": _string_columns_ddl(
        *DESCRIPTION_KEY, "match_id", "match_term", "score", "comments", "episode_name"
    ),
    "ground_truth": _string_columns_ddl("description", "ws_id"),
    "curated_baseline": _string_columns_ddl(*DESCRIPTION_KEY, "match_id"),
    "earlier_results": f"{_string_columns_ddl('source_text', 'dose_form', *VERDICT_COLUMNS)}, run_no bigint, match_datetime timestamp",
}

STORE_SCHEMAS = {
    "match_lookup_final": (
        f"{_string_columns_ddl(*DESCRIPTION_KEY, 'match_id', 'match_term', 'id_level', 'match_level')}, "
        "match_datetime timestamp, version_id string, run_id string"
    ),
    "unmappable": f"{_string_columns_ddl(*DESCRIPTION_KEY, 'reason')}, match_datetime timestamp, run_id string",
    "accuracy": (
        f"{_string_columns_ddl('id_level', 'match_level', 'truth_level', 'mismatch')}, "
        "total_match_count bigint, match_datetime timestamp, run_id string"
    ),
    "requests": INPUT_SCHEMAS["requests"],
    "responses": INPUT_SCHEMAS["responses"],
    "reviewed_matches": INPUT_SCHEMAS["reviewed_matches"],
}
