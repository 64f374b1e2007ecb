"""Expected output schema of each built-in job. Downstream users depend on these column names and types."""

RESULT_COLUMNS = {
    "accuracy_summary": (
        "id_level string, match_level string, truth_level string, mismatch string, total_match_count bigint"
    ),
    "adapt_source": (
        "dataset_id string, submission_id string, record_id bigint, org_code string, prescribed_at timestamp, "
        "received_at timestamp, raw_text string, raw_form string"
    ),
    "adhoc_run": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string, run_id string"
    ),
    "apply_reviews": (
        "description string, form_in_text string, match_id string, id_level string, match_level string, reason string"
    ),
    "approx_distinct_descriptions": "org_code string, month_start date, row_count bigint, description_estimate bigint",
    "approx_frequent_descriptions": "description string, form_in_text string, row_estimate bigint",
    "approx_similarity_join": "description string, concept_name string, score int",
    "audit_matches": (
        "description string, form_in_text string, match_id string, match_level string, confusable boolean, "
        "qualifier_differs boolean, numbers_differ boolean"
    ),
    "best_concept": "match_text string, id_level string, match_id string, match_name string, score int",
    "best_concept_with_keyword": (
        "match_text string, step string, id_level string, match_id string, match_name string, score int, "
        "agree boolean"
    ),
    "best_ingredient": "stripped_text string, ingredient string, score int",
    "best_match": "stripped_text string, match_name string, score int",
    "block_list": "description string, blocked boolean",
    "catalog_store": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string, run_id string, row_count bigint"
    ),
    "choose_candidate": (
        "match_text string, score int, agree boolean, decision string, match_id string, id_level string"
    ),
    "code_prescriptions": (
        "dataset_id string, record_id bigint, submission_id string, match_id string, id_level string, "
        "match_level string, reason string"
    ),
    "compare_tables": (
        "column_name string, differing_pairs bigint, differing_partnered bigint, left_rows bigint, right_rows bigint"
    ),
    "concept_catalog": "concept_id string, catalog_level string, current_id string, concept_name string, vtmid string",
    "confusable_veto": "description string, match_term string, vetoed boolean",
    "curated_baseline_accuracy": "outcome string, agreement string, description_count bigint",
    "current_concepts": "id_level string, concept_id string, concept_name string, match_name string, parent_id string",
    "dedupe_parsed_products": (
        "concept_id string, term string, moiety string, moiety_2 string, moiety_3 string, moiety_4 string, "
        "moiety_5 string, site string, doseform string, svn string, svu string, svn2 string, svu2 string, svd string, "
        "sdu string, svn_2 string, svu_2 string, svd_2 string, sdu_2 string, svn_3 string, svu_3 string"
    ),
    "dedupe_products": "apid string, vpid string, concept_name string, match_name string",
    "description_clusters": "description string, cluster_text string, cluster_size bigint",
    "dictionary_duplicates": "vtmid string, match_name string, row_count bigint, valid_rows bigint, blocking boolean",
    "dictionary_gaps": "id_level string, concept_id string, fault string, concept_name string",
    "dictionary_gate": (
        "release_name string, run_kind string, blocking_groups bigint, outcome string, match_count bigint, "
        "reject_count bigint"
    ),
    "dictionary_ingredients": "id_level string, concept_id string, ingredient string, vtmid string, vtm_name string",
    "dictionary_step": "match_text string, match_id string, id_level string, match_level string, score int",
    "diluent_step": "match_text string, match_id string, id_level string, match_level string, reason string",
    "distinct_descriptions": "description string, form_in_text string, description_id string, row_count bigint",
    "drain_queue": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string, run_id string"
    ),
    "entity_match": "match_text string, id_level string, match_id string",
    "entity_stage": (
        "description string, form_in_text string, match_id string, id_level string, match_level string, "
        "reason string, candidate_count bigint"
    ),
    "exact_match": "match_text string, match_id string, id_level string, match_level string",
    "exact_stage": "description string, form_in_text string, match_id string, id_level string, match_level string",
    "explain_choices": (
        "match_text string, score int, match_id string, id_level string, top_apids bigint, top_vpids bigint, "
        "tie_reason string, explanation string, explained_term string"
    ),
    "explain_keyword_rejects": (
        "description string, form_in_text string, reason string, row_count bigint, nearest_id string, "
        "id_level string, nearest_name string, score int"
    ),
    "extract_strengths": (
        "match_text string, svn string, svu string, svd string, sdu string, svn_2 string, svu_2 string, svd_2 string, "
        "sdu_2 string, svn_3 string, svu_3 string"
    ),
    "flatten_structs": (
        "record_id bigint, submission_id string, org_code string, medication_name_value string, form_in_text string, "
        "prescribed_at timestamp, received_at timestamp, meta_event_id string, meta_feed_system_name string, "
        "meta_feed_release_no int"
    ),
    "form_conflicts": "description string, form_count bigint, concept_count bigint, rejected_count bigint",
    "former_ids": "id_level string, former_id string, concept_id string, match_name string",
    "former_names": "id_level string, concept_id string, match_name string",
    "free_from_step": "match_text string, match_id string, id_level string, match_level string, reason string",
    "fuzzy_dedupe": "org_code string, description string, canonical string",
    "fuzzy_stage": (
        "description string, form_in_text string, match_id string, id_level string, match_level string, reason string"
    ),
    "guarded_append": "attempt_no int, outcome string, offered_rows bigint, target_rows bigint",
    "hospital_coverage": (
        "org_code string, row_count bigint, matched_rows bigint, description_count bigint, "
        "matched_descriptions bigint, matched_share double"
    ),
    "incremental_run": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string, run_id string"
    ),
    "ingredient_candidates": "match_text string, id_level string, concept_id string, term string",
    "ingredient_join": "match_text string, id_level string, concept_id string, term string, moiety_count int",
    "ingredient_step": "match_text string, match_id string, id_level string, match_level string, reason string",
    "ingredient_text": "match_text string, without_stop_words string, stripped_text string, has_ingredient boolean",
    "init_store": "table_name string, column_name string, column_no int, data_type string, row_count bigint",
    "join_ground_truth": (
        "description string, form_in_text string, ws_id string, match_id string, id_level string, match_level string, "
        "truth_level string, mismatch string"
    ),
    "label_ground_truth": (
        "description string, ws_id string, truth_level string, concept_name string, current_id string"
    ),
    "learned_match_risk": "description string, match_term string, wrong boolean, risk double",
    "learned_substance": "description string, vtmid string, confidence double",
    "lift_to_generic": "apid string, same_name_count bigint, match_id string, id_level string",
    "linked_step": "match_text string, match_id string, id_level string, match_level string, reason string",
    "lookalike_ingredients": "ingredient_a string, ingredient_b string, vtmid_a string, vtmid_b string, score int",
    "match_descriptions": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string"
    ),
    "maximal_phrases": "match_text string, phrases array<string>, maximal array<string>, several boolean",
    "migrate_store": (
        "table_name string, column_name string, column_no int, data_type string, row_count bigint, migrated boolean"
    ),
    "normalise_dose_forms": "description string, normalised string",
    "normalise_drug_names": "description string, normalised string",
    "normalise_quantities": "description string, with_slashes string, normalised string",
    "normalise_synonyms": "description string, normalised string",
    "numbers_agree": (
        "description string, match_term string, description_numbers array<string>, term_numbers array<string>, "
        "agree boolean"
    ),
    "outcome_funnel": (
        "outcome string, matched boolean, description_count bigint, row_count bigint, description_share double, "
        "row_share double"
    ),
    "pack_submissions": "dataset_id string, submission_id string, distinct_records bigint, running_total bigint",
    "parsed_concepts": (
        "concept_id string, id_level string, term string, moiety string, moiety_2 string, moiety_3 string, "
        "moiety_4 string, moiety_5 string, site string, doseform string, svn string, svu string, svn2 string, "
        "svu2 string, svd string, sdu string, svn_2 string, svu_2 string, svd_2 string, sdu_2 string, svn_3 string, "
        "svu_3 string"
    ),
    "pending_submissions": "dataset_id string, submission_id string, distinct_records bigint",
    "plan_rerun_batches": "dataset_id string, submission_id string, distinct_records bigint, batch_no bigint",
    "prepare_descriptions": "description string, form_in_text string, base_text string, match_text string",
    "preprocess_stage": "description string, form_in_text string, base_text string, match_text string, reason string",
    "read_submissions": (
        "dataset_id string, submission_id string, record_id bigint, raw_text string, form_in_text string"
    ),
    "rebuild_store": (
        "description string, form_in_text string, old_match_id string, new_match_id string, old_reason string, "
        "new_reason string, change_kind string"
    ),
    "repair_store": (
        "description string, form_in_text string, fault string, stored_rows bigint, match_id string, "
        "match_term string, id_level string, match_level string, reason string"
    ),
    "required_term_veto": "description string, match_term string, vetoed boolean",
    "resolve_ingredients": "match_text string, resolution string, ingredient string",
    "resolve_retired_ids": "ws_id string, current_id string, hops int",
    "resolve_ties": "match_text string, score int, match_id string, id_level string, vtmid string, term string",
    "resume_stopped_run": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string, run_id string"
    ),
    "review_summary": (
        "match_level string, match_count bigint, reviewed_count bigint, correct_count bigint, "
        "other_level_count bigint, wrong_count bigint, identifiable_count bigint, reviewed_share double"
    ),
    "review_veto": "description string, form_in_text string, match_id string, identifiable boolean, row_count bigint",
    "review_worklist": (
        "outcome string, place int, description string, form_in_text string, match_id string, row_count bigint"
    ),
    "score_ratio": "description string, match_term string, ratio int, partial_ratio int",
    "score_tokens": (
        "description string, match_term string, quick_ratio int, token_sort int, token_set int, "
        "partial_token_sort int, partial_token_set int"
    ),
    "score_weighted": "description string, match_term string, weighted int, lite int, weighted_unicode int",
    "signature_collisions": (
        "signature string, name_count bigint, concept_count bigint, first_name string, last_name string"
    ),
    "similarity_join": "description string, concept_name string, score int",
    "skip_stuck_submissions": "dataset_id string, submission_id string, distinct_records bigint, set_aside boolean",
    "stop_vocabulary": "word string",
    "stream_daily_coverage": (
        "prescribed_on date, matched_rows bigint, rejected_rows bigint, undecided_rows bigint, no_text_rows bigint"
    ),
    "stream_description_register": (
        "description string, form_in_text string, first_received timestamp, last_received timestamp, row_count bigint"
    ),
    "stream_match_descriptions": (
        "description string, form_in_text string, match_id string, match_term string, id_level string, "
        "match_level string, reason string"
    ),
    "stream_request_backlog": (
        "dataset_id string, submission_id string, distinct_records bigint, last_run_date timestamp"
    ),
    "submission_status": (
        "dataset_id string, submission_id string, last_status string, last_run_date timestamp, starts bigint, "
        "finished boolean"
    ),
    "substance_usage": (
        "vtmid string, month_start date, substance_name string, prescription_count bigint, hospital_count bigint"
    ),
    "threshold_sweep": (
        "threshold int, accepted bigint, accepted_right bigint, precision_rate double, recall_rate double"
    ),
    "token_signature": "description string, signature string",
    "top_k_matches": "match_text string, place int, match_name string, score int",
    "top_scoring_candidates": "match_text string, id_level string, concept_id string, term string, score int",
    "unique_substance": "ingredient string, substance_count bigint, vtmid string",
    "unknown_words": "word string, description_count bigint, row_count bigint, example string",
    "unseen_batches": "description string, form_in_text string, batch_no bigint, final_batch boolean",
    "validate_submissions": (
        "dataset_id string, submission_id string, row_count bigint, text_rows bigint, low_text_warning boolean, "
        "requested boolean"
    ),
}


def run_and_check_schema(job, spark, data_dir):
    """Run a job, assert that its result has the expected schema, and return the result."""
    result_df = job(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[job.__name__]
    return result_df
