"""DuckDB SQL equivalents of the ``intake`` queries, run against views named after the input tables."""

FEED_ROWS = """
    SELECT *, lower(raw_text) AS description, lower(raw_form) AS form_in_text
    FROM (SELECT 'source_a' AS dataset_id, submission_id, record_id, drug AS raw_text, ' ' AS raw_form FROM source_a
          UNION ALL
          SELECT 'source_b', submission_id, record_id, medication_name_value, form_in_text FROM source_b)"""

DESCRIPTIONS = f"""
    SELECT description, form_in_text, count(*) AS row_count
    FROM ({FEED_ROWS}) WHERE description IS NOT NULL GROUP BY ALL"""

VALIDATE_SUBMISSIONS = f"""
    WITH delivered AS (SELECT dataset_id, submission_id, count(*) AS n, count(raw_text) AS with_text
                       FROM ({FEED_ROWS}) GROUP BY ALL),
         asked AS (SELECT DISTINCT dataset_id, submission_id, true AS asked FROM requests)
    SELECT dataset_id, submission_id, coalesce(n, 0) AS row_count, coalesce(with_text, 0) AS text_rows,
           coalesce(2 * with_text < n, false) AS low_text_warning, coalesce(asked.asked, false) AS requested
    FROM delivered FULL JOIN asked USING (dataset_id, submission_id)"""

PENDING_SUBMISSIONS = """
    SELECT dataset_id, submission_id, max(distinct_records) AS distinct_records
    FROM requests ANTI JOIN (FROM responses WHERE status = 'success') USING (dataset_id, submission_id)
    GROUP BY ALL"""

PACK_SUBMISSIONS = f"""
    WITH queue AS (
        SELECT *, row_number() OVER oldest AS place, sum(distinct_records) OVER oldest AS total
        FROM ({PENDING_SUBMISSIONS})
        WINDOW oldest AS (ORDER BY distinct_records IS NOT NULL, submission_id, dataset_id))
    SELECT dataset_id, submission_id, distinct_records, CAST(total AS bigint) AS running_total
    FROM queue
    QUALIFY place = 1 OR bool_and(coalesce(total <= 10000, false)) OVER (ORDER BY place)"""

READ_SUBMISSIONS = f"""
    SELECT dataset_id, submission_id, record_id, raw_text, raw_form AS form_in_text
    FROM ({FEED_ROWS}) SEMI JOIN ({PACK_SUBMISSIONS}) USING (dataset_id, submission_id)"""

UNSEEN_BATCHES = f"""
    WITH unseen AS (
        SELECT description, form_in_text FROM ({DESCRIPTIONS})
        EXCEPT
        SELECT description, form_in_text
        FROM ({FEED_ROWS}) SEMI JOIN (FROM responses WHERE status = 'success') USING (dataset_id, submission_id))
    SELECT *, batch_no = max(batch_no) OVER () AS final_batch
    FROM (SELECT *, (row_number() OVER (ORDER BY description, form_in_text NULLS FIRST) - 1) // 10000 + 1 AS batch_no
          FROM unseen)"""

SUBMISSION_STATUS = """
    SELECT dataset_id, submission_id,
           first(status ORDER BY run_date DESC,
                 list_position(['success', 'processing', 'running_final_batch', 'running'], status) NULLS LAST,
                 status) AS last_status,
           max(run_date) AS last_run_date,
           count(*) FILTER (status IN ('running', 'running_final_batch')) AS starts,
           coalesce(bool_or(status = 'success'), false) AS finished
    FROM (SELECT DISTINCT dataset_id, submission_id FROM requests)
    LEFT JOIN (SELECT DISTINCT * FROM responses) USING (dataset_id, submission_id)
    GROUP BY ALL"""

FLATTEN_STRUCTS = """
    SELECT * EXCLUDE (meta), meta.event_id AS meta_event_id, meta.feed.system_name AS meta_feed_system_name,
           meta.feed.release_no AS meta_feed_release_no
    FROM source_b"""

COMPARE_TABLES = f"""
    WITH versions AS (SELECT DISTINCT CAST(COLUMNS(*) AS varchar), record_id AS id,
                             received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS early
                      FROM ({FLATTEN_STRUCTS})),
         cells AS (FROM versions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, early)))))
    SELECT column_name,
           count(*) FILTER (l.cell IS DISTINCT FROM r.cell) AS differing_pairs,
           count(*) FILTER (l.early AND l.cell IS DISTINCT FROM r.cell) AS differing_partnered,
           (SELECT count(*) FROM versions WHERE early) AS left_rows,
           (SELECT count(*) FROM versions) AS right_rows
    FROM cells r LEFT JOIN (FROM cells WHERE early) l USING (id, column_name)
    GROUP BY column_name"""
