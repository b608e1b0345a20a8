"""DuckDB reference SQL for the queries in ``ingest``."""

from feedwright.queries.inputs_sql import (
    BUNDLES,
    COPIES,
    FILE_LINES,
    LATEST_DOCS,
    RESPONSES,
    STORED_RESPONSES,
    bundle_metrics_if,
    build_record_ctes,
    utc,
)

CALLS = """calls AS (
    SELECT feed_id, concat_ws('?', api_url, nullif(replace(concat_ws('&',
        'cube=' || url_encode(api_cube), 'drilldowns=' || url_encode(api_drilldowns),
        'locale=' || url_encode(api_locale), 'measures=' || url_encode(api_measures)), '%20', '+'), '')) AS call_url
    FROM feeds)"""

_STATUSES = f"""{COPIES}, {RESPONSES},
scheduled AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at, response_id) = 1),
stages AS (
    SELECT feed_id, object_key, CASE
        WHEN index_url NOT IN (SELECT url FROM index_pages WHERE status = 200) THEN 'mirror'
        WHEN outcome IS DISTINCT FROM 'ok' THEN 'snapshot' END AS failed_stage
    FROM feeds LEFT JOIN scheduled USING (feed_id)),
statuses AS (
    SELECT feed_id, CASE WHEN failed_stage IS NULL THEN 200 ELSE 500 END AS status_code, failed_stage,
        CASE WHEN failed_stage IS DISTINCT FROM 'mirror' THEN coalesce(files, 0) END AS files_synced,
        CASE WHEN failed_stage IS NULL THEN object_key END AS population_key
    FROM stages LEFT JOIN (SELECT feed_id, count(*) AS files FROM copies WHERE copied GROUP BY ALL) USING (feed_id))"""

API_CALL_RESULTS = f"""
WITH {RESPONSES}, {CALLS}
SELECT response_id, feed_id, call_url, outcome, record_count FROM responses LEFT JOIN calls USING (feed_id)"""

INGEST_API_SNAPSHOT = f"WITH {STORED_RESPONSES} SELECT * FROM stored_responses"

PUBLISH_LATEST_SNAPSHOT = f"""
WITH {LATEST_DOCS}
SELECT feed_id, snapshot_id, object_key AS source_key, {utc("written_at")} AS written_at, strlen(doc) AS size_bytes,
    md5(doc) AS doc_hash, history_count
FROM newest_docs JOIN (SELECT feed_id, count(*) AS history_count FROM snapshot_docs GROUP BY ALL) USING (feed_id)"""

DAILY_INGEST_RUN = f"WITH {_STATUSES} SELECT * FROM statuses"

EMIT_COMPLETION_EVENT = f"""
WITH {_STATUSES}
SELECT feed_id, 'data_sync_complete' AS type, '2024-03-01T02:00:00.000000' AS timestamp, files_synced AS bls_files,
    population_key
FROM statuses WHERE status_code = 200"""

DAILY_RUN_END_TO_END = f"""
WITH {_STATUSES}, {FILE_LINES},
current_files AS (
    SELECT feed_id, arg_min(source_url, href) AS url
    FROM copies WHERE copied AND ends_with(href, '.data.0.Current') GROUP BY ALL),
observations AS (SELECT * FROM current_files JOIN file_lines USING (url)),
envelopes AS (
    SELECT response_id AS snapshot_id, feed_id, fetched_at AS written_at, json_object('data', tree)::VARCHAR AS doc
    FROM scheduled WHERE outcome = 'ok'),
{build_record_ctes("envelopes")}, {BUNDLES},
outcomes AS (
    SELECT feed_id, files_synced, CASE
        WHEN failed_stage IS NOT NULL THEN failed_stage || '_failed'
        WHEN feed_id IN (SELECT feed_id FROM current_files JOIN accepted_files USING (url)) THEN 'ok'
        ELSE 'report_failed' END AS outcome
    FROM statuses)
SELECT feed_id, outcome, files_synced, {bundle_metrics_if("outcome = 'ok'")} FROM outcomes LEFT JOIN bundles USING (feed_id)"""
