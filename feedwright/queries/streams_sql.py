"""DuckDB reference SQL for the exact (non-approximate) queries in ``streams``, run in batch over the full tables."""

from feedwright.queries.inputs_sql import (
    ALL_RECORDS,
    BUNDLES,
    LATEST_RECORDS,
    OBSERVATIONS,
    STORED_RESPONSES,
    UPDATES,
    HAS_COMPLETE_KEY,
    bundle_metrics_if,
    json_integer,
    json_text,
    parsed,
    build_record_ctes,
    utc,
)

_DELIVERIES = f"""deliveries AS MATERIALIZED (
    SELECT message_id, feed_id, {utc("sent_at")} AS sent_at, body, {parsed("coalesce(body, '{}')")} AS tree, CASE
        WHEN tree IS NULL THEN 'broken'
        WHEN json_array_length(tree, '$.Records') > 0 THEN 'notice'
        WHEN {json_text("tree", "$.type")} = 'data_sync_complete' THEN 'completion'
        ELSE 'other' END AS kind
    FROM queue_messages),
messages AS (SELECT DISTINCT ON (message_id) * FROM deliveries)"""

MESSAGE_RECORDS = rf"""{_DELIVERIES},
fields AS (
    SELECT message_id, record_no, feed_id, sent_at, kind, {json_text("item", "$.s3.object.key")} AS object_key,
        {json_text("item", "$.s3.object.eTag")} AS etag, NULL::BIGINT AS file_count,
        {json_text("item", "$.eventTime")} AS moment
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS record_no
        FROM (SELECT *, json_extract(tree, '$.Records[*]') AS items FROM messages WHERE kind = 'notice'))
    UNION ALL
    SELECT message_id, 0, feed_id, sent_at, kind, {json_text("tree", "$.population_key")}, NULL,
        {json_integer("tree", "$.bls_files")}, {json_text("tree", "$.timestamp")}
    FROM messages WHERE kind = 'completion'
    UNION ALL
    SELECT message_id, 0, feed_id, sent_at, kind, NULL, NULL, NULL, NULL
    FROM messages WHERE kind IN ('broken', 'other')),
message_records AS (
    SELECT * EXCLUDE (moment), if(regexp_matches(moment, 'T.*[Z+-]'),
        {utc("try_cast(moment AS TIMESTAMPTZ)")}, try_cast(moment AS TIMESTAMP)) AS event_time
    FROM fields)"""

_ARRIVALS = f"""arrivals AS (
    SELECT version_id, feed_id, object_key, {utc("written_at")} AS written_at, size_bytes, etag FROM object_versions
    WHERE NOT is_delete_marker AND starts_with(object_key, 'api-data/') AND ends_with(object_key, '.json'))"""

_MESSAGE_OUTCOMES = f"""{_DELIVERIES}, {LATEST_RECORDS},
verdicts AS (
    SELECT messages.*, CASE
        WHEN kind = 'broken' THEN 'bad_body'
        WHEN feed_id NOT IN (SELECT feed_id FROM series_rows) THEN 'no_series'
        WHEN doc IS NULL THEN 'no_snapshot'
        WHEN NOT json_valid(doc) THEN 'bad_snapshot' END AS reason
    FROM messages LEFT JOIN newest_docs USING (feed_id))"""

PARSE_QUEUE_MESSAGES = (
    f"WITH {MESSAGE_RECORDS} SELECT * EXCLUDE (sent_at) FROM message_records"
)

STREAM_ARRIVALS = f"WITH {_ARRIVALS} SELECT * FROM arrivals"

STREAM_REFRESH_REPORTS = f"""
WITH {_MESSAGE_OUTCOMES}, {OBSERVATIONS}, {BUNDLES},
counted AS (
    SELECT feed_id, count(*) - count(reason) AS processed_records, count(reason) AS failed_records
    FROM verdicts GROUP BY ALL)
SELECT counted.*, {bundle_metrics_if("processed_records > 0")} FROM counted LEFT JOIN bundles USING (feed_id)"""

STREAM_SNAPSHOT_TO_REPORTS = f"""
WITH {STORED_RESPONSES}, {OBSERVATIONS},
envelopes AS (
    SELECT response_id AS snapshot_id, feed_id, fetched_at AS written_at, json_object('data', tree)::VARCHAR AS doc
    FROM responses WHERE response_id IN (SELECT response_id FROM stored_responses WHERE is_latest)),
{build_record_ctes("envelopes")}, {BUNDLES},
outcomes AS (
    SELECT feed_id, count(*) AS snapshots, max(fetched_at) AS newest,
        CASE WHEN feed_id IN (SELECT feed_id FROM series_rows) THEN 'ok' ELSE 'no_series' END AS outcome
    FROM stored_responses GROUP BY feed_id)
SELECT feed_id, snapshots, outcome, CASE WHEN outcome = 'ok' THEN newest END AS fetched_at,
    {bundle_metrics_if("outcome = 'ok'")}
FROM outcomes LEFT JOIN bundles USING (feed_id)"""

STREAM_DEAD_LETTER = f"""
WITH {_MESSAGE_OUTCOMES} SELECT message_id, feed_id, sent_at, body, reason, 3 AS attempts
FROM verdicts WHERE reason IS NOT NULL"""

STREAM_SERIES_UPSERT = f"""
WITH {UPDATES}
SELECT series_id, year, period, value, {utc("updates.published_at")} AS published_at, update_id,
    count(*) OVER observation AS prints
FROM updates WHERE {HAS_COMPLETE_KEY} WINDOW observation AS (PARTITION BY series_id, year, period)
QUALIFY row_number() OVER (observation ORDER BY updates.published_at DESC, update_id DESC) = 1"""

STREAM_LATEST_POPULATION = f"""
WITH {ALL_RECORDS}
SELECT feed_id, record_no, snapshot_id, nation, year, population FROM records
QUALIFY rank() OVER (PARTITION BY feed_id ORDER BY written_at DESC, snapshot_id DESC) = 1"""

STREAM_TRIGGER_BURSTS = f"""
WITH {_DELIVERIES},
marked AS (
    SELECT feed_id, sent_at,
        coalesce(sent_at > lag(sent_at) OVER (PARTITION BY feed_id ORDER BY sent_at) + INTERVAL 15 MINUTE, true)
            AS is_new
    FROM messages)
SELECT feed_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages
FROM (SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY feed_id ORDER BY sent_at) AS burst FROM marked)
GROUP BY feed_id, burst"""

STREAM_HOURLY_MESSAGE_COUNTS = f"""
WITH {_DELIVERIES}
SELECT date_trunc('hour', sent_at) AS hour_start, kind, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT feed_id) AS feed_count
FROM deliveries GROUP BY ALL"""

STREAM_NOTICE_MATCHING = f"""
WITH {MESSAGE_RECORDS}, {_ARRIVALS}
SELECT version_id, arrivals.feed_id, arrivals.object_key, count(DISTINCT message_id) AS notices,
    min(sent_at) AS first_sent_at
FROM arrivals LEFT JOIN message_records notice
    ON notice.feed_id = arrivals.feed_id AND notice.object_key = arrivals.object_key AND notice.etag = arrivals.etag
    AND sent_at BETWEEN written_at AND written_at + INTERVAL 15 MINUTE
GROUP BY ALL"""
