"""DuckDB reference SQL for the queries in ``ingest_steps``."""

from feedwright.queries.ingest_sql import CALLS
from feedwright.queries.inputs_sql import (
    COPIES,
    DELIVERED,
    LINKS,
    LISTED,
    MANIFESTS,
    RESPONSES,
    STORED_RESPONSES,
    SYNC_ACTIONS,
    iso_text,
    object_key,
    resolve_url,
    short_key,
    utc,
)

FILE_LINKS = f"WITH {LINKS} SELECT page_url, position, href FROM links WHERE is_file"

DISTINCT_FILE_LINKS = (
    f"WITH {LINKS} SELECT DISTINCT page_url, href FROM links WHERE is_file"
)

RESOLVED_LINKS = f"WITH {LINKS} SELECT page_url, position, {resolve_url('page_url', 'href')} AS url FROM links"

STORAGE_KEYS = f"""
WITH {LINKS}
SELECT page_url, position, href, {object_key("href")} AS object_key, {short_key("href", "page_url")} AS short_key
FROM links WHERE is_file"""

DOWNLOADED_FILES = f"""
WITH {LISTED}
SELECT feed_id, href, url, status, octet_length(content) AS size_bytes FROM listed LEFT JOIN origin_files USING (url)"""

FILE_HASHES = f"WITH {DELIVERED} SELECT url, size_bytes, file_hash FROM delivered"

SYNC_STATE = f"WITH {MANIFESTS} SELECT * FROM entries WHERE feed_id IN (SELECT feed_id FROM feeds)"

REWRITTEN_MANIFESTS = f"WITH {MANIFESTS} SELECT * FROM entries"

UNRECORDED_FILES = (
    f"WITH {SYNC_ACTIONS} SELECT feed_id, href, url FROM actions WHERE NOT recorded"
)

VANISHED_FILES = f"""
WITH {SYNC_ACTIONS} SELECT feed_id, href, old_hash AS file_hash FROM actions WHERE action = 'deleted'"""

KNOWN_FILES = f"""
WITH {SYNC_ACTIONS}
SELECT feed_id, href, action <> 'unchanged' AS changed FROM actions WHERE recorded AND action <> 'deleted'"""

ACTION_TOTALS = f"""
WITH {SYNC_ACTIONS}
SELECT count(*) FILTER (action = 'added') AS added, count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'deleted') AS deleted, count(*) FILTER (action = 'failed') AS failed,
    count(*) FILTER (action = 'unchanged') AS unchanged
FROM actions"""

MIRRORED_OBJECTS = f"""
WITH {COPIES}
SELECT feed_id, object_key, source_url, '2024-03-01T02:00:00.000000' AS synced_at, size_bytes, file_hash AS etag
FROM copies WHERE copied QUALIFY row_number() OVER (PARTITION BY feed_id, object_key ORDER BY position DESC) = 1"""

REMOVED_OBJECTS = f"""
WITH {SYNC_ACTIONS}
SELECT feed_id, object_key FROM actions WHERE action = 'deleted' AND object_key IS NOT NULL
EXCEPT
SELECT feed_id, object_key FROM actions WHERE action = 'added' OR (recorded AND action <> 'deleted')"""

RESPONSE_RECORD_COUNTS = (
    f"WITH {RESPONSES} SELECT response_id, record_count FROM responses"
)

SCHEDULED_CALLS = f"""
WITH {RESPONSES}, {CALLS}
SELECT response_id, feed_id, call_url, outcome, record_count FROM responses JOIN calls USING (feed_id)
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at, response_id) = 1"""

FETCH_TIME_TEXTS = f"""
SELECT response_id, strftime({utc("fetched_at")}, '%Y%m%d_%H%M%S') AS name_stamp, {iso_text("fetched_at")} AS iso_text
FROM api_responses"""

ENVELOPES = f"""
WITH {RESPONSES}
SELECT response_id, '{{"metadata":'
    || json_object('source', api_url, 'fetched_at', {iso_text("fetched_at")}, 'record_count', record_count)
    || ',"data":' || body || '}}' AS doc
FROM responses JOIN feeds USING (feed_id) WHERE outcome = 'ok'"""

SNAPSHOT_HISTORY_OBJECTS = f"""
WITH {STORED_RESPONSES}
SELECT feed_id, object_key, fetched_at, record_count::BIGINT AS declared_count, record_count FROM stored_responses"""

LATEST_SNAPSHOT_OBJECTS = f"""
WITH {STORED_RESPONSES}
SELECT feed_id, 'api-data/population_data_latest.json' AS object_key, fetched_at,
    record_count::BIGINT AS declared_count, record_count
FROM stored_responses WHERE is_latest"""
