"""DuckDB SQL equivalents of the queries in ``mirror``."""

from feedwright.queries.inputs_sql import (
    COPIES,
    DELIVERED,
    LINKS,
    LISTED,
    MANIFESTS,
    STORED_RESPONSES,
    SYNC_ACTIONS,
    resolve_url,
)

EXTRACT_LINKS = f"WITH {LINKS} SELECT page_url, position, href, is_file FROM links"

LIST_DIRECTORY_FILES = (
    f"WITH {LISTED} SELECT feed_id, href, url, object_key, short_key FROM listed"
)

CRAWL_DIRECTORY_TREE = f"""
WITH RECURSIVE {LINKS},
edges AS MATERIALIZED (
    SELECT page_url, {resolve_url("page_url", "href")} AS target
    FROM links WHERE status = 200 AND href LIKE '%/' AND href NOT LIKE '?%'),
walks AS (
    SELECT feed_id, index_url, index_url AS url, [index_url] AS trail FROM feeds
    UNION
    SELECT feed_id, index_url, target, list_append(trail, target)
    FROM walks JOIN edges ON page_url = url WHERE starts_with(target, index_url) AND NOT list_contains(trail, target)),
directories AS (
    SELECT url, count(DISTINCT href) FILTER (is_file) AS file_count
    FROM index_pages LEFT JOIN links ON page_url = url WHERE index_pages.status = 200 GROUP BY url)
SELECT feed_id, url, min(len(trail) - 1)::INTEGER AS depth, file_count IS NOT NULL AS readable, file_count
FROM walks LEFT JOIN directories USING (url) GROUP BY ALL"""

READ_MANIFESTS = f"""
WITH {MANIFESTS}
SELECT *, false AS corrupt FROM entries
UNION ALL BY NAME
SELECT feed_id, corrupt FROM manifests WHERE corrupt"""

SYNC_RUN_SUMMARY = f"""
WITH {SYNC_ACTIONS},
counted AS (
    SELECT feed_id, status, count(*) FILTER (action = 'added') AS added,
        count(*) FILTER (action = 'updated') AS updated,
        count(*) FILTER (action = 'deleted') AS deleted, count(*) FILTER (action = 'failed') AS failed,
        count(*) FILTER (action = 'unchanged') AS unchanged,
        coalesce(sum(size_bytes) FILTER (action IN ('added', 'updated')), 0)::BIGINT AS bytes_written
    FROM feed_statuses LEFT JOIN actions USING (feed_id) GROUP BY ALL)
SELECT counted.*, CASE WHEN corrupt IS NOT TRUE THEN coalesce(earlier, 0) + added - deleted END AS held
FROM counted
LEFT JOIN manifests USING (feed_id)
LEFT JOIN (SELECT feed_id, count(*) AS earlier FROM entries GROUP BY ALL) USING (feed_id)"""

DETECT_RENAMED_FILES = f"""
WITH {SYNC_ACTIONS}
SELECT added.feed_id, added.href AS new_href, min(gone.href) AS old_href, count(*) AS candidates,
    added.new_hash AS file_hash, added.size_bytes
FROM actions added JOIN actions gone ON gone.feed_id = added.feed_id AND gone.old_hash = added.new_hash
WHERE added.action = 'added' AND gone.action = 'deleted' GROUP BY ALL"""

SYNC_INCREMENTAL = f"""
WITH {SYNC_ACTIONS}
SELECT feed_id, href, action, object_key, CASE WHEN action = 'failed' THEN old_hash ELSE new_hash END AS file_hash
FROM actions"""

MERGE_MANIFEST = f"""
WITH {SYNC_ACTIONS}
SELECT feed_id, href, CASE WHEN action = 'added' THEN actions.url ELSE entries.url END AS url,
    CASE WHEN action = 'added' THEN 'N/A' ELSE last_modified END AS last_modified,
    CASE WHEN action IN ('added', 'updated') THEN new_hash ELSE file_hash END AS file_hash,
    CASE WHEN action IS NULL THEN last_sync ELSE '2024-03-01T02:00:00.000000' END AS last_sync
FROM entries FULL JOIN actions USING (feed_id, href)
WHERE action IS NULL OR action = 'added' OR (recorded AND action <> 'deleted')"""

SYNC_RESTART_AFTER_STOP = f"""
WITH {SYNC_ACTIONS}
SELECT feed_id, object_key, url AS source_url, size_bytes, new_hash AS file_hash
FROM actions WHERE action IN ('added', 'updated')
QUALIFY row_number() OVER (PARTITION BY feed_id, object_key ORDER BY position DESC) = 1"""

SYNC_FULL = f"WITH {COPIES} SELECT * EXCLUDE (position) FROM copies"

_PATH = "feed_id || '/' || object_key.replace('%', '%25').replace(':', '%3A').replace('//', '/%/') AS path"

PUBLISH_MIRROR_FILES = f"""
WITH {COPIES}
SELECT feed_id, object_key, {_PATH}, arg_max(file_hash, position) AS etag FROM copies WHERE copied GROUP BY ALL"""

PUBLISH_FIXED_PATHS = f"""
WITH {SYNC_ACTIONS}, {STORED_RESPONSES},
published(feed_id, object_key, kind, file_hash, items, stamp) AS (
    SELECT feed_id, object_key, 'file', arg_max(new_hash, position), NULL::BIGINT, NULL::VARCHAR
    FROM actions WHERE action IN ('added', 'updated') GROUP BY feed_id, object_key
    UNION ALL
    SELECT feed_id, 'bls-data/sync_metadata.json', 'manifest', NULL,
        count(*) FILTER (action = 'added' OR recorded AND action <> 'deleted'), '2024-03-01T02:00:00.000000'
    FROM actions GROUP BY feed_id
    UNION ALL
    SELECT feed_id, 'bls-data/sync_metadata.json', 'manifest', NULL,
        CASE WHEN NOT corrupt THEN (SELECT count(*) FROM entries WHERE entries.feed_id = manifests.feed_id) END,
        CASE WHEN NOT corrupt THEN json_extract_string(tree, '$.last_sync') END
    FROM manifests WHERE feed_id NOT IN (SELECT feed_id FROM actions)
    UNION ALL
    SELECT feed_id, object_key, 'snapshot', NULL, record_count, fetched_at FROM stored_responses
    UNION ALL
    SELECT feed_id, 'api-data/population_data_latest.json', 'latest', NULL, record_count, fetched_at
    FROM stored_responses WHERE is_latest)
SELECT feed_id, object_key, kind, {_PATH}, file_hash, items, stamp FROM published"""

DUPLICATE_CONTENT_GROUPS = f"""
WITH {DELIVERED}
SELECT file_hash, count(*) AS copies, min(url) AS first_url, arg_min(size_bytes, url) AS size_bytes,
    arg_min(size_bytes, url) * (count(*) - 1) AS spare_bytes
FROM delivered GROUP BY file_hash HAVING count(*) > 1"""

MIRROR_CLONE_GROUPS = f"""
WITH RECURSIVE {DELIVERED},
held AS MATERIALIZED (
    SELECT feed_id, content FROM delivered JOIN feeds ON regexp_extract(url, '^.*/') = index_url
    WHERE contains(url, '.data.') AND size_bytes >= 200),
ties AS MATERIALIZED (SELECT DISTINCT a.feed_id AS source, b.feed_id AS target FROM held a JOIN held b USING (content)),
reach AS (
    SELECT feed_id, feed_id AS reached FROM feeds
    UNION
    SELECT feed_id, target FROM reach JOIN ties ON source = reached)
SELECT feed_id, min(reached) AS group_feed_id, count(*) AS group_size FROM reach GROUP BY feed_id"""
