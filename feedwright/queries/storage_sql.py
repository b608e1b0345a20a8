"""DuckDB reference SQL for the exact (non-approximate) queries in ``storage``."""

from feedwright.queries.inputs_sql import MANIFESTS, utc

_VERSIONS = f"""versions AS (
    SELECT *, {utc("written_at")} AS since, lead({utc("written_at")}) OVER history AS superseded_at,
        lag(etag) OVER history AS previous_etag, lag(is_delete_marker) OVER history AS follows_marker
    FROM object_versions WINDOW history AS (PARTITION BY feed_id, object_key ORDER BY written_at, version_id))"""

EXPIRE_VERSIONS = f"""
WITH {_VERSIONS}
SELECT version_id, feed_id, object_key, superseded_at, CASE
    WHEN superseded_at IS NULL THEN 'current'
    WHEN superseded_at + INTERVAL 720 HOUR <= TIMESTAMP '2024-03-01' THEN 'expired'
    ELSE 'kept' END AS state
FROM versions"""

MIRROR_INTEGRITY_AUDIT = f"""
WITH {MANIFESTS}, {_VERSIONS},
live AS (
    SELECT * FROM versions
    WHERE superseded_at IS NULL AND NOT is_delete_marker AND starts_with(object_key, 'bls-data/')
        AND object_key <> 'bls-data/sync_metadata.json'
        AND feed_id IN (SELECT feed_id FROM manifests WHERE NOT corrupt))
SELECT feed_id, object_key, href,
    CASE WHEN version_id IS NULL THEN 'missing' WHEN href IS NULL THEN 'orphan' ELSE 'hash_mismatch' END AS problem,
    file_hash, etag
FROM (SELECT *, 'bls-data/' || ltrim(href, '/') AS object_key FROM entries) FULL JOIN live USING (feed_id, object_key)
WHERE (file_hash = etag) IS NOT TRUE"""

REDUNDANT_UPLOADS = f"""
WITH {_VERSIONS}
SELECT feed_id, count(*) FILTER (NOT is_delete_marker) AS uploads, count(*) FILTER (repeated) AS redundant,
    count(DISTINCT object_key) FILTER (repeated) AS objects_affected,
    coalesce(sum(size_bytes) FILTER (repeated), 0)::BIGINT AS redundant_bytes
FROM (SELECT *, NOT is_delete_marker AND NOT follows_marker AND etag = previous_etag AS repeated FROM versions)
GROUP BY feed_id"""

STORE_RESTORE_AS_OF = f"""
WITH {_VERSIONS},
was AS (
    SELECT * FROM versions WHERE NOT is_delete_marker AND since <= TIMESTAMP '2024-02-15'
        AND (superseded_at IS NULL OR superseded_at > TIMESTAMP '2024-02-15')),
now AS (SELECT * FROM versions WHERE NOT is_delete_marker AND superseded_at IS NULL)
SELECT feed_id, object_key, was.version_id, was.etag, CASE
    WHEN was.version_id IS NULL THEN 'remove'
    WHEN was.version_id = now.version_id OR was.etag = now.etag THEN 'keep'
    ELSE 'restore' END AS action
FROM was FULL JOIN now USING (feed_id, object_key)"""

STORE_DAILY_BYTES = f"""
WITH {_VERSIONS},
held AS (
    SELECT feed_id, day, size_bytes,
        NOT is_delete_marker AND since <= day AND (superseded_at IS NULL OR day < superseded_at) AS is_current,
        NOT is_delete_marker AND superseded_at <= day AND day < superseded_at + INTERVAL 720 HOUR AS is_retained
    FROM (SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY)) AS day FROM versions))
SELECT feed_id, day::DATE AS day, count(*) FILTER (is_current) AS current_objects,
    coalesce(sum(size_bytes) FILTER (is_current), 0)::BIGINT AS current_bytes,
    coalesce(sum(size_bytes) FILTER (is_retained), 0)::BIGINT AS noncurrent_bytes
FROM held GROUP BY ALL"""
