"""Shared DuckDB SQL expressions and common table expressions (CTEs) used by the SQL queries."""


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def text(expr: str) -> str:
    return f"nullif({strip_whitespace(expr)}, '')"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def parse_integer(expr: str) -> str:
    number = f"try_cast({strip_whitespace(expr)} AS DECIMAL(38, 18))"
    is_integer = f"{is_decimal(strip_whitespace(expr))} AND {number} = trunc({number})"
    return f"CASE WHEN {is_integer} THEN try_cast({number} AS BIGINT) END"


def cast_cells(table: str) -> str:
    return rf"""
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(year, '\d{{4}}') THEN year::INTEGER END AS year,
        CASE WHEN {is_decimal("value")} AND abs(try_cast(value AS DOUBLE)) < 1e15 THEN value::DOUBLE END AS value)
    FROM (
        SELECT * REPLACE (
            {text("series_id")} AS series_id, {text("year")} AS year, {text("period")} AS period,
            {text("value")} AS value, {text("footnote_codes")} AS footnote_codes)
        FROM {table})"""


def exact(expr: str, places: int = 15) -> str:
    return f"({expr})::VARCHAR::DECIMAL(36, {places})"


def as_double(expr: str) -> str:
    return f"({expr})::VARCHAR::DOUBLE"


def parsed(document: str) -> str:
    return f"CASE WHEN json_valid({document}) THEN {document} END::JSON"


def json_text(expr: str, path: str) -> str:
    return f"CASE WHEN json_type({expr}, '{path}') = 'VARCHAR' THEN json_extract_string({expr}, '{path}') END"


def json_integer(expr: str, path: str) -> str:
    number = f"try_cast(json_extract_string({expr}, '{path}') AS BIGINT)"
    return f"CASE WHEN json_type({expr}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {number} END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def iso_text(timestamp: str) -> str:
    return f"strftime({utc(timestamp)}, '%Y-%m-%dT%H:%M:%S.%f')"


def resolve_url(base_url: str, href: str) -> str:
    absolute_url = f"""CASE
        WHEN regexp_matches({href}, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN ''
        WHEN {href} LIKE '//%' THEN regexp_extract({base_url}, '^[^:]*:')
        WHEN {href} LIKE '/%' THEN regexp_extract({base_url}, '^[^:]*://[^/]*')
        WHEN {href} = '' OR {href} LIKE '#%' OR {href} LIKE '?%' THEN {base_url}
        ELSE regexp_extract({base_url}, '^.*/') END || {href}"""
    return rf"""list_transform(
        [regexp_extract({absolute_url}, '(?s)^([^:]*:(?://[^/?#]*)?)([^?#]*)(.*)', ['root', 'path', 'tail'])],
        lambda part: part.root || list_reduce(
            string_split(regexp_replace(part.path, '(/\.\.?)$', '\1/'), '/'),
            lambda done, segment: CASE segment
                WHEN '.' THEN done WHEN '..' THEN regexp_replace(done, '/[^/]*$', '') ELSE done || '/' || segment END
        ) || part.tail)[1]"""


def object_key(href: str) -> str:
    return f"CASE WHEN NOT list_contains(string_split({href}, '/'), '..') THEN 'bls-data/' || ltrim({href}, '/') END"


def short_key(href: str, base_url: str) -> str:
    path = f"regexp_replace({base_url}, '^[^:]*://[^/]*', '')"
    return object_key(
        f"CASE WHEN starts_with({href}, {path}) THEN substr({href}, length({path}) + 1) ELSE {href} END"
    )


HAS_COMPLETE_KEY = "series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL"
QUARTERLY = "period IN ('Q01', 'Q02', 'Q03', 'Q04')"
MISSING_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')"

OBSERVATIONS = f"observations AS MATERIALIZED ({cast_cells('series_rows')})"
UPDATES = f"updates AS MATERIALIZED ({cast_cells('series_updates')})"

LAST_VALUES = f"""{OBSERVATIONS},
last_values AS (
    SELECT series_id, year, period, arg_max(value, row_id) AS value
    FROM observations WHERE {HAS_COMPLETE_KEY} AND value IS NOT NULL GROUP BY ALL)"""

POINTS = f"""{LAST_VALUES},
points AS MATERIALIZED (
    SELECT *, 4 * year + try_cast(period[3] AS INTEGER) - 1 AS quarter FROM last_values WHERE {QUARTERLY})"""

DELIVERED = """delivered AS (
    SELECT url, content, octet_length(content) AS size_bytes, md5(content) AS file_hash
    FROM origin_files WHERE status = 200 AND content IS NOT NULL)"""

# Requires the DELIVERED CTE.
FILE_LINES = f"""texts AS MATERIALIZED (
    SELECT url, string_split(regexp_replace(try(decode(content)), '^' || chr(65279), ''), chr(10)) AS lines
    FROM delivered WHERE contains(url, '.data.')),
accepted_files AS MATERIALIZED (
    SELECT url, lines, list_transform(string_split(lines[1], chr(9)), lambda cell: {strip_whitespace("cell")}) AS header
    FROM texts WHERE list_has_all(header, ['series_id', 'year', 'period', 'value'])),
data_lines AS (
    SELECT url, header, line_no, string_split(line, chr(9)) AS cells
    FROM (SELECT url, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM accepted_files)
    WHERE line_no > 1 AND {text("line")} IS NOT NULL),
raw_lines AS (
    SELECT url, line_no, cells[list_position(header, 'series_id')] AS series_id,
        cells[list_position(header, 'year')] AS year, cells[list_position(header, 'period')] AS period,
        cells[list_position(header, 'value')] AS value,
        cells[list_position(header, 'footnote_codes')] AS footnote_codes, len(cells) <> len(header) AS ragged
    FROM data_lines),
file_lines AS MATERIALIZED ({cast_cells("raw_lines")})"""

LINKS = r"""anchor_lists AS (
    SELECT url AS page_url, status, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g'),
        '(?i)<a((?:\s(?:"[^"]*"|''[^'']*''|[^>"''])*)?>)', 1) AS anchors
    FROM index_pages),
href_attributes AS (
    SELECT page_url, status, generate_subscripts(anchors, 1)::INTEGER AS position, list_filter(
        regexp_extract_all(unnest(anchors), '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?'),
        lambda found: regexp_matches(found, '(?i)^href(\s|=|$)'))[-1] AS found
    FROM anchor_lists),
links AS MATERIALIZED (
    SELECT page_url, status, position,
        regexp_replace(found, '(?is)^href\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&') AS href,
        coalesce(href <> '' AND href NOT LIKE '%/' AND href NOT LIKE '?%', false) AS is_file
    FROM href_attributes)"""

LISTED = f"""{LINKS},
listed AS MATERIALIZED (
    SELECT feed_id, href, position, {resolve_url("index_url", "href")} AS url,
        {object_key("href")} AS object_key, {short_key("href", "index_url")} AS short_key
    FROM (
        SELECT feed_id, index_url, href, max(position) AS position
        FROM feeds JOIN links ON page_url = index_url WHERE status = 200 AND is_file GROUP BY ALL))"""

MANIFESTS = f"""manifests AS MATERIALIZED (
    SELECT feed_id, {parsed("doc")} AS tree,
        json_type(tree) IS DISTINCT FROM 'OBJECT' OR coalesce(json_type(tree, '$.files') <> 'OBJECT', false) AS corrupt
    FROM manifest_docs),
entries AS MATERIALIZED (
    SELECT feed_id, item.key AS href, {json_text("item.value", "$.url")} AS url,
        {json_text("item.value", "$.last_modified")} AS last_modified,
        {json_text("item.value", "$.file_hash")} AS file_hash, last_sync
    FROM (
        SELECT feed_id, {json_text("tree", "$.last_sync")} AS last_sync,
            unnest(map_entries(json_extract(tree, '$.files')::MAP(VARCHAR, JSON))) AS item
        FROM manifests WHERE NOT corrupt))"""

SYNC_ACTIONS = f"""{LISTED}, {MANIFESTS}, {DELIVERED},
feed_statuses AS (
    SELECT feed_id, CASE
        WHEN index_url NOT IN (SELECT url FROM index_pages WHERE status = 200) THEN 'no_listing'
        WHEN feed_id NOT IN (SELECT feed_id FROM listed) THEN 'empty_listing'
        WHEN feed_id IN (SELECT feed_id FROM manifests WHERE corrupt) THEN 'corrupt_manifest'
        ELSE 'ok' END AS status
    FROM feeds),
actions AS MATERIALIZED (
    SELECT feed_id, href, position, listed.url, {object_key("href")} AS object_key, size_bytes,
        delivered.file_hash AS new_hash, entries.file_hash AS old_hash, entries.href IS NOT NULL AS recorded, CASE
            WHEN listed.href IS NULL THEN 'deleted'
            WHEN delivered.url IS NULL OR listed.object_key IS NULL THEN 'failed'
            WHEN entries.href IS NULL THEN 'added'
            WHEN entries.file_hash IS DISTINCT FROM delivered.file_hash THEN 'updated'
            ELSE 'unchanged' END AS action
    FROM listed FULL JOIN entries USING (feed_id, href) LEFT JOIN delivered ON delivered.url = listed.url
    WHERE feed_id IN (SELECT feed_id FROM feed_statuses WHERE status = 'ok'))"""

COPIES = f"""{LISTED}, {DELIVERED},
copies AS MATERIALIZED (
    SELECT feed_id, href, listed.url AS source_url, short_key AS object_key, delivered.url IS NOT NULL AS copied,
        size_bytes, file_hash, position
    FROM listed LEFT JOIN delivered ON delivered.url = CASE WHEN short_key IS NOT NULL THEN listed.url END)"""

RESPONSES = f"""responses AS MATERIALIZED (
    SELECT *, CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'http_error'
            WHEN tree IS NULL THEN 'bad_json'
            WHEN json_type(tree) <> 'OBJECT' OR json_type(tree, '$.data') <> 'ARRAY' THEN 'bad_shape'
            ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(tree, '$.data'), 0) END::INTEGER AS record_count,
        'api-data/population_data_' || strftime({utc("fetched_at")}, '%Y%m%d_%H%M%S') || '.json' AS object_key
    FROM (SELECT *, {parsed("body")} AS tree FROM api_responses))"""

STORED_RESPONSES = f"""{RESPONSES},
stored_responses AS (
    SELECT feed_id, object_key, response_id, api_url AS source, {iso_text("responses.fetched_at")} AS fetched_at,
        record_count,
        row_number() OVER (PARTITION BY feed_id ORDER BY responses.fetched_at DESC, response_id DESC) = 1 AS is_latest
    FROM responses JOIN feeds USING (feed_id) WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, object_key ORDER BY responses.fetched_at DESC, response_id DESC) = 1)"""


def build_record_ctes(docs_table: str) -> str:
    """Build the ``snapshots`` and ``records`` CTEs from a table with ``snapshot_id, feed_id, written_at, doc``."""
    year = parse_integer("json_extract_string(item, '$.Year')")
    return f"""snapshots AS MATERIALIZED (
    SELECT snapshot_id, feed_id, written_at, {json_integer("tree", "$.metadata.record_count")} AS declared_count, CASE
            WHEN json_type(tree, '$.data.data') = 'ARRAY' THEN 'envelope'
            WHEN json_type(tree, '$.data') = 'ARRAY' THEN 'bare'
            WHEN json_type(tree) = 'ARRAY' THEN 'list'
            WHEN json_type(tree, '$.Year') = 'ARRAY' AND json_type(tree, '$.Population') = 'ARRAY' THEN 'columns'
            ELSE 'unreadable' END AS shape,
        CASE shape
            WHEN 'envelope' THEN json_extract(tree, '$.data.data[*]')
            WHEN 'bare' THEN json_extract(tree, '$.data[*]')
            WHEN 'list' THEN json_extract(tree, '$[*]')
            WHEN 'columns' THEN list_transform(
                list_zip(json_extract(tree, '$.Nation[*]'), json_extract(tree, '$.Year[*]'),
                    json_extract(tree, '$.Population[*]')),
                lambda cells: json_object('Nation', cells[1], 'Year', cells[2], 'Population', cells[3]))
            END AS items
    FROM (SELECT *, {parsed("doc")} AS tree FROM {docs_table})),
records AS MATERIALIZED (
    SELECT snapshot_id, record_no, feed_id, written_at, shape, item, {json_text("item", "$.Nation")} AS nation,
        CASE WHEN {year} BETWEEN 0 AND 9999 THEN {year} END::INTEGER AS year,
        {parse_integer("json_extract_string(item, '$.Population')")} AS population
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS record_no FROM snapshots))"""


LATEST_DOCS = """newest_docs AS (
    SELECT * FROM snapshot_docs
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY written_at DESC, snapshot_id DESC) = 1)"""

ALL_RECORDS = build_record_ctes("snapshot_docs")
LATEST_RECORDS = f"{LATEST_DOCS}, {build_record_ctes('newest_docs')}"

# Requires the OBSERVATIONS CTE.
RANKED_YEARS = f"""ranked_years AS (
    SELECT series_id, year, {as_double("total")} AS value, value_count,
        row_number() OVER (PARTITION BY series_id ORDER BY total DESC NULLS LAST, year NULLS LAST)::INTEGER AS place
    FROM (
        SELECT series_id, year, sum({exact("value", 6)}) AS total, count(value) AS value_count
        FROM observations WHERE period LIKE 'Q%' GROUP BY ALL))"""

# Requires the observations and records CTEs.
BUNDLES = f"""feed_best_years AS (
    SELECT feed_id, series_id, year, {as_double("total")} AS value
    FROM (
        SELECT feed_id, series_id, year, sum({exact("value", 6)}) AS total
        FROM observations WHERE period LIKE 'Q%' GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY feed_id, series_id ORDER BY total DESC NULLS LAST, year NULLS LAST) = 1),
combined AS (
    SELECT feed_id, series_id, year, period, value, population
    FROM observations LEFT JOIN records USING (feed_id, year) WHERE series_id = 'ZQS00000417' AND period = 'Q01'),
stats AS (
    SELECT feed_id, avg(population) AS mean, stddev_samp(population) AS std,
        array_to_string(list_sort(list(DISTINCT year)), ',') AS years_analyzed
    FROM records WHERE year BETWEEN 2013 AND 2018 GROUP BY ALL),
best_summaries AS (
    SELECT feed_id, count(*) AS total_series,
        array_to_string(list(concat(series_id, ':', year) ORDER BY series_id NULLS FIRST)[:5], ',') AS best_sample
    FROM feed_best_years GROUP BY ALL),
combined_summaries AS (
    SELECT feed_id, count(*) AS total_records, count(population) AS records_with_population,
        array_to_string(list(concat(year, ':', population) ORDER BY year NULLS FIRST, population NULLS FIRST)[:5], ',')
            AS combined_sample
    FROM combined GROUP BY ALL),
bundles AS (
    SELECT * FROM stats FULL JOIN best_summaries USING (feed_id) FULL JOIN combined_summaries USING (feed_id))"""


def bundle_metrics_if(condition: str) -> str:
    """Build a select list of the five ``bundles`` metrics, each null unless ``condition`` is true."""
    count_cols = ("total_series", "total_records", "records_with_population")
    metrics = {"mean": "mean", "std": "std"} | {
        name: f"coalesce({name}, 0)" for name in count_cols
    }
    return ", ".join(
        f"CASE WHEN {condition} THEN {expr} END AS {name}"
        for name, expr in metrics.items()
    )
