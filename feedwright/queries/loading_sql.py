"""DuckDB SQL equivalents of the queries in ``loading``."""

from feedwright.queries.inputs_sql import (
    DELIVERED,
    FILE_LINES,
    MISSING_TOKENS,
    OBSERVATIONS,
    UPDATES,
    HAS_COMPLETE_KEY,
    as_double,
    exact,
    is_decimal,
    strip_whitespace,
    text,
    utc,
)

_MERGED = f"""{OBSERVATIONS}, {UPDATES},
stored AS (
    SELECT * FROM observations WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY row_id DESC) = 1),
winners AS (
    SELECT * FROM updates WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY published_at DESC, update_id DESC) = 1),
merged AS (
    SELECT series_id, year, period, if(update_id IS NULL, stored.value, winners.value) AS value,
        if(update_id IS NULL, stored.footnote_codes, winners.footnote_codes) AS footnote_codes,
        {utc("published_at")} AS published_at, CASE
            WHEN row_id IS NULL THEN 'inserted'
            WHEN update_id IS NOT NULL AND winners.value IS DISTINCT FROM stored.value THEN 'updated'
            ELSE 'unchanged' END AS change
    FROM stored FULL JOIN winners USING (series_id, year, period))"""


def _best_years(table: str) -> str:
    return f"""(
    SELECT series_id, year, {as_double("total")} AS value
    FROM (SELECT series_id, year, sum({exact("value", 6)}) AS total FROM {table} WHERE period LIKE 'Q%' GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total DESC NULLS LAST, year) = 1)"""


LOAD_SERIES_FILES = f"WITH {DELIVERED}, {FILE_LINES} SELECT * FROM file_lines"

INFER_FILE_SCHEMAS = rf"""
WITH {DELIVERED}, {FILE_LINES},
names AS (
    SELECT url, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name FROM accepted_files),
grid AS (
    SELECT names.*, line_no, {strip_whitespace("cells[position]")} AS cell,
        coalesce(cell NOT IN {MISSING_TOKENS}, false) AS present
    FROM names LEFT JOIN data_lines USING (url))
SELECT url, position, column_name, CASE
        WHEN NOT bool_or(present) THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) FILTER (present) THEN 'integer'
        WHEN bool_and({is_decimal("cell")} OR cell = 'Infinity') FILTER (present) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_no) AS line_count, count(line_no) FILTER (NOT present) AS missing
FROM grid GROUP BY url, position, column_name"""

CLEAN_SERIES_ROWS = f"WITH {OBSERVATIONS} SELECT * FROM observations"

INVALID_CELLS = f"""{OBSERVATIONS},
bad_cells AS (
    SELECT typed.*, typed.year IS NULL AND {text("raw.year")} IS NOT NULL AS bad_year,
        typed.value IS NULL AND {text("raw.value")} IS NOT NULL AS bad_value
    FROM series_rows raw JOIN observations typed USING (row_id))"""

VALIDATE_SERIES_STRICT = f"""
WITH {INVALID_CELLS}
SELECT feed_id, count(*) AS row_count, count(*) FILTER (bad_year) AS bad_years,
    count(*) FILTER (bad_value) AS bad_values,
    min(row_id) FILTER (bad_year OR bad_value) AS first_bad_row_id, NOT bool_or(bad_year OR bad_value) AS accepted
FROM bad_cells GROUP BY feed_id"""

EXPORT_SERIES_SORTED = f"""
WITH {OBSERVATIONS}
SELECT row_id,
    row_number() OVER (ORDER BY series_id NULLS FIRST, year NULLS FIRST, period NULLS FIRST, row_id) AS position,
    series_id, year, period, value
FROM observations"""

SERIES_UPSERT_UPDATES = f"WITH {_MERGED} SELECT * FROM merged"

SERIES_REVISION_HISTORY = f"""
WITH {_MERGED},
states AS (
    SELECT series_id, year, period, value, NULL::TIMESTAMP AS valid_from FROM stored
    UNION ALL
    SELECT series_id, year, period, value, {utc("published_at")} FROM updates WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period, published_at ORDER BY update_id DESC) = 1),
changes AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY series_id, year, period ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history)
SELECT series_id, year, period, (row_number() OVER kept)::INTEGER AS version, value, valid_from,
    lead(valid_from) OVER kept AS valid_to
FROM changes WINDOW kept AS (PARTITION BY series_id, year, period ORDER BY valid_from NULLS FIRST)"""

SERIES_VALUES_AS_OF = f"""
WITH {OBSERVATIONS}, {UPDATES},
prints AS (
    SELECT series_id, year, period, value, NULL::TIMESTAMP AS published_at, row_id AS id FROM observations
    UNION ALL
    SELECT series_id, year, period, value, {utc("published_at")}, update_id FROM updates)
SELECT * EXCLUDE (id) FROM prints WHERE {HAS_COMPLETE_KEY} AND (published_at > TIMESTAMP '2024-02-15') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY published_at DESC NULLS LAST, id DESC) = 1"""

SERIES_REVISION_SIZES = f"""
WITH {UPDATES},
revisions AS (
    SELECT series_id, list({exact("value")} ORDER BY published_at, update_id) AS prints, prints[-1] - prints[1] AS size
    FROM updates WHERE {HAS_COMPLETE_KEY} AND value IS NOT NULL
    GROUP BY series_id, year, period HAVING count(DISTINCT published_at) > 1)
SELECT series_id, count(*) AS reprinted, count(*) FILTER (size <> 0) AS revised,
    {as_double("sum(size)")} / count(*) AS mean_revision,
    {as_double("sum(abs(size))")} / count(*) AS mean_absolute_revision
FROM revisions GROUP BY series_id"""

BEST_YEAR_AFTER_UPDATES = f"""
WITH {_MERGED}
SELECT series_id, was.year AS old_year, was.value AS old_value, now.year AS new_year, now.value AS new_value,
    was.year IS DISTINCT FROM now.year AS year_changed
FROM {_best_years("merged")} now LEFT JOIN {_best_years("stored")} was USING (series_id)"""

FRESH_FILE_ROW_DIFF = f"""
WITH {OBSERVATIONS}, {DELIVERED}, {FILE_LINES},
chosen AS (
    SELECT feed_id, min(url) AS url FROM feeds JOIN origin_files ON regexp_extract(url, '^.*/') = index_url
    WHERE ends_with(url, '.data.0.Current') GROUP BY ALL),
fresh AS (
    SELECT * FROM chosen JOIN file_lines USING (url) WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (PARTITION BY feed_id, series_id, year, period ORDER BY line_no DESC) = 1),
stored AS (
    SELECT * FROM observations
    WHERE {HAS_COMPLETE_KEY} AND year >= (SELECT min(fresh.year) FROM fresh WHERE fresh.feed_id = observations.feed_id)
    QUALIFY row_number() OVER (PARTITION BY feed_id, series_id, year, period ORDER BY row_id DESC) = 1)
SELECT feed_id, series_id, year, period,
    CASE WHEN row_id IS NULL THEN 'added' WHEN line_no IS NULL THEN 'removed' ELSE 'revised' END AS change,
    stored.value AS old_value, fresh.value AS new_value
FROM stored FULL JOIN fresh USING (feed_id, series_id, year, period)
WHERE row_id IS NULL OR line_no IS NULL OR stored.value IS DISTINCT FROM fresh.value"""


def _code_list(suffix: str, *columns: str) -> str:
    select_list = ", ".join(
        f"{text(f"cells[list_position(header, '{name}')]")} AS {name}"
        for name in columns
    )
    return f"""(
    SELECT DISTINCT ON (feed_id, {columns[0]}) feed_id, {select_list} FROM list_lines
    WHERE ends_with(url, '{suffix}') AND line_no > 1 AND list_has_all(header, {list(columns)})
    ORDER BY url, line_no DESC)"""


BUILD_LABELLED_DATASET = f"""
WITH {DELIVERED}, {FILE_LINES},
owned AS (SELECT feed_id, url, content FROM feeds JOIN delivered ON regexp_extract(url, '^.*/') = index_url),
list_lines AS (
    SELECT feed_id, url, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), chr(9)) AS cells,
        list_transform(string_split(lines[1], chr(9)), lambda cell: {text("cell")}) AS header
    FROM (
        SELECT *, string_split(regexp_replace(try(decode(content)), '^' || chr(65279), ''), chr(10)) AS lines
        FROM owned WHERE ends_with(url, '.series') OR ends_with(url, '.footnote'))),
winners AS (
    SELECT * FROM owned JOIN file_lines USING (url) WHERE {HAS_COMPLETE_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, series_id, year, period
        ORDER BY ends_with(url, '.data.0.Current') DESC, url, line_no DESC) = 1),
labels AS MATERIALIZED {_code_list(".series", "series_id", "seasonal", "unit")},
notes AS (
    SELECT feed_id, map(list(code), list(text)) AS texts
    FROM {_code_list(".footnote", "code", "text")} WHERE code IS NOT NULL GROUP BY ALL)
SELECT feed_id, series_id, year, period, value, url AS source_url, seasonal, unit, nullif(array_to_string(
    list_transform(string_split(footnote_codes, ','), lambda code: coalesce(texts[{text("code")}], {text("code")})),
    '; '), '') AS footnotes
FROM winners
LEFT JOIN labels USING (feed_id, series_id)
LEFT JOIN notes USING (feed_id)"""
