"""DuckDB reference SQL for the exact (non-approximate) queries in ``series``."""

from feedwright.queries.inputs_sql import (
    LAST_VALUES,
    OBSERVATIONS,
    POINTS,
    HAS_COMPLETE_KEY,
    as_double,
    exact,
)

_EXACT_SUM = as_double(f"sum({exact('value')})")

SERIES_KEY_CONFLICTS = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, period, count(*) AS row_count, count(DISTINCT feed_id) AS feed_count,
    count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
    count(DISTINCT value) > 1 AS conflict
FROM observations WHERE {HAS_COMPLETE_KEY} GROUP BY ALL HAVING count(*) > 1"""

SERIES_PROFILE = f"""
WITH {OBSERVATIONS}
SELECT series_id, count(series_catalog.feed_id) > 0 AS in_catalog, count(row_id) AS row_count,
    count(value) AS value_count, count(DISTINCT year) AS year_count, min(year) AS first_year, max(year) AS last_year,
    avg(value) AS mean, stddev_samp(value) AS std
FROM observations FULL JOIN series_catalog USING (series_id) GROUP BY 1"""

SERIES_GAPS = f"""
WITH {POINTS},
missing AS (
    SELECT series_id, unnest(generate_series(min(quarter), max(quarter)))::INTEGER AS quarter
    FROM points GROUP BY series_id
    EXCEPT SELECT series_id, quarter FROM points)
SELECT series_id, min(quarter) // 4 AS start_year, min(quarter) % 4 + 1 AS start_quarter,
    max(quarter) // 4 AS end_year, max(quarter) % 4 + 1 AS end_quarter, count(*)::INTEGER AS quarters
FROM (SELECT *, quarter - row_number() OVER (PARTITION BY series_id ORDER BY quarter) AS stretch FROM missing)
GROUP BY series_id, stretch"""

ANNUAL_AVERAGE_CHECK = f"""
WITH {LAST_VALUES},
rules(period, parts, pattern) AS (VALUES ('Q05', 4, 'Q0[1-4]'), ('M13', 12, 'M0[1-9]|M1[0-2]'), ('S03', 2, 'S0[12]')),
totals AS (
    SELECT series_id, year, rules.period, parts, sum({exact("value")}) AS total
    FROM last_values JOIN rules ON regexp_full_match(last_values.period, pattern)
    GROUP BY series_id, year, rules.period, parts HAVING count(*) = parts)
SELECT series_id, year, period, value AS published, {as_double("total")} / parts AS computed
FROM last_values JOIN totals USING (series_id, year, period) WHERE abs({exact("value")} * parts - total) * 2 > parts"""

SERIES_OUTLIERS = f"""
WITH {POINTS},
centres AS (SELECT series_id, median(value) AS median FROM points GROUP BY ALL HAVING count(*) >= 8),
spreads AS (
    SELECT series_id, median, median(abs(value - median)) AS mad
    FROM points JOIN centres USING (series_id) GROUP BY ALL)
SELECT series_id, year, period, value, median, mad, 0.6745 * (value - median) / mad AS score
FROM points JOIN spreads USING (series_id) WHERE mad > 0 AND abs(score) > 3.5"""

YEARLY_QUARTER_TABLE = f"""
WITH {POINTS}
SELECT series_id, year, sector_code, title, max(value) FILTER (period = 'Q01') AS q1,
    max(value) FILTER (period = 'Q02') AS q2, max(value) FILTER (period = 'Q03') AS q3,
    max(value) FILTER (period = 'Q04') AS q4, count(*)::INTEGER AS quarters, {_EXACT_SUM} AS total
FROM points LEFT JOIN series_catalog USING (series_id) GROUP BY ALL"""

SERIES_GROWTH_RATES = f"""
WITH {POINTS},
framed AS (
    SELECT *, max(value) OVER (calendar RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS quarter_ago,
        max(value) OVER (calendar RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING) AS year_ago,
        count(*) OVER (calendar RANGE 3 PRECEDING) AS present,
        sum({exact("value")}) OVER (calendar RANGE 3 PRECEDING) AS total
    FROM points WINDOW calendar AS (PARTITION BY series_id ORDER BY quarter))
SELECT series_id, year, period, value, 100 * (value - quarter_ago) / abs(nullif(quarter_ago, 0)) AS qoq_percent,
    100 * (value - year_ago) / abs(nullif(year_ago, 0)) AS yoy_percent,
    CASE WHEN present = 4 THEN {as_double("total")} END AS trailing_sum
FROM framed"""

MONTHLY_TO_QUARTERLY = f"""
WITH {LAST_VALUES},
months AS (
    SELECT series_id, year, try_cast(period[2:] AS INTEGER) AS month, value
    FROM last_values WHERE regexp_full_match(period, 'M0[1-9]|M1[0-2]'))
SELECT series_id, year, 'Q0' || ((month + 2) // 3) AS period, count(*)::INTEGER AS months,
    {_EXACT_SUM} / count(*) AS value, arg_max(value, month) AS closing_value
FROM months GROUP BY 1, 2, 3"""

SECTOR_YEAR_ROLLUP = f"""
WITH {POINTS},
coded AS (
    SELECT points.*, coalesce(measure_code, 'unknown') AS measure_code, coalesce(sector_code, 'unknown') AS sector_code
    FROM points LEFT JOIN series_catalog USING (series_id))
SELECT CASE WHEN year IS NOT NULL THEN 'year' WHEN sector_code IS NOT NULL THEN 'sector' ELSE 'measure' END AS level,
    measure_code, sector_code, year, count(DISTINCT series_id) AS series_count, count(*) AS point_count,
    avg(value) AS mean, min(value) AS min_value, max(value) AS max_value
FROM coded GROUP BY measure_code, ROLLUP (sector_code, year)"""

SERIES_HIERARCHY_ROLLUP = f"""
WITH RECURSIVE {OBSERVATIONS},
parents AS (
    SELECT series_id AS child, parent_series_id AS parent
    FROM series_catalog WHERE parent_series_id IN (SELECT series_id FROM series_catalog)),
rooted AS (
    SELECT series_id, series_id AS root_series_id, 0 AS depth
    FROM series_catalog WHERE series_id NOT IN (SELECT child FROM parents)
    UNION ALL
    SELECT child, root_series_id, depth + 1 FROM rooted JOIN parents ON parent = series_id),
subtrees AS (
    SELECT series_id, series_id AS descendant FROM series_catalog
    UNION
    SELECT series_id, child FROM subtrees JOIN parents ON parent = descendant),
sizes AS (SELECT series_id AS descendant, count(*) AS size FROM observations GROUP BY ALL)
SELECT series_id, root_series_id, depth, count(*) AS subtree_series, coalesce(sum(size), 0)::BIGINT AS subtree_rows
FROM subtrees LEFT JOIN sizes USING (descendant) LEFT JOIN rooted USING (series_id) GROUP BY ALL"""
