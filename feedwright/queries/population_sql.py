"""DuckDB SQL equivalents of the queries in ``population``."""

from feedwright.queries.inputs_sql import ALL_RECORDS, LATEST_RECORDS, utc

_YEARLY_POPULATION = """figures AS (
    SELECT snapshot_id, feed_id, written_at, nation, year, max(population) AS population
    FROM records WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL)"""

LOAD_POPULATION_SNAPSHOTS = f"""
WITH {ALL_RECORDS} SELECT snapshot_id, record_no, feed_id, nation, year, population FROM records"""

VALIDATE_SNAPSHOTS = f"""
WITH {ALL_RECORDS},
counted AS (
    SELECT snapshot_id, count(*) AS found, count(*) FILTER (year IS NULL OR population IS NULL) AS bad,
        count(*) - count(DISTINCT (nation, year)) AS repeated
    FROM records GROUP BY ALL)
SELECT snapshot_id, feed_id, shape, coalesce(found, 0) AS record_count, declared_count, coalesce(bad, 0) AS bad_records,
    coalesce(repeated, 0) AS repeated_records,
    coalesce(bad = 0 AND repeated = 0 AND (declared_count IS NULL OR declared_count = found), false) AS valid
FROM snapshots LEFT JOIN counted USING (snapshot_id)"""

MISSED_DAILY_RUNS = f"""
WITH covered AS (SELECT DISTINCT feed_id, {utc("written_at")}::DATE AS day FROM snapshot_docs),
starts AS (
    SELECT feed_id, coalesce(min(day), DATE '2024-01-01') AS start
    FROM feeds LEFT JOIN covered USING (feed_id) GROUP BY ALL),
missed AS (
    SELECT feed_id, unnest(generate_series(start, DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS day FROM starts
    EXCEPT SELECT * FROM covered)
SELECT feed_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
    max(day) = DATE '2024-02-29' AS ongoing
FROM (SELECT *, day - row_number() OVER (PARTITION BY feed_id ORDER BY day)::INTEGER AS stretch FROM missed)
GROUP BY feed_id, stretch"""

COMPACT_SNAPSHOT_HISTORY = f"""
WITH {ALL_RECORDS},
contents AS (
    SELECT snapshot_id, feed_id, {utc("written_at")} AS seen, count(*) AS record_count,
        list(json_array(nation, year, population)::VARCHAR ORDER BY nation, year, population) AS content
    FROM records GROUP BY ALL),
starts AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY feed_id ORDER BY seen, snapshot_id) AS is_new
    FROM contents),
numbered AS (
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY feed_id ORDER BY seen, snapshot_id)::INTEGER AS edition
    FROM starts)
SELECT feed_id, edition, first(snapshot_id ORDER BY seen, snapshot_id) AS snapshot_id, min(seen) AS first_seen,
    max(seen) AS last_seen, count(*) AS snapshots, min(record_count) AS record_count
FROM numbered GROUP BY feed_id, edition"""

BACKFILL_POPULATION_STATS = f"""
WITH {ALL_RECORDS}
SELECT snapshot_id, feed_id, {utc("written_at")} AS written_at, count(population) AS value_count,
    avg(population) AS mean, stddev_samp(population) AS std
FROM snapshot_docs
LEFT JOIN (SELECT snapshot_id, population FROM records WHERE year BETWEEN 2013 AND 2018) USING (snapshot_id)
GROUP BY ALL"""

POPULATION_REVISIONS = f"""
WITH {ALL_RECORDS}, {_YEARLY_POPULATION},
steps AS (
    SELECT snapshot_id AS later, lag(snapshot_id) OVER (PARTITION BY feed_id ORDER BY written_at, snapshot_id)
        AS earlier
    FROM (SELECT DISTINCT snapshot_id, feed_id, written_at FROM figures) QUALIFY earlier IS NOT NULL),
was AS (SELECT later, figures.* FROM steps JOIN figures ON snapshot_id = earlier),
now AS (SELECT later, figures.* FROM steps JOIN figures ON snapshot_id = later)
SELECT coalesce(now.later, was.later) AS snapshot_id, coalesce(now.nation, was.nation) AS nation,
    coalesce(now.year, was.year) AS year, coalesce(now.feed_id, was.feed_id) AS feed_id,
    CASE WHEN was.later IS NULL THEN 'added' WHEN now.later IS NULL THEN 'removed' ELSE 'revised' END AS change,
    was.population AS old_population, now.population AS new_population
FROM was FULL JOIN now ON was.later = now.later AND was.nation IS NOT DISTINCT FROM now.nation AND was.year = now.year
WHERE was.population IS DISTINCT FROM now.population"""

SNAPSHOT_SCHEMA_DRIFT = f"""
WITH {ALL_RECORDS},
members AS (
    SELECT feed_id, snapshot_id, {utc("written_at")} AS seen, unnest(json_keys(item)) AS field,
        unnest(json_type(item, '$.*')) AS kind
    FROM records WHERE shape <> 'columns' AND json_type(item) = 'OBJECT')
SELECT feed_id, field, CASE
        WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, count(DISTINCT snapshot_id) AS snapshots, min(seen) AS first_seen, max(seen) AS last_seen
FROM members GROUP BY ALL"""

POPULATION_FILL_YEARS = f"""
WITH {LATEST_RECORDS}, {_YEARLY_POPULATION},
years AS (
    SELECT feed_id, nation, unnest(generate_series(min(year), max(year)))::INTEGER AS wanted
    FROM figures GROUP BY feed_id, nation),
around AS (
    SELECT years.*, max(year) FILTER (year <= wanted) AS low,
        arg_max(population, year) FILTER (year <= wanted) AS at_low,
        min(year) FILTER (year >= wanted) AS high, arg_min(population, year) FILTER (year >= wanted) AS at_high
    FROM years JOIN figures ON years.feed_id = figures.feed_id AND years.nation IS NOT DISTINCT FROM figures.nation
    GROUP BY ALL)
SELECT feed_id, nation, wanted AS year,
    CASE WHEN low = high THEN at_low ELSE at_low + (at_high - at_low) * (wanted - low) / (high - low) END AS population,
    low <> high AS filled
FROM around"""

PROJECT_POPULATION = f"""
WITH {LATEST_RECORDS}, {_YEARLY_POPULATION},
fits AS (
    SELECT feed_id, nation, count(*)::INTEGER AS years_used, regr_slope(ln(population), year) AS slope,
        regr_intercept(ln(population), year) AS intercept, max(year) + unnest([1, 2, 3]) AS ahead
    FROM figures WHERE population > 0 GROUP BY feed_id, nation HAVING count(*) >= 3)
SELECT feed_id, nation, ahead AS year, exp(intercept + slope * ahead) AS population, years_used FROM fits"""
