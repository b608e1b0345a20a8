"""DuckDB reference SQL for the queries in ``reports``."""

from feedwright.queries.inputs_sql import (
    BUNDLES,
    LATEST_RECORDS,
    OBSERVATIONS,
    QUARTERLY,
    RANKED_YEARS,
    HAS_COMPLETE_KEY,
    as_double,
    exact,
)

_POPULATIONS = f"""{LATEST_RECORDS},
populations AS (
    SELECT feed_id, year, max(population) AS population FROM records WHERE population IS NOT NULL GROUP BY ALL)"""

REPORT_POPULATION_STATS = f"""
WITH {OBSERVATIONS}, {LATEST_RECORDS}, {BUNDLES}
SELECT feed_id, mean, std, coalesce(years_analyzed, '') AS years_analyzed,
    printf('%,d', round_even(mean, 0)::BIGINT) AS mean_text, printf('%,d', round_even(std, 0)::BIGINT) AS std_text
FROM newest_docs LEFT JOIN stats USING (feed_id)"""

REPORT_BEST_YEAR = f"""
WITH {OBSERVATIONS}, {RANKED_YEARS}
SELECT series_id, year, value FROM ranked_years WHERE place = 1 ORDER BY series_id NULLS FIRST"""

REPORT_SERIES_POPULATION = (
    f"WITH {OBSERVATIONS}, {LATEST_RECORDS}, {BUNDLES} SELECT * FROM combined"
)

REPORT_BUNDLE = f"""
WITH {OBSERVATIONS}, {LATEST_RECORDS}, {BUNDLES}
SELECT feed_id, mean, std, coalesce(years_analyzed, '') AS years_analyzed, coalesce(total_series, 0) AS total_series,
    coalesce(total_records, 0) AS total_records, coalesce(records_with_population, 0) AS records_with_population,
    coalesce(best_sample, '') AS best_sample, coalesce(combined_sample, '') AS combined_sample
FROM feeds LEFT JOIN bundles USING (feed_id)"""

TOP_YEARS_PER_SERIES = f"""
WITH {OBSERVATIONS}, {RANKED_YEARS}
SELECT series_id, place, year, value, value_count FROM ranked_years WHERE place <= 3"""

SERIES_PER_CAPITA = f"""
WITH {OBSERVATIONS}, {_POPULATIONS},
totals AS (
    SELECT feed_id, series_id, year, {as_double(f"sum({exact('value')})")} AS total
    FROM observations WHERE {HAS_COMPLETE_KEY} AND period LIKE 'Q%' GROUP BY ALL)
SELECT *, CASE WHEN population > 0 THEN total * 1000000 / population END AS per_million
FROM totals LEFT JOIN populations USING (feed_id, year)"""

SERIES_POPULATION_CORRELATION = f"""
WITH {OBSERVATIONS}, {_POPULATIONS},
quarters AS (
    SELECT feed_id, series_id, year, period, arg_max(value, row_id) AS value
    FROM observations WHERE {HAS_COMPLETE_KEY} AND {QUARTERLY} AND value IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT feed_id, series_id, year, {as_double(f"sum({exact('value')})")} AS total
    FROM quarters GROUP BY ALL HAVING count(*) = 4)
SELECT feed_id, series_id, count(*)::INTEGER AS years,
    CASE WHEN count(DISTINCT total) > 1 AND count(DISTINCT population) > 1
        THEN corr(total, population) END AS correlation
FROM totals JOIN populations USING (feed_id, year) GROUP BY ALL HAVING count(*) >= 5"""
