"""DuckDB SQL equivalents of the queries in ``modelling`` that have a closed-form solution."""

from feedwright.queries.inputs_sql import POINTS

SEASONAL_ADJUSTMENT = f"""
WITH {POINTS},
trended AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN (sum(value) OVER five + sum(value) OVER three) / 8 END AS trend
    FROM points
    WINDOW five AS (PARTITION BY series_id ORDER BY quarter RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING),
        three AS (PARTITION BY series_id ORDER BY quarter RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
effects AS (
    SELECT series_id, period, effect - avg(effect) OVER (PARTITION BY series_id) AS seasonal
    FROM (SELECT series_id, period, avg(value - trend) AS effect FROM trended GROUP BY ALL)
    QUALIFY count(effect) OVER (PARTITION BY series_id) = 4)
SELECT series_id, year, period, value, trend, seasonal, value - seasonal AS adjusted
FROM trended JOIN effects USING (series_id, period)"""

FIT_SERIES_TREND = f"""
WITH {POINTS}
SELECT series_id, count(*) AS point_count, regr_slope(value, moment) AS slope,
    regr_intercept(value, moment) AS intercept,
    CASE WHEN count(DISTINCT value) > 1 THEN regr_r2(value, moment) END AS r_squared
FROM (SELECT *, quarter / 4 - 2000 AS moment FROM points) GROUP BY series_id HAVING count(*) >= 8"""
