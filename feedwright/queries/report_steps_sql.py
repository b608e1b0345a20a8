"""DuckDB reference SQL for the queries in ``report_steps``."""

from feedwright.operators.observations import CELL_COLUMNS
from feedwright.queries.inputs_sql import (
    ALL_RECORDS,
    BUNDLES,
    MISSING_TOKENS,
    LATEST_RECORDS,
    OBSERVATIONS,
    RANKED_YEARS,
    strip_whitespace,
    parse_integer,
)
from feedwright.queries.loading_sql import INVALID_CELLS

_TRIMMED = ", ".join(f"{strip_whitespace(name)} AS {name}" for name in CELL_COLUMNS)
_NULLED = ", ".join(
    f"CASE WHEN {name} NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
    for name in CELL_COLUMNS
)
_REPORTS = f"{OBSERVATIONS}, {LATEST_RECORDS}, {BUNDLES}"
_IN_REPORT_YEARS = "year BETWEEN 2013 AND 2018"

TRIMMED_ROWS = f"SELECT row_id, feed_id, {_TRIMMED} FROM series_rows"

ROWS_WITH_NULLS = f"SELECT row_id, feed_id, {_NULLED} FROM ({TRIMMED_ROWS})"

STRICTLY_TYPED_ROWS = f"WITH {INVALID_CELLS} SELECT row_id, year, value FROM bad_cells WHERE NOT (bad_year OR bad_value)"

LENIENTLY_TYPED_ROWS = f"""
WITH {OBSERVATIONS}
SELECT row_id, try_cast({parse_integer("raw.year")} AS INTEGER) AS year, typed.value
FROM series_rows raw JOIN observations typed USING (row_id)"""

SORTED_OBSERVATIONS = f"""
WITH {OBSERVATIONS}
SELECT * FROM observations ORDER BY series_id NULLS FIRST, year NULLS FIRST, period NULLS FIRST, row_id"""

OBSERVATION_COUNT = "SELECT count(*) AS row_count FROM series_rows"

QUARTERLY_OBSERVATIONS = (
    f"WITH {OBSERVATIONS} SELECT * FROM observations WHERE period LIKE 'Q%'"
)

REPORTED_OBSERVATIONS = f"""
WITH {OBSERVATIONS} SELECT * FROM observations WHERE series_id = 'ZQS00000417' AND period = 'Q01'"""

YEARLY_TOTALS = f"""
WITH {OBSERVATIONS}, {RANKED_YEARS} SELECT series_id, year, value AS total, value_count FROM ranked_years"""

BEST_YEAR_BY_AGGREGATE = f"""
WITH {OBSERVATIONS}, {RANKED_YEARS} SELECT series_id, year, value FROM ranked_years WHERE place = 1"""

BEST_YEAR_PER_FEED = f"WITH {_REPORTS} SELECT * FROM feed_best_years"

BEST_YEAR_PREVIEW = f"{BEST_YEAR_BY_AGGREGATE} ORDER BY series_id NULLS FIRST LIMIT 10"

BEST_YEAR_SAMPLES = f"""
WITH {_REPORTS}
SELECT feed_id, count(*) AS total_series,
    to_json(list(struct_pack(series_id, year) ORDER BY series_id NULLS FIRST)[:5])::VARCHAR AS sample
FROM feed_best_years GROUP BY feed_id"""

UNWRAPPED_RECORDS = f"WITH {ALL_RECORDS} SELECT snapshot_id, shape, record_no, nation, year, population FROM records"

RECORDS_IN_REPORT_YEARS = f"""
WITH {ALL_RECORDS} SELECT snapshot_id, record_no, nation, year, population FROM records WHERE {_IN_REPORT_YEARS}"""

MEAN_POPULATION = f"WITH {ALL_RECORDS} SELECT avg(population) AS mean FROM records WHERE {_IN_REPORT_YEARS}"

POPULATION_DEVIATION = f"""
WITH {ALL_RECORDS} SELECT stddev_samp(population) AS std FROM records WHERE {_IN_REPORT_YEARS}"""

PUBLISHED_YEARS = f"WITH {ALL_RECORDS} SELECT DISTINCT feed_id, year FROM records"

FORMATTED_POPULATIONS = f"""
WITH {ALL_RECORDS} SELECT snapshot_id, record_no, printf('%,d', population) AS population_text FROM records"""

POPULATION_LOOKUP = f"WITH {LATEST_RECORDS} SELECT feed_id, year AS population_year, population FROM records"

OBSERVATIONS_WITH_POPULATION = f"""
WITH {OBSERVATIONS}, {LATEST_RECORDS}
SELECT row_id, feed_id, year, value, population FROM observations LEFT JOIN records USING (feed_id, year)"""

COVERED_REPORT_ROWS = (
    f"WITH {_REPORTS} SELECT * FROM combined WHERE population IS NOT NULL"
)

POPULATION_COVERAGE = f"""
SELECT count(*) AS total_records, count(population) AS records_with_population FROM ({OBSERVATIONS_WITH_POPULATION})"""
