"""Observation cleaning and the base aggregations used by every series job.

Every feed may republish the same series, so the data can be heavily skewed by series. The
aggregations here benefit from partial aggregation before the shuffle. Afterwards, a series has
one row per calendar period (at most 40,000 quarters), so windows partitioned by series are safe.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import cells, periods
from feedwright.functions.reuse import reusable
from feedwright.operators.partitions import estimate_tasks_for_tables

OBSERVATION_KEY = ("series_id", "year", "period")
CELL_COLUMNS = (*OBSERVATION_KEY, "value", "footnote_codes")

_NUMERIC_CELLS = {"year": cells.to_year, "value": cells.to_number}


def filter_by_substrings(raw_df: DataFrame, **substrings: str) -> DataFrame:
    """Keep rows where each named column contains the given substring.

    This is a safe prefilter for matching on trimmed values. Unlike a predicate on the cleaned column,
    it is pushed down to the Parquet scan.
    """
    for name, substring in substrings.items():
        raw_df = raw_df.filter(F.col(name).contains(substring))
    return raw_df


def clean_cells(df: DataFrame, missing_tokens: Sequence[str] = ()) -> DataFrame:
    """Trim and cast the five raw columns. Blank or unparsable cells, and ``missing_tokens``, become null."""

    def clean_column(name: str) -> Column:
        cell = (
            cells.null_if_missing(cells.strip(name), missing_tokens)
            if missing_tokens
            else name
        )
        return _NUMERIC_CELLS.get(name, cells.to_text)(cell)

    return df.withColumns({name: clean_column(name) for name in CELL_COLUMNS})


def is_unparsable_cell(name: str) -> Column:
    """Return whether the raw ``year`` or ``value`` cell is non-blank but fails to parse."""
    return _NUMERIC_CELLS[name](name).isNull() & cells.is_filled(name)


@reusable
def has_whole_key() -> Column:
    """Return whether a cleaned row has a non-null series ID, year and period."""
    return (
        F.col("series_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("period").isNotNull()
    )


def collect_yearly_values(
    observations: DataFrame, period_codes: Sequence[str], *group_cols: str
) -> DataFrame:
    """Collect the last value of each period into a ``values`` array per ``group_cols``, series and year.

    The array follows the order of ``period_codes``. Null values are ignored, and a period with no value is null.
    Combining a year's periods into one row before the shuffle makes the shuffle several times smaller.
    """
    positions = {code: position for position, code in enumerate(period_codes, start=1)}
    # Mask unusable rows instead of filtering them, since a filter would re-evaluate the cleaning expressions.
    period_position = F.when(
        _is_usable(), F.array_position(F.lit(list(positions)), F.col("period"))
    )
    indexed = observations.filter(F.col("period").isin(*period_codes)).withColumn(
        "slot", period_position
    )
    values = [
        F.max_by("value", F.when(F.col("slot") == position, F.col("row_id")))
        for position in positions.values()
    ]
    grouped = indexed.groupBy(*group_cols, "series_id", "year")
    yearly = grouped.agg(
        F.array(*values).alias("values"), F.count("slot").alias("rows")
    )
    return yearly.filter(F.col("rows") > 0).drop("rows")


def collect_quarterly_values(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``series_id, year`` and the four quarterly ``values`` for each year with at least one value."""
    return collect_yearly_values(observations, periods.QUARTERS, *group_cols)


def get_quarterly_points(observations: DataFrame) -> DataFrame:
    """Return ``series_id, year, period, value`` and a sequential ``quarter``, partitioned for per-series windows."""
    yearly = collect_quarterly_values(observations).repartition(
        estimate_tasks_for_tables(observations), "series_id"
    )
    exploded = yearly.select(
        "series_id", "year", F.posexplode_outer("values").alias("index", "value")
    )
    return exploded.filter(F.col("value").isNotNull()).select(
        "series_id",
        "year",
        periods.quarter_code(F.col("index") + 1).alias("period"),
        "value",
        (4 * F.col("year") + F.col("index")).alias("quarter"),
    )


def exact_array_sum(values: Column, length: int) -> Column:
    """Return the exact decimal sum of the first ``length`` array elements, treating nulls as zero.

    Each addition uses one digit of precision, and the remaining digits go to the decimal scale.
    """
    terms = (
        cells.exact(F.zeroifnull(F.get(values, index)), places=24 - length)
        for index in range(length)
    )
    return reduce(operator.add, terms)


def value_count(values: Column) -> Column:
    """Count the non-null elements of an array."""
    return F.size(F.array_compact(values))


def find_incomplete_key_rows(raw_df: DataFrame) -> DataFrame:
    """Return the original raw rows whose series ID, year or period is null after cleaning."""
    return (
        clean_cells(raw_df.withColumn("raw", F.struct("*")))
        .filter(~has_whole_key())
        .select("raw.*")
    )


@reusable
def _is_usable() -> Column:
    return (
        F.col("series_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("value").isNotNull()
    )
