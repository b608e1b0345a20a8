"""Data quality checks for issues in observations that would distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import cells, periods
from feedwright.operators.observations import (
    OBSERVATION_KEY,
    has_whole_key,
    is_unparsable_cell,
    collect_yearly_values,
)
from feedwright.operators.partitions import estimate_tasks_for_tables

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745


def find_invalid_rows(raw_rows: DataFrame) -> DataFrame:
    """Return raw rows with an unparsable year or value, listing the affected columns in ``bad_columns``."""
    is_invalid_year = is_unparsable_cell("year")
    is_invalid_value = is_unparsable_cell("value")
    invalid_cols = F.array_compact(
        F.array(F.when(is_invalid_year, "year"), F.when(is_invalid_value, "value"))
    )
    return raw_rows.filter(is_invalid_year | is_invalid_value).withColumn(
        "bad_columns", invalid_cols
    )


def strict_verdicts(raw_rows: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Return each feed's row count, invalid cell counts, first invalid row ID and ``accepted`` flag.

    ``invalid_rows`` is the output of ``find_invalid_rows``. A feed is accepted only if it has no invalid rows.
    """
    error_stats = invalid_rows.groupBy("feed_id").agg(
        F.count_if(F.array_contains("bad_columns", "year")).alias("bad_years"),
        F.count_if(F.array_contains("bad_columns", "value")).alias("bad_values"),
        F.min("row_id").alias("first_bad_row_id"),
    )
    row_counts = raw_rows.groupBy("feed_id").agg(F.count("*").alias("row_count"))
    results = row_counts.join(error_stats, "feed_id", "left").fillna(
        0, ["bad_years", "bad_values"]
    )
    return results.withColumn("accepted", F.col("first_bad_row_id").isNull())


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Find duplicate observation keys; ``conflict`` flags those with differing values.

    Nearly every key is unique, so map-side aggregation would save little. Rows are repartitioned by the full key,
    which also spreads out a skewed series. Distinct feeds and values per key are counted with one sort each.
    """
    keyed_rows = observations.filter(has_whole_key()).select(
        *OBSERVATION_KEY, "feed_id", "value"
    )
    key_window = Window.partitionBy(*OBSERVATION_KEY)
    with_counts = keyed_rows.repartition(
        estimate_tasks_for_tables(observations), *OBSERVATION_KEY
    ).withColumn("rows", F.count("*").over(key_window))
    first_occurrence_flags = {
        f"is_new_{name}": F.col(name).isNotNull()
        & ~F.col(name).eqNullSafe(F.lag(name).over(key_window.orderBy(name)))
        for name in ("feed_id", "value")
    }
    grouped = (
        with_counts.filter(F.col("rows") > 1)
        .withColumns(first_occurrence_flags)
        .groupBy(*OBSERVATION_KEY)
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_if("is_new_feed_id").alias("feed_count"),
        F.count_if("is_new_value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).withColumn("conflict", F.col("distinct_values") > 1)


def profile_series(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute coverage and value statistics for every series in the observations, the catalog or both."""
    series_stats = observations.groupBy("series_id").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.count_distinct("year").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    joined = series_stats.join(
        catalog.select("series_id", F.lit(True).alias("listed")), "series_id", "full"
    )
    return joined.select(
        "series_id",
        F.col("listed").isNotNull().alias("in_catalog"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "value_count", "year_count")
        ),
        "first_year",
        "last_year",
        "mean",
        "std",
    )


def find_gaps(points: DataFrame) -> DataFrame:
    """Find each range of missing quarters between consecutive points of a series."""
    gap_start = F.col("quarter") + 1
    gap_end = F.col("next_quarter") - 1
    series_window = Window.partitionBy("series_id").orderBy("quarter")
    with_next_quarter = points.withColumn(
        "next_quarter", F.lead("quarter").over(series_window)
    )
    return with_next_quarter.filter(gap_start <= gap_end).select(
        "series_id",
        periods.year_of(gap_start).alias("start_year"),
        periods.season_of(gap_start).alias("start_quarter"),
        periods.year_of(gap_end).alias("end_year"),
        periods.season_of(gap_end).alias("end_quarter"),
        (gap_end - gap_start + 1).alias("quarters"),
    )


def find_annual_average_mismatches(
    observations: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Find published annual averages that differ from the mean of a complete year by more than ``tolerance``."""
    period_codes = [
        code
        for annual_code, subperiods in periods.ANNUAL_AVERAGES.items()
        for code in (*subperiods, annual_code)
    ]
    checks = [
        F.struct(
            F.lit(annual_code).alias("period"),
            F.col("values")[period_codes.index(annual_code)].alias("published"),
            F.slice(
                "values", period_codes.index(subperiods[0]) + 1, len(subperiods)
            ).alias("parts"),
        )
        for annual_code, subperiods in periods.ANNUAL_AVERAGES.items()
    ]
    averages = collect_yearly_values(observations, period_codes).select(
        "series_id", "year", F.inline(F.array(*checks))
    )
    # Any missing subperiod makes the total null. Multiply by the count instead of dividing to keep decimals exact.
    decimal_type = "decimal(33,15)"
    total = F.aggregate(
        "parts",
        F.lit(0).cast(decimal_type),
        lambda acc, value: (acc + cells.exact(value)).cast(decimal_type),
    )
    count = F.size("parts").cast("decimal(2,0)")
    exceeds_tolerance = (
        F.abs(cells.exact(F.col("published")) * count - total)
        > cells.exact(F.lit(tolerance)) * count
    )
    mismatches = averages.filter(F.col("published").isNotNull() & exceeds_tolerance)
    return mismatches.select(
        *OBSERVATION_KEY,
        "published",
        (total.cast("double") / F.size("parts")).alias("computed"),
    )


def find_outliers(
    points: DataFrame, threshold: float = 3.5, min_points: int = 8
) -> DataFrame:
    """Find points whose absolute modified z-score exceeds ``threshold``, using each series' exact median and MAD."""
    series_window = Window.partitionBy("series_id")
    deviation = F.col("value") - F.col("median")
    scored = (
        points.withColumns(
            {
                "point_count": F.count("*").over(series_window),
                "median": F.median("value").over(series_window),
            }
        )
        .filter(F.col("point_count") >= min_points)
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window))
        .withColumn("score", F.try_divide(MAD_SCALE_FACTOR * deviation, F.col("mad")))
    )
    return scored.filter(F.abs("score") > threshold).select(
        *OBSERVATION_KEY, "value", "median", "mad", "score"
    )
