"""Reshaped and summarised views of the series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import cells, periods
from feedwright.operators.joins import join_lookup
from feedwright.operators.observations import (
    OBSERVATION_KEY,
    exact_array_sum,
    has_whole_key,
    value_count,
    collect_yearly_values,
)

UNKNOWN_CODE = "unknown"

# 2**14 HyperLogLog buckets give a standard error of 0.8%. Quantile rank error is at most 1/1000 of the group size.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def pivot_quarters(yearly_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pivot to one row per series and year with a column per quarter, adding catalog labels where available."""
    values = F.col("values")
    return yearly_values.join(catalog, "series_id", "left").select(
        "series_id",
        "year",
        "sector_code",
        "title",
        *(values[index].alias(f"q{index + 1}") for index in range(4)),
        value_count(values).alias("quarters"),
        exact_array_sum(values, 4).cast("double").alias("total"),
    )


def compute_growth_rates(points: DataFrame) -> DataFrame:
    """Compute QoQ and YoY growth and the trailing four-quarter sum. Each is null if a required quarter is missing."""
    series_window = Window.partitionBy("series_id").orderBy("quarter")

    def percent_change(lag_quarters: int) -> Column:
        base = F.first("value").over(
            series_window.rangeBetween(-lag_quarters, -lag_quarters)
        )
        return F.try_divide(100 * (F.col("value") - base), F.abs(base))

    lagged_amounts = [
        F.lag("amount", offset).over(series_window) for offset in (1, 2, 3)
    ]
    is_contiguous = F.lag("quarter", 3).over(series_window) == F.col("quarter") - 3
    return points.withColumn("amount", cells.exact(F.col("value"))).select(
        *OBSERVATION_KEY,
        "value",
        percent_change(1).alias("qoq_percent"),
        percent_change(4).alias("yoy_percent"),
        F.when(is_contiguous, sum(lagged_amounts, F.col("amount")))
        .cast("double")
        .alias("trailing_sum"),
    )


def resample_to_quarterly(observations: DataFrame) -> DataFrame:
    """Compute each quarter's mean and closing value from its available monthly values."""
    months_by_quarter = F.array(
        *(F.slice("values", start_month, 3) for start_month in (1, 4, 7, 10))
    )
    yearly_values = collect_yearly_values(observations, periods.MONTHS)
    quarters = yearly_values.select(
        "series_id",
        "year",
        F.posexplode(F.transform(months_by_quarter, F.array_compact)).alias(
            "index", "present"
        ),
    )
    month_count = F.size("present")
    return quarters.filter(month_count > 0).select(
        "series_id",
        "year",
        periods.quarter_code(F.col("index") + 1).alias("period"),
        month_count.alias("months"),
        (exact_array_sum(F.col("present"), 3).cast("double") / month_count).alias(
            "value"
        ),
        F.element_at("present", -1).alias("closing_value"),
    )


def rollup_by_sector(yearly_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute value statistics by measure, sector and year, with subtotals per sector and per measure.

    Subtotals count only the first year of each series, which turns the distinct count into a
    plain sum. There is no grand total because measures have different units.
    """
    values = F.col("values")
    yearly_stats = yearly_values.select(
        "series_id",
        "year",
        (F.col("year") == F.min("year").over(Window.partitionBy("series_id"))).alias(
            "is_first"
        ),
        value_count(values).alias("points"),
        F.aggregate(
            F.array_compact(values), F.lit(0.0), lambda acc, value: acc + value
        ).alias("total"),
        F.array_min(values).alias("low"),
        F.array_max(values).alias("high"),
    )
    levels = ["measure_code", "sector_code", "year"]
    grouped = _with_catalog_codes(yearly_stats, catalog, levels[:2]).groupingSets(
        [levels, levels[:2], levels[:1]], *levels
    )
    grouped_by_year = F.grouping("year") == 0
    grouped_by_sector = F.grouping("sector_code") == 0
    summary = grouped.agg(
        F.when(grouped_by_year, "year")
        .when(grouped_by_sector, "sector")
        .otherwise("measure")
        .alias("level"),
        F.when(grouped_by_year, F.count("*"))
        .otherwise(F.count_if("is_first"))
        .alias("series_count"),
        F.sum("points").alias("point_count"),
        (F.sum("total") / F.sum("points")).alias("mean"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    return summary.select(
        "level",
        *levels,
        "series_count",
        "point_count",
        "mean",
        "min_value",
        "max_value",
    )


def estimate_distinct_series(observations: DataFrame) -> DataFrame:
    """Estimate the number of distinct series with a value per frequency and year. A null year means all years."""
    valid_rows = observations.filter(has_whole_key() & F.col("value").isNotNull())
    yearly_sketches = valid_rows.groupBy(
        F.substring("period", 1, 1).alias("frequency"), "year"
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("series_id", _SKETCH_BITS).alias("sketch"),
    )
    return yearly_sketches.groupingSets(
        [["frequency", "year"], ["frequency"]], "frequency", "year"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("series_estimate"),
    )


def estimate_value_quantiles(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the quarterly values per measure and year."""
    quarterly = observations.filter(
        F.col("period").isin(*periods.QUARTERS) & F.col("year").isNotNull()
    )
    with_measure = join_lookup(
        quarterly, catalog.select("series_id", "measure_code"), "series_id"
    )
    grouped = with_measure.fillna(UNKNOWN_CODE, ["measure_code"]).groupBy(
        "measure_code", "year"
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    summary = grouped.agg(
        F.count("value").alias("value_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )
    return summary.filter(F.col("value_count") > 0)


def _with_catalog_codes(
    df: DataFrame, catalog: DataFrame, code_cols: list[str]
) -> DataFrame:
    return df.join(catalog.select("series_id", *code_cols), "series_id", "left").fillna(
        UNKNOWN_CODE, code_cols
    )
