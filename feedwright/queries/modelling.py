"""Queries that decompose, forecast and compare the quarterly series."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.models import breaks, forecasts, neighbours, seasonality, shapes, trends
from feedwright.queries import inputs
from feedwright.queries.defaults import SHAPE_YEARS


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the quarterly seasonal component from each series."""
    return seasonality.seasonally_adjusted(inputs.points(spark, data_dir))


def fit_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear trend to each series."""
    return trends.linear_trends(inputs.points(spark, data_dir))


def series_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into a smooth trend and a business cycle component."""
    return trends.trend_and_cycle(inputs.points(spark, data_dir))


def detect_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structural breaks: quarters in which a series' level or trend shifts permanently."""
    return breaks.detect_structural_breaks(inputs.points(spark, data_dir))


def forecast_series_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest year-ahead forecasts from each year end against the naive baseline and the published actuals."""
    return forecasts.backtest(inputs.years(spark, data_dir))


def impute_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing quarters within each series, plus held-out points to evaluate accuracy."""
    return seasonality.imputed_quarters(inputs.points(spark, data_dir))


def cluster_series_shapes(
    spark: SparkSession, data_dir: str, year_range: tuple[int, int] = SHAPE_YEARS
) -> DataFrame:
    """Group the series into six clusters by their shape over ``year_range``, regardless of level or unit."""
    return shapes.cluster_shapes(
        shapes.series_shapes(inputs.years(spark, data_dir), *year_range)
    )


def approx_similar_series(
    spark: SparkSession, data_dir: str, year_range: tuple[int, int] = SHAPE_YEARS
) -> DataFrame:
    """Find the five approximate nearest neighbours of each series by shape."""
    return neighbours.find_similar_series(
        shapes.series_shapes(inputs.years(spark, data_dir), *year_range)
    )
