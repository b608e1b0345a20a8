"""Standard reports and other queries that join series with population data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import cells
from feedwright.operators import population, reports
from feedwright.queries import inputs
from feedwright.queries.defaults import REPORT_OPTIONS
from feedwright.sinks.store import Store
from feedwright.sources.tables import read_table

_log = logging.getLogger(__name__)


def report_population_stats(
    spark: SparkSession,
    data_dir: str,
    first_year: int = REPORT_OPTIONS.first_year,
    last_year: int = REPORT_OPTIONS.last_year,
) -> DataFrame:
    """Compute the mean and sample standard deviation of each feed's population over a range of years."""
    return reports.population_stats(
        inputs.snapshots(spark, data_dir), first_year, last_year, "feed_id"
    ).select(
        "feed_id",
        "mean",
        "std",
        reports.join_with_commas(F.col("years_analyzed")).alias("years_analyzed"),
        cells.with_thousands("mean").alias("mean_text"),
        cells.with_thousands("std").alias("std_text"),
    )


def report_best_year(
    spark: SparkSession,
    data_dir: str,
    period_prefix: str = REPORT_OPTIONS.period_prefix,
) -> DataFrame:
    """Return the year with the largest sum of values (quarterly by default) per series, ordered by series ID."""
    observations_df = inputs.observations(spark, data_dir, period=period_prefix)
    return reports.get_best_years(observations_df, period_prefix).orderBy("series_id")


def report_series_population(
    spark: SparkSession,
    data_dir: str,
    series_id: str = REPORT_OPTIONS.series_id,
    period: str = REPORT_OPTIONS.period,
) -> DataFrame:
    """Left join the observations for one series and period to population records on feed and year.

    Logs the total row count and the count of rows with a population; ``reports.combined_report`` returns both.
    """
    observations_df = inputs.observations(
        spark, data_dir, series_id=series_id, period=period
    )
    report = reports.combined_report(
        observations_df, inputs.snapshots(spark, data_dir), series_id, period
    )
    _log.info(
        "%d rows, %d of them with a population",
        report.total_records,
        report.records_with_population,
    )
    return report.rows


def report_bundle(
    spark: SparkSession, data_dir: str, options: reports.ReportOptions = REPORT_OPTIONS
) -> DataFrame:
    """Write one JSON summary of all three reports per feed and return the flattened summaries."""
    feeds_df = read_table(spark, data_dir, "feeds")
    bundles_df = reports.build_bundles(
        feeds_df,
        inputs.observations(spark, data_dir),
        inputs.snapshots(spark, data_dir),
        options,
    )
    return reports.flatten_bundles(Store.in_scratch(spark).reports.write(bundles_df))


def top_years_per_series(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` years per series by yearly sum, with the number of values in each sum."""
    return reports.get_top_years(
        reports.compute_yearly_sums(inputs.observations(spark, data_dir, period="Q")),
        count,
    )


def series_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' yearly sum per million people, using its feed's population."""
    return population.compute_per_capita(
        inputs.observations(spark, data_dir, period="Q"),
        inputs.snapshots(spark, data_dir),
    )


def series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each series' yearly total and its feed's population."""
    return population.compute_correlations(
        inputs.observations(spark, data_dir, period="Q"),
        inputs.snapshots(spark, data_dir),
    )
