"""Intermediate steps from raw data to reports. Each step can be run on its own to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import cells
from feedwright.functions.reuse import enable_shuffle_reuse
from feedwright.operators import cleaning, reports
from feedwright.operators.observations import OBSERVATION_KEY, is_unparsable_cell
from feedwright.operators.ordering import count_and_sample_by_key
from feedwright.queries import inputs
from feedwright.queries.defaults import REPORT_OPTIONS
from feedwright.sources.snapshots import parse_snapshots, population_records
from feedwright.sources.tables import read_table

_CELL_TYPES = {"year": "int", "value": "double"}


def trimmed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the string columns of the raw series rows."""
    return cleaning.trim_strings(read_table(spark, data_dir, "series_rows"))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and common missing-value tokens in the trimmed rows with nulls."""
    return cleaning.empty_to_null(trimmed_rows(spark, data_dir), cells.MISSING_TOKENS)


def strictly_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to valid rows, then apply a strict cast that would fail on any invalid year or value."""
    valid_df = read_table(spark, data_dir, "series_rows").filter(
        ~is_unparsable_cell("year") & ~is_unparsable_cell("value")
    )
    return cleaning.cast_strict(valid_df.select("row_id", *_CELL_TYPES), _CELL_TYPES)


def leniently_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the year and value of every row, returning null for non-numeric input."""
    return cleaning.cast_lenient(
        read_table(spark, data_dir, "series_rows").select("row_id", *_CELL_TYPES),
        _CELL_TYPES,
    )


def sorted_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all observations by series, year and period, with nulls first."""
    return inputs.observations(spark, data_dir).orderBy(*OBSERVATION_KEY, "row_id")


def observation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored observations."""
    return inputs.observations(spark, data_dir).agg(F.count("*").alias("row_count"))


def quarterly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly observations used in the best-year report."""
    return inputs.observations(spark, data_dir).filter(
        reports.has_period_prefix(REPORT_OPTIONS.period_prefix)
    )


def reported_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the series and period used in the series-population report."""
    return inputs.observations(spark, data_dir).filter(
        reports.is_series_period(REPORT_OPTIONS.series_id, REPORT_OPTIONS.period)
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quarterly values by series and year."""
    return reports.compute_yearly_sums(inputs.observations(spark, data_dir)).withColumn(
        "total", F.col("total").cast("double")
    )


def best_year_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best year for each series using an aggregation instead of ranking."""
    grouped = reports.compute_yearly_sums(inputs.observations(spark, data_dir)).groupBy(
        "series_id"
    )
    return grouped.agg(
        reports.best_year_agg(F.col("total"), F.lit(True)).alias("best")
    ).select("series_id", "best.*")


def best_year_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best year for each series, computed separately per feed."""
    return reports.get_best_years(
        inputs.observations(spark, data_dir), REPORT_OPTIONS.period_prefix, "feed_id"
    )


def best_year_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows of the best-year report, ordered by series ID."""
    return (
        reports.get_best_years(inputs.observations(spark, data_dir))
        .orderBy("series_id")
        .limit(count)
    )


def best_year_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's series count and a JSON array of its first series with their best years."""
    best_years_df = enable_shuffle_reuse(
        best_year_per_feed(spark, data_dir).drop("value")
    )
    samples_df = count_and_sample_by_key(
        best_years_df,
        "feed_id",
        ["series_id"],
        REPORT_OPTIONS.sample_size,
        {"total_series": F.lit(True)},
    )
    return samples_df.withColumn(
        "sample", F.to_json("sample", {"ignoreNullFields": "false"})
    )


def unwrapped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract population records from all snapshots, tagged with the shape of their source document."""
    return population_records(
        parse_snapshots(read_table(spark, data_dir, "snapshot_docs")),
        "snapshot_id",
        "shape",
    )


def records_in_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the records of all snapshots to the population report's year range."""
    records_df = unwrapped_records(spark, data_dir).drop("shape")
    return records_df.filter(
        F.col("year").between(REPORT_OPTIONS.first_year, REPORT_OPTIONS.last_year)
    )


def mean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean population across all feeds for the report years."""
    return records_in_report_years(spark, data_dir).agg(
        F.avg("population").alias("mean")
    )


def population_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of population across all feeds for the report years."""
    return records_in_report_years(spark, data_dir).agg(
        F.stddev_samp("population").alias("std")
    )


def published_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct record years per feed across all snapshots."""
    records_df = population_records(
        parse_snapshots(read_table(spark, data_dir, "snapshot_docs")), "feed_id"
    )
    return records_df.select("feed_id", "year").distinct()


def formatted_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's population with thousands separators, as shown in reports."""
    population_text = cells.with_thousands("population").alias("population_text")
    return unwrapped_records(spark, data_dir).select(
        "snapshot_id", "record_no", population_text
    )


def population_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a population lookup from each feed's latest snapshot for joining to observations."""
    records_df = population_records(inputs.snapshots(spark, data_dir), "feed_id")
    return records_df.select(
        "feed_id", F.col("year").alias("population_year"), "population"
    )


def observations_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join observations to the latest population records on feed and year, keeping every match."""
    joined_df = reports.join_population(
        inputs.observations(spark, data_dir), inputs.snapshots(spark, data_dir)
    )
    return joined_df.select("row_id", "feed_id", "year", "value", "population")


def covered_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the series-population report with a non-null population."""
    observations_df = inputs.observations(spark, data_dir)
    snapshots_df = inputs.snapshots(spark, data_dir)
    joined_df = reports.series_with_population(
        observations_df, snapshots_df, REPORT_OPTIONS.series_id, REPORT_OPTIONS.period
    )
    return joined_df.filter(reports.coverage_conditions()["records_with_population"])


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with a population after joining all observations to population records."""
    return observations_with_population(spark, data_dir).agg(*reports.coverage_counts())
