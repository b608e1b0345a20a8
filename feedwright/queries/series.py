"""Data quality checks and summaries for the time series."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import hierarchy, series_quality, series_tables
from feedwright.queries import inputs
from feedwright.sources.tables import read_table


def series_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys, which inflate sums, and flag those with conflicting values."""
    return series_quality.find_duplicate_keys(inputs.observations(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and values of each series and reconcile against the catalog."""
    return series_quality.profile_series(
        inputs.observations(spark, data_dir), _read_catalog(spark, data_dir)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing quarters within each series, which cause yearly sums to be understated."""
    return series_quality.find_gaps(inputs.points(spark, data_dir))


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published annual averages that do not match their quarterly, monthly or semiannual values."""
    return series_quality.find_annual_average_mismatches(
        inputs.observations(spark, data_dir)
    )


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarterly outliers relative to the series median, such as values with a misplaced decimal point."""
    return series_quality.find_outliers(inputs.points(spark, data_dir))


def yearly_quarter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarters into columns, returning one row per series and year with catalog labels."""
    return series_tables.pivot_quarters(
        inputs.years(spark, data_dir), _read_catalog(spark, data_dir)
    )


def series_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter growth, year-over-year growth and the trailing four-quarter sum."""
    return series_tables.compute_growth_rates(inputs.points(spark, data_dir))


def monthly_to_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample monthly series to quarterly frequency so the quarterly reports can include them."""
    return series_tables.resample_to_quarterly(
        inputs.observations(spark, data_dir, period="M")
    )


def sector_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly values by measure, sector and year, with subtotals."""
    return series_tables.rollup_by_sector(
        inputs.years(spark, data_dir), _read_catalog(spark, data_dir)
    )


def series_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog series' root and depth, with series and observation counts for its subtree."""
    return hierarchy.hierarchy_rollup(
        _read_catalog(spark, data_dir), inputs.observations(spark, data_dir)
    )


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series count at each frequency, per year and across all years."""
    return series_tables.estimate_distinct_series(inputs.observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of quarterly values by measure and year."""
    return series_tables.estimate_value_quantiles(
        inputs.observations(spark, data_dir, period="Q"), _read_catalog(spark, data_dir)
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")
