"""Queries that load and validate the population snapshot history, and interpolate and project its values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import population, snapshot_history
from feedwright.plans import snapshots
from feedwright.queries import inputs
from feedwright.queries.defaults import FIRST_DAY, LAST_FULL_DAY, REPORT_OPTIONS
from feedwright.sinks.store import Store
from feedwright.sources.tables import read_table


def load_population_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every snapshot into typed records, accepting any supported JSON layout."""
    return snapshots.load_records(
        _read_snapshot_docs(spark, data_dir), Store.in_scratch(spark)
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot parses, matches its declared record count and has no invalid or duplicate records."""
    return snapshot_history.validate_documents(_read_snapshot_docs(spark, data_dir))


def missed_daily_runs(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Find the date ranges in which a feed stored no snapshot."""
    feeds_df = read_table(spark, data_dir, "feeds")
    docs_df = read_table(spark, data_dir, "snapshot_docs")
    return snapshot_history.find_missed_days(feeds_df, docs_df, start_date, end_date)


def compact_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive snapshots with identical records and return one row per group."""
    return snapshots.compact_history(
        _read_snapshot_docs(spark, data_dir), Store.in_scratch(spark)
    )


def backfill_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the population report as of each snapshot."""
    docs_df = _read_snapshot_docs(spark, data_dir)
    return snapshots.backfill_stats(
        docs_df,
        Store.in_scratch(spark),
        REPORT_OPTIONS.first_year,
        REPORT_OPTIONS.last_year,
    ).drop("day")


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the population values added, revised or removed between consecutive snapshots."""
    return snapshot_history.find_revisions(_read_snapshot_docs(spark, data_dir))


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each feed's records, with first-seen and last-seen timestamps."""
    return snapshot_history.detect_schema_drift(_read_snapshot_docs(spark, data_dir))


def population_fill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's yearly population, interpolating the years missing from the API data."""
    return population.interpolate_missing_years(inputs.snapshots(spark, data_dir))


def project_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each nation's population for the three years after the latest year in the API data."""
    return population.compute_projections(inputs.snapshots(spark, data_dir))


def _read_snapshot_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_docs")
