"""Queries that load observations from data files and releases, and export them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import releases
from feedwright.plans import labelling, observations
from feedwright.queries import inputs
from feedwright.queries.defaults import RESTORE_POINT
from feedwright.sinks.store import Store
from feedwright.sources.data_files import profile_columns, filter_data_files
from feedwright.sources.tables import read_table


def load_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable data files into typed rows, flagging rows whose field count differs from the header's."""
    files_df = read_table(spark, data_dir, "origin_files")
    return observations.load_data_files(files_df, Store.in_scratch(spark)).drop(
        "raw_line"
    )


def build_labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each feed's data files into one table and add units, seasonal flags and footnotes from its code lists."""
    feeds_df = read_table(spark, data_dir, "feeds")
    files_df = read_table(spark, data_dir, "origin_files")
    return labelling.build_labelled_values(feeds_df, files_df, Store.in_scratch(spark))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the missing values of each column in each data file."""
    return profile_columns(
        filter_data_files(read_table(spark, data_dir, "origin_files"))
    )


def clean_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the stored rows into a curated observations table."""
    return observations.load_rows(
        read_table(spark, data_dir, "series_rows"), Store.in_scratch(spark)
    )


def validate_series_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's rows only if all of them pass validation, and report the invalid values."""
    return observations.load_rows_strictly(
        read_table(spark, data_dir, "series_rows"), Store.in_scratch(spark)
    )


def export_series_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations as sorted TSV files and return each row with its position in the export."""
    export_dir = Store.in_scratch(spark).path("export")
    exported_df = observations.export_sorted(
        inputs.observations(spark, data_dir), export_dir
    )
    return exported_df.select(
        "row_id", "position", "series_id", "year", "period", "value"
    )


def series_upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the releases into the stored observations, keeping the latest published value for each key."""
    store = Store.in_scratch(spark)
    observations.seed_current_values(read_table(spark, data_dir, "series_rows"), store)
    merged_df = observations.merge_releases(
        read_table(spark, data_dir, "series_updates"), store
    )
    return merged_df.drop("update_id", "stored")


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each observation with its validity interval (SCD Type 2)."""
    rows_df = read_table(spark, data_dir, "series_rows")
    updates_df = read_table(spark, data_dir, "series_updates")
    return observations.rebuild_value_history(
        rows_df, updates_df, Store.in_scratch(spark)
    )


def series_values_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Return all observations as published at ``moment``, to reproduce a point-in-time report."""
    return releases.get_values_as_of(
        inputs.observations(spark, data_dir), inputs.updates(spark, data_dir), moment
    )


def series_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later releases revise each series, which indicates how reliable its latest values are."""
    return releases.compute_revision_stats(inputs.updates(spark, data_dir))


def best_year_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' best year before and after applying the releases."""
    return releases.compare_best_years(
        inputs.observations(spark, data_dir), inputs.updates(spark, data_dir)
    )


def fresh_file_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff between each feed's newly published file and the stored observations."""
    feeds_df = read_table(spark, data_dir, "feeds")
    files_df = read_table(spark, data_dir, "origin_files")
    incoming_df = releases.parse_fresh_observations(feeds_df, files_df)
    return releases.diff_observations(incoming_df, inputs.observations(spark, data_dir))
