"""Shared query inputs, loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.observations import (
    clean_cells,
    filter_by_substrings,
    get_quarterly_points,
    collect_quarterly_values,
)
from feedwright.operators.sync_diff import plan_sync
from feedwright.plans.sync import sync_full
from feedwright.queries.defaults import RUN_TIME
from feedwright.sinks.store import Store
from feedwright.sources.listings import build_feed_listings, explode_file_links
from feedwright.sources.origin import RecordedOrigin
from feedwright.sources.snapshots import latest_snapshots
from feedwright.sources.tables import read_table


def observations(spark: SparkSession, data_dir: str, **substrings: str) -> DataFrame:
    """Return the cleaned observations, optionally filtered to rows whose columns contain the given ``substrings``."""
    return clean_cells(
        filter_by_substrings(read_table(spark, data_dir, "series_rows"), **substrings)
    )


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows from subsequent releases."""
    return clean_cells(read_table(spark, data_dir, "series_updates"))


def years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly values with one row per series and year."""
    return collect_quarterly_values(observations(spark, data_dir, period="Q"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly values with one row per series and quarter."""
    return get_quarterly_points(observations(spark, data_dir, period="Q"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and return each feed's latest snapshot."""
    return latest_snapshots(read_table(spark, data_dir, "snapshot_docs"))


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in each feed's directory listing."""
    return explode_file_links(
        build_feed_listings(
            read_table(spark, data_dir, "feeds"),
            read_table(spark, data_dir, "index_pages"),
        )
    )


def sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned outcomes of an incremental sync without applying them."""
    feeds = read_table(spark, data_dir, "feeds")
    manifests = read_table(spark, data_dir, "manifest_docs")
    outcomes, _ = plan_sync(feeds, RecordedOrigin(spark, data_dir), manifests)
    return outcomes


def setup_last_sync(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedOrigin, Store]:
    """Return the feeds, their origin, and a new store seeded with the manifests from the last sync."""
    store = Store.in_scratch(spark)
    store.manifests.replace(read_table(spark, data_dir, "manifest_docs"))
    return read_table(spark, data_dir, "feeds"), RecordedOrigin(spark, data_dir), store


def create_synced_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store and populate it with a full sync of all listed files."""
    store = Store.in_scratch(spark)
    sync_full(
        read_table(spark, data_dir, "feeds"),
        RecordedOrigin(spark, data_dir),
        store,
        RUN_TIME,
    )
    return store
