"""Queries for population API ingestion and the daily pipeline from ingest to reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans import daily, snapshots
from feedwright.queries.defaults import REPORT_OPTIONS, RUN_TIME
from feedwright.sinks.store import Store
from feedwright.sources.api import call_results
from feedwright.sources.origin import RecordedOrigin
from feedwright.sources.tables import read_table


def api_call_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API response with its request URL and outcome."""
    return call_results(
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "api_responses"),
    )


def ingest_api_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid API responses with their provenance, both as history and as each feed's latest snapshot."""
    feeds = read_table(spark, data_dir, "feeds")
    responses = read_table(spark, data_dir, "api_responses")
    return snapshots.stored_snapshots(
        snapshots.ingest_responses(feeds, responses, Store.in_scratch(spark))
    )


def publish_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each feed's latest snapshot from its history."""
    return snapshots.publish_latest(
        read_table(spark, data_dir, "snapshot_docs"), Store.in_scratch(spark)
    )


def daily_ingest_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Mirror files, ingest snapshots and emit completion events, then return each feed's status."""
    statuses = daily.daily_ingest(_build_daily_config(spark, data_dir), run_time)
    return statuses.select(
        "feed_id", "status_code", "failed_stage", "files_synced", "population_key"
    )


def emit_completion_event(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily ingest and return the completion events it emits."""
    config = _build_daily_config(spark, data_dir)
    daily.daily_ingest(config, run_time)
    return config.events.read()


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily ingest and the reports it triggers, then return each feed's outcome and metrics."""
    return daily.daily_run(_build_daily_config(spark, data_dir), run_time)


def _build_daily_config(spark: SparkSession, data_dir: str) -> daily.DailyConfig:
    feeds = read_table(spark, data_dir, "feeds")
    store = Store.in_scratch(spark)
    return daily.DailyConfig(
        feeds,
        RecordedOrigin(spark, data_dir),
        store,
        REPORT_OPTIONS,
        store.completion_events,
    )
