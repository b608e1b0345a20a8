"""Queue queries and streaming jobs. Each stream replays its table in micro-batches and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.layout import LATEST_SNAPSHOT_KEY
from feedwright.operators import notices
from feedwright.operators.reports import ReportOptions, select_bundle_metrics
from feedwright.plans.snapshots import raise_notices
from feedwright.queries.defaults import REPORT_OPTIONS
from feedwright.sinks.store import Store
from feedwright.sources.messages import message_records, explode_notice_records
from feedwright.sources.tables import read_table
from feedwright.streaming import monitors, tables
from feedwright.streaming.consumer import QueueConsumer
from feedwright.streaming.inputs import replay_table, read_message_stream
from feedwright.streaming.report_inputs import TableInputs
from feedwright.streaming.runtime import run_until_idle


def parse_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse message bodies into typed notifications and completion events, flagging malformed messages."""
    return (
        message_records(read_table(spark, data_dir, "queue_messages"))
        .drop("sent_at")
        .distinct()
    )


def approx_notice_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the latency between a write and its notification."""
    return notices.delay_percentiles(read_table(spark, data_dir, "queue_messages"))


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an arrival event for each JSON object written under the snapshot prefix."""
    store = Store.in_scratch(spark)
    run_until_idle(
        monitors.emit_arrivals(replay_table(spark, data_dir, "object_versions"), store)
    )
    return monitors.read_arrival_events(store)


def stream_refresh_reports(
    spark: SparkSession, data_dir: str, options: ReportOptions = REPORT_OPTIONS
) -> DataFrame:
    """Refresh each feed's reports as messages arrive and return its message counts and latest metrics."""
    store = Store.in_scratch(spark)
    consumer = QueueConsumer(store, TableInputs(spark, data_dir), options)
    consumer.drain(replay_table(spark, data_dir, "queue_messages"))
    return consumer.counts().join(
        select_bundle_metrics(store.reports.read()), "feed_id", "left"
    )


def stream_snapshot_to_reports(
    spark: SparkSession, data_dir: str, options: ReportOptions = REPORT_OPTIONS
) -> DataFrame:
    """Store streamed API responses as snapshots, then consume the write notifications to refresh reports."""
    store = Store.in_scratch(spark)
    feeds_df = read_table(spark, data_dir, "feeds")
    run_until_idle(
        tables.keep_snapshots(
            feeds_df, replay_table(spark, data_dir, "api_responses"), store
        )
    )
    raise_notices(store)
    QueueConsumer(store, TableInputs(spark, data_dir, store), options).drain(
        read_message_stream(store)
    )

    notices_df = explode_notice_records(store.message_log.read()).filter(
        F.col("object_key") != LATEST_SNAPSHOT_KEY
    )
    snapshot_counts_df = notices_df.groupBy("feed_id").agg(
        F.count_distinct("object_key").alias("snapshots")
    )
    latest_reason = F.max_by("reason", F.struct("sent_at", "attempts"))
    outcomes_df = (
        store.message_log.read()
        .groupBy("feed_id")
        .agg(F.coalesce(latest_reason, F.lit("ok")).alias("outcome"))
    )
    metrics_df = select_bundle_metrics(
        store.reports.read(), "snapshot_time"
    ).withColumnRenamed("snapshot_time", "fetched_at")
    return snapshot_counts_df.join(outcomes_df, "feed_id").join(
        metrics_df, "feed_id", "left"
    )


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dead-lettered after three failed attempts, with their failure reasons."""
    consumer = QueueConsumer(Store.in_scratch(spark), TableInputs(spark, data_dir))
    consumer.drain(replay_table(spark, data_dir, "queue_messages"))
    return consumer.quarantine().drop("part", "error")


def stream_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest published value for each observation, handling late and out-of-order releases."""
    store = Store.in_scratch(spark)
    run_until_idle(
        tables.keep_released_values(
            replay_table(spark, data_dir, "series_updates"), store
        )
    )
    return store.released_values.read()


def stream_latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each feed's current population records, ignoring stale or malformed snapshots."""
    store = Store.in_scratch(spark)
    run_until_idle(
        tables.keep_current_population(
            replay_table(spark, data_dir, "snapshot_docs"), store
        )
    )
    return store.current_population.read()


def stream_trigger_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's messages into bursts that each need only one report refresh."""
    store = Store.in_scratch(spark)
    run_until_idle(
        monitors.track_bursts(replay_table(spark, data_dir, "queue_messages"), store)
    )
    return monitors.bursts(store)


def stream_hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, distinct messages and active feeds by hour and message kind."""
    store = Store.in_scratch(spark)
    run_until_idle(
        monitors.count_by_hour(replay_table(spark, data_dir, "queue_messages"), store)
    )
    return store.hourly_counts.read()


def stream_notice_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match snapshot writes to notifications sent within the allowed delay, keeping unmatched writes."""
    store = Store.in_scratch(spark)
    version_stream, message_stream = (
        replay_table(spark, data_dir, name)
        for name in ("object_versions", "queue_messages")
    )
    run_until_idle(monitors.match_notices(version_stream, message_stream, store))
    return store.notice_matches.read()
