"""Daily pipeline: mirror files, ingest snapshots, emit events and build reports. Failures are isolated per feed."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.layout import COMPLETION_EVENT_TYPE
from feedwright.operators.reports import ReportOptions, flatten_bundles
from feedwright.operators.sync_diff import is_in_sync, current_file_agg, summarize_run
from feedwright.plans.snapshots import ingest_responses
from feedwright.plans.sync import sync_full, sync_once
from feedwright.sinks.store import Store
from feedwright.sinks.tables import Table
from feedwright.sources.api import scheduled_responses
from feedwright.sources.origin import Origin
from feedwright.streaming.consumer import PROCESSED, QueueConsumer
from feedwright.streaming.inputs import read_completion_stream
from feedwright.streaming.report_inputs import MirroredInputs

_CHANGES = ["added", "updated", "deleted", "data_action"]


@dataclass(frozen=True)
class DailyConfig:
    """Configuration for the daily run, supplied by the scheduler.

    Completion events are written to ``events`` if it is set. The mirror stage copies every file by default, or
    only the files that differ from the manifests when ``incremental`` is true.
    """

    feeds: DataFrame
    origin: Origin
    store: Store
    reports: ReportOptions
    events: Table | None = None
    incremental: bool = False


def daily_ingest(config: DailyConfig, run_time: datetime) -> DataFrame:
    """Mirror each feed's directory, store its scheduled API response, and emit a completion event if both succeed.

    Returns each feed's status. A feed that fails a stage skips the remaining stages. A rerun with the same run
    time executes only the stages that a feed has not completed.
    """
    store = config.store
    run_ts = times.timestamp_literal(run_time)
    completed = store.ingest_statuses.read().filter(
        (F.col("run_time") == run_ts) & F.col("failed_stage").isNull()
    )
    pending_feeds = config.feeds.join(completed, "feed_id", "left_anti")
    mirror_results = _run_mirror_stage(config, pending_feeds, run_time)
    mirrored_feeds = pending_feeds.join(
        mirror_results.filter(F.col("error").isNull()), "feed_id", "left_semi"
    )
    responses = ingest_responses(
        config.feeds, scheduled_responses(mirrored_feeds, config.origin), store
    )

    statuses = store.ingest_statuses.write(
        _build_feed_statuses(mirror_results, responses).withColumn("run_time", run_ts)
    )
    statuses = statuses.unionByName(
        completed.join(config.feeds, "feed_id", "left_semi")
    )
    if config.events is not None:
        emit_completion_events(statuses, config.events)
    return statuses


def emit_completion_events(statuses: DataFrame, destination: Table) -> DataFrame:
    """Append one completion event per successful feed and run time, skipping existing ones. Returns the new events."""
    events = statuses.filter(F.col("failed_stage").isNull()).select(
        "feed_id",
        F.lit(COMPLETION_EVENT_TYPE).alias("type"),
        times.iso_text("run_time").alias("timestamp"),
        F.col("files_synced").alias("bls_files"),
        "population_key",
    )
    return destination.write(
        events.join(destination.read(), ["feed_id", "timestamp"], "left_anti")
    )


def daily_run(config: DailyConfig, run_time: datetime) -> DataFrame:
    """Run the ingest, then consume its completion events to refresh each feed's reports from the new objects.

    Returns each feed's ``outcome``, with its report metrics when the outcome is ``ok``. An incremental run
    returns change counts instead of ``files_synced`` and also includes a sample of the best years.
    """
    if config.events is None:
        raise ValueError(
            "The reports are triggered by completion events, so these need a destination."
        )
    store = config.store
    statuses = daily_ingest(config, run_time)
    consumer = QueueConsumer(
        store,
        MirroredInputs(store, config.incremental),
        config.reports,
        name="completion-events",
    )
    consumer.drain(read_completion_stream(config.events))

    is_current_run = F.col("message_id") == F.unix_micros(
        times.timestamp_literal(run_time)
    )
    processed_messages = store.message_log.read().filter(
        (F.col("state") == PROCESSED) & is_current_run
    )
    excluded_columns = [
        "years_analyzed",
        "combined_sample",
        *([] if config.incremental else ["best_sample"]),
    ]
    metrics = (
        flatten_bundles(store.reports.read())
        .drop(*excluded_columns)
        .join(processed_messages, "feed_id", "left_semi")
    )
    outcome = (
        F.when(
            F.col("failed_stage").isNotNull(),
            F.concat("failed_stage", F.lit("_failed")),
        )
        .when(F.col("total_series").isNull(), "report_failed")
        .otherwise("ok")
    )
    joined = statuses.join(metrics, "feed_id", "left")
    mirror_columns = _CHANGES if config.incremental else ["files_synced"]
    return joined.select(
        "feed_id",
        outcome.alias("outcome"),
        *mirror_columns,
        *metrics.drop("feed_id").columns,
    )


def _run_mirror_stage(
    config: DailyConfig, feeds: DataFrame, run_time: datetime
) -> DataFrame:
    """Mirror the feeds and return each one's ``error`` (null on success), ``files_synced`` and ``_CHANGES`` columns."""
    if not config.incremental:
        counts = sync_full(feeds, config.origin, config.store, run_time).counts
        error = F.when(F.col("files_synced").isNull(), "no_listing")
        return counts.withColumns(
            {"error": error} | dict.fromkeys(_CHANGES, F.lit(None))
        )
    outcomes = sync_once(feeds, config.origin, config.store, run_time)
    is_synced = F.col("status") == "ok"
    return summarize_run(
        outcomes, current_file_agg("action", is_in_sync()).alias("data_action")
    ).select(
        "feed_id",
        F.when(~is_synced, F.col("status")).alias("error"),
        F.when(is_synced, F.col("added") + F.col("updated")).alias("files_synced"),
        *_CHANGES,
    )


def _build_feed_statuses(mirror_results: DataFrame, responses: DataFrame) -> DataFrame:
    mirror_failed = F.col("error").isNotNull()
    snapshot_failed = F.col("object_key").isNull()
    return mirror_results.join(responses, "feed_id", "left").withColumns(
        {
            "status_code": F.when(mirror_failed | snapshot_failed, 500).otherwise(200),
            "failed_stage": F.when(mirror_failed, "mirror").when(
                snapshot_failed, "snapshot"
            ),
            "error": F.coalesce(
                "error",
                F.when(snapshot_failed, F.coalesce("outcome", F.lit("no_answer"))),
            ),
            "population_key": F.col("object_key"),
        }
    )
