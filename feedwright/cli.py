"""Run the jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedwright import schemas
from feedwright.operators.reports import ReportOptions
from feedwright.operators.sync_diff import summarize_run
from feedwright.operators.versions import RETENTION_DAYS
from feedwright.plans import (
    daily,
    labelling,
    observations,
    publishing,
    repair,
    retention,
    snapshots,
    sync,
)
from feedwright.plans.file_reports import build_reports_from_files
from feedwright.queries.registry import discover_queries
from feedwright.session import build_session
from feedwright.sinks.store import Store
from feedwright.sources.downloader import Downloader
from feedwright.sources.live import LiveOrigin
from feedwright.sources.origin import Origin, RecordedOrigin
from feedwright.sources.tables import read_table
from feedwright.streaming import monitors, tables
from feedwright.streaming.consumer import QueueConsumer
from feedwright.streaming.inputs import (
    read_parquet_stream,
    follow_table,
    read_message_stream,
)
from feedwright.streaming.report_inputs import MirroredInputs, TableInputs
from feedwright.streaming.runtime import run_continuously, run_until_idle

# Batch load jobs and their input tables.
LOADS = {
    "rows": (observations.load_rows, ["series_rows"]),
    "rows-strictly": (observations.load_rows_strictly, ["series_rows"]),
    "data-files": (observations.load_data_files, ["origin_files"]),
    "labelled-values": (labelling.build_labelled_values, ["feeds", "origin_files"]),
    "current-values": (observations.seed_current_values, ["series_rows"]),
    "releases": (observations.merge_releases, ["series_updates"]),
    "value-history": (
        observations.rebuild_value_history,
        ["series_rows", "series_updates"],
    ),
    "population": (snapshots.load_records, ["snapshot_docs"]),
    "editions": (snapshots.compact_history, ["snapshot_docs"]),
    "latest-snapshots": (snapshots.publish_latest, ["snapshot_docs"]),
}

# Streaming jobs and their input tables. The feeds table is static; all others are read as streams.
STREAMS = {
    "arrivals": (monitors.emit_arrivals, ["object_versions"]),
    "hourly-counts": (monitors.count_by_hour, ["queue_messages"]),
    "bursts": (monitors.track_bursts, ["queue_messages"]),
    "notices": (monitors.match_notices, ["object_versions", "queue_messages"]),
    "releases": (tables.keep_released_values, ["series_updates"]),
    "population": (tables.keep_current_population, ["snapshot_docs"]),
    "snapshots": (tables.keep_snapshots, ["feeds", "api_responses"]),
}

OPTIONS = {
    "--data-dir": dict(required=True, help="folder that holds the input tables"),
    "--store": dict(required=True, help="root folder of the store"),
    "--run-time": dict(
        type=datetime.fromisoformat,
        help="ISO-8601, UTC unless it names a zone; default: now",
    ),
    "--user-agent": dict(
        help="download from the live hosts under this name; default: use the recorded answers"
    ),
    "--output": dict(
        help="new folder for the whole result as Parquet; default: print its first rows"
    ),
    "--series-id": dict(required=True, help="series to set beside population"),
    "--period": dict(default=ReportOptions.period, help="period of that series"),
    "--years": dict(
        nargs=2,
        type=int,
        default=(ReportOptions.first_year, ReportOptions.last_year),
        metavar=("FIRST", "LAST"),
    ),
    "--retention-days": dict(
        type=int,
        default=RETENTION_DAYS,
        help="days for which a superseded version is kept",
    ),
    "--days": dict(
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="default: all days",
    ),
    "--deliveries": dict(
        help="Parquet folder of deliveries to follow in place of the table of messages"
    ),
    "--from-store": dict(
        action="store_true",
        help="follow the store's own snapshots and completion events",
    ),
    "--series-rows": dict(
        action="store_true",
        help="with --from-store: read that table, not the mirrored files",
    ),
    "--incremental": dict(
        action="store_true",
        help="the mirror is synced by its manifests; default: copied in full",
    ),
    "--interval": dict(
        type=int, default=60, help="seconds between looks at the input when following"
    ),
    "--follow": dict(
        action="store_true",
        help="keep running; default: stop when the input is used up",
    ),
    "--full": dict(action="store_true", help="copy every file, without a manifest"),
    "--ingest-only": dict(
        action="store_true", help="leave the reports to consume --from-store"
    ),
    "--target": dict(
        required=True,
        help="folder for the files, whose paths stay the same from run to run",
    ),
    "--series-file": dict(required=True, help="tab-separated data file"),
    "--snapshot-file": dict(required=True, help="JSON snapshot of the population"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("feedwright").setLevel(logging.INFO)
    result = arguments.handler(spark or build_session(), arguments)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    ingest_flags = ("--data-dir", "--store", "--user-agent", "--output")
    report_flags = ("--series-id", "--period", "--years")
    queue_flags = ("--deliveries", "--from-store", "--incremental", "--series-rows")
    stream_flags = ("--follow", "--interval")
    commands.add_parser("list", help="Name the ready-made runs.")
    add_command("run", _run_query, "--data-dir", "--output").add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    add_command(
        "report", _print_reports, "--series-file", "--snapshot-file", *report_flags
    )
    add_command("import-manifests", _import_manifests, "--data-dir", "--store")
    add_command("sync", _sync, *ingest_flags, "--run-time", "--full")
    add_command("repair", _repair, *ingest_flags, "--run-time")
    add_command("snapshot", _snapshot, *ingest_flags)
    add_command(
        "daily",
        _daily,
        *ingest_flags,
        *report_flags,
        "--run-time",
        "--incremental",
        "--ingest-only",
    )
    add_command(
        "consume",
        _consume,
        "--data-dir",
        "--store",
        *report_flags,
        *queue_flags,
        *stream_flags,
    )
    add_command("stream", _stream, "--data-dir", "--store", *stream_flags).add_argument(
        "name", choices=STREAMS
    )
    add_command("load", _load, "--data-dir", "--store", "--output").add_argument(
        "name", choices=LOADS
    )
    add_command(
        "backfill", _backfill, "--data-dir", "--store", "--years", "--days", "--output"
    )
    add_command(
        "expire",
        _list_expired_versions,
        "--data-dir",
        "--store",
        "--run-time",
        "--retention-days",
        "--output",
    )
    add_command("export", _export, "--store", "--target")
    add_command("publish", _publish, "--store", "--target", "--output")
    add_command("compact", _compact, "--store", "--run-time", "--retention-days")
    return parser


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a registered query."""
    return discover_queries()[arguments.name](spark, arguments.data_dir)


def _print_reports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the three reports for one data file and one snapshot."""
    reports = build_reports_from_files(
        spark,
        arguments.series_file,
        arguments.snapshot_file,
        _build_report_options(arguments),
    )
    for title, report in reports.items():
        print(title)
        report.show(truncate=False)


def _import_manifests(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import the manifests of existing mirrors so that the first sync writes only changed files."""
    Store(spark, arguments.store).manifests.write(
        read_table(spark, arguments.data_dir, "manifest_docs")
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Mirror the feeds' directories."""
    if arguments.full:
        return sync.sync_full(
            *_load_ingest_inputs(spark, arguments), _get_run_time(arguments)
        ).counts
    return summarize_run(
        sync.sync_incremental(
            *_load_ingest_inputs(spark, arguments), _get_run_time(arguments)
        )
    )


def _repair(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Repair inconsistencies between mirrored objects and their manifests."""
    return repair.repair_mirrors(
        *_load_ingest_inputs(spark, arguments), _get_run_time(arguments)
    )


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Store the feeds' population API responses as snapshots."""
    feeds, origin, store = _load_ingest_inputs(spark, arguments)
    return snapshots.stored_snapshots(
        snapshots.ingest_responses(feeds, origin.responses(feeds), store)
    )


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Mirror, snapshot, notify and report. Rerun with the same run time to resume an interrupted run."""
    feeds, origin, store = _load_ingest_inputs(spark, arguments)
    options = _build_report_options(arguments)
    config = daily.DailyConfig(
        feeds, origin, store, options, store.completion_events, arguments.incremental
    )
    return (daily.daily_ingest if arguments.ingest_only else daily.daily_run)(
        config, _get_run_time(arguments)
    )


def _consume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Consume queue messages and refresh the reports for the feeds they reference."""
    store = Store(spark, arguments.store)
    emit_notifications = (
        partial(snapshots.raise_notices, store)
        if arguments.from_store
        else lambda: None
    )
    inputs = TableInputs(
        spark, arguments.data_dir, store if arguments.from_store else None
    )
    if arguments.from_store:
        queue = read_message_stream(store)
        inputs = (
            inputs
            if arguments.series_rows
            else MirroredInputs(store, arguments.incremental)
        )
    elif arguments.deliveries:
        queue = read_parquet_stream(
            spark, arguments.deliveries, schemas.QUEUE_DELIVERIES
        )
    else:
        queue = follow_table(spark, arguments.data_dir, "queue_messages")
    consumer_name = "store-queue" if arguments.from_store else "queue"
    consumer = QueueConsumer(
        store, inputs, _build_report_options(arguments), name=consumer_name
    )
    emit_notifications()
    if arguments.follow:
        consumer.follow(queue, arguments.interval, emit_notifications)
    else:
        consumer.drain(queue)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job, table_names = STREAMS[arguments.name]
    sources = (
        (read_table if name == "feeds" else follow_table)(
            spark, arguments.data_dir, name
        )
        for name in table_names
    )
    writers = job(*sources, Store(spark, arguments.store))
    if arguments.follow:
        run_continuously(writers, f"{arguments.interval} seconds")
    else:
        run_until_idle(writers)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    """Load one of the curated tables."""
    job, table_names = LOADS[arguments.name]
    return job(
        *(read_table(spark, arguments.data_dir, name) for name in table_names),
        Store(spark, arguments.store),
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Backfill the population report from the snapshot history."""
    docs = read_table(spark, arguments.data_dir, "snapshot_docs")
    return snapshots.backfill_stats(
        docs, Store(spark, arguments.store), *arguments.years, arguments.days
    )


def _list_expired_versions(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """List object versions in the feeds' buckets that have expired under the retention policy."""
    versions = read_table(spark, arguments.data_dir, "object_versions")
    store = Store(spark, arguments.store)
    retention.expire_versions(
        versions, store, _get_run_time(arguments), arguments.retention_days
    )
    return retention.read_expired_versions(store)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export the store's curated observations as sorted tab-separated files."""
    observations.export_sorted(
        Store(spark, arguments.store).observations.read(), arguments.target
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Publish the store's live objects and manifests as regular files."""
    return publishing.publish_files(Store(spark, arguments.store), arguments.target)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact each table's commits into one and delete expired objects. Requires exclusive write access."""
    store = Store(spark, arguments.store)
    retention.compact_store(store)
    retention.expire_objects(store, _get_run_time(arguments), arguments.retention_days)


def _load_ingest_inputs(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, Origin, Store]:
    user_agent = arguments.user_agent
    origin = (
        LiveOrigin(Downloader(user_agent))
        if user_agent
        else RecordedOrigin(spark, arguments.data_dir)
    )
    return (
        read_table(spark, arguments.data_dir, "feeds"),
        origin,
        Store(spark, arguments.store),
    )


def _get_run_time(arguments: argparse.Namespace) -> datetime:
    return arguments.run_time or datetime.now(UTC)


def _build_report_options(arguments: argparse.Namespace) -> ReportOptions:
    return ReportOptions(arguments.series_id, arguments.period, *arguments.years)
