"""Catalog of the datasets that jobs persist under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedwright import schemas
from feedwright.layout import REPORTS_FOLDER
from feedwright.scratch import new_scratch_path
from feedwright.session import configure
from feedwright.sinks.commits import CommitLog
from feedwright.sinks.objects import ObjectLog
from feedwright.sinks.tables import DailyLog, Table


class Store:
    """Defines each table's location, schema and upsert keys.

    Constructing a store does not read or write any data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._tables: list[Table] = []
        table = self._declare
        feed_key = ["feed_id"]
        url_key = ["url"]
        snapshot_key = ["snapshot_id"]
        observation_key = ["series_id", "year", "period"]

        self.objects = ObjectLog(table("objects", schemas.OBJECTS))
        self.manifests = table("manifests", schemas.MANIFEST_DOCS, feed_key)
        self.completion_events = table(
            "events/completion", schemas.COMPLETION_EVENTS, file_format="json"
        )
        self.object_notices = table("events/notices", schemas.QUEUE_MESSAGES)
        self.version_states = table(
            "retention/versions", schemas.VERSION_STATES, partition_by=["state"]
        )

        self.sync_outcomes = table("runs/sync", schemas.SYNC_OUTCOMES, feed_key)
        self.copy_outcomes = table("runs/copy", schemas.COPY_OUTCOMES, feed_key)
        self.copy_counts = table("runs/copy_counts", schemas.COPY_COUNTS, feed_key)
        self.ingest_statuses = table(
            "runs/ingest", schemas.INGEST_STATUSES, ["run_time", "feed_id"]
        )
        self.strict_verdicts = table(
            "runs/strict", schemas.STRICT_VALIDATION_RESULTS, feed_key
        )
        self.published_files = table(
            "runs/publish", schemas.PUBLISHED_FILES, ["root", "feed_id", "object_key"]
        )
        self.repairs = table("runs/repair", schemas.REPAIRS)

        self.observations = table(
            "curated/observations", schemas.OBSERVATIONS, feed_key
        )
        self.file_lines = table("curated/file_lines", schemas.FILE_LINES, url_key)
        self.labelled_values = table(
            "curated/labelled_values", schemas.LABELLED_VALUES, feed_key
        )
        self.current_values = table(
            "curated/current_values", schemas.CURRENT_VALUES, observation_key
        )
        self.released_values = table(
            "curated/released_values", schemas.RELEASED_VALUES, observation_key
        )
        self.value_history = table("curated/value_history", schemas.VALUE_HISTORY)
        self.population_records = table(
            "curated/population_records", schemas.POPULATION_RECORDS, snapshot_key
        )
        self.current_population = table(
            "curated/current_population", schemas.CURRENT_POPULATION, feed_key
        )
        self.compacted_snapshots = table(
            "curated/compacted_snapshots", schemas.COMPACTED_SNAPSHOTS
        )

        self.reports = table(
            REPORTS_FOLDER, schemas.REPORT_BUNDLES, feed_key, file_format="json"
        )
        self.population_history = table(
            "population-stats",
            schemas.POPULATION_HISTORY,
            ["day"],
            partition_by=["day"],
        )

        self.message_log = table(
            "queue/messages", schemas.MESSAGE_LOG, partition_by=["state"]
        )
        self.hourly_counts = table(
            "queue/hourly_counts", schemas.HOURLY_COUNTS, ["hour_start", "kind"]
        )
        self.message_slots = table(
            "queue/message_slots", schemas.MESSAGE_SLOTS, ["feed_id", "slot"]
        )
        self.sightings = DailyLog(
            self.spark, self.path("queue/sightings"), schemas.OBJECT_EVENTS
        )
        self.notice_matches = table(
            "queue/notice_matches", schemas.NOTICE_MATCHES, ["version_id"]
        )

        self.rejected_responses = table(
            "quarantine/responses", schemas.REJECTED_RESPONSES, ["response_id"]
        )
        self.rejected_files = table("quarantine/files", schemas.REJECTED_FILES, url_key)
        self.rejected_rows = table(
            "quarantine/bad_cells", schemas.REJECTED_ROWS, feed_key
        )
        self.rejected_snapshots = table(
            "quarantine/snapshots", schemas.SNAPSHOT_DOCS, snapshot_key
        )
        self.keyless_rows = table("quarantine/keyless_rows", schemas.SERIES_ROWS)
        self.keyless_lines = table(
            "quarantine/keyless_lines", schemas.MISSING_KEY_LINES, feed_key
        )
        self.keyless_updates = table(
            "quarantine/keyless_updates", schemas.SERIES_UPDATES, ["update_id"]
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the path for ``name`` under the store root."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> CommitLog:
        """Return the commit log at ``name`` under the store root."""
        return CommitLog(self.spark, self.path(name))

    def compact(self) -> None:
        """Compact all tables except the object log, streaming event sources, and the logs that jobs resume from."""
        excluded_tables = [
            self.objects.table,
            self.completion_events,
            self.object_notices,
            self.sync_outcomes,
            self.message_log,
        ]
        for table in self._tables:
            if table not in excluded_tables:
                table.compact()

    def _declare(
        self, name: str, schema: str, keys: Sequence[str] = (), **options
    ) -> Table:
        self._tables.append(Table(self.folder(name), schema, keys, **options))
        return self._tables[-1]
