"""Queue consumer that refreshes reports, with retries and a quarantine for failed messages."""

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedwright.operators.reports import ReportOptions
from feedwright.scratch import stage_with_metrics
from feedwright.sinks.store import Store
from feedwright.sources.messages import has_valid_body, unpack_deliveries
from feedwright.streaming.refresh import REFRESH_FAILED, FeedSet, refresh
from feedwright.streaming.report_inputs import ReportInputs
from feedwright.streaming.runtime import build_idempotent_writer, run_until_idle

PROCESSED = "processed"
WAITING = "waiting"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class QueueConsumer:
    """Consume queue messages, treating each as a signal that its feed has new data.

    Each pass processes new messages along with those that failed in the previous pass, emulating queue
    redelivery. Their feeds are refreshed together from the current inputs. Reports are written first, then all
    message outcomes are written to the message log in one commit, partitioned by state. A failed refresh counts as
    a failed attempt only for that feed's messages, unless more than ``max_faulty_feeds`` feeds fail at once. If
    ``reports`` is None, messages are classified but no reports are written.
    """

    store: Store
    inputs: ReportInputs
    reports: ReportOptions | None = None
    max_attempts: int = 3
    name: str = "queue"
    max_faulty_feeds: int = 50
    _turn: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)
    _last_pass: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def drain(self, queue: DataFrame) -> None:
        """Consume all available messages, returning once each is processed or quarantined.

        ``queue`` is a stream of individual messages or of ``{Records: [{body}]}`` deliveries. Redeliveries are
        deduplicated no matter how late they arrive.
        """
        run_until_idle([self._writer(queue)])
        while self._retry():
            pass

    def follow(
        self,
        queue: DataFrame,
        seconds: int = 60,
        on_tick: Callable[[], object] = lambda: None,
    ) -> None:
        """Consume until the stream is stopped, calling ``on_tick`` at the interval given by ``seconds``.

        Failed messages are retried even if no new message has arrived since the last tick.
        """
        query = (
            self._writer(queue)
            .queryName(self.name)
            .trigger(processingTime=f"{seconds} seconds")
            .start()
        )
        try:
            log_folder, last_seen_commit = self.store.message_log.folder, None
            while not query.awaitTermination(seconds):
                on_tick()
                with self._turn:
                    if log_folder.latest() == last_seen_commit:
                        self._retry()
                    last_seen_commit = log_folder.latest()
        finally:
            query.stop()

    def quarantine(self) -> DataFrame:
        """Return messages that exhausted their attempts, with the last ``reason`` and any underlying ``error``."""
        return (
            self.store.message_log.read()
            .filter(F.col("state") == QUARANTINED)
            .drop("state")
        )

    def counts(self) -> DataFrame:
        """Return the ``processed_records`` and ``failed_records`` counts for each feed."""
        completed = self.store.message_log.read().filter(F.col("state") != WAITING)
        return completed.groupBy("feed_id").agg(
            F.count_if(F.col("state") == PROCESSED).alias("processed_records"),
            F.count_if(F.col("state") == QUARANTINED).alias("failed_records"),
        )

    def _writer(self, queue: DataFrame) -> DataStreamWriter:
        messages = (
            unpack_deliveries(queue)
            if "delivery" in queue.columns
            else queue.withColumn("part", F.lit(0))
        )
        deduplicated = messages.dropDuplicates(["feed_id", "message_id", "part"])
        return build_idempotent_writer(
            deduplicated,
            self.store,
            self.name,
            self.store.message_log,
            self._take_batch,
        )

    def _take_batch(self, batch: DataFrame, label: str) -> None:
        with self._turn:
            new_messages = batch.withColumn("attempts", F.lit(0))
            self._attempt(
                _read_pending_retries(self.store).unionByName(
                    new_messages, allowMissingColumns=True
                ),
                label,
            )

    def _retry(self) -> bool:
        """Process only the messages pending retry, and return whether there were any."""
        if (pending := _read_pending_retries(self.store)).isEmpty():
            return False
        self._attempt(
            pending,
            f"{self.name}-retry.{self.store.message_log.folder.latest().number}",
        )
        return True

    def _attempt(self, messages: DataFrame, label: str) -> None:
        store, version = self.store, self.inputs.version()
        # If the inputs are unchanged since the last pass, reuse its missing or malformed data failures to avoid a scan.
        is_unchanged = self._last_pass == {
            "commit": store.message_log.folder.latest(),
            "inputs": version,
        }
        cached_reason = F.when(
            F.lit(is_unchanged) & (F.col("reason") != REFRESH_FAILED), F.col("reason")
        )
        known_reason = F.when(has_valid_body(), cached_reason).otherwise("bad_body")
        needs_refresh = F.col("known").isNull()
        attempted = messages.withColumns(
            {"attempts": F.col("attempts") + 1, "known": known_reason}
        )
        staged, summary = stage_with_metrics(
            attempted.drop("reason", "error"),
            "messages",
            **FeedSet.summary(needs_refresh),
        )
        feeds = staged.filter(needs_refresh)
        # When replaying a pass that was interrupted after writing its reports, skip the feeds already refreshed.
        if report_commits := store.reports.folder.last_with(label):
            feeds = feeds.join(
                store.reports.read_commits(*report_commits), "feed_id", "left_anti"
            )
        outcomes, report_count = refresh(
            FeedSet(feeds, **summary), self.inputs, self.reports, self.max_faulty_feeds
        )
        if report_count and self.reports is not None:
            store.reports.write(outcomes.filter(F.col("reason").isNull()), label)

        failures = outcomes.dropna(subset="reason").select("feed_id", "reason", "error")
        reason = F.coalesce("known", "reason")
        state = F.when(reason.isNull(), PROCESSED).when(
            F.col("attempts") < self.max_attempts, WAITING
        )
        status_columns = {
            "reason": reason,
            "error": F.when(needs_refresh, F.col("error")),
            "state": state.otherwise(QUARANTINED),
        }
        store.message_log.write(
            staged.join(failures, "feed_id", "left").withColumns(status_columns), label
        )
        self._last_pass.update(commit=store.message_log.folder.latest(), inputs=version)


def compact_message_log(store: Store) -> None:
    """Compact the message log into a single commit, dropping attempts superseded by a later pass."""
    log = store.message_log
    if len(log.folder.live_commits()) > 1:
        log.replace(
            log.read()
            .filter(F.col("state") != WAITING)
            .unionByName(_read_pending_retries(store))
        )


def _read_pending_retries(store: Store) -> DataFrame:
    latest_commit = store.message_log.folder.latest()
    return store.message_log.read_commits(*filter(None, [latest_commit])).filter(
        F.col("state") == WAITING
    )
