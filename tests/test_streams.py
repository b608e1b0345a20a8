"""Test streaming queries with restarts between input batches, late-arriving data and duplicate rows."""

import json
import random
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.operators.reports import ReportOptions, select_bundle_metrics
from feedwright.sinks.tables import DailyLog, Table
from feedwright.streaming import monitors, tables
from feedwright.streaming.consumer import QueueConsumer
from feedwright.streaming.inputs import read_parquet_stream, follow_table
from feedwright.streaming.report_inputs import FeedData, TableInputs
from feedwright.streaming.runtime import run_until_idle
from tests.builders import (
    make_api_body,
    at,
    make_df,
    write_tables,
    make_raw_rows,
    collect_sorted_rows,
)


@pytest.fixture
def feed_stream(spark, store, tmp_path):
    """Return a helper that appends rows to source tables and runs a streaming job on them until it is idle."""

    def run(job, **rows_by_table):
        data_dir = write_tables(tmp_path / "data", **rows_by_table)
        run_until_idle(
            job(*(follow_table(spark, data_dir, name) for name in rows_by_table), store)
        )

    return run


@contextmanager
def crash_after_writing(table: Table | DailyLog, method: str = "write"):
    """Simulate a crash after the sink commits its output but before the checkpoint marks the batch complete."""
    original_write = getattr(type(table), method)

    def write_then_crash(self, *args, **kwargs):
        result = original_write(self, *args, **kwargs)
        if self is table:
            raise OSError("machine lost")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(type(table), method, write_then_crash)
        yield


def test_emits_arrival_events_only_for_api_json_uploads(store, feed_stream):
    keys = [
        "api-data/a.json",
        "api-data/a.txt",
        "other/a.json",
        "api-data/a.JSON",
        "api-data/x/b.json",
    ]
    feed_stream(
        monitors.emit_arrivals,
        object_versions=[(n, 1, key, at(), False) for n, key in enumerate(keys)],
    )
    second_batch = [(8, 1, keys[0], at(), True), (9, 1, keys[0], at(days=-99), False)]
    feed_stream(monitors.emit_arrivals, object_versions=second_batch)
    assert collect_sorted_rows(monitors.read_arrival_events(store), "version_id") == [
        (0,),
        (4,),
        (9,),
    ]


def test_late_release_is_counted_but_does_not_overwrite_newer_value(store, feed_stream):
    first_batch = [
        (1, 1, at(days=5), at(), "A", "2000", "Q01", "-"),
        (2, 1, at(), at(), "B", "2000", "Q01", "1"),
    ]
    late_batch = [
        (3, 1, at(days=-90), at(), "A ", "2000", "Q01", "7"),
        (4, 1, at(), at(), "B", "2000", "Q01", "2"),
    ]
    with crash_after_writing(store.released_values):
        feed_stream(
            tables.keep_released_values,
            series_updates=[*first_batch, (5, 1, at(), at(), "C", "20x0", "Q01")],
        )
    feed_stream(tables.keep_released_values, series_updates=late_batch)
    stored_rows = collect_sorted_rows(
        store.released_values.read(), "series_id", "value", "update_id", "prints"
    )
    assert stored_rows == [("A", None, 1, 2), ("B", 2.0, 4, 2)]
    assert collect_sorted_rows(store.keyless_updates.read(), "update_id", "year") == [
        (5, "20x0")
    ]


def test_only_newer_non_empty_snapshot_overwrites_feed_population(store, feed_stream):
    first_batch = [
        (n, n, "k", at(), make_api_body({2000: 1, 2001: 2})) for n in (1, 2)
    ] + [(3, 3, "k", at(), "[]")]
    feed_stream(tables.keep_current_population, snapshot_docs=first_batch)
    second_batch = [
        (4, 1, "k", at(), make_api_body({2001: 3})),
        (5, 2, "k", at(days=-9), make_api_body({})),
        (6, 2, "k", at(days=1), "{"),
    ]
    feed_stream(
        tables.keep_current_population,
        snapshot_docs=[
            *second_batch,
            (7, 2, "k", at(days=-1), make_api_body({1999: 9})),
        ],
    )
    stored_rows = collect_sorted_rows(
        store.current_population.read(), "feed_id", "year", "population"
    )
    assert stored_rows == [(1, 2001, 3), (2, 2000, 1), (2, 2001, 2)]
    assert collect_sorted_rows(store.rejected_snapshots.read(), "snapshot_id") == [(6,)]


def test_late_message_merges_two_bursts(store, feed_stream):
    messages = [
        (1, 1, at(minutes=1)),
        (2, 1, at(minutes=31)),
        (3, 1, at(minutes=46, microseconds=1)),
    ]
    feed_stream(monitors.track_bursts, queue_messages=messages)
    assert monitors.bursts(store).count() == 3
    feed_stream(
        monitors.track_bursts, queue_messages=[(4, 1, at(minutes=16)), messages[0]]
    )
    assert collect_sorted_rows(monitors.bursts(store)) == [
        (1, at(minutes=1), at(minutes=31), 3),
        (1, messages[2][2], messages[2][2], 1),
    ]


def test_hourly_counts_track_deliveries_and_distinct_messages_and_feeds(
    store, feed_stream
):
    first_batch = [(1, 1, at(minutes=59), None), (2, 1, at(days=9), "")]
    with crash_after_writing(store.hourly_counts):
        feed_stream(monitors.count_by_hour, queue_messages=first_batch)
    feed_stream(
        monitors.count_by_hour,
        queue_messages=[first_batch[0], (3, 1, at(), "1"), (4, 2, at(), "{}")],
    )
    assert collect_sorted_rows(store.hourly_counts.read()) == [
        (at(), "other", 4, 3, 2),
        (at(days=9), "broken", 1, 1, 1),
    ]


def test_hourly_counts_include_null_ids_and_deduplicate_per_hour_and_kind(
    store, feed_stream
):
    rows = [
        (None, None, at()),
        (1, 1, at()),
        (1, 2, at()),
        (1, 1, at(hours=1)),
        (1, 1, at(), "{"),
        (2, 1, None),
    ]
    for batch in ([], rows * 2, rows):
        feed_stream(monitors.count_by_hour, queue_messages=batch)
    assert collect_sorted_rows(store.hourly_counts.read()) == [
        (None, "other", 3, 1, 1),
        (at(), "broken", 3, 1, 1),
        (at(), "other", 9, 2, 3),
        (at(hours=1), "other", 3, 1, 1),
    ]


@pytest.fixture
def busy_hour(spark, store, tmp_path):
    """Return the query progress for an hourly count micro-batch over three files of 100 messages, all from one feed."""
    for start_id in (0, 100, 200):
        data_dir = write_tables(
            tmp_path / "data",
            queue_messages=[(start_id + n, 1, at(), "{}") for n in range(100)],
        )
    (writer,) = monitors.count_by_hour(
        follow_table(spark, data_dir, "queue_messages"), store
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert collect_sorted_rows(store.hourly_counts.read()) == [
        (at(), "other", 300, 300, 1)
    ]
    return query.recentProgress[0]


def test_hourly_counts_read_and_store_state_once_per_message(busy_hour):
    assert busy_hour.numInputRows == 300
    final_agg_rows, partial_agg_rows, dedup_rows = sorted(
        state.numRowsUpdated for state in busy_hour.stateOperators
    )
    assert final_agg_rows == 1 and partial_agg_rows <= 3 and dedup_rows == 301


def test_notification_matching_equals_brute_force_join(store, feed_stream):
    rng = random.Random(6)
    key = "api-data/a.json"

    def make_event(event_id):
        event_time = at(minutes=rng.randrange(200))
        return event_id, rng.choice([1, 2]), event_time, rng.choice(["x", "y", None])

    writes = [make_event(n) for n in range(150)]
    notifications = [make_event(n) for n in range(150)]
    versions = [
        (n, feed_id, key, written_at, False, 1, etag)
        for n, feed_id, written_at, etag in writes
    ]
    messages = [
        (
            n,
            feed_id,
            sent_at,
            json.dumps(
                {"Records": [{"s3": {"object": {"key": key, "eTag": etag}}}] * 2}
            ),
        )
        for n, feed_id, sent_at, etag in notifications
    ]
    with crash_after_writing(store.sightings, "append"):
        feed_stream(
            monitors.match_notices,
            object_versions=versions[:140],
            queue_messages=messages[:140],
        )
    feed_stream(
        monitors.match_notices,
        object_versions=versions[140:],
        queue_messages=messages[135:],
    )

    expected = []
    for version_id, feed_id, written_at, etag in writes:
        matches = [
            sent_at
            for _, msg_feed_id, sent_at, msg_etag in notifications
            if etag and (msg_feed_id, msg_etag) == (feed_id, etag)
        ]
        on_time = [
            sent_at
            for sent_at in matches
            if written_at <= sent_at <= written_at + monitors.NOTICE_DEADLINE
        ]
        expected.append(
            (version_id, feed_id, key, len(on_time), min(on_time, default=None))
        )
    assert collect_sorted_rows(store.notice_matches.read()) == expected


def test_late_notification_reads_only_its_day_partition(store, feed_stream):
    key = "api-data/a.json"
    versions = [
        (day, 1, key, at(days=day, hours=12), False, 1, "x") for day in range(3)
    ]
    feed_stream(monitors.match_notices, object_versions=versions, queue_messages=[])
    # Corrupt the middle day's partition so that any attempt to read it fails.
    for path in sorted(Path(store.sightings.path).glob("day=*"))[1].glob("*.parquet"):
        path.write_text("unreadable")
    body = json.dumps({"Records": [{"s3": {"object": {"key": key, "eTag": "x"}}}]})
    notifications = [
        (day, 1, at(days=day, hours=12, minutes=1), body) for day in (0, 2)
    ]
    feed_stream(
        monitors.match_notices, object_versions=[], queue_messages=notifications
    )
    assert collect_sorted_rows(
        store.notice_matches.read(), "version_id", "notices"
    ) == [(0, 1), (1, 0), (2, 1)]


def test_consumer_retries_with_latest_inputs_and_recovers_from_crash(
    spark, store, tmp_path
):
    def append_and_read_queue(**rows_by_table):
        return follow_table(
            spark, write_tables(tmp_path / "data", **rows_by_table), "queue_messages"
        )

    consumer = QueueConsumer(
        store, TableInputs(spark, str(tmp_path / "data")), ReportOptions("S")
    )
    series = [
        row
        for feed_id in (1, 2, 4)
        for row in make_raw_rows([("S", "2015", "Q01", "1")], feed_id, feed_id)
    ]
    # The body "{broken" and the document "{" are deliberately invalid.
    messages = [
        (1, 1, at(), None),
        (2, 1, at(), "{broken"),
        (3, 2, at(), "{}"),
        (4, 3, at(), "{}"),
        (5, 4, at(), "{}"),
    ]
    snapshots = [(1, 1, "k", at(), make_api_body({2015: 10})), (2, 4, "k", at(), "{")]
    with crash_after_writing(store.message_log):
        consumer.drain(
            append_and_read_queue(
                queue_messages=messages, series_rows=series, snapshot_docs=snapshots
            )
        )

    new_snapshots = [
        (3, 1, "k", at(days=1), make_api_body({2015: 20})),
        (4, 2, "k", at(), make_api_body({2015: 30})),
    ]
    consumer.drain(
        append_and_read_queue(
            queue_messages=[messages[0], (6, 1, at(days=-50), "[]")],
            snapshot_docs=new_snapshots,
        )
    )
    refresh_count = len(store.reports.folder.commits())
    consumer.drain(append_and_read_queue())

    assert len(store.reports.folder.commits()) == refresh_count == 2
    assert collect_sorted_rows(consumer.counts()) == [
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
        (4, 0, 1),
    ]
    assert collect_sorted_rows(
        select_bundle_metrics(store.reports.read()), "feed_id", "mean"
    ) == [(1, 20.0), (2, 30.0)]
    quarantined = collect_sorted_rows(
        consumer.quarantine(), "message_id", "reason", "attempts"
    )
    assert quarantined == [
        (2, "bad_body", 3),
        (4, "no_series", 3),
        (5, "bad_snapshot", 3),
    ]


def test_consumer_deduplicates_redelivered_messages(spark, store, tmp_path):
    payloads = ['{"Records": [{}, {"body": "{}"}, {"body": ""}]}', "{}"]
    deliveries = [
        (delivery_id, 1, at(), payload) for delivery_id, payload in enumerate(payloads)
    ]
    make_df(spark, deliveries * 2, schemas.QUEUE_DELIVERIES).write.parquet(
        str(tmp_path / "queue")
    )
    data_dir = write_tables(
        tmp_path / "data",
        series_rows=make_raw_rows([("S",)]),
        snapshot_docs=[(1, 1, "k", at(), "{}")],
    )
    consumer = QueueConsumer(store, TableInputs(spark, data_dir), max_attempts=1)
    consumer.drain(
        read_parquet_stream(spark, str(tmp_path / "queue"), schemas.QUEUE_DELIVERIES)
    )
    assert collect_sorted_rows(consumer.counts()) == [(1, 2, 1)]


@dataclass(frozen=True)
class FaultyInputs(TableInputs):
    """Table inputs that raise an error when the observations for feed 2 are read."""

    def load(self, feeds) -> FeedData:
        observations, documents = super().load(feeds)
        value = F.when(F.col("feed_id") == 2, F.raise_error("disk on fire")).otherwise(
            F.col("value")
        )
        return FeedData(observations.withColumn("value", value), documents)


@pytest.fixture
def three_feeds(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        queue_messages=[(n, n, at(), None) for n in (1, 2, 3)],
        series_rows=[(n, n, "S", "2015", "Q01", "1") for n in (1, 2, 3)],
        snapshot_docs=[(n, n, "k", at(), make_api_body({2015: n})) for n in (1, 2, 3)],
    )


def test_retry_reloads_inputs_only_when_changed(spark, store, three_feeds):
    loads = []

    class LateSeriesInputs(TableInputs):
        def load(self, feeds) -> FeedData:
            loads.append(super().load(feeds))
            if len(loads) == 1:
                write_tables(Path(three_feeds), series_rows=[(4, 4, "S")])
            return loads[-1]

    consumer = QueueConsumer(
        store,
        LateSeriesInputs(
            spark, write_tables(Path(three_feeds), queue_messages=[(4, 4, at(), None)])
        ),
    )
    consumer.drain(follow_table(spark, three_feeds, "queue_messages"))
    assert (
        collect_sorted_rows(consumer.quarantine(), "reason", "attempts")
        == [("no_snapshot", 3)]
        and len(loads) == 2
    )


def test_failed_refresh_is_quarantined_on_idle_queue_without_blocking_other_feeds(
    spark, store, three_feeds
):
    consumer = QueueConsumer(
        store, FaultyInputs(spark, three_feeds), ReportOptions("S"), name="followed"
    )
    with crash_after_writing(store.reports):
        consumer.drain(follow_table(spark, three_feeds, "queue_messages"))
    assert consumer.counts().isEmpty()

    def stop_after_retries(poll_counter=iter(range(200))):
        if next(poll_counter) > 100 or len(store.message_log.folder.commits()) == 3:
            [query] = [
                query for query in spark.streams.active if query.name == "followed"
            ]
            query.stop()

    consumer.follow(
        follow_table(spark, three_feeds, "queue_messages"), 1, stop_after_retries
    )
    assert collect_sorted_rows(consumer.counts()) == [(1, 1, 0), (2, 0, 1), (3, 1, 0)]
    [(reason, attempts, error)] = collect_sorted_rows(
        consumer.quarantine(), "reason", "attempts", "error"
    )
    assert (reason, attempts) == ("refresh_failed", 3) and "disk on fire" in error
    assert collect_sorted_rows(
        select_bundle_metrics(store.reports.read()), "feed_id", "mean"
    ) == [(1, 1.0), (3, 3.0)]
    assert len(store.reports.folder.commits()) == 1


def test_too_many_failed_feeds_or_storage_error_fails_job_without_consuming_attempts(
    spark, store, three_feeds
):
    consumer = QueueConsumer(
        store, FaultyInputs(spark, three_feeds), ReportOptions("S"), max_faulty_feeds=0
    )
    with pytest.raises(StreamingQueryException, match="disk on fire"):
        consumer.drain(follow_table(spark, three_feeds, "queue_messages"))

    consumer = QueueConsumer(store, TableInputs(spark, three_feeds), ReportOptions("S"))
    [series_file] = Path(three_feeds, "series_rows.parquet").iterdir()
    original_bytes = series_file.read_bytes()
    # Truncate the Parquet file for one run to simulate a storage failure.
    series_file.write_bytes(original_bytes[:-9])
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        consumer.drain(follow_table(spark, three_feeds, "queue_messages"))
    series_file.write_bytes(original_bytes)
    consumer.drain(follow_table(spark, three_feeds, "queue_messages"))
    assert (
        collect_sorted_rows(store.message_log.read(), "state", "attempts")
        == [("processed", 1)] * 3
    )
