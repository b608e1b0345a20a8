"""Streaming jobs that monitor object stores and queues."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedwright import schemas
from feedwright.functions import times
from feedwright.functions.reuse import enable_shuffle_reuse
from feedwright.layout import SNAPSHOT_PREFIX, SNAPSHOT_SUFFIX
from feedwright.operators import notices, versions
from feedwright.scratch import stage_with_metrics
from feedwright.sinks.store import Store
from feedwright.sources.messages import classify_messages
from feedwright.streaming.runtime import (
    build_checkpointed_writer,
    build_idempotent_writer,
)

ARRIVALS_FOLDER = "events/arrivals"
BURST_GAP = timedelta(minutes=15)
NOTICE_DEADLINE = timedelta(minutes=15)

_OBJECT_EVENT_BUCKETS = 256


def emit_arrivals(
    version_stream: DataFrame,
    store: Store,
    prefix: str = SNAPSHOT_PREFIX,
    suffix: str = SNAPSHOT_SUFFIX,
) -> list[DataStreamWriter]:
    """Append an event for every upload with a matching key. The output directory can be read as a stream."""
    writer = build_checkpointed_writer(
        versions.arrivals(version_stream, prefix, suffix), store, "arrivals"
    )
    return [writer.format("parquet").option("path", store.path(ARRIVALS_FOLDER))]


def read_arrival_events(store: Store) -> DataFrame:
    """Read the events that ``emit_arrivals`` has committed so far."""
    return store.spark.read.schema(schemas.ARRIVAL_EVENTS).parquet(
        store.path(ARRIVALS_FOLDER)
    )


def count_by_hour(messages: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Maintain counts of deliveries, distinct messages and distinct feeds per UTC hour and kind.

    Streaming does not support distinct aggregations, so message and feed IDs are unpivoted and deduplicated
    before counting. Streaming deduplication has no map-side partial aggregation, so to limit skew from busy
    feeds, feed IDs are first deduplicated with a salt derived from the input partition ID.

    All three counts reuse one shuffle of narrow rows, so each body is parsed only once.
    """
    group_keys = ["hour_start", "kind"]
    classified = classify_messages(messages).withColumn(
        "hour_start", times.time_bucket_start(F.col("sent_at"), times.HOUR)
    )
    salt = (F.spark_partition_id() % _OBJECT_EVENT_BUCKETS).cast("bigint")
    salted = classified.select(*group_keys, salt.alias("lane"), "message_id", "feed_id")
    deliveries = enable_shuffle_reuse(
        salted.repartition(*group_keys, "lane", "feed_id")
    )
    feed_ids = (
        deliveries.unpivot([*group_keys, "lane"], "feed_id", "counted", "id")
        .dropDuplicates()
        .drop("lane")
    )
    distinct_ids = feed_ids.unionByName(
        deliveries.unpivot(group_keys, "message_id", "counted", "id")
    ).dropDuplicates()
    metric_rows = distinct_ids.drop("id").unionByName(
        deliveries.select(*group_keys, F.lit("delivery").alias("counted"))
    )
    counters = {
        "deliveries": "delivery",
        "messages": "message_id",
        "feed_count": "feed_id",
    }
    counts = metric_rows.groupBy(*group_keys).agg(
        *(
            F.count_if(F.col("counted") == metric).alias(name)
            for name, metric in counters.items()
        )
    )
    return [
        build_idempotent_writer(counts, store, "hourly-counts", store.hourly_counts)
    ]


def track_bursts(
    messages: DataFrame, store: Store, gap: timedelta = BURST_GAP
) -> list[DataStreamWriter]:
    """Maintain message aggregates per feed and time bucket for ``bursts`` to read.

    Each bucket is ``gap`` long, so its messages always belong to the same burst. A late message therefore updates
    only one row, even when it merges two bursts, and a busy feed's state is distributed across its buckets.
    """
    deduplicated = messages.select("message_id", "feed_id", "sent_at").dropDuplicates(
        ["message_id"]
    )
    bucket_stats = deduplicated.groupBy(
        "feed_id", times.slot(F.col("sent_at"), gap).alias("slot")
    ).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("messages"),
    )
    return [
        build_idempotent_writer(
            bucket_stats, store, "message-slots", store.message_slots
        )
    ]


def bursts(store: Store, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each feed's messages, splitting on inactivity over ``gap``. Use the same gap as ``track_bursts``."""
    feed_window = Window.partitionBy("feed_id").orderBy("slot")
    is_new_burst = F.col("first_sent_at") > times.shift(
        F.lag("last_sent_at").over(feed_window), gap
    )
    flagged = store.message_slots.read().withColumn("after_pause", is_new_burst)
    grouped = flagged.withColumn(
        "burst", F.count_if("after_pause").over(feed_window)
    ).groupBy("feed_id", "burst")
    return grouped.agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("messages").alias("messages"),
    ).drop("burst")


def match_notices(
    version_stream: DataFrame,
    messages: DataFrame,
    store: Store,
    deadline: timedelta = NOTICE_DEADLINE,
) -> list[DataStreamWriter]:
    """Maintain the number of matching notifications within ``deadline`` for each snapshot write.

    Writes and notifications may arrive in either order. Each batch is appended to an event log and rematches only the
    affected time buckets, so a late notification updates its write's row and reads only its own day's partition.
    """

    def update_matches(batch: DataFrame, label: str) -> None:
        # A replayed batch appends duplicate rows, which is safe because matching counts distinct rows.
        day = F.floor(
            F.col("slot") * times.to_micros(deadline) / times.to_micros(times.DAY)
        )
        staged, metrics = stage_with_metrics(
            batch.withColumn("day", day), "sightings", days=F.collect_set("day")
        )
        store.sightings.append(staged)
        affected = store.sightings.read(metrics["days"]).join(
            staged, ["feed_id", "object_key", "slot"], "left_semi"
        )
        store.notice_matches.write(
            notices.match_writes_to_notifications(affected, deadline), label
        )

    events = notices.bucket_events_by_time(
        versions.arrivals(version_stream), messages, deadline
    )
    return [
        build_idempotent_writer(
            events, store, "notice-matches", store.notice_matches, update_matches
        )
    ]
