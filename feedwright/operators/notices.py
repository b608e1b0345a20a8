"""Latency between object writes and their queue notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.sources.messages import explode_notice_records

WRITE_KEY = ("feed_id", "object_key", "etag")

# Limits the rank error to 1/5000 of the group size.
_QUANTILE_ACCURACY = 5000


def build_notifications(arrivals: DataFrame) -> DataFrame:
    """Build an S3 event notification for each write, using the version ID as the message ID."""
    s3_object = F.struct(
        F.col("object_key").alias("key"),
        F.col("size_bytes").alias("size"),
        F.col("etag").alias("eTag"),
    )
    record = F.struct(
        F.lit("ObjectCreated:Put").alias("eventName"),
        F.concat(times.iso_text("sent_at"), F.lit("Z")).alias("eventTime"),
        F.struct(s3_object.alias("object")).alias("s3"),
    )
    body = F.to_json(F.struct(F.array(record).alias("Records"))).alias("body")
    messages = arrivals.withColumnsRenamed(
        {"version_id": "message_id", "written_at": "sent_at"}
    )
    return messages.select("message_id", "feed_id", "sent_at", body)


def delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute approximate percentiles of write-to-notification delay, in seconds, for each UTC day."""
    delay = (F.unix_micros("sent_at") - F.unix_micros("event_time")) / times.to_micros(
        times.SECOND
    )
    day = times.utc_day("sent_at").alias("day")
    deduplicated = (
        explode_notice_records(messages)
        .groupBy("message_id", "record_no", day)
        .agg(F.min(delay).alias("delay"))
    )
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx(
        "delay", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    grouped = deduplicated.filter(F.col("delay").isNotNull()).groupBy("day")
    return grouped.agg(
        F.count("*").alias("notices"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles))
    )


def bucket_events_by_time(
    arrivals: DataFrame, messages: DataFrame, deadline: timedelta
) -> DataFrame:
    """Union writes and notifications, assigning each to the time buckets (``slot``) where it could match.

    The bucket width equals ``deadline``. A write goes in its own bucket. A notification goes in its own and
    the previous bucket, whose writes may still be within the deadline. Supports batch and streaming input.
    """
    bucket = times.slot(F.col("seen_at"), deadline)
    writes = arrivals.select(
        *WRITE_KEY, "version_id", F.col("written_at").alias("seen_at")
    )
    notifications = explode_notice_records(messages).dropna(subset=list(WRITE_KEY))
    notifications = notifications.select(
        *WRITE_KEY, "message_id", F.col("sent_at").alias("seen_at")
    )
    bucketed_notifications = notifications.withColumn(
        "slot", F.explode(F.array(bucket, bucket - 1))
    )
    return writes.withColumn("slot", bucket).unionByName(
        bucketed_notifications, allowMissingColumns=True
    )


def match_writes_to_notifications(events: DataFrame, deadline: timedelta) -> DataFrame:
    """Return each write's count of distinct notifications sent within the deadline, and the earliest send time.

    A write matches notifications at or after its offset in the same time bucket, and at or before that
    offset in the next bucket. Two cumulative windows cover both cases without joining writes to notifications.
    """
    partition_cols = [*WRITE_KEY, "slot"]
    is_notification = F.col("message_id").isNotNull()
    in_own_bucket = times.slot(F.col("seen_at"), deadline) == F.col("slot")
    distinct_events = events.distinct().withColumns(
        {
            "offset": times.time_bucket_offset(F.col("seen_at"), deadline),
            "sent_in_slot": F.when(is_notification & in_own_bucket, F.col("seen_at")),
            "sent_in_next": F.when(is_notification & ~in_own_bucket, F.col("seen_at")),
        }
    )
    desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc("offset"))
    asc_window = Window.partitionBy(*partition_cols).orderBy("offset")
    first_sent_at = F.coalesce(
        F.min("sent_in_slot").over(desc_window), F.min("sent_in_next").over(asc_window)
    )
    matched = distinct_events.select(
        "version_id",
        "feed_id",
        "object_key",
        (
            F.count("sent_in_slot").over(desc_window)
            + F.count("sent_in_next").over(asc_window)
        ).alias("notices"),
        first_sent_at.alias("first_sent_at"),
    )
    return matched.filter(F.col("version_id").isNotNull())
