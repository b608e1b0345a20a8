"""Parse queue messages: object write notifications and ingest completion events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import json_values, times
from feedwright.functions.reuse import reusable
from feedwright.layout import COMPLETION_EVENT_TYPE

BODY_SCHEMA = """struct<
    Records: array<struct<eventTime: variant, s3: struct<object: struct<key: variant, eTag: variant>>>>,
    type: string, timestamp: variant, bls_files: variant, population_key: variant>"""


@reusable
def parsed_body() -> Column:
    """Parse the message body as JSON, returning null if it is malformed. A null body is treated as ``{}``."""
    return json_values.parse(F.coalesce("body", F.lit("{}")))


@reusable
def has_valid_body() -> Column:
    """Check whether the message body is null or valid JSON, regardless of size."""
    return F.col("body").isNull() | json_values.is_valid("body")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``payload`` and ``kind``: ``broken``, ``notice``, ``completion`` or ``other``."""
    kind = (
        F.when(F.col("_json").isNull(), "broken")
        .when(F.array_size("payload.Records") > 0, "notice")
        .when(F.col("payload.type") == COMPLETION_EVENT_TYPE, "completion")
        .otherwise("other")
    )
    return (
        messages.withColumn("_json", parsed_body())
        .withColumn("payload", json_values.member(F.col("_json"), "$", BODY_SCHEMA))
        .withColumn("kind", kind)
        .drop("_json")
    )


def message_records(messages: DataFrame) -> DataFrame:
    """Return one typed row per notification record (``record_no`` from 1) or other message (``record_no`` 0).

    Redeliveries are not deduplicated, so this also works on a streaming DataFrame.
    """
    exploded = classify_messages(messages).select(
        "message_id",
        "feed_id",
        "sent_at",
        "kind",
        F.when(
            F.col("kind") == "completion",
            F.struct(
                "payload.population_key", "payload.bls_files", "payload.timestamp"
            ),
        ).alias("event"),
        F.posexplode_outer("payload.Records").alias("index", "notice"),
    )
    return exploded.select(
        "message_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("record_no"),
        "feed_id",
        "sent_at",
        "kind",
        json_values.as_text(
            F.coalesce("notice.s3.object.key", "event.population_key")
        ).alias("object_key"),
        json_values.as_text("notice.s3.object.eTag").alias("etag"),
        json_values.as_integer("event.bls_files").alias("file_count"),
        json_values.as_text(F.coalesce("notice.eventTime", "event.timestamp")).alias(
            "event_time"
        ),
    ).withColumn("event_time", times.parse_iso("event_time"))


def explode_notice_records(messages: DataFrame) -> DataFrame:
    """Explode notification records into ``message_id, feed_id, sent_at, record_no, object_key, etag, event_time``."""

    def cast_record(record: Column) -> Column:
        return F.struct(
            json_values.as_text(record["s3"]["object"]["key"]).alias("object_key"),
            json_values.as_text(record["s3"]["object"]["eTag"]).alias("etag"),
            json_values.as_text(record["eventTime"]).alias("event_time"),
        )

    keys = ["message_id", "feed_id", "sent_at"]
    typed_records = F.transform(
        json_values.member(parsed_body(), "$", BODY_SCHEMA)["Records"], cast_record
    )
    exploded = messages.select(
        *keys, F.posexplode(typed_records).alias("index", "notice")
    )
    records = exploded.select(
        *keys, (F.col("index") + 1).alias("record_no"), "notice.*"
    )
    return records.withColumn("event_time", times.parse_iso("event_time"))


def unpack_deliveries(deliveries: DataFrame) -> DataFrame:
    """Explode ``delivery_id, feed_id, sent_at, delivery`` rows with ``{Records: [{body}]}`` payloads into messages.

    A delivery without a ``Records`` array yields no messages. Each message is identified by a composite
    key: ``message_id`` (the delivery ID) and ``part`` (its position in the array).
    """
    records = json_values.member(
        json_values.parse("delivery"), "$.Records", "array<struct<body: string>>"
    )
    exploded = deliveries.select(
        "delivery_id",
        "feed_id",
        "sent_at",
        F.posexplode(records).alias("part", "record"),
    )
    return exploded.select(
        F.col("delivery_id").alias("message_id"),
        "part",
        "feed_id",
        "sent_at",
        "record.body",
    )
