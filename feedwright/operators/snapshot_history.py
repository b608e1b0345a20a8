"""Snapshot history analysis: invalid documents, missed runs, editions, revisions and schema drift."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.functions.reuse import with_pushdown_barrier
from feedwright.operators.timelines import BLOCK_COLUMN, Timeline
from feedwright.sources.snapshots import parse_snapshots, explode_record_fields

_SNAPSHOT_TIMELINE = Timeline(("feed_id",), "written_at", "snapshot_id")


def validate_documents(docs: DataFrame) -> DataFrame:
    """Return each document's shape, its declared, actual, invalid and duplicate record counts, and a ``valid`` flag."""
    count = F.size("records").cast("bigint")
    record_keys = F.transform(
        "records",
        lambda record: F.concat_ws(
            ":", F.ifnull(record["year"], F.lit(-1)), record["nation"]
        ),
    )
    with_counts = parse_snapshots(docs).select(
        "snapshot_id",
        "feed_id",
        "shape",
        count.alias("record_count"),
        "declared_count",
        (count - F.size(F.filter("records", _has_year_and_population))).alias(
            "bad_records"
        ),
        (count - F.size(F.array_distinct(record_keys))).alias("repeated_records"),
    )
    actual_count = F.col("record_count")
    all_records_valid = (F.col("bad_records") == 0) & (F.col("repeated_records") == 0)
    return with_counts.withColumn(
        "valid",
        (actual_count > 0)
        & all_records_valid
        & (F.coalesce("declared_count", actual_count) == actual_count),
    )


def find_missed_days(
    feeds: DataFrame, docs: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find each date range up to ``last_day`` in which a feed stored no snapshot.

    Snapshots are expected daily from a feed's first snapshot, or from ``first_day`` if it has none.
    """
    snapshot_days = docs.select(
        "feed_id", times.utc_day("written_at").alias("day")
    ).distinct()
    feed_days = feeds.select("feed_id").join(snapshot_days, "feed_id", "left")
    day = F.coalesce("day", F.lit(first_day - timedelta(days=1)))
    next_snapshot_day = F.lead("day").over(Window.partitionBy("feed_id").orderBy("day"))
    gaps = feed_days.select(
        "feed_id",
        F.date_add(day, 1).alias("first_day"),
        F.least(F.date_sub(next_snapshot_day, 1), F.lit(last_day)).alias("last_day"),
    )
    return gaps.filter(F.col("first_day") <= F.col("last_day")).withColumns(
        {
            "days": F.date_diff("last_day", "first_day") + 1,
            "ongoing": F.col("last_day") == F.lit(last_day),
        }
    )


def editions(docs: DataFrame) -> DataFrame:
    """Collapse a feed's consecutive documents with identical records into one row, ignoring record order and shape."""
    summary_cols = {
        "record_count": F.size("records").cast("bigint"),
        "fingerprint": F.sha2(F.to_json("records"), 256),
    }
    fingerprinted = (
        _build_record_history(docs, F.sort_array("records"), "records")
        .withColumns(summary_cols)
        .drop("records")
    )
    with_previous = _SNAPSHOT_TIMELINE.with_previous(
        fingerprinted, "before", F.col("fingerprint")
    )
    flagged = with_previous.withColumn(
        "is_new", ~F.col("fingerprint").eqNullSafe(F.col("before"))
    )
    grouped = _SNAPSHOT_TIMELINE.with_running_count(
        flagged, "edition", F.col("is_new")
    ).groupBy("feed_id", "edition")
    return grouped.agg(
        F.max(F.when(F.col("is_new"), F.col("snapshot_id"))).alias("snapshot_id"),
        F.min("written_at").alias("first_seen"),
        F.max("written_at").alias("last_seen"),
        F.count("*").alias("snapshots"),
        F.max("record_count").alias("record_count"),
    ).withColumn("edition", F.col("edition").cast("int"))


def find_revisions(docs: DataFrame) -> DataFrame:
    """Find population values ``added``, ``removed`` or ``revised`` since the feed's previous document that had any."""
    history = _build_record_history(
        docs, F.sort_array(F.filter("records", _has_year_and_population)), "figures"
    )
    changed = _SNAPSHOT_TIMELINE.with_previous(
        history, "before", F.col("figures")
    ).filter(F.col("before") != F.col("figures"))
    unpivoted = changed.select(
        "snapshot_id",
        "feed_id",
        F.posexplode(F.array("before", "figures")).alias("side", "figures"),
    )
    records = unpivoted.select("snapshot_id", "feed_id", "side", F.inline("figures"))
    old, new = (
        F.max(F.when(F.col("side") == side, F.col("population"))) for side in (0, 1)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "revised")
    )
    diff = records.groupBy("snapshot_id", "nation", "year", "feed_id").agg(
        change_type.alias("change"),
        old.alias("old_population"),
        new.alias("new_population"),
    )
    return diff.filter(F.col("change").isNotNull())


def detect_schema_drift(docs: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen times per feed, record field and JSON type."""
    keys = ["feed_id", "field", "json_type"]
    per_document = (
        explode_record_fields(docs).groupBy(*keys, "snapshot_id", "written_at").count()
    )
    return per_document.groupBy(*keys).agg(
        F.sum("count").alias("records"),
        F.count("*").alias("snapshots"),
        F.min("written_at").alias("first_seen"),
        F.max("written_at").alias("last_seen"),
    )


def _has_year_and_population(record: Column) -> Column:
    return record["year"].isNotNull() & record["population"].isNotNull()


def _build_record_history(
    docs: DataFrame, records: Column, output_col: str
) -> DataFrame:
    """Assign timeline blocks, parse the documents and select ``records`` as ``output_col``, keeping non-empty ones."""
    snapshots = parse_snapshots(_SNAPSHOT_TIMELINE.cut(docs))
    history = snapshots.select(
        "feed_id",
        "written_at",
        "snapshot_id",
        BLOCK_COLUMN,
        with_pushdown_barrier(records).alias(output_col),
    )
    return history.filter(F.size(output_col) > 0)
