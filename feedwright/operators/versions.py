"""Queries over the object stores' version log."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright import layout
from feedwright.functions import times, urls
from feedwright.functions.reuse import with_pushdown_barrier
from feedwright.operators.ordering import first_row_per_key
from feedwright.operators.timelines import BLOCK_COLUMN, Timeline
from feedwright.sources.manifests import get_valid_manifest_entries, parse_manifests

OBJECT_KEY_COLUMNS = ("feed_id", "object_key")
VERSION_TIMELINE = Timeline(OBJECT_KEY_COLUMNS, "written_at", "version_id")
RETENTION_DAYS = 30


def is_upload() -> Column:
    """Match versions that are uploads rather than delete markers."""
    return ~F.col("is_delete_marker")


def is_mirrored_file() -> Column:
    """Match versions of mirrored files, excluding manifests and snapshots."""
    return F.col("object_key").startswith(layout.MIRROR_PREFIX) & (
        F.col("object_key") != layout.MANIFEST_KEY
    )


def arrivals(
    versions: DataFrame,
    prefix: str = layout.SNAPSHOT_PREFIX,
    suffix: str = layout.SNAPSHOT_SUFFIX,
) -> DataFrame:
    """Return the uploads that should trigger a refresh. Supports batch and streaming DataFrames."""
    key = F.col("object_key")
    matching_uploads = versions.filter(
        is_upload() & key.startswith(prefix) & key.endswith(suffix)
    )
    return matching_uploads.select(
        "version_id", *OBJECT_KEY_COLUMNS, "written_at", "size_bytes", "etag"
    )


def with_retention_state(
    versions: DataFrame, cutoff: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Add ``superseded_at`` and the retention ``state`` of each version.

    The latest version is ``current``. Older ones are ``expired`` if superseded at least ``retention_days``
    before ``cutoff``, and ``kept`` otherwise.
    """
    superseded_at = F.col("superseded_at")
    state = (
        F.when(superseded_at.isNull(), "current")
        .when(
            superseded_at
            <= times.shift(
                times.timestamp_literal(cutoff), -timedelta(days=retention_days)
            ),
            "expired",
        )
        .otherwise("kept")
    )
    return _with_superseded_at(versions).withColumn("state", state)


def count_redundant_uploads(versions: DataFrame) -> DataFrame:
    """Count the uploads per feed whose ETag matches the object's immediately preceding version."""
    uploaded_etag = F.when(is_upload(), F.col("etag"))
    is_redundant = uploaded_etag == F.col("previous_etag")
    grouped = VERSION_TIMELINE.with_previous(
        VERSION_TIMELINE.cut(versions), "previous_etag", uploaded_etag
    ).groupBy("feed_id")
    return grouped.agg(
        F.count_if(is_upload()).alias("uploads"),
        F.count_if(is_redundant).alias("redundant"),
        F.count_distinct(F.when(is_redundant, F.col("object_key"))).alias(
            "objects_affected"
        ),
        F.zeroifnull(F.sum(F.when(is_redundant, F.col("size_bytes")))).alias(
            "redundant_bytes"
        ),
    )


def plan_restore(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Plan a point-in-time restore for each object that is live now or was live at ``as_of``.

    Each row has the object's version at ``as_of`` and an action: ``keep``, ``restore`` or ``remove``.
    """
    sort_key = F.struct("written_at", "version_id")
    live_version = F.when(is_upload(), F.struct("version_id", "etag"))
    states = versions.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.max_by(
            live_version,
            F.when(F.col("written_at") <= times.timestamp_literal(as_of), sort_key),
        ).alias("then"),
        F.max_by(live_version, sort_key).alias("now"),
    )
    target, current = F.col("then"), F.col("now")
    is_unchanged = (target["version_id"] == current["version_id"]) | (
        target["etag"] == current["etag"]
    )
    action = (
        F.when(target.isNull(), "remove")
        .when(is_unchanged, "keep")
        .otherwise("restore")
    )
    return states.filter(target.isNotNull() | current.isNotNull()).select(
        *OBJECT_KEY_COLUMNS, "then.*", action.alias("action")
    )


def compute_daily_bytes(
    versions: DataFrame,
    first_day: date,
    last_day: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute each feed's storage usage at the start of each day, for current and retained noncurrent versions.

    A version changes the totals only when it is written, is superseded and expires. These deltas are
    summed per day into running totals, which avoids comparing every version against every day.
    """
    start = F.lit(first_day)
    end = F.lit(last_day + timedelta(days=1))
    count = is_upload().cast("bigint")
    size = F.zeroifnull("size_bytes") * count
    metric_cols = ["current_objects", "current_bytes", "noncurrent_bytes"]

    def build_delta(day: Column, current_sign: int, noncurrent_sign: int) -> Column:
        amounts = [count * current_sign, size * current_sign, size * noncurrent_sign]
        clamped_day = F.greatest(F.least(day, end), start)
        return F.struct(
            clamped_day.alias("day"),
            *(amount.alias(name) for amount, name in zip(amounts, metric_cols))
        )

    superseded_at = F.col("superseded_at")
    deltas = F.array(
        build_delta(start, 0, 0),
        build_delta(times.next_midnight("written_at"), 1, 0),
        build_delta(times.next_midnight(superseded_at), -1, 1),
        build_delta(
            times.next_midnight(
                times.shift(superseded_at, timedelta(days=retention_days))
            ),
            0,
            -1,
        ),
    )
    version_intervals = _with_superseded_at(versions)
    grouped = (
        version_intervals.select("feed_id", F.inline(deltas))
        .filter(F.col("day") < end)
        .groupBy("feed_id", "day")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("day")
    running_totals = grouped.agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    ).withColumns(
        {"until": F.coalesce(F.lead("day").over(feed_window), end)}
        | {name: F.sum(name).over(feed_window) for name in metric_cols}
    )
    daily_totals = running_totals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.date_diff("until", "day") - 1))
    )
    return daily_totals.select(
        "feed_id", F.date_add("day", "step").alias("day"), *metric_cols
    )


def find_integrity_issues(manifest_docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare valid manifests with the live mirror and report ``missing``, ``orphan`` and ``hash_mismatch`` objects."""
    manifest_status = parse_manifests(manifest_docs).select(
        "feed_id", with_pushdown_barrier(F.col("corrupt")).alias("corrupt")
    )
    entries = get_valid_manifest_entries(manifest_docs).withColumn(
        "object_key", urls.prefixed_key("href")
    )
    latest_versions = first_row_per_key(
        versions.filter(is_mirrored_file()),
        OBJECT_KEY_COLUMNS,
        [F.desc("written_at"), F.desc("version_id")],
    )
    live_objects = latest_versions.filter(is_upload()).join(
        manifest_status.filter(~F.col("corrupt")), "feed_id", "left_semi"
    )
    issue_type = (
        F.when(F.col("version_id").isNull(), "missing")
        .when(F.col("href").isNull(), "orphan")
        .when(F.col("file_hash") == F.col("etag"), None)
        .otherwise("hash_mismatch")
    )
    joined = entries.join(live_objects, list(OBJECT_KEY_COLUMNS), "full").withColumn(
        "problem", issue_type
    )
    return joined.filter(F.col("problem").isNotNull()).select(
        *OBJECT_KEY_COLUMNS, "href", "problem", "file_hash", "etag"
    )


def _with_superseded_at(versions: DataFrame) -> DataFrame:
    return VERSION_TIMELINE.with_next(
        VERSION_TIMELINE.cut(versions), "superseded_at", F.col("written_at")
    ).drop(BLOCK_COLUMN)
