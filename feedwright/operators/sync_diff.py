"""Diff each feed's listing against its manifest. No store is modified, so this also serves as a dry run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import times, urls
from feedwright.functions.reuse import reusable
from feedwright.layout import CURRENT_FILE_SUFFIX, UNKNOWN_MODIFICATION_TIME
from feedwright.operators.joins import join_summary
from feedwright.scratch import checkpoint
from feedwright.sources.listings import build_feed_listings
from feedwright.sources.manifests import parse_manifests, render_manifests
from feedwright.sources.origin import Origin, delivered

ACTIONS = ("added", "updated", "deleted", "failed", "unchanged")


@reusable
def is_written() -> Column:
    """Match files whose action writes their content to the store."""
    return F.col("action").isin("added", "updated")


@reusable
def is_in_sync() -> Column:
    """Match files whose stored content equals the published content once their action is applied."""
    return is_written() | (F.col("action") == "unchanged")


def current_file_agg(value_col: str, is_usable: Column) -> Column:
    """Aggregate to the ``value_col`` of the data file to report on: the first usable current file by href."""
    return F.min_by(
        value_col,
        F.when(is_usable & F.col("href").endswith(CURRENT_FILE_SUFFIX), F.col("href")),
    )


def plan_sync(
    feeds: DataFrame,
    origin: Origin,
    manifest_docs: DataFrame,
    allow_empty: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the sync outcome for every file and the downloads used to determine those outcomes."""
    pages = origin.pages(feeds.select(F.col("index_url").alias("url")))
    files = join_manifests(
        build_feed_listings(feeds, pages), manifest_docs, allow_empty
    )
    downloads = delivered(
        origin.files(
            files.filter("wanted").select("url", F.col("index_url").alias("referer"))
        )
    )
    return decide_actions(files, downloads), downloads


def join_manifests(
    listings: DataFrame, manifest_docs: DataFrame, allow_empty: bool
) -> DataFrame:
    """Return one row per feed and href in either source, with its listing ``position`` and manifest ``entry``, if any.

    Every row includes its feed's ``status``, and only ``ok`` feeds are synced. Syncing an empty listing
    would wipe the mirror, so it requires ``allow_empty``. A feed with no hrefs still produces one row.
    """
    status = (
        F.when(F.col("file_links").isNull(), "no_listing")
        .when((F.size("file_links") == 0) & F.lit(not allow_empty), "empty_listing")
        .when(F.col("corrupt"), "corrupt_manifest")
        .otherwise("ok")
    )
    listing_items = F.transform(
        "file_links",
        lambda href: F.struct(href.alias("href"), F.lit(None).alias("entry")),
    )
    manifest_items = F.transform(
        "entries",
        lambda entry: F.struct(
            entry["href"].alias("href"), entry.dropFields("href").alias("entry")
        ),
    )
    all_items = F.concat(
        F.coalesce(listing_items, F.array()), F.coalesce(manifest_items, F.array())
    )
    joined = listings.join(
        parse_manifests(manifest_docs), "feed_id", "left"
    ).withColumn("status", status)
    feed_cols = ["feed_id", "index_url", "status", "corrupt"]
    exploded = joined.select(
        *feed_cols, F.posexplode_outer(all_items).alias("place", "side")
    ).select(*feed_cols, "place", "side.*")
    # Manifest entries follow links in the combined array, so an href's last item is its last entry, if it has one.
    files = exploded.groupBy(*feed_cols, "href").agg(
        F.max(F.when(F.col("entry").isNull(), F.col("place"))).alias("position"),
        F.max_by("entry", "place").alias("entry"),
    )
    return files.withColumns(
        {
            "url": F.coalesce(urls.resolve("index_url", "href"), "index_url"),
            "object_key": urls.object_key("href"),
            "wanted": (F.col("status") == "ok")
            & F.col("position").isNotNull()
            & ~urls.climbs("href"),
        }
    )


def decide_actions(files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add each file's ``action`` (null for skipped feeds) and the post-sync ``file_hash`` of its manifest entry."""
    fetched = downloads.select(
        "url", "size_bytes", F.col("file_hash").alias("fetched_hash")
    )
    action = (
        F.when((F.col("status") != "ok") | F.col("href").isNull(), None)
        .when(F.col("position").isNull(), "deleted")
        .when(~F.col("wanted") | F.col("fetched_hash").isNull(), "failed")
        .when(F.col("entry").isNull(), "added")
        .when(F.col("entry.file_hash") == F.col("fetched_hash"), "unchanged")
        .otherwise("updated")
    )
    file_hash = F.when(is_written(), F.col("fetched_hash")).when(
        F.col("action") != "deleted", F.col("entry.file_hash")
    )
    return (
        files.join(fetched, "url", "left")
        .withColumn("action", action)
        .withColumn("file_hash", file_hash)
    )


def select_file_actions(outcomes: DataFrame) -> DataFrame:
    """Select ``feed_id, href, action, object_key, file_hash`` for the files of synced feeds."""
    return outcomes.filter(F.col("action").isNotNull()).select(
        "feed_id", "href", "action", "object_key", "file_hash"
    )


def build_merged_manifests(outcomes: DataFrame) -> DataFrame:
    """Build the new manifest for every synced feed, using ``run_time`` as its last sync time.

    An update changes only the entry's hash, and a failure leaves the entry unchanged.
    """
    new_entry = F.struct(
        "url", F.lit(UNKNOWN_MODIFICATION_TIME).alias("last_modified"), "file_hash"
    )
    entry = F.when(F.col("action") == "added", new_entry).when(
        F.col("action") != "deleted",
        F.col("entry").withField("file_hash", F.col("file_hash")),
    )
    last_sync = times.iso_text("run_time")
    synced = outcomes.filter(F.col("status") == "ok")
    return render_manifests(
        synced.select(
            "feed_id", last_sync.alias("last_sync"), "href", entry.alias("entry")
        )
    )


def action_counts() -> list[Column]:
    """Return a count aggregate for each action."""
    return [F.count_if(F.col("action") == action).alias(action) for action in ACTIONS]


def summarize_run(outcomes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each feed's status, action counts, bytes written, ``held`` and ``extra_aggs``.

    ``held`` is the number of manifest entries after the sync, or null if the manifest is corrupt.
    """
    summary = outcomes.groupBy("feed_id", "status", "corrupt").agg(
        *action_counts(),
        F.zeroifnull(F.sum(F.when(is_written(), F.col("size_bytes")))).alias(
            "bytes_written"
        ),
        F.count("entry").alias("held"),
        *extra_aggs,
    )
    entry_count = F.when(F.col("corrupt"), None).otherwise(
        F.col("held") + F.col("added") - F.col("deleted")
    )
    return summary.withColumn("held", entry_count).drop("corrupt")


def detect_renames(outcomes: DataFrame) -> DataFrame:
    """Find added files whose hash matches a deleted entry in the same feed. Candidates are counted, not paired up."""
    changes = checkpoint(outcomes.filter(F.col("action").isin("added", "deleted")))
    deleted = changes.filter(F.col("action") == "deleted").select(
        "feed_id", "href", "entry.file_hash"
    )
    grouped = deleted.groupBy("feed_id", "file_hash")
    deleted_by_hash = grouped.agg(
        F.min("href").alias("old_href"), F.count("*").alias("candidates")
    )
    matched = join_summary(
        changes.filter(F.col("action") == "added"),
        deleted_by_hash,
        ["feed_id", "file_hash"],
    )
    return matched.select(
        "feed_id",
        F.col("href").alias("new_href"),
        "old_href",
        "candidates",
        "file_hash",
        "size_bytes",
    )
