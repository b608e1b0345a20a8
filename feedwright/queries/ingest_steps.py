"""Individual sync and snapshot ingest steps, each runnable on its own to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import times, urls
from feedwright.layout import LATEST_SNAPSHOT_KEY
from feedwright.operators import sync_diff
from feedwright.operators.envelopes import wrap_responses
from feedwright.plans import snapshots, sync
from feedwright.queries import inputs
from feedwright.queries.defaults import RUN_TIME
from feedwright.sinks.store import Store
from feedwright.sources import api, manifests
from feedwright.sources.listings import build_feed_listings, extract_page_links
from feedwright.sources.origin import RecordedOrigin, delivered
from feedwright.sources.snapshots import parse_snapshots
from feedwright.sources.tables import read_table


def file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file links from all index pages."""
    return (
        extract_page_links(read_table(spark, data_dir, "index_pages"))
        .filter("is_file")
        .drop("is_file")
    )


def distinct_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated file links of each page."""
    return file_links(spark, data_dir).drop("position").distinct()


def resolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every link on every page to an absolute URL."""
    links = extract_page_links(read_table(spark, data_dir, "index_pages"))
    return links.select(
        "page_url", "position", urls.resolve("page_url", "href").alias("url")
    )


def storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full and short storage keys for each file link."""
    key_columns = {
        "object_key": urls.object_key("href"),
        "short_key": urls.short_key("href", "page_url"),
    }
    return file_links(spark, data_dir).withColumns(key_columns)


def downloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin's response status for each listed file, with the size if the response has a body."""
    files = inputs.files(spark, data_dir)
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    responses = (
        RecordedOrigin(spark, data_dir).files(files).select("url", "status", size)
    )
    return files.join(responses, "url", "left").select(
        "feed_id", "href", "url", "status", "size_bytes"
    )


def file_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and MD5 hash of each successfully downloaded file."""
    return delivered(read_table(spark, data_dir, "origin_files")).drop("content")


def sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured feeds' manifest entries at the start of a sync. Feeds without a manifest have no rows."""
    feeds, _, store = inputs.setup_last_sync(spark, data_dir)
    return manifests.get_valid_manifest_entries(
        store.manifests.read().join(feeds, "feed_id", "left_semi")
    )


def rewritten_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all valid manifests through the store as JSON documents and return their entries."""
    entries = manifests.get_valid_manifest_entries(
        read_table(spark, data_dir, "manifest_docs")
    )
    documents = manifests.render_manifests(
        entries.withColumn("entry", F.struct(*manifests.ENTRY_FIELDS))
    )
    return manifests.get_valid_manifest_entries(
        Store.in_scratch(spark).manifests.write(documents)
    )


def unrecorded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files of syncable feeds that are listed but missing from the manifest."""
    return (
        _get_compared_files(spark, data_dir)
        .filter(F.col("entry").isNull())
        .select("feed_id", "href", "url")
    )


def vanished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries of syncable feeds for files that are no longer listed."""
    return (
        _get_compared_files(spark, data_dir)
        .filter(F.col("position").isNull())
        .select("feed_id", "href", "entry.file_hash")
    )


def known_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files in both the listing and the manifest. ``changed`` is true unless the hash is verified to match."""
    outcomes = inputs.sync_outcomes(spark, data_dir).filter(F.col("status") == "ok")
    matched = outcomes.filter(
        F.col("position").isNotNull() & F.col("entry").isNotNull()
    )
    return matched.select(
        "feed_id", "href", (F.col("action") != "unchanged").alias("changed")
    )


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files for each planned sync action across all feeds."""
    return inputs.sync_outcomes(spark, data_dir).agg(*sync_diff.action_counts())


def mirrored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects and their metadata after a full sync, with size and ETag computed from the stored bytes."""
    return (
        inputs.create_synced_store(spark, data_dir)
        .objects.measured()
        .select(
            "feed_id",
            "object_key",
            "metadata.source_url",
            "metadata.synced_at",
            "size_bytes",
            "etag",
        )
    )


def removed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete markers in the store after an incremental sync."""
    feeds, origin, store = inputs.setup_last_sync(spark, data_dir)
    sync.sync_incremental(feeds, origin, store, RUN_TIME)
    return (
        store.objects.table.read()
        .filter("is_delete_marker")
        .select("feed_id", "object_key")
    )


def response_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count of each API response, or null if the response is invalid."""
    return api.classify_responses(read_table(spark, data_dir, "api_responses")).select(
        "response_id", "record_count"
    )


def scheduled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and outcome of each feed's scheduled API call."""
    feeds = read_table(spark, data_dir, "feeds")
    return api.call_results(
        feeds, api.scheduled_responses(feeds, RecordedOrigin(spark, data_dir))
    )


def fetch_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's fetch time as it appears in object names and in envelopes."""
    return read_table(spark, data_dir, "api_responses").select(
        "response_id",
        times.name_stamp("fetched_at").alias("name_stamp"),
        times.iso_text("fetched_at").alias("iso_text"),
    )


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope of each valid API response as a JSON string."""
    wrapped = wrap_responses(
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "api_responses"),
    )
    return wrapped.filter(F.col("outcome") == "ok").select("response_id", "doc")


def snapshot_history_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest and read back the timestamped snapshots from the store."""
    return _read_stored_envelopes(spark, data_dir).filter(
        F.col("object_key") != LATEST_SNAPSHOT_KEY
    )


def latest_snapshot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest and read back the snapshots stored at ``LATEST_SNAPSHOT_KEY``."""
    return _read_stored_envelopes(spark, data_dir).filter(
        F.col("object_key") == LATEST_SNAPSHOT_KEY
    )


def _get_compared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, pages, manifest_docs = (
        read_table(spark, data_dir, name)
        for name in ("feeds", "index_pages", "manifest_docs")
    )
    files = sync_diff.join_manifests(
        build_feed_listings(feeds, pages), manifest_docs, allow_empty=False
    )
    return files.filter(F.col("status") == "ok")


def _read_stored_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store.in_scratch(spark)
    snapshots.ingest_responses(
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "api_responses"),
        store,
    )
    stored = parse_snapshots(
        store.objects.current().withColumn("doc", F.col("content").cast("string"))
    )
    return stored.select(
        "feed_id",
        "object_key",
        "metadata.fetched_at",
        "declared_count",
        F.size("records").alias("record_count"),
    )
