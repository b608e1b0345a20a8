"""Repair mirrors that have drifted from their manifests. A sync trusts the manifests, so it never detects drift."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import times, urls
from feedwright.operators.ordering import first_row_per_key
from feedwright.operators.versions import OBJECT_KEY_COLUMNS, find_integrity_issues
from feedwright.plans.sync import commit_manifests, removals, uploads
from feedwright.scratch import stage
from feedwright.sinks.store import Store
from feedwright.sources.manifests import (
    ENTRY_FIELDS,
    get_valid_manifest_entries,
    render_manifests,
)
from feedwright.sources.origin import Origin, delivered


def audit_store(feeds: DataFrame, store: Store) -> DataFrame:
    """Find inconsistencies between the given feeds' manifests and stored objects, without reading object bodies."""
    manifests = store.manifests.read().join(feeds, "feed_id", "left_semi")
    return find_integrity_issues(
        manifests, store.objects.heads().withColumn("version_id", F.col("sequence"))
    )


def repair_mirrors(
    feeds: DataFrame, origin: Origin, store: Store, run_time: datetime
) -> DataFrame:
    """Re-download missing and mismatched objects and remove orphans. Returns the action taken for each key.

    ``action`` is ``restored``, ``removed`` or ``failed``. A failed download leaves the key unchanged. Manifests are
    updated after the objects, so an interruption between the two leaves only issues that the next repair can fix.
    """
    commit_manifests(store)
    issues = first_row_per_key(
        audit_store(feeds, store), OBJECT_KEY_COLUMNS, [F.asc("href")]
    ).drop("file_hash", "etag")
    url = F.when(~urls.climbs("href"), urls.resolve("index_url", "href"))
    staged_issues = stage(
        issues.join(feeds.select("feed_id", "index_url"), "feed_id").withColumn(
            "url", url
        ),
        "findings",
    )
    fetchable = staged_issues.filter(F.col("url").isNotNull())
    unfetchable = staged_issues.filter(F.col("url").isNull())
    downloads = delivered(
        origin.files(fetchable.select("url", F.col("index_url").alias("referer")))
    )

    fetch_results = fetchable.join(
        downloads.drop("content"), "url", "left"
    ).unionByName(unfetchable, allowMissingColumns=True)
    action = F.when(F.col("problem") == "orphan", "removed").when(
        F.col("file_hash").isNull(), "failed"
    )
    repair_plan = fetch_results.withColumns(
        {
            "action": action.otherwise("restored"),
            "run_time": times.timestamp_literal(run_time),
        }
    )
    repairs = store.repairs.write(repair_plan)
    restored, removed = (
        repairs.filter(F.col("action") == action_name)
        for action_name in ("restored", "removed")
    )
    store.objects.put(
        uploads(restored.withColumn("position", F.lit(0)), downloads).unionByName(
            removals(removed)
        )
    )
    store.manifests.write(_build_corrected_manifests(store.manifests.read(), restored))
    return repairs


def _build_corrected_manifests(
    manifest_docs: DataFrame, restored: DataFrame
) -> DataFrame:
    entries = get_valid_manifest_entries(
        manifest_docs.join(restored, "feed_id", "left_semi")
    )
    hashes = restored.select(*OBJECT_KEY_COLUMNS, F.col("file_hash").alias("new_hash"))
    joined = entries.withColumn("object_key", urls.prefixed_key("href")).join(
        hashes, list(OBJECT_KEY_COLUMNS), "left"
    )
    corrected = joined.withColumn("file_hash", F.coalesce("new_hash", "file_hash"))
    return render_manifests(corrected.withColumn("entry", F.struct(*ENTRY_FIELDS)))
