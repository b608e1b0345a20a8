"""Sync manifests: JSON documents ``{files: {href: {url, last_modified, file_hash}}, last_sync}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import json_values
from feedwright.functions.reuse import bind_once
from feedwright.operators.ordering import first_row_per_key

ENTRY_FIELDS = ("url", "last_modified", "file_hash")

# Only leaf values use VARIANT. Parsing the whole document as one VARIANT would copy its dictionary of
# all hrefs into every extracted entry. The array holds the manifest followed by its end sentinel.
_WRAPPER_SCHEMA = "pair array<struct<files: map<string, variant>, last_sync: variant, end: string>>, malformed string"
_JSON_OPTIONS = json_values.STRICT_OPTIONS | {
    "maxNestingDepth": str(json_values.MAX_DEPTH + 2)
}


def parse_manifests(docs: DataFrame) -> DataFrame:
    """Parse each document into a row with ``feed_id, corrupt, last_sync`` and its ``entries`` in document order.

    A document is corrupt if it is not a JSON object, or if ``files`` is present but not an object. Corrupt
    documents yield no entries, because a partial manifest would permanently hide file deletions.
    """
    sentinel = json_values.end_sentinel(F.col("doc"))
    manifest = F.get("parsed.pair", 0)
    wrapped = F.concat(
        F.lit('{"pair":['), F.col("doc"), F.lit(',{"end":"'), sentinel, F.lit('"}]}')
    )
    is_fully_parsed = F.col("parsed.malformed").isNull() & (
        F.get("parsed.pair", 1)["end"] == sentinel
    )
    lacks_files = bind_once(json_values.parse("doc"), _is_object_without_files)
    is_corrupt = F.when(
        is_fully_parsed & manifest["files"].isNotNull(), False
    ).otherwise(~lacks_files)
    parsed = docs.withColumn(
        "parsed", F.from_json(wrapped, _WRAPPER_SCHEMA, _JSON_OPTIONS)
    ).withColumn("corrupt", is_corrupt)
    return parsed.select(
        "feed_id",
        "corrupt",
        F.when(~F.col("corrupt"), json_values.as_text(manifest["last_sync"])).alias(
            "last_sync"
        ),
        F.when(
            ~F.col("corrupt"),
            F.transform(F.map_entries(manifest["files"]), _parse_entry),
        ).alias("entries"),
    )


def explode_manifests(docs: DataFrame) -> DataFrame:
    """Return one row per entry, keeping the last for each href. Documents with no entries get one null-``href`` row."""
    exploded = parse_manifests(docs).select(
        "feed_id",
        "last_sync",
        "corrupt",
        F.posexplode_outer("entries").alias("position", "entry"),
    )
    entries = exploded.select("feed_id", "entry.*", "last_sync", "corrupt", "position")
    return first_row_per_key(entries, ["feed_id", "href"], [F.desc("position")]).drop(
        "position"
    )


def get_valid_manifest_entries(docs: DataFrame) -> DataFrame:
    """Return the entries of valid manifests: ``feed_id, href, url, last_modified, file_hash, last_sync``."""
    return explode_manifests(docs).filter(F.col("href").isNotNull()).drop("corrupt")


def render_manifests(entries: DataFrame) -> DataFrame:
    """Serialize ``feed_id, last_sync, href, entry`` rows into one JSON manifest per feed, skipping null entries.

    A synced feed's entries all come from a single index page, so the page size bounds the size of each group.
    """
    map_entry = F.when(F.col("entry").isNotNull(), F.struct("href", "entry"))
    files = F.map_from_entries(F.sort_array(F.collect_list(map_entry)))
    document = F.to_json(
        F.struct("files", "last_sync"), {"pretty": "true", "ignoreNullFields": "false"}
    )
    return (
        entries.groupBy("feed_id", "last_sync")
        .agg(files.alias("files"))
        .select("feed_id", document.alias("doc"))
    )


def _is_object_without_files(document: Column) -> Column:
    return (
        json_values.is_object(document)
        & json_values.member(document, "$.files").isNull()
    )


def _parse_entry(member: Column) -> Column:
    fields = [
        json_values.as_text(json_values.member(member["value"], f"$.{name}")).alias(
            name
        )
        for name in ENTRY_FIELDS
    ]
    return F.struct(member["key"].alias("href"), *fields)
