"""Versioned storage for feed objects, backed by a single table.

Millions of small objects are far cheaper to store as Parquet rows than as files. An object key is just a
column value scoped by ``feed_id``, so a link cannot traverse to another feed's objects or any other path.
Deleting an object appends a delete marker, as in a versioned bucket.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.operators.joins import join_summary, stage_for_join
from feedwright.operators.ordering import first_row_per_key
from feedwright.sinks.tables import Table

_OBJECT_KEY_COLUMNS = ["feed_id", "object_key"]
_VERSION_KEY_COLUMNS = [*_OBJECT_KEY_COLUMNS, "generation", "sequence"]


def string_map(**values: Column) -> Column:
    """Build a map column from keyword arguments, for use as an object's ``metadata``."""
    return F.create_map(
        *(item for key, value in values.items() for item in (F.lit(key), value))
    )


@dataclass(frozen=True)
class ObjectLog:
    """Reads and writes object versions. A key's current version has the highest ``(generation, sequence)``."""

    table: Table

    def put(self, objects_df: DataFrame, label: str = "") -> DataFrame:
        """Atomically write rows of ``feed_id, object_key, sequence, written_at, metadata, content``.

        Null content writes a delete marker, whether or not the object exists. Rows with the same key must have
        distinct ``sequence`` values; the highest becomes the current version.
        """
        versions_df = objects_df.withColumns(
            {
                "generation": F.lit(self.table.folder.next_number()),
                "is_delete_marker": F.col("content").isNull(),
                "size_bytes": F.octet_length("content"),
                "etag": F.md5("content"),
            }
        )
        return self.table.write(versions_df, label)

    def put_if_newer(self, objects_df: DataFrame, prefix: str) -> None:
        """Upsert objects under ``prefix``, skipping rows that predate or duplicate the stored version."""
        current_df = self.heads().filter(F.col("object_key").startswith(prefix))
        recency = F.struct(
            "written_at", F.col("sequence").cast("bigint").alias("sequence")
        )
        existing_df = current_df.select(
            *_OBJECT_KEY_COLUMNS,
            recency.alias("held"),
            F.col("etag").alias("held_etag")
        )
        is_newer = (recency > F.col("held")) | (
            (recency == F.col("held")) & (F.md5("content") != F.col("held_etag"))
        )
        self.put(
            objects_df.join(existing_df, _OBJECT_KEY_COLUMNS, "left").filter(
                F.col("held").isNull() | is_newer
            )
        )

    def drop_superseded(self, by: datetime) -> None:
        """Rewrite the log without versions superseded or deleted as of ``by``. No-op if there are none."""
        versions_df = self.table.read().drop("content")
        version_order = F.struct("generation", "sequence")
        grouped = versions_df.filter(
            F.col("written_at") <= times.timestamp_literal(by)
        ).groupBy(*_OBJECT_KEY_COLUMNS)
        joined_df = join_summary(
            versions_df,
            grouped.agg(F.max(version_order).alias("current_then")),
            _OBJECT_KEY_COLUMNS,
        )
        expired_df = joined_df.filter(version_order < F.col("current_then")).select(
            _VERSION_KEY_COLUMNS
        )
        expired_df, metrics = stage_for_join(
            expired_df, "expired-objects", versions=F.count("*")
        )
        if metrics["versions"]:
            self.table.replace(
                self.table.read().join(expired_df, _VERSION_KEY_COLUMNS, "left_anti")
            )

    def heads(self) -> DataFrame:
        """Return metadata for the current, non-deleted objects without reading their content."""
        return _get_current_objects(self.table.read().drop("content"))

    def with_bodies(self, heads_df: DataFrame) -> DataFrame:
        """Return the stored versions referenced by ``heads_df``, including their content.

        Only matching generations are read. Content is not shuffled as long as the version keys can be broadcast.
        """
        keys_df, metrics = stage_for_join(
            heads_df.select(_VERSION_KEY_COLUMNS),
            "versions",
            generations=F.collect_set("generation"),
        )
        versions_df = self.table.read().filter(
            F.col("generation").isin(list(metrics["generations"]))
        )
        return versions_df.join(keys_df, _VERSION_KEY_COLUMNS, "left_semi")

    def current(self) -> DataFrame:
        """Return the current, non-deleted objects with their content."""
        return self.with_bodies(self.heads())

    def measured(self) -> DataFrame:
        """Return current object metadata, with ``size_bytes`` and ``etag`` recomputed from the stored content."""
        checksums = {
            "size_bytes": F.octet_length("content").cast("bigint"),
            "etag": F.md5("content"),
        }
        return _get_current_objects(
            self.table.read().withColumns(checksums).drop("content")
        )


def _get_current_objects(versions_df: DataFrame) -> DataFrame:
    return first_row_per_key(
        versions_df, _OBJECT_KEY_COLUMNS, [F.desc("generation"), F.desc("sequence")]
    ).filter(~F.col("is_delete_marker"))
