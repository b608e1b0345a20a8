"""Sources of observations and population data for report refreshes. Every call reads the current data."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.layout import CURRENT_FILE_SUFFIX, LATEST_SNAPSHOT_KEY
from feedwright.operators.observations import clean_cells
from feedwright.operators.sync_diff import is_in_sync, current_file_agg
from feedwright.sinks.store import Store
from feedwright.sinks.tables import Table
from feedwright.sources.data_files import parse_observations
from feedwright.sources.snapshots import get_latest_documents
from feedwright.sources.tables import read_table, table_path


class FeedData(NamedTuple):
    """Cleaned ``observations`` (at least one per feed whose series can be loaded) and one snapshot ``doc`` per feed."""

    observations: DataFrame
    documents: DataFrame


class ReportInputs(Protocol):
    """Interface for loading feed series and snapshots."""

    def load(self, feed_filter: Column) -> FeedData:
        """Load data for the feeds whose ``feed_id`` matches ``feed_filter``."""

    def version(self) -> tuple:
        """Return a version token that changes whenever the data does, computed from metadata only."""


@dataclass(frozen=True)
class TableInputs:
    """Load raw series rows from a data directory, with snapshots from ``store`` if set, or else ``snapshot_docs``."""

    spark: SparkSession
    data_dir: str
    store: Store | None = None

    def load(self, feed_filter: Column) -> FeedData:
        if self.store is None:
            documents = get_latest_documents(
                read_table(self.spark, self.data_dir, "snapshot_docs").filter(
                    feed_filter
                )
            )
        else:
            latest = self.store.objects.heads().filter(
                feed_filter & _is_latest_snapshot()
            )
            documents = _as_documents(self.store.objects.with_bodies(latest))
        return FeedData(
            clean_cells(
                read_table(self.spark, self.data_dir, "series_rows").filter(feed_filter)
            ),
            documents,
        )

    def version(self) -> tuple:
        table_names = (
            ["series_rows"] if self.store else ["series_rows", "snapshot_docs"]
        )
        paths = [table_path(self.data_dir, name) for name in table_names]
        files = self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).coalesce(1)
        [listing_hash] = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return listing_hash, self.store and self.store.objects.table.folder.latest()


@dataclass(frozen=True)
class MirroredInputs:
    """Load each feed's current data file from its last full or ``incremental`` sync, and its latest stored snapshot."""

    store: Store
    incremental: bool = False

    def load(self, feed_filter: Column) -> FeedData:
        store = self.store
        is_data_file = F.col("object_key").endswith(CURRENT_FILE_SUFFIX)
        is_synced = is_in_sync() if self.incremental else F.col("copied")
        grouped = self._outcomes.read().filter(feed_filter).groupBy("feed_id")
        data_keys = grouped.agg(
            current_file_agg("object_key", is_synced).alias("data_key")
        )
        heads = (
            store.objects.heads()
            .filter(feed_filter & (is_data_file | _is_latest_snapshot()))
            .join(data_keys, "feed_id")
        )
        objects = store.objects.with_bodies(
            heads.filter((F.col("object_key") == F.col("data_key")) | ~is_data_file)
        )
        observations = parse_observations(
            objects.filter(is_data_file), "feed_id", keep_headers=True
        )
        return FeedData(observations, _as_documents(objects))

    def version(self) -> tuple:
        return self._outcomes.folder.latest(), self.store.objects.table.folder.latest()

    @property
    def _outcomes(self) -> Table:
        return (
            self.store.sync_outcomes if self.incremental else self.store.copy_outcomes
        )


def _is_latest_snapshot() -> Column:
    return F.col("object_key") == LATEST_SNAPSHOT_KEY


def _as_documents(objects: DataFrame) -> DataFrame:
    return objects.filter(_is_latest_snapshot()).select(
        "feed_id", F.col("content").cast("string").alias("doc")
    )
