"""Tables with a declared schema that support append, overwrite and upsert."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.sinks.commits import COMMIT_COLUMN, NUMBER_WIDTH, Commit, CommitLog
from feedwright.sinks.paths import exists

_TOMBSTONE_COLUMN = "_cleared"


@dataclass(frozen=True)
class Table:
    """A Parquet or JSON table backed by a ``CommitLog``.

    With ``keys``, a write is an upsert: it replaces all existing rows for the incoming keys and leaves other keys
    unchanged. Upserts are merge-on-read: only new rows are written, and readers filter out superseded rows
    until ``compact`` runs.
    """

    folder: CommitLog
    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def write(
        self, rows: DataFrame, label: str = "", clearing: DataFrame | None = None
    ) -> DataFrame:
        """Append or upsert ``rows`` and return them as stored. Keys in ``clearing`` with no new rows are deleted."""
        output_df = rows.to(self._fields)
        if clearing is not None and self.folder.latest():
            tombstones_df = clearing.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            ).distinct()
            output_df = output_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._commit(output_df, False, label)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._commit(rows.to(self._fields), True, label)

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table has never been written."""
        commits = self.folder.live_commits()
        df = self._scan(commits)
        if self.keys and len(commits) > 1:
            # Exclude the oldest commit from the aggregation: it is usually the largest and supersedes nothing.
            grouped = self._scan(commits[1:]).groupBy(
                *(F.col(key).alias(f"_new_{key}") for key in self.keys)
            )
            latest_commits_df = grouped.agg(F.max(_commit_number()).alias("_newest"))
            key_conditions = [
                F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in self.keys
            ]
            df = df.join(
                latest_commits_df,
                [*key_conditions, _commit_number() < F.col("_newest")],
                "left_anti",
            )
        return self._visible(df)

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits, including any that were later superseded."""
        return self._visible(self._scan(commits))

    def compact(self) -> None:
        """Merge the active commits into a single base commit so that reads need only a plain scan."""
        if len(self.folder.live_commits()) > 1:
            self.replace(self.read())

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _commit(self, rows: DataFrame, base: bool, label: str) -> DataFrame:
        writer = rows.write.format(self.file_format).partitionBy(*self.partition_by)
        return self.read_commits(
            self.folder.write(writer.option("ignoreNullFields", False), base, label)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.schema}, {_TOMBSTONE_COLUMN} boolean, {COMMIT_COLUMN} string"
        spark = self.folder.spark
        if not commits:
            return spark.createDataFrame([], schema).limit(0)
        reader = (
            spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        return reader.load([self.folder.location(commit) for commit in commits])

    def _visible(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(F.col(_TOMBSTONE_COLUMN).isNull()) if self.keys else rows
        ).select(self._fields.names)


@dataclass(frozen=True)
class DailyLog:
    """An append-only Parquet log partitioned by ``day`` number, for data that tolerates duplicates from retries.

    Reads access only the requested partitions, regardless of the log's size.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their ``day`` partitions."""
        output_df = rows.to(StructType.fromDDL(f"{self.schema}, day bigint"))
        output_df.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(self.path)

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the partitions for the given days."""
        partition_paths = [
            path for day in days if exists(self.spark, path := f"{self.path}/day={day}")
        ]
        return self.spark.read.schema(self.schema).parquet(*partition_paths)


def _commit_number() -> Column:
    return F.substring(COMMIT_COLUMN, 1, NUMBER_WIDTH).cast("int")
