"""File-based streaming sources with explicit schemas."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.scratch import new_scratch_path
from feedwright.session import configure
from feedwright.sinks.paths import ensure_directory
from feedwright.sinks.store import Store
from feedwright.sinks.tables import Table
from feedwright.sources.tables import TABLE_SCHEMAS, read_table, table_path

_ROWS_PER_REPLAY_FILE = 100_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a directory."""
    return (
        configure(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def follow_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table as its files arrive."""
    # Spark's file stream source rejects a path to a single file, but accepts a glob that matches only that path.
    return read_parquet_stream(
        spark, table_path(data_dir, f"{{{name}}}"), TABLE_SCHEMAS[name]
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay an input table as a stream of roughly ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into more files in the
    shared scratch directory.
    """
    table = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(table.inputFiles()) < num_batches:
        path = new_scratch_path(spark, f"replay-{name}")
        rows_per_file = min(ceil(table.count() / num_batches), _ROWS_PER_REPLAY_FILE)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        table = spark.read.schema(table.schema).parquet(path)
    return read_parquet_stream(
        spark,
        path,
        TABLE_SCHEMAS[name],
        max(1, ceil(len(table.inputFiles()) / num_batches)),
    )


def read_commit_stream(table: Table) -> DataFrame:
    """Stream a table's existing and new rows. A write that was interrupted and retried may produce duplicates."""
    spark = table.folder.spark
    path = table.folder.path
    ensure_directory(spark, path)
    return spark.readStream.load(
        path, table.file_format, table.schema, recursiveFileLookup=True
    )


def read_message_stream(store: Store) -> DataFrame:
    """Stream the store's internal queue: notifications from ``raise_notices`` and daily ingest completion events."""
    return read_commit_stream(store.object_notices).unionByName(
        read_completion_stream(store.completion_events)
    )


def read_completion_stream(table: Table) -> DataFrame:
    """Stream completion events as queue messages, using the run timestamp as the ID so duplicates can be detected."""
    events = read_commit_stream(table).withColumn(
        "sent_at", times.parse_iso("timestamp")
    )
    body = F.to_json(F.struct("type", "timestamp", "bls_files", "population_key"))
    return events.select(
        F.unix_micros("sent_at").alias("message_id"),
        "feed_id",
        "sent_at",
        body.alias("body"),
    )
