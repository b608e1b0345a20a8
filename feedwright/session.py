"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correctness: JSON objects may contain duplicate keys, in which case the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only, so existing cluster settings take precedence. Skewed joins are optimized even
# at the cost of an extra shuffle. Inputs compress up to 50x and are expensive to parse, so partitions
# are smaller than usual and the effective file size limit for broadcast joins is lower.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, Spark's default checkpoint file manager spawns several subprocesses per file written.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Applied to sessions created by this library. DataFrame debugging slows plan construction by capturing the
# call site of every column operation. A refresh generates more classes than the default codegen cache holds,
# and artifact isolation would make every streaming query compile its own.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's required and default settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    set_defaults(spark, DEFAULT_SETTINGS)
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        set_defaults(spark, LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores})
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each SQL setting unless the session already has a value for it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "feedwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and memory come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())
