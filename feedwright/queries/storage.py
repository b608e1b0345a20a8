"""Retention, audits and planning for the versioned object stores."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.models import file_changes
from feedwright.operators import versions
from feedwright.plans import retention
from feedwright.queries import defaults
from feedwright.sinks.store import Store
from feedwright.sources.tables import read_table


def expire_versions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.RETENTION_CUTOFF,
    retention_days: int = versions.RETENTION_DAYS,
) -> DataFrame:
    """Classify object versions as current, kept or expired under the retention policy."""
    states_df = retention.expire_versions(
        _read_versions(spark, data_dir), Store.in_scratch(spark), cutoff, retention_days
    )
    return states_df.select(
        "version_id", "feed_id", "object_key", "superseded_at", "state"
    )


def mirror_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirrored files that are missing, are orphaned or do not match their manifest hash."""
    return versions.find_integrity_issues(
        read_table(spark, data_dir, "manifest_docs"), _read_versions(spark, data_dir)
    )


def redundant_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's uploads whose content is identical to the object's previous version."""
    return versions.count_redundant_uploads(_read_versions(spark, data_dir))


def store_restore_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RESTORE_POINT
) -> DataFrame:
    """Plan a point-in-time restore, listing the objects to keep, restore or remove."""
    return versions.plan_restore(_read_versions(spark, data_dir), as_of)


def store_daily_bytes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.RUN_DAY,
) -> DataFrame:
    """Compute daily storage usage per feed, split into current and retained noncurrent versions."""
    return versions.compute_daily_bytes(
        _read_versions(spark, data_dir), first_day, last_day
    )


def predict_file_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.PREDICTION_CUTOFF
) -> DataFrame:
    """Return each mirrored file's predicted change probability and actual outcome for the week after ``cutoff``."""
    return file_changes.backtest(
        _read_versions(spark, data_dir), cutoff, defaults.PREDICTION_HORIZON
    )


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_versions")
