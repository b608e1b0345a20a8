"""Retention policy: a version is retained for a set number of days after it is superseded."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import times
from feedwright.operators.versions import RETENTION_DAYS, with_retention_state
from feedwright.plans.sync import commit_manifests
from feedwright.sinks.store import Store
from feedwright.streaming.consumer import compact_message_log


def expire_versions(
    versions: DataFrame,
    store: Store,
    cutoff: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Classify each version as retained or expired, and return all versions with their state.

    Both sets are partitions of one atomic commit, so an interruption cannot leave a version in neither or in both.
    """
    return store.version_states.replace(
        with_retention_state(versions, cutoff, retention_days)
    )


def read_surviving_versions(store: Store) -> DataFrame:
    """Return the versions retained by the last run of ``expire_versions``."""
    return (
        store.version_states.read()
        .filter(F.col("state") != "expired")
        .drop("superseded_at", "state")
    )


def read_expired_versions(store: Store) -> DataFrame:
    """Return the expired versions, whose bodies may be purged."""
    return store.version_states.read().filter(F.col("state") == "expired").drop("state")


def expire_objects(
    store: Store, cutoff: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Apply the retention policy to the objects in the store."""
    store.objects.drop_superseded(
        by=times.as_utc(cutoff) - timedelta(days=retention_days)
    )


def compact_store(store: Store) -> None:
    """Compact each table into one commit, including the logs that jobs resume from. Unsafe with concurrent writers."""
    commit_manifests(store)
    store.sync_outcomes.compact()
    compact_message_log(store)
    store.compact()
