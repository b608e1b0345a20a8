"""Tables maintained by streaming queries. Each function returns the writers to run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedwright.functions.reuse import with_pushdown_barrier
from feedwright.operators.observations import (
    OBSERVATION_KEY,
    clean_cells,
    has_whole_key,
    find_incomplete_key_rows,
)
from feedwright.plans.snapshots import ingest_responses
from feedwright.sinks.store import Store
from feedwright.sources.snapshots import UNREADABLE, parse_snapshots, population_records
from feedwright.streaming.runtime import (
    build_checkpointed_writer,
    build_idempotent_writer,
)


def keep_released_values(
    raw_updates: DataFrame, store: Store
) -> list[DataStreamWriter]:
    """Maintain the most recently published value for each key, regardless of the order in which updates arrive."""
    grouped = clean_cells(raw_updates).filter(has_whole_key()).groupBy(*OBSERVATION_KEY)
    latest = grouped.agg(
        F.max(F.struct("published_at", "update_id", "value")).alias("winner"),
        F.count("*").alias("prints"),
    )
    values = latest.select(*OBSERVATION_KEY, "winner.*", "prints")
    return [
        build_idempotent_writer(
            values, store, "released-values", store.released_values
        ),
        build_idempotent_writer(
            find_incomplete_key_rows(raw_updates),
            store,
            "keyless-updates",
            store.keyless_updates,
        ),
    ]


def keep_current_population(docs: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Maintain the records of each feed's latest non-empty snapshot. Stale or malformed ones never overwrite them."""
    parsed = parse_snapshots(docs)
    candidate = F.when(
        F.size("records") > 0, F.struct("written_at", "snapshot_id", "records")
    )
    latest = (
        parsed.groupBy("feed_id")
        .agg(F.max(candidate).alias("held"))
        .select("feed_id", "held.*")
    )
    records = population_records(latest, "feed_id", "snapshot_id")
    unreadable = parsed.withColumn(
        "shape", with_pushdown_barrier(F.col("shape"))
    ).filter(F.col("shape") == UNREADABLE)
    return [
        build_idempotent_writer(
            records, store, "current-population", store.current_population
        ),
        build_idempotent_writer(
            unreadable.select(docs.columns),
            store,
            "unreadable-snapshots",
            store.rejected_snapshots,
        ),
    ]


def keep_snapshots(
    feeds: DataFrame, responses: DataFrame, store: Store
) -> list[DataStreamWriter]:
    """Ingest API responses as they arrive. Batch replays are idempotent; late responses never overwrite newer ones."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(feeds, batch, store)

    return [
        build_checkpointed_writer(responses, store, "snapshots").foreachBatch(
            ingest_batch
        )
    ]
