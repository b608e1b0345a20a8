"""Run streaming queries and write their micro-batches exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedwright.session import set_defaults
from feedwright.sinks.store import Store
from feedwright.sinks.tables import Table

# Arbitrarily late rows must still be processed, so there is no watermark to evict state. State is
# therefore kept on disk in RocksDB rather than on the heap, and each batch uploads only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 5


def build_checkpointed_writer(
    stream: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints its progress and state in the store under ``name``."""
    set_defaults(stream.sparkSession, STATE_SETTINGS)
    return stream.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    )


def build_idempotent_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    table: Table,
    write: Callable[[DataFrame, str], object] | None = None,
) -> DataStreamWriter:
    """Build a writer that commits each batch's updated rows to ``table``, using ``write(batch, label)`` if given.

    On restart, Spark replays the batch that was in progress. Each commit label includes the batch ID,
    so a replayed batch skips the write if its label already exists.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{name}.{batch_id}"
        if table.folder.has(label):
            # The batch must still be executed so that Spark commits the streaming state.
            batch.write.format("noop").mode("append").save()
        else:
            (write or table.write)(batch, label)

    return (
        build_checkpointed_writer(stream, store, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def run_until_idle(writers: Sequence[DataStreamWriter]) -> None:
    """Run the writers concurrently until all currently available input is processed."""
    _run_streams([writer.trigger(availableNow=True) for writer in writers])


def run_continuously(
    writers: Sequence[DataStreamWriter], interval: str = "1 minute"
) -> None:
    """Poll for new input every ``interval`` until a query fails or all queries are stopped."""
    _run_streams([writer.trigger(processingTime=interval) for writer in writers])


def _run_streams(writers: Sequence[DataStreamWriter]) -> None:
    """Start all queries and await termination. If one fails, stop the others and raise its error."""
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
