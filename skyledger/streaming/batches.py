"""Helpers for running streaming queries that write micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import overriding
from skyledger.sources.locations import Location

# Use RocksDB with changelog checkpointing so that per-batch cost does not grow with state size.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_INTERVAL_SECONDS = 0.2


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    root: Location,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to ``write_batch``.

    Checkpoints are stored under ``root``, alongside the tables. A batch replayed after a restart
    keeps its ID, which lets the tables detect the replay. ``every`` is the trigger interval (such
    as "5 minutes"); by default the query processes all available input and then terminates.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (root / "_streams" / name).path)
        .foreachBatch(
            lambda batch_df, epoch_id: write_batch(batch_df, f"{name}-{epoch_id}")
        )
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with overriding(stream_df.sparkSession, _STATE_STORE_CONF):
        return writer.trigger(**trigger).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
