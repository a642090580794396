"""Helpers for starting and managing Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.storage.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, str], None]

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
DEFAULT_STATE_PARTITIONS = 16
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = Lock()


def start_query(
    writer: DataStreamWriter, name: str, state_dir: str, interval: timedelta | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if it is None, processes the available data and stops.

    In both cases, a query restarted with the same ``state_dir`` resumes from its checkpoint.
    """
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval.total_seconds()} seconds"}
    )
    named_writer = writer.queryName(f"{name} at {state_dir}")
    return (
        named_writer.option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    name: str,
    state_dir: str,
    interval: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and an idempotency token that is stable across retries.

    The token includes the query ID, which persists as long as ``state_dir`` does. Batches from another job, or from
    this job with a new checkpoint, are therefore never treated as already processed.
    """
    query_future: Future[StreamingQuery] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch-{batch_id}-of-{query_future.result().id}")

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    query_future.set_result(start_query(writer, name, state_dir, interval))
    return query_future.result()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_stores(
    spark: SparkSession, partitions: int, settings: dict[str, str] | None = None
) -> Iterator[None]:
    """Configure Spark's state stores for a query started inside the block, then restore the session config.

    The number of ``partitions`` is fixed in the query's checkpoint, so size it for the expected future load.
    Every state store commits on every micro-batch, regardless of how little state it holds.
    """
    with _settings_lock:
        overrides = {SHUFFLE_PARTITIONS_SETTING: partitions, **(settings or {})}
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
