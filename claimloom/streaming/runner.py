"""Helpers that run a streaming query over all available data and then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from claimloom.session import filter_unset_settings, with_settings
from claimloom.sources.storage import Location

BatchHandler = Callable[[DataFrame, int], None]

SMALL_STATE_PARTITIONS = 2

_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    handle_batch: BatchHandler,
    checkpoint: Location,
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch and its ID to ``handle_batch``, then commit it to ``checkpoint``.

    A failure before the commit replays the batch with the same ID, so handlers must be idempotent.
    Handler exceptions are re-raised to the caller unwrapped.
    """
    handler_errors: list[Exception] = []

    def run_handler(batch: DataFrame, batch_id: int) -> None:
        try:
            handle_batch(batch, batch_id)
        except Exception as error:
            handler_errors.append(error)
            raise

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_handler)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not handler_errors:
            raise
    finally:
        query.stop()
    if handler_errors:
        raise handler_errors[0]


def run_with_small_state(
    stream: DataFrame, handle_batch: BatchHandler, checkpoint: Location
) -> None:
    """Call ``run_available_now`` in complete mode for a low-cardinality aggregation, such as one group per day.

    Every state partition writes files in every batch, so a partition count tuned for full tables is far too high.
    """
    stream = with_settings(
        stream, {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}
    )
    run_available_now(stream, handle_batch, checkpoint, "complete")


def run_with_large_state(
    stream: DataFrame, handle_batch: BatchHandler, checkpoint: Location
) -> None:
    """Call ``run_available_now`` in update mode for an aggregation with one group per patient or record.

    State of this size outgrows the heap, so RocksDB is used unless the session already configures a state store.
    """
    stream = with_settings(
        stream, filter_unset_settings(stream.sparkSession, _LARGE_STATE_SETTINGS)
    )
    run_available_now(stream, handle_batch, checkpoint, "update")
