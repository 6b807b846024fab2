"""Helpers for running streaming queries with `foreachBatch` and the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from stepgate.session import session_settings
from stepgate.sources.origins import get_stream_origins

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is only used for a metric, and tracking it costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StateMetrics(NamedTuple):
    """The number of state store rows updated and removed during one run of a stream."""

    updated: int
    removed: int


def get_state_store_settings(
    spark: SparkSession, small_state_partitions: int | None
) -> dict[str, str]:
    """Return Spark settings for large state (a key per input row) or small state (thousands of keys).

    Pass None for large state, which uses RocksDB instead of the executor heap unless the session is
    configured otherwise. For small state pass a low partition count, since each partition writes a
    checkpoint file in every micro-batch.
    """
    if small_state_partitions is None:
        return {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
    return {"spark.sql.shuffle.partitions": str(small_state_partitions)}


def process_available_now(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StateMetrics:
    """Resume from the checkpoint, process all currently available input, and stop.

    After a crash the last micro-batch is replayed with the same ID, so `batch_handler` must be
    idempotent. Its exceptions propagate unwrapped, and the failed batch is retried on the next
    run. `settings` apply to this query only. If a source table was rebuilt since the
    last run, `SourceRebuilt` is raised before any rows are consumed.
    """
    spark = stream.sparkSession
    origins = get_stream_origins(stream)
    for origin in origins:
        origin.claim(spark, checkpoint_dir)
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with session_settings(spark, settings or {}):
        query = writer.start(checkpointLocation=f"{checkpoint_dir}/checkpoint")
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    for origin in origins:
        origin.mark_taken(spark, checkpoint_dir)
    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    return StateMetrics(
        sum(op.numRowsUpdated for op in operators),
        sum(op.numRowsRemoved for op in operators),
    )
