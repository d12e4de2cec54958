"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.sinks.tables import overwrite_partitions

# Keeps the state of keyed streams on disk instead of in executor memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Drain everything available, then stop: the mode for backfills and tests.
AVAILABLE_NOW = {"availableNow": True}
# The dashboard's cadence for a continuously running job.
EVERY_3_SECONDS = {"processingTime": "3 seconds"}


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    The checkpoint records each batch's input range before the handler runs,
    so after a failure the same batch id is replayed with the same input; the
    handlers below are written to make that replay a no-op.
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if name:
        writer = writer.queryName(name)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a starting query copies the session's settings
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write one micro-batch's output under partitions of its stream and batch.

    A replayed batch overwrites exactly what its earlier attempt wrote and nothing
    else (dynamic partition overwrite), so outputs stay exactly-once. ``stream_id`` is
    the id kept in the checkpoint: batch numbers of a new checkpoint begin at 0 again
    and must not replace what an older one published.
    """
    stream_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    tagged = df.withColumns({"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id).cast("bigint")})
    overwrite_partitions(tagged, path, [*(partition_by or []), "stream_id", "batch_id"], fmt=fmt)
