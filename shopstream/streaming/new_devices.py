"""New devices per date, maintained as startups stream in.

Every device ever seen is remembered in Spark's state store, keyed by ``mid``,
with the date of its earliest startup so far. A micro-batch emits count
changes only: ``+1`` on a device's first date when it is new, and ``-1`` on the
old date plus ``+1`` on the new one when a late record moves it earlier. The
changes are written under the batch id, and the counts are their sums per
date. State lives in the checkpoint together with the batch's offsets, so a
restart neither forgets devices nor counts a batch twice.

This is the one place a Python function runs per key: Spark's built-in
aggregations cannot emit the retraction of a device's old date. Only
``(mid, log_date)`` pairs reach Python, Arrow-batched, and each Arrow batch
first keeps just its earliest date per device (a map-side combine), so a device
sending a third of all startups reaches the state function as at most one row
per Arrow batch, and nothing is held between batches.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopstream.config import new_run_dir
from shopstream.operators import logs
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch

# The functions below run in Python workers; shipping them by value means the
# workers need pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGE_SCHEMA = "log_date DATE, delta BIGINT"
STATE_SCHEMA = "first_date DATE"


# Frames of one added device by day, kept by a Python worker while it runs a task.
_ADDED: dict[dt.date, pd.DataFrame] = {}


def device_added(day: dt.date) -> pd.DataFrame:
    """The change for a new device. Frames are slow to build, so the new devices of a day share one."""
    if day not in _ADDED:
        if len(_ADDED) >= 1000:  # wrong clocks can name any day
            _ADDED.clear()
        _ADDED[day] = pd.DataFrame({"log_date": [day], "delta": [1]})
    return _ADDED[day]


def first_date_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count changes for one device given its startups in this micro-batch."""
    earliest = min((day for pdf in batches for day in pdf["log_date"]), default=None)
    if earliest is None:
        return
    if not state.exists:
        state.update((earliest,))
        yield device_added(earliest)
        return
    (known,) = state.get
    if earliest < known:
        state.update((earliest,))
        yield pd.DataFrame({"log_date": [known, earliest], "delta": [-1, 1]})


def earliest_per_device(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map-side combine: each device's earliest date within one Arrow batch."""
    for batch in batches:
        earliest = pa.Table.from_batches([batch]).group_by("mid", use_threads=False).aggregate([("log_date", "min")])
        yield from earliest.select(["mid", "log_date_min"]).rename_columns(["mid", "log_date"]).to_batches()


def new_device_changes(records: DataFrame) -> DataFrame:
    """Streaming ``(log_date, delta)`` count changes of new devices."""
    pairs = logs.startups(records, distinct=False).select("mid", "log_date")
    combined = pairs.mapInArrow(earliest_per_device, "mid STRING, log_date DATE")
    return combined.groupBy("mid").applyInPandasWithState(
        first_date_changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_new_devices(records: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the new-device stream; each batch's changes land under its batch id."""

    def handle(changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, changes_path, batch_id)

    return start_batches(new_device_changes(records), handle, checkpoint, trigger or AVAILABLE_NOW)


def read_new_devices(spark: SparkSession, changes_path: str) -> DataFrame:
    """New devices per date: the sum of the recorded changes, dates left at 0 dropped.

    A stream under a new checkpoint counts all devices again. Only the changes of one
    stream are summed up, the one that has counted most devices so far.
    """
    changes = spark.read.schema(f"{CHANGE_SCHEMA}, stream_id STRING, batch_id BIGINT").option("basePath", changes_path).parquet(changes_path)
    counts = changes.groupBy("stream_id", "log_date").agg(F.sum("delta").cast("bigint").alias("new_devices"))
    fullest = counts.groupBy("stream_id").agg(F.sum("new_devices").alias("all")).orderBy(F.desc("all"), "stream_id").limit(1)
    return counts.join(fullest, "stream_id", "left_semi").where(F.col("new_devices") > 0).select("log_date", "new_devices")


def new_devices_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the new-device stream over the landed topic until drained; return the counts."""
    run = new_run_dir(spark, "new_devices_stream")
    records = stream_table(spark, tables_dir, "log_records", max_files_per_trigger)
    query = start_new_devices(records, f"{run}/changes", f"{run}/checkpoint")
    run_until_drained(query)
    return read_new_devices(spark, f"{run}/changes")
