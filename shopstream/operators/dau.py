"""Daily active devices: one row per ``(log_date, mid)``, the device's first startup.

The first startup of a key is the smallest ``(ts, kafka_partition, kafka_offset)``.
It is found with ``min`` over a struct whose leading fields are that order, so
Spark aggregates partially on the map side: a device that sends a third of all
rows still leaves each map task as one row per day, and the shuffle carries at
most (tasks x keys) rows whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import date_of_ms, hour_of_ms
from shopstream.schemas import DAU_COLUMNS, STARTUP_FIELDS

DAU_KEY = ["log_date", "mid"]
ORDER_FIELDS = ["ts", "kafka_partition", "kafka_offset"]


def first_per_key(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    payload: list[str],
) -> DataFrame:
    """Top one per group: the whole row with the smallest ``order`` tuple for each key.

    ``order`` must identify a row within a key (ties are broken by the later
    fields); ``payload`` columns ride along unchanged.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    first = rows.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload])


def first_per_device(startup_rows: DataFrame) -> DataFrame:
    """The DAU rows: each device's earliest startup per date, grouped by date and device.

    A device active on two days keeps a row for each, even within one batch.
    """
    payload = [c for c in STARTUP_FIELDS] + ["log_hour"]
    first = first_per_key(startup_rows, DAU_KEY, ORDER_FIELDS, payload)
    return first.select(*DAU_COLUMNS)


def first_seen(startup_rows: DataFrame, keys: list[str] | None = None, zone: str = "UTC") -> DataFrame:
    """Each key's earliest ``ts`` with its date and two-digit hour.

    Hourly reports need only the hour of a device's first startup. Startups
    tied on ``ts`` share that hour, so ``min(ts)`` answers without a
    tie-break: a hash aggregation on one long column, cheaper than the
    whole-row minimum of :func:`first_per_device`.
    """
    keys = keys or DAU_KEY
    first = startup_rows.groupBy(*keys).agg(F.min("ts").alias("ts"))
    if "log_date" not in keys:
        first = first.withColumn("log_date", date_of_ms(F.col("ts"), zone))
    return first.withColumn("log_hour", hour_of_ms(F.col("ts"), zone))


def seen_devices(startup_rows: DataFrame) -> DataFrame:
    """The seen set: distinct ``(log_date, mid)`` pairs (equals the DAU table's keys)."""
    return startup_rows.select(*DAU_KEY).distinct()


def drop_seen(batch_rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose own ``(log_date, mid)`` is not in the seen set (a left anti join).

    The check uses each row's own date. The seen side grows with daily actives,
    so no broadcast is forced: Spark broadcasts it only under its size threshold
    and otherwise shuffles both sides, with adaptive skew splitting.
    """
    return batch_rows.join(seen.select(*DAU_KEY), on=DAU_KEY, how="left_anti")


def merge_new_keys(existing: DataFrame, batch_first: DataFrame) -> DataFrame:
    """The rows of ``batch_first`` whose key is not yet in ``existing``.

    Appending these to the table is an upsert that never changes a present key;
    running it twice for the same batch adds nothing the second time.
    """
    return drop_seen(batch_first, existing)
