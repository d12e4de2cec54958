"""Coupon claims, the devices on which several accounts claim them, and rings of such accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import MS_PER_HOUR
from shopstream.operators import logs
from shopstream.operators.groups import connected_groups
from shopstream.sinks.tables import ensure_checkpoint_dir

CLAIM = "coupon"
WINDOW_MS = MS_PER_HOUR
SLIDE_MS = 5 * 60 * 1000


def claims(records: DataFrame) -> DataFrame:
    """Coupon claims by a named account: record coordinates, ``mid``, ``uid`` and ``ts``; repeats are kept."""
    rows = logs.events(records, distinct=False).where((F.col("evid") == CLAIM) & (F.col("uid") != ""))
    return rows.select("kafka_partition", "kafka_offset", "mid", "uid", "ts")


def with_windows(rows: DataFrame) -> DataFrame:
    """Each row once for every window that holds its ``ts``, with the window's ``window_start``."""
    last = F.col("ts") - F.pmod("ts", F.lit(SLIDE_MS))
    starts = F.sequence(last - (WINDOW_MS - SLIDE_MS), last, F.lit(SLIDE_MS).cast("bigint"))
    return rows.withColumn("window_start", F.explode(F.transform(starts, F.timestamp_millis)))


def shared_devices(windowed: DataFrame, min_users: int) -> DataFrame:
    """Devices on which at least ``min_users`` accounts claim within a window.

    Claims are first counted per account, so a device that claims without end is combined
    before each shuffle and its accounts are never listed in one place.
    """
    accounts = windowed.groupBy("window_start", "mid", "uid").agg(F.count(F.lit(1)).alias("claims"))
    devices = accounts.groupBy("window_start", "mid").agg(F.count(F.lit(1)).alias("users"), F.sum("claims").alias("claims"))
    return devices.where(F.col("users") >= min_users)


def linked_accounts(claim_rows: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Links ``a``, ``b`` that connect the accounts which claim on one device less than ``window_ms`` apart.

    Claims of one slot of ``window_ms`` are always linked, and so are two slots whose nearest
    claims are close enough. Slots so joined form a run, and each account of a run gets one
    link to the run's smallest account: as many links as accounts, not as pairs of them.
    """
    accounts = claim_rows.groupBy("mid", (F.col("ts") - F.pmod("ts", F.lit(window_ms))).alias("slot"), "uid").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    slots = accounts.groupBy("mid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    line = Window.partitionBy("mid").orderBy("slot")
    slots = slots.withColumn("begins", F.coalesce((F.col("first") - F.lag("last").over(line) >= window_ms).cast("int"), F.lit(1)))
    slots = slots.select("mid", "slot", F.sum("begins").over(line).alias("run"))
    members = accounts.select("mid", "slot", "uid").join(slots, ["mid", "slot"]).select("mid", "run", "uid").distinct()
    smallest = members.groupBy("mid", "run").agg(F.min("uid").alias("a"))
    return members.join(smallest, ["mid", "run"]).where("uid > a").select("a", F.col("uid").alias("b")).distinct()


def coupon_rings(claim_rows: DataFrame) -> DataFrame:
    """Accounts connected by claims on shared devices: ``uid``, ``ring`` (its smallest account), ``accounts`` and own ``claims``.

    ``claim_rows`` holds each claim once. Accounts without a link are left out.
    """
    ensure_checkpoint_dir(claim_rows.sparkSession)
    claim_rows = claim_rows.checkpoint()  # read for links and for counts
    rings = connected_groups(linked_accounts(claim_rows)).select(F.col("node").alias("uid"), F.col("root").alias("ring"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("accounts"))
    own = claim_rows.groupBy("uid").agg(F.count(F.lit(1)).alias("claims"))
    return rings.join(sizes, "ring").join(own, "uid").select("uid", "ring", "accounts", "claims")
