"""What devices do over time: coming back on later days, and visits of the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import EVENT_TOPIC, STARTUP_TOPIC

VISIT_GAP_MS = 30 * 60 * 1000


def device_retention(startup_rows: DataFrame) -> DataFrame:
    """Devices of each first day that are active on that day and on every later one.

    A device leaves one row with its set of active days, which the calendar bounds and
    which is combined before the shuffle, so a busy device weighs no more than others.
    """
    devices = startup_rows.groupBy("mid").agg(
        F.min("log_date").alias("cohort_date"), F.collect_set("log_date").alias("days")
    )
    active = (
        devices.select("cohort_date", F.explode("days").alias("log_date"))
        .groupBy("cohort_date", "log_date")
        .agg(F.count(F.lit(1)).alias("active_devices"))
    )
    # Every device of a cohort is active on its first day, the cohort's largest count.
    cohort = F.max("active_devices").over(Window.partitionBy("cohort_date"))
    return active.select(
        "cohort_date",
        "log_date",
        F.date_diff("log_date", "cohort_date").alias("day_number"),
        cohort.alias("cohort_devices"),
        "active_devices",
        (F.col("active_devices") / cohort).alias("retention"),
    )


def visit_sessions(log_rows: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Runs of one device's logs whose neighbours are at most ``gap_ms`` apart.

    Logs within one slot of ``gap_ms`` always belong together. They are summed up per
    slot before the shuffle, so ordering a device's time line takes one row for each
    slot in which it was active, however many logs it sent.
    """
    slots = log_rows.groupBy("mid", (F.col("ts") - F.pmod("ts", F.lit(gap_ms))).alias("slot")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count_if(F.col("topic") == STARTUP_TOPIC).alias("startups"),
        F.count_if(F.col("topic") == EVENT_TOPIC).alias("events"),
        F.collect_set(F.when(F.col("topic") == EVENT_TOPIC, F.col("itemid"))).alias("items"),
    )
    line = Window.partitionBy("mid").orderBy("slot")
    begins = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(line) > gap_ms, F.lit(True))
    marked = slots.withColumn("begins", begins.cast("int"))
    visits = marked.withColumn("visit", F.sum("begins").over(line)).groupBy("mid", "visit")
    return visits.agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("startups").alias("startups"),
        F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("bigint").alias("items"),
    ).drop("visit")
