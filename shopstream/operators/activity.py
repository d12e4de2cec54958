"""Activity metrics over startups: launches, hourly actives, new devices and users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size for approximate distinct counts: 2^14 buckets give a relative
# standard error of about 0.8%, so a 5% bound is six standard errors away.
# Small groups are counted exactly (the sketch keeps a list of hash coupons
# until it grows), where a 5% bound allows no error at all.
SKETCH_LG_K = 14


def launch_count(startup_rows: DataFrame) -> DataFrame:
    """Startups per day, repeats by one device included (rows must be distinct records)."""
    return startup_rows.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"))


def hourly_active(startup_rows: DataFrame) -> DataFrame:
    """Distinct devices per (date, hour); a device counts in every hour it launched."""
    return startup_rows.groupBy("log_date", "log_hour").agg(
        F.count_distinct("mid").alias("active_devices")
    )


def daily_active(startup_rows: DataFrame) -> DataFrame:
    """Distinct devices per date."""
    return startup_rows.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def first_dates(startup_rows: DataFrame, key: str = "mid") -> DataFrame:
    """Each entity's first date: the date of its earliest startup over the whole input."""
    return startup_rows.groupBy(key).agg(F.min("log_date").alias("first_date"))


def new_entities(startup_rows: DataFrame, key: str = "mid", name: str = "new_devices") -> DataFrame:
    """Entities counted by the date of their first startup ever (devices or users)."""
    return (
        first_dates(startup_rows, key)
        .groupBy(F.col("first_date").alias("log_date"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def distinct_estimate(column: str, lg_k: int = SKETCH_LG_K):
    """Aggregate: HLL sketch estimate of distinct values; sketches merge map-side."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_daily_active(startup_rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct devices per date, for very large device counts."""
    return startup_rows.groupBy("log_date").agg(distinct_estimate("mid", lg_k).alias("approx_dau"))


def approx_hourly_active(startup_rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct devices per (date, hour)."""
    return startup_rows.groupBy("log_date", "log_hour").agg(distinct_estimate("mid", lg_k).alias("approx_active"))
