"""Dashboard reports over DAU rows: totals, hourly series and breakdowns.

Every report takes DAU rows (one per ``(log_date, mid)``, as in the DAU table)
and a report date; totals and hourly series also take the live summary's rows. Date filters sit directly on ``log_date``, so over the
partitioned DAU table they prune partitions, and over a computed DAU frame
Catalyst pushes them below the first-per-device aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import parse_date
from shopstream.functions.time import hour_labels

# Metric card names, as the dashboard shows them: daily actives and new devices.
METRIC_NAMES = {"dau": "新增日活", "new_mid": "新增设备"}


def _day(date: str) -> Column:
    return F.lit(parse_date(date)).cast("date")


def _yesterday(date: str) -> _dt.date:
    return parse_date(date) - _dt.timedelta(days=1)


def _devices(rows: DataFrame) -> Column:
    """Devices in DAU rows, one each, or in rows of the live summary, ``dau`` each."""
    return F.coalesce(F.sum("dau" if "dau" in rows.columns else F.lit(1)), F.lit(0)).cast("bigint")


def dau_total(dau_rows: DataFrame, date: str) -> DataFrame:
    """One row: the date and its distinct devices (0 for a date without startups)."""
    day = parse_date(date)
    counted = dau_rows.where(F.col("log_date") == F.lit(day)).agg(_devices(dau_rows).alias("dau"))
    return counted.select(F.lit(day).cast("date").alias("log_date"), "dau")


def dau_by_hour(dau_rows: DataFrame, date: str) -> DataFrame:
    """Devices per first-seen hour on ``date``; hours without devices have no row."""
    day = parse_date(date)
    return (
        dau_rows.where(F.col("log_date") == F.lit(day))
        .groupBy("log_hour")
        .agg(_devices(dau_rows).alias("dau"))
    )


def hour_map(hourly: DataFrame, count_col: str) -> Column:
    """Aggregate expression collapsing ``(log_hour, count)`` rows into one sorted map."""
    entries = F.collect_list(F.struct(F.col("log_hour"), F.col(count_col).cast("bigint")))
    return F.map_from_entries(F.array_sort(entries))


def hour_count_map(dau_rows: DataFrame, date: str) -> DataFrame:
    """One row: the date and a map from each non-empty hour to its device count."""
    hourly = dau_by_hour(dau_rows, date)
    return hourly.agg(hour_map(hourly, "dau").alias("hours")).select(
        _day(date).alias("log_date"), "hours"
    )


def _two_day_hours(dau_rows: DataFrame, date: str) -> DataFrame:
    today, yesterday = parse_date(date), _yesterday(date)
    both = dau_rows.where(F.col("log_date").isin(today, yesterday))
    each = F.col("dau") if "dau" in dau_rows.columns else F.lit(1)
    return both.groupBy("log_hour").agg(
        F.sum(F.when(F.col("log_date") == F.lit(today), each)).cast("bigint").alias("today"),
        F.sum(F.when(F.col("log_date") == F.lit(yesterday), each)).cast("bigint").alias("yesterday"),
    )


def today_vs_yesterday(dau_rows: DataFrame, date: str) -> DataFrame:
    """Hourly counts of a date beside the previous calendar day's, in one scan.

    One row per hour holding a device on either day; a day without a device
    in the hour gives null.
    """
    return _two_day_hours(dau_rows, date)


def dashboard_hour_series(dau_rows: DataFrame, date: str) -> DataFrame:
    """Exactly 24 rows, ``00`` to ``23``: today's and yesterday's counts, empty hours 0.

    The sparse hourly counts (at most 24 rows) are gathered into two small
    hour maps by one global aggregation and read back along the fixed hour
    list, so no join is needed.
    """
    sparse = _two_day_hours(dau_rows, date)
    maps = sparse.agg(
        F.map_from_entries(F.collect_list(F.struct("log_hour", F.coalesce("today", F.lit(0))))).alias("t"),
        F.map_from_entries(F.collect_list(F.struct("log_hour", F.coalesce("yesterday", F.lit(0))))).alias("y"),
    )
    hours = maps.select("t", "y", F.explode(hour_labels()).alias("log_hour"))
    return hours.select(
        "log_hour",
        F.coalesce(F.try_element_at("t", F.col("log_hour")), F.lit(0)).cast("bigint").alias("today"),
        F.coalesce(F.try_element_at("y", F.col("log_hour")), F.lit(0)).cast("bigint").alias("yesterday"),
    )


def live_dashboard(summary: DataFrame) -> DataFrame:
    """Every day's devices in total and by hour, beside the calendar day before.

    Reads only the live summary, at most 24 rows a day.
    """
    daily = summary.groupBy("log_date").agg(_devices(summary).alias("dau"), hour_map(summary, "dau").alias("hours"))
    before = daily.select(
        F.date_add("log_date", 1).alias("log_date"),
        F.col("dau").alias("yesterday_dau"),
        F.col("hours").alias("yesterday_hours"),
    )
    none = F.create_map().cast("map<string,bigint>")
    return daily.join(before, "log_date", "left").select(
        "log_date",
        "dau",
        F.coalesce("yesterday_dau", F.lit(0)).cast("bigint").alias("yesterday_dau"),
        "hours",
        F.coalesce("yesterday_hours", none).alias("yesterday_hours"),
    )


def metric_cards(startup_rows: DataFrame, date: str) -> DataFrame:
    """Two rows ``(id, name, value)``: daily actives and new devices on ``date``.

    ``startup_rows`` needs ``mid`` and ``log_date`` and is read once, up to ``date``: a device's
    first date and whether it is active on ``date`` come from one aggregate. Both values are 0
    for a date without startups.
    """
    today = F.lit(parse_date(date))
    devices = startup_rows.where(F.col("log_date") <= today).groupBy("mid").agg(F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"))
    counts = devices.agg(F.count_if(F.col("last_date") == today).alias("dau"), F.count_if(F.col("first_date") == today).alias("new_mid"))
    cards = [F.struct(F.lit(id).alias("id"), F.lit(METRIC_NAMES[id]).alias("name"), F.col(id).alias("value")) for id in ("dau", "new_mid")]
    return counts.select(F.inline(F.array(*cards)))


def hours_report(hour_rows: DataFrame, date: str, metric_id: str) -> DataFrame:
    """One row ``(id, today, yesterday)`` with two sparse hour-to-count maps.

    ``hour_rows`` holds one row per counted device with ``log_date`` and
    ``log_hour``: DAU rows for ``dau``, first-ever startups for ``new_mid``.
    """
    if metric_id not in METRIC_NAMES:
        raise ValueError(f"unknown metric id: {metric_id!r}")
    sparse = _two_day_hours(hour_rows, date)
    today = F.filter(
        F.collect_list(F.struct("log_hour", "today")), lambda e: e["today"].isNotNull()
    )
    yesterday = F.filter(
        F.collect_list(F.struct("log_hour", "yesterday")), lambda e: e["yesterday"].isNotNull()
    )
    return sparse.agg(
        F.map_from_entries(F.array_sort(today)).alias("today"),
        F.map_from_entries(F.array_sort(yesterday)).alias("yesterday"),
    ).select(F.lit(metric_id).alias("id"), "today", "yesterday")


def cumulative_dau(dau_rows: DataFrame) -> DataFrame:
    """24 rows per date with a startup: first-seen devices per hour and the running total.

    The per-date hourly counts are gathered into one small map per date (at
    most 24 entries), expanded against the fixed hour list and summed with a
    running window partitioned by date.
    """
    hourly = dau_rows.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("n"))
    per_day = hourly.groupBy("log_date").agg(
        F.map_from_entries(F.collect_list(F.struct("log_hour", "n"))).alias("counts")
    )
    grid = per_day.select("log_date", "counts", F.explode(hour_labels()).alias("log_hour"))
    filled = grid.select(
        "log_date",
        "log_hour",
        F.coalesce(F.try_element_at("counts", F.col("log_hour")), F.lit(0)).cast("bigint").alias("dau"),
    )
    running = Window.partitionBy("log_date").orderBy("log_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return filled.withColumn("cumulative_dau", F.sum("dau").over(running).cast("bigint"))


def day_over_day(daily: DataFrame) -> DataFrame:
    """Percentage change of ``dau`` from the previous calendar day (not the previous row).

    ``daily`` has one row per date. Each date also hands its count on to the next one, so
    ``daily`` is read once; a missing previous day leaves ``prev_dau`` null.
    """
    none = F.lit(None).cast("bigint")
    dau = F.col("dau").cast("bigint")
    own = F.struct(F.col("log_date"), dau.alias("dau"), none.alias("prev_dau"))
    handed_on = F.struct(F.date_add("log_date", 1).alias("log_date"), none.alias("dau"), dau.alias("prev_dau"))
    joined = daily.select(F.inline(F.array(own, handed_on))).groupBy("log_date").agg(F.max("dau").alias("dau"), F.max("prev_dau").alias("prev_dau"))
    joined = joined.where(F.col("dau").isNotNull())
    change = F.try_divide(
        (F.col("dau") - F.col("prev_dau")).cast("double") * F.lit(100.0),
        F.when(F.col("prev_dau") != 0, F.col("prev_dau").cast("double")),
    )
    return joined.select("log_date", "dau", "prev_dau", change.alias("change_pct"))


def dau_by_dimension(dau_rows: DataFrame, dimensions: tuple[str, ...] = ("area", "os", "ch", "vs")) -> DataFrame:
    """Devices per ``(log_date, dimension, value)``; a null value is its own group."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    unpivoted = dau_rows.select("log_date", F.inline(pairs))
    return unpivoted.groupBy("log_date", "dimension", "value").agg(F.count(F.lit(1)).alias("devices"))


def province_devices(dau_rows: DataFrame, provinces: DataFrame, date: str) -> DataFrame:
    """Devices per province on ``date`` for the dashboard map, every province listed.

    A device counts in the area of its first startup that day. The log's area
    is the lower-case province name; an area that names no province, or no
    area at all, keeps its own row with a null province. Devices are counted
    per area first (a partial hash aggregation), so the full outer join with
    the province list only meets one row per area.
    """
    day = parse_date(date)
    per_area = (
        dau_rows.where(F.col("log_date") == F.lit(day))
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    names = provinces.select(
        F.col("id").alias("province_id"), F.col("name").alias("province_name"), F.lower("name").alias("_area")
    )
    joined = names.join(per_area, names["_area"] == per_area["area"], "full_outer")
    return joined.select(
        _day(date).alias("log_date"),
        "province_id",
        "province_name",
        F.coalesce(per_area["area"], names["_area"]).alias("area"),
        F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices"),
    )
