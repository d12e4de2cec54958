"""Calendar dates and hours of epoch-millisecond stamps.

All functions are independent of ``spark.sql.session.timeZone``: UTC values are
computed by integer arithmetic and other zones by an explicit offset shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _local_ms(ts_ms: Column, zone: str) -> Column:
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00", "UTC+0", "ETC/UTC"):
        return ts_ms
    shifted = F.from_utc_timestamp(F.timestamp_millis(ts_ms), zone)
    return F.unix_millis(shifted)


def date_of_ms(ts_ms: Column, zone: str = "UTC") -> Column:
    """The calendar date of an epoch-millisecond stamp in ``zone``."""
    local = _local_ms(ts_ms, zone)
    return F.date_from_unix_date(F.floor(local / F.lit(MS_PER_DAY)).cast("int"))


def hour_of_ms(ts_ms: Column, zone: str = "UTC") -> Column:
    """The two-digit hour (``"00"`` to ``"23"``) of an epoch-millisecond stamp in ``zone``."""
    local = _local_ms(ts_ms, zone)
    hour = F.pmod(F.floor(local / F.lit(MS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hour_start_utc(ts: Column) -> Column:
    """A TIMESTAMP truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def parse_utc_datetime(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def hour_labels() -> Column:
    """An array of the 24 two-digit hour labels ``"00"`` to ``"23"``."""
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))


def full_years(birthday: Column, on: Column) -> Column:
    """Whole years from ``birthday`` to ``on``; a 29 February birthday is reached on 1 March."""
    years = F.year(on) - F.year(birthday)
    not_yet = (F.month(on) < F.month(birthday)) | (
        (F.month(on) == F.month(birthday)) & (F.dayofmonth(on) < F.dayofmonth(birthday))
    )
    return (years - F.when(not_yet, 1).otherwise(0)).cast("int")
