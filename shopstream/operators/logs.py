"""From landed topic records to typed startup and event rows.

The topics are landed at least once, so a record can appear twice, identical.
A record is identified by ``(topic, kafka_partition, kafka_offset)``. Queries
whose result is a minimum or a distinct count are unaffected by repeats and skip
the deduplication shuffle; per-record outputs and counts deduplicate. Since
copies are identical, a whole-row ``distinct`` of the typed columns removes
them; it plans as a hash aggregation, with no sort.

Each record's JSON is parsed once, map-side, before any shuffle, so only the
few typed columns travel through an exchange.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.config import EVENT_TOPIC, STARTUP_TOPIC
from shopstream.functions.json import json_integer, json_string, parse_object
from shopstream.functions.time import date_of_ms, hour_of_ms
from shopstream.schemas import STARTUP_FIELDS

EVENT_FIELDS = ["type", "uid", "os", "appid", "area", "evid"]

Field = tuple[str, Callable[[Column], Column]]


def read_topics(records: DataFrame, topics: list[str] | tuple[str, ...] | set[str]) -> DataFrame:
    """Records of the given topics, each ``(topic, kafka_partition, kafka_offset)`` once."""
    wanted = sorted(set(topics))
    return records.where(F.col("topic").isin(wanted)).distinct()


def _parse_once(records: DataFrame, carry: list[str], fields: list[Field], keep: Callable[[Column], Column]) -> DataFrame:
    """Parse each record's JSON once, derive ``fields`` from it, keep the rows ``keep`` accepts.

    ``fields`` pairs an output name with a function of the parsed object. The
    derived row is built as one struct and filtered inside a one-row
    generator, so the test reads the already-derived values: a plain ``where``
    would be pushed by the optimizer below the projection, parsing every
    record a second time.
    """
    parsed = records.select(*carry, parse_object(F.col("value")).alias("_obj"))
    obj = F.col("_obj")
    row = F.struct(*[F.col(c) for c in carry], *[fn(obj).alias(name) for name, fn in fields])
    return parsed.select(F.inline(F.filter(F.array(row), keep)))


def _string(key: str) -> Field:
    return key, lambda o: json_string(o, key)


def _integer(key: str, sql_type: str = "bigint") -> Field:
    return key, lambda o: json_integer(o, key, sql_type)


# Milliseconds of the years 1 to 9999; stamps in other units fall outside.
STAMP_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _stamp(key: str) -> Field:
    """An integer that is a date in milliseconds, else null."""

    def read(obj: Column) -> Column:
        value = json_integer(obj, key)
        return F.when(value.between(*STAMP_RANGE), value)

    return key, read


# Every usable log is a JSON object with a non-empty string mid and an integer ts.
REQUIRED: list[Field] = [("_is_object", lambda o: o.isNotNull()), _string("mid"), _stamp("ts")]


def _usable(r: Column) -> Column:
    return r["_is_object"] & (r["mid"] != "") & r["ts"].isNotNull()


def reject_reason(r: Column) -> Column:
    """Why a record is not a usable log: ``not_object``, ``no_mid`` or ``no_ts`` (else null)."""
    return (
        F.when(~r["_is_object"], F.lit("not_object"))
        .when(r["mid"].isNull() | (r["mid"] == ""), F.lit("no_mid"))
        .when(r["ts"].isNull(), F.lit("no_ts"))
    )


def startups(
    records: DataFrame,
    zone: str = "UTC",
    distinct: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Typed startup rows of the startup topic.

    A startup is a record whose value is a JSON object with a non-empty string
    ``mid`` and an integer ``ts``; other records are left out (see
    :func:`startup_rejects`). ``log_date`` and ``log_hour`` are the date and
    two-digit hour of ``ts`` in ``zone``. ``distinct`` keeps each record once;
    minimum and distinct-count queries pass ``False`` to skip that shuffle.
    ``extra`` names record columns to carry along (e.g. ``broker_ts``).
    """
    carry = ["kafka_partition", "kafka_offset", *extra]
    fields = REQUIRED + [_string(f) for f in STARTUP_FIELDS]
    rows = _parse_once(records.where(F.col("topic") == STARTUP_TOPIC), carry, fields, _usable)
    rows = rows.select(
        *carry,
        "mid",
        *STARTUP_FIELDS,
        "ts",
        date_of_ms(F.col("ts"), zone).alias("log_date"),
        hour_of_ms(F.col("ts"), zone).alias("log_hour"),
    )
    return rows.distinct() if distinct else rows


def classify_startups(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every startup-topic record parsed once: typed fields plus ``reason`` (null when usable).

    For callers that need both the startups and the rejects of the same
    records (a streaming micro-batch): cache this and split it with
    :func:`usable_startups` and :func:`rejected_startups`.
    """
    carry = ["kafka_partition", "kafka_offset", "value"]
    fields = REQUIRED + [_string(f) for f in STARTUP_FIELDS]
    rows = _parse_once(records.where(F.col("topic") == STARTUP_TOPIC), carry, fields, lambda r: F.lit(True))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("mid").isNull() | (F.col("mid") == ""), F.lit("no_mid"))
        .when(F.col("ts").isNull(), F.lit("no_ts"))
    )
    return rows.select(
        *carry,
        "mid",
        *STARTUP_FIELDS,
        "ts",
        date_of_ms(F.col("ts"), zone).alias("log_date"),
        hour_of_ms(F.col("ts"), zone).alias("log_hour"),
        reason.alias("reason"),
    )


def usable_startups(classified: DataFrame) -> DataFrame:
    """The startups of :func:`classify_startups` output (same columns as :func:`startups`)."""
    return classified.where(F.col("reason").isNull()).drop("value", "reason")


def rejected_startups(classified: DataFrame) -> DataFrame:
    """The rejects of :func:`classify_startups` output, each record once."""
    bad = classified.where(F.col("reason").isNotNull())
    return bad.select("kafka_partition", "kafka_offset", "value", "reason").distinct()


def startup_rejects(records: DataFrame) -> DataFrame:
    """Startup-topic records that cannot become startup rows, with the reason.

    Parsed startups and rejects partition the distinct startup records.
    """
    carry = ["kafka_partition", "kafka_offset", "value"]
    rows = _parse_once(
        records.where(F.col("topic") == STARTUP_TOPIC), carry, REQUIRED, lambda r: reject_reason(r).isNotNull()
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("mid").isNull() | (F.col("mid") == ""), F.lit("no_mid"))
        .otherwise(F.lit("no_ts"))
    )
    return rows.select(*carry, reason.alias("reason")).distinct()


def events(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed behaviour events of the event topic, whatever their ``type`` field says."""
    carry = ["kafka_partition", "kafka_offset"]
    fields = REQUIRED + [_string(f) for f in EVENT_FIELDS] + [
        _integer("pgid", "int"),
        _integer("npgid", "int"),
        _integer("itemid", "bigint"),
    ]
    rows = _parse_once(records.where(F.col("topic") == EVENT_TOPIC), carry, fields, _usable)
    rows = rows.select(*carry, "type", "mid", *[f for f in EVENT_FIELDS if f != "type"], "pgid", "npgid", "itemid", "ts")
    return rows.distinct() if distinct else rows


def item_actions(records: DataFrame) -> DataFrame:
    """What users do with items: every event that names a user, an item and an integer ``ts``.

    Repeats of a record are kept; they carry the same coordinates.
    """
    carry = ["kafka_partition", "kafka_offset"]
    fields = [_string("mid"), _string("uid"), _string("evid"), _integer("itemid"), _integer("ts")]
    keep = lambda r: (r["mid"] != "") & r["uid"].isNotNull() & r["itemid"].isNotNull() & r["ts"].isNotNull()
    return _parse_once(records.where(F.col("topic") == EVENT_TOPIC), carry, fields, keep)


def device_logs(records: DataFrame) -> DataFrame:
    """Startups and events together, each record once: topic, coordinates, ``mid``, ``ts`` and ``itemid``."""
    carry = ["topic", "kafka_partition", "kafka_offset"]
    wanted = records.where(F.col("topic").isin(STARTUP_TOPIC, EVENT_TOPIC))
    rows = _parse_once(wanted, carry, [*REQUIRED, _integer("itemid")], _usable)
    return rows.drop("_is_object").distinct()


def derive_date_hour(startup_rows: DataFrame, zone: str) -> DataFrame:
    """Date and two-digit hour of each startup's ``ts`` in ``zone`` (e.g. ``UTC+8``)."""
    return startup_rows.select(
        "kafka_partition",
        "kafka_offset",
        "ts",
        date_of_ms(F.col("ts"), zone).alias("log_date"),
        hour_of_ms(F.col("ts"), zone).alias("log_hour"),
    )
