"""The collector's data work: decode request bodies, stamp arrival time, route by type.

A request body is form-encoded with the log in its ``logString`` field. The
collector overwrites the log's ``ts`` with the arrival time (the client's clock
is never trusted), archives every log, and sends ``type == "startup"`` logs to
the startup topic and everything else to the event topic. All of it is
stateless and runs map-side in one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.config import EVENT_TOPIC, STARTUP_TOPIC
from shopstream.functions.forms import decode_form_value, has_field, raw_field
from shopstream.functions.json import json_string, parse_object, set_key
from shopstream.functions.time import date_of_ms, hour_of_ms
from shopstream.schemas import STARTUP_FIELDS

PAYLOAD_FIELD = "logString"


def decode_requests(requests: DataFrame) -> DataFrame:
    """One row per request: the decoded payload text or the reason it could not be decoded.

    ``reject_reason`` is ``no_field`` without a ``logString`` field (empty bodies
    included) and ``bad_escape`` for a malformed escape or non-UTF-8 bytes.
    """
    present = has_field(F.col("body"), PAYLOAD_FIELD)
    decoded = decode_form_value(raw_field(F.col("body"), PAYLOAD_FIELD))
    return requests.select(
        "request_id",
        "arrival_ms",
        F.when(present, decoded).alias("payload"),
        F.when(~present, F.lit("no_field")).when(decoded.isNull(), F.lit("bad_escape")).alias("reject_reason"),
    )


def _checked(requests: DataFrame, keep) -> DataFrame:
    """Decoded requests with their parsed object ``_obj``, keeping the rows ``keep`` accepts.

    Decoding and parsing happen once per request: the row is built as one
    struct and filtered inside a one-row generator, which the optimizer cannot
    push below the projection (a plain ``where`` would decode and parse twice).
    """
    decoded = decode_requests(requests)
    row = F.struct(
        "request_id", "arrival_ms", "payload", "reject_reason", parse_object(F.col("payload")).alias("_obj")
    )
    return decoded.select(F.inline(F.filter(F.array(row), keep)))


def request_reject_reason() -> Column:
    """Reason a decoded request is not a log: the decode reason, else ``not_object``."""
    return F.coalesce(F.col("reject_reason"), F.when(F.col("_obj").isNull(), F.lit("not_object")))


def accepted_logs(requests: DataFrame) -> DataFrame:
    """Requests whose payload decodes to a JSON object, with the parsed object ``_obj``."""
    return _checked(requests, lambda r: r["_obj"].isNotNull())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that carry no usable log, with the reason (kept apart, never dropped silently)."""
    checked = _checked(requests, lambda r: r["_obj"].isNull())
    return checked.select("request_id", "arrival_ms", "payload", request_reject_reason().alias("reason"))


def stamp(accepted: DataFrame) -> DataFrame:
    """Sets each log's ``ts`` to its arrival time, keeping every other key and value."""
    return accepted.withColumn("value", set_key(F.col("_obj"), "ts", F.col("arrival_ms")))


def route_topic() -> Column:
    """``app_startup`` when the log's ``type`` is exactly the JSON string ``startup``.

    Any other value (other case, spaces, non-strings, null, missing) routes to
    ``app_event``; the comparison is null-safe so nothing is lost.
    """
    is_startup = json_string(F.col("_obj"), "type").eqNullSafe(F.lit("startup"))
    return F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def ingest(requests: DataFrame) -> DataFrame:
    """The collector end to end: ``(request_id, topic, log_date, value)`` per accepted log.

    ``log_date`` is the UTC date of arrival; archive and topic copies share
    ``value``, so they carry the same ``ts``.
    """
    stamped = stamp(accepted_logs(requests))
    return stamped.select(
        "request_id",
        route_topic().alias("topic"),
        date_of_ms(F.col("arrival_ms")).alias("log_date"),
        "value",
    )


def archived_startups(requests: DataFrame) -> DataFrame:
    """Startup logs of the collector stream, typed like the startup topic.

    A startup is an accepted log whose ``type`` is exactly ``startup`` and whose
    ``mid`` is a non-empty JSON string; ``ts`` is the arrival time, and the
    request id breaks ties between startups of one millisecond.
    """
    accepted = accepted_logs(requests)
    obj = F.col("_obj")
    typed = accepted.select(
        "request_id",
        json_string(obj, "mid").alias("mid"),
        *[json_string(obj, f).alias(f) for f in STARTUP_FIELDS],
        F.col("arrival_ms").alias("ts"),
    )
    return typed.where((F.col("type") == "startup") & (F.col("mid") != "")).select(
        "*",
        date_of_ms(F.col("ts")).alias("log_date"),
        hour_of_ms(F.col("ts")).alias("log_hour"),
    )
