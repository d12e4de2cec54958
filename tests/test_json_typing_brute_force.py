"""Startup parsing and reject reasons against Python's json module on generated logs.

The logs are random values built for the test, not real traffic.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream import schemas
from shopstream.operators import logs
from shopstream.schemas import STARTUP_FIELDS

_scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
)
_json = st.recursive(_scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)), max_leaves=5)
_keys = ["mid", "ts", "net", *STARTUP_FIELDS]
_obj = st.dictionaries(st.sampled_from(_keys), _json, max_size=8).map(json.dumps)
_good = st.fixed_dictionaries(
    {"mid": st.text(min_size=1, max_size=5), "ts": st.integers(0, 2**45)},
    optional={f: st.one_of(st.text(max_size=4), st.none(), st.integers()) for f in STARTUP_FIELDS},
).map(json.dumps)
_junk = st.one_of(st.none(), st.sampled_from(["", "null", "[1]", "{", '"x"', "5", '{"mid":"a","ts":1']), st.text(max_size=8))
_value = st.one_of(_good, _obj, _junk)


def expected(value):
    """(reason, fields) by the rules: object, non-empty string mid, integer ts."""
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict) or not value.lstrip(" \t\r\n").startswith("{"):
        return "not_object", None
    mid = obj.get("mid")
    if not isinstance(mid, str) or mid == "":
        return "no_mid", None
    ts = obj.get("ts")
    if not isinstance(ts, int) or isinstance(ts, bool):
        return "no_ts", None
    fields = tuple(obj.get(f) if isinstance(obj.get(f), str) else None for f in STARTUP_FIELDS)
    return None, (mid, ts, fields)


@settings(max_examples=4, deadline=None)
@given(st.lists(_value, min_size=100, max_size=200))
def test_parsing_matches_python_json(spark, values):
    rows = [("app_startup", 0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, schemas.LOG_RECORDS)
    classified = {r["kafka_offset"]: r for r in logs.classify_startups(records).collect()}
    for offset, value in enumerate(values):
        reason, fields = expected(value)
        row = classified[offset]
        assert row["reason"] == reason, value
        if fields is not None:
            assert (row["mid"], row["ts"], tuple(row[f] for f in STARTUP_FIELDS)) == fields, value
