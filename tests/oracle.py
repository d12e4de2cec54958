"""Run reference SQL in DuckDB and compare it with a Spark result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = [
    "log_records",
    "log_requests",
    "change_entries",
    "order_info",
    "order_detail",
    "user_info",
    "sku_info",
    "base_province",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if json_text and isinstance(value, str):
        try:
            return _norm(json.loads(value))
        except ValueError:
            return value
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        # DuckDB returns a MAP as a dict or as a list of {key, value}
        if value and all(isinstance(x, dict) and set(x) == {"key", "value"} for x in value):
            return tuple(sorted((str(x["key"]), _norm(x["value"])) for x in value))
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def spark_rows(df, json_cols=()) -> Counter:
    cols = df.columns
    out = Counter()
    for row in df.collect():
        out[tuple(_norm(row[c], c in json_cols) for c in cols)] += 1
    return out


def duck_rows(con, sql: str, columns: list[str], json_cols=()) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(_map(rec[c]), c in json_cols) for c in columns)] += 1
    return out


def _map(value):
    # DuckDB MAPs come back as {"key": [...], "value": [...]} in some versions
    if isinstance(value, dict) and set(value) == {"key", "value"} and isinstance(value["key"], list):
        return dict(zip(value["key"], value["value"]))
    return value


def assert_same(spark_df, con, sql: str, json_cols=()) -> None:
    got = spark_rows(spark_df, json_cols)
    want = duck_rows(con, sql, spark_df.columns, json_cols)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"spark {sum(got.values())} rows vs sql {sum(want.values())} rows;\n"
            f"only in sql: {missing}\nonly in spark: {extra}"
        )
