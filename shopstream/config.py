"""Session-level settings shared by the jobs.

Jobs that write (the DAU table, archives, stream checkpoints) place their output
under a work root. The root comes from the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for checkpoints, so that every executor sees
the same files. Callers may always pass an explicit folder instead.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession

# Defaults of the dashboard and reports.
DEFAULT_REPORT_DATE = "2026-03-02"
DEFAULT_SALE_DATE = "2026-02-14"
DEFAULT_CUT = "2026-03-08 00:00:00"
DEFAULT_ZONE = "UTC"

STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"
SUBSCRIBED_DATABASE = "shop"
ORDER_TABLE = "order_info"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, unique folder for one run of a job (never reused, never cleared)."""
    root = (base or work_root(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/shopstream/{name}-{stamp}-{uuid.uuid4().hex[:10]}"


def parse_date(value: str) -> _dt.date:
    """Validate a report date given as ``yyyy-MM-dd``; anything else is an error."""
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"not a yyyy-MM-dd date: {value!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"not a yyyy-MM-dd date: {value!r}") from exc


def parse_instant(value: str) -> _dt.datetime:
    """Parse a UTC instant such as ``2026-03-08 00:00`` or ``2026-03-08T00:00:00``."""
    text = value.strip().replace("T", " ").rstrip("Z")
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    return parsed.astimezone(_dt.timezone.utc)
