"""Streaming daily active devices ("ledger mode").

Each micro-batch of startup-topic records is handled in ``foreachBatch``:

1. parse the records once into startups and rejects (cached for the batch);
2. print up to ten parsed startups as a preview, before deduplication;
3. quarantine unparsable records with their reason, under the batch's id;
4. keep each device's earliest startup per day within the batch;
5. append only the keys the DAU table does not hold yet -- the anti join reads
   just the partitions of the days in the batch -- tagging rows with the
   batch id;
6. optionally fold the rows this batch added into the live hourly summary;
7. optionally compact the day that has just closed (``compact_after_days``
   behind the newest day in the batch) into one file: a 3-second trigger
   otherwise leaves tens of thousands of small files per day. Compaction runs
   inside the single writer's batch, so no append can race the swap.

The first batch holding a key wins, as in an event-at-a-time pipeline; a
later, earlier-stamped record does not replace it. Every step is idempotent
for a replayed batch id, and the checkpoint makes restarts resume where the
last committed batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import new_run_dir
from shopstream.operators import dau, logs, reports
from shopstream.plans.activity import DAU_ROWS_SQL
from shopstream.plans.dau_table import compact_day, merge_batch, read_dau_table, read_summary
from shopstream.schemas import DAU_COLUMNS, DAU_LEDGER
from shopstream.sinks.tables import ensure_checkpoint_dir, overwrite_partitions, read_partitioned
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch

# Reference SQL: with one micro-batch the stream's table equals the batch DAU
# rows, and the summary counts them per hour beside the day's total.
LIVE_DAU_COUNTS_SQL = (
    DAU_ROWS_SQL
    + """
SELECT log_date, log_hour, count(*) AS dau,
       CAST(sum(count(*)) OVER (PARTITION BY log_date) AS BIGINT) AS day_total
FROM dau GROUP BY log_date, log_hour"""
)

LIVE_DASHBOARD_SQL = (
    DAU_ROWS_SQL
    + """, hourly AS (
    SELECT log_date, log_hour, count(*) AS n FROM dau GROUP BY ALL
), daily AS (
    SELECT log_date, CAST(sum(n) AS BIGINT) AS dau, map(list(log_hour ORDER BY log_hour), list(n ORDER BY log_hour)) AS hours
    FROM hourly GROUP BY log_date
)
SELECT t.log_date, t.dau, coalesce(y.dau, 0) AS yesterday_dau, t.hours, coalesce(y.hours, MAP {}) AS yesterday_hours
FROM daily t LEFT JOIN daily y ON y.log_date = t.log_date - 1"""
)

PREVIEW_ROWS = 10


def refresh_summary(spark: SparkSession, table_path: str, summary_path: str, days: tuple) -> None:
    """Recount the hours of the DAU table's days ``days[0]`` to ``days[1]`` into the summary.

    The summary always equals the table, whoever filled it and however often a batch
    is repeated. Only the hour column of the touched days is read, and a day's at most
    24 rows are replaced together.
    """
    table = read_partitioned(spark, table_path, DAU_LEDGER).where(F.col("log_date").between(*days) & F.col("mid").isNotNull())
    hours = table.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))
    total = F.sum("dau").over(Window.partitionBy("log_date")).cast("bigint").alias("day_total")
    overwrite_partitions(hours.select("log_hour", "dau", total, "log_date"), summary_path, ["log_date"])


def compact_closed_day(spark: SparkSession, table_path: str, newest: dt.date, lag_days: int) -> bool:
    """Compact the DAU table's day ``lag_days`` before ``newest`` when it has several files."""
    closed = newest - dt.timedelta(days=lag_days)
    try:
        files = spark.read.parquet(f"{table_path}/log_date={closed.isoformat()}").inputFiles()
    except AnalysisException:
        return False
    if len(files) <= 1:
        return False
    compact_day(spark, table_path, closed.isoformat())
    return True


def dau_batch_handler(
    table_path: str,
    rejects_path: str | None = None,
    summary_path: str | None = None,
    preview_path: str | None = None,
    preview_rows: int = PREVIEW_ROWS,
    compact_after_days: int | None = None,
):
    """The ``foreachBatch`` function of the DAU stream (see the module doc)."""

    compacted_for: set[dt.date] = set()

    def handle(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        classified = logs.classify_startups(records)
        # Only rejects are stored with their text.
        text = F.when(F.col("reason").isNotNull(), F.col("value"))
        classified = classified.withColumn("value", text).persist()
        parsed = logs.usable_startups(classified)
        try:
            preview = parsed.limit(preview_rows)
            preview.show(preview_rows, truncate=False)
            if preview_path:
                write_batch(preview, preview_path, batch_id)
            if rejects_path:
                write_batch(logs.rejected_startups(classified), rejects_path, batch_id)
            first = dau.first_per_device(parsed)
            merge_batch(spark, first, table_path, batch_id)
            if summary_path or compact_after_days:
                bounds = parsed.agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi")).first()
                if bounds is not None and bounds["lo"] is not None:
                    if summary_path:
                        refresh_summary(spark, table_path, summary_path, (bounds["lo"], bounds["hi"]))
                    # Once a day: late records do not make each batch rewrite a closed day.
                    if compact_after_days and bounds["hi"] not in compacted_for:
                        compacted_for.add(bounds["hi"])
                        compact_closed_day(spark, table_path, bounds["hi"], compact_after_days)
        finally:
            classified.unpersist()

    return handle


def start_dau_stream(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    summary_path: str | None = None,
    preview_path: str | None = None,
    trigger: dict | None = None,
    compact_after_days: int | None = None,
) -> StreamingQuery:
    """Start the DAU stream over a streaming DataFrame of landed topic records."""
    handler = dau_batch_handler(
        table_path, rejects_path, summary_path, preview_path, compact_after_days=compact_after_days
    )
    return start_batches(records, handler, checkpoint, trigger or AVAILABLE_NOW, name=None)


def _run(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None, **paths) -> dict:
    run = new_run_dir(spark, name)
    out = {"table": f"{run}/dau", "checkpoint": f"{run}/checkpoint", "rejects": f"{run}/rejects"}
    out.update({k: f"{run}/{k}" for k, v in paths.items() if v})
    records = stream_table(spark, tables_dir, "log_records", max_files_per_trigger)
    query = start_dau_stream(
        records,
        out["table"],
        out["checkpoint"],
        rejects_path=out["rejects"],
        summary_path=out.get("summary"),
        preview_path=out.get("preview"),
    )
    run_until_drained(query)
    return out


def dau_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the DAU stream over the landed topic until drained; return the DAU table."""
    out = _run(spark, tables_dir, "dau_stream", max_files_per_trigger)
    return read_dau_table(spark, out["table"]).select(*DAU_COLUMNS)


def live_dau_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the DAU stream with its live summary; return ``(log_date, log_hour, dau, day_total)``."""
    out = _run(spark, tables_dir, "live_dau_counts", max_files_per_trigger, summary=True)
    return read_summary(spark, out["summary"])


def live_dashboard(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the DAU stream with its live summary; return each day's totals and hours from the summary alone."""
    out = _run(spark, tables_dir, "live_dashboard", max_files_per_trigger, summary=True)
    return reports.live_dashboard(read_summary(spark, out["summary"]))


def stream_preview(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the DAU stream and return what it printed: up to ten parsed startups per batch."""
    out = _run(spark, tables_dir, "stream_preview", max_files_per_trigger, preview=True)
    return spark.read.parquet(out["preview"]).drop("stream_id")
