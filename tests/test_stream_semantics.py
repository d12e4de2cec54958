"""Multi-batch behaviour of the streams on small hand-built landings.

Each batch is one Parquet file in a landing folder, streamed one file per
trigger, so the micro-batch boundaries are exactly the ones written here.
The device ids and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream.plans.dau_table import read_dau_table
from shopstream.sources.tables import stream_folder
from shopstream.streaming import dau as sdau
from shopstream.streaming import new_devices, watermarked
from shopstream.streaming.common import run_until_drained

UTC = dt.timezone.utc
_offset = iter(range(1_000_000))


def _ms(day: int, hhmm: str) -> int:
    h, m = (int(x) for x in hhmm.split(":"))
    return int(dt.datetime(2024, 1, day, h, m, tzinfo=UTC).timestamp() * 1000)


def _record(mid: str, day: int, hhmm: str) -> dict:
    ts = _ms(day, hhmm)
    value = {"type": "startup", "mid": mid, "uid": "1", "os": "ios", "ts": ts}
    return {
        "topic": "app_startup",
        "kafka_partition": 0,
        "kafka_offset": next(_offset),
        "broker_ts": dt.datetime.fromtimestamp(ts / 1000, UTC),
        "value": json.dumps(value),
    }


def _land(folder: str, index: int, rows: list[tuple[str, int, str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    records = [_record(*r) for r in rows]
    schema = pa.schema(
        [
            ("topic", pa.string()),
            ("kafka_partition", pa.int32()),
            ("kafka_offset", pa.int64()),
            ("broker_ts", pa.timestamp("us", tz="UTC")),
            ("value", pa.string()),
        ]
    )
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(records, schema=schema), path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


# Batches of (device, day of January 2024, UTC time).
BATCHES = [
    [("a", 1, "10:05"), ("a", 1, "09:30"), ("b", 1, "10:00")],
    [("a", 1, "08:45"), ("c", 1, "11:00")],
    [("d", 1, "23:59"), ("d", 2, "00:01")],
    [("a", 2, "00:10"), ("b", 1, "23:58")],
    [("e", 5, "12:00")],
    [("e", 5, "13:00")],
    [("f", 1, "07:00"), ("g", 5, "14:00")],
]

LEDGER_RESULT = {
    ("a", "2024-01-01", "09"),
    ("b", "2024-01-01", "10"),
    ("c", "2024-01-01", "11"),
    ("d", "2024-01-01", "23"),
    ("d", "2024-01-02", "00"),
    ("a", "2024-01-02", "00"),
    ("e", "2024-01-05", "12"),
    ("f", "2024-01-01", "07"),
    ("g", "2024-01-05", "14"),
}


def _keys(df) -> set:
    return {(r["mid"], r["log_date"].isoformat(), r["log_hour"]) for r in df.collect()}


def _run_dau(spark, landing: str, run: str, summary: bool = False) -> None:
    records = stream_folder(spark, landing, "log_records", max_files_per_trigger=1)
    query = sdau.start_dau_stream(
        records,
        f"{run}/dau",
        f"{run}/checkpoint",
        rejects_path=f"{run}/rejects",
        summary_path=f"{run}/summary" if summary else None,
    )
    run_until_drained(query)


def test_first_batch_wins_across_batches_and_midnight(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    for i, rows in enumerate(BATCHES):
        _land(landing, i, rows)
    _run_dau(spark, landing, run, summary=True)
    table = read_dau_table(spark, f"{run}/dau")
    assert _keys(table) == LEDGER_RESULT
    summary = {(r["log_date"].isoformat(), r["log_hour"]): (r["dau"], r["day_total"]) for r in sdau.read_summary(spark, f"{run}/summary").collect()}
    assert summary[("2024-01-01", "09")] == (1, 5)
    assert sum(v[0] for k, v in summary.items() if k[0] == "2024-01-01") == 5
    assert summary[("2024-01-05", "12")] == (1, 2)


def test_restart_from_checkpoint_adds_nothing_twice(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    for i, rows in enumerate(BATCHES[:3]):
        _land(landing, i, rows)
    _run_dau(spark, landing, run, summary=True)
    for i, rows in enumerate(BATCHES[3:], start=3):
        _land(landing, i, rows)
    _run_dau(spark, landing, run, summary=True)
    _run_dau(spark, landing, run, summary=True)
    table = read_dau_table(spark, f"{run}/dau")
    assert table.count() == len(LEDGER_RESULT)
    assert _keys(table) == LEDGER_RESULT
    day_one = [r for r in sdau.read_summary(spark, f"{run}/summary").collect() if r["log_date"].isoformat() == "2024-01-01"]
    assert sum(r["dau"] for r in day_one) == 5 and {r["day_total"] for r in day_one} == {5}


def test_replaying_a_batch_id_changes_nothing(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land(landing, 0, BATCHES[0])
    batch = spark.read.parquet(landing)
    table, summary = f"{scratch_dir}/dau", f"{scratch_dir}/summary"
    handler = sdau.dau_batch_handler(table, None, summary)
    handler(batch, 0)
    handler(batch, 0)
    assert read_dau_table(spark, table).count() == 2
    assert sum(r["dau"] for r in sdau.read_summary(spark, summary).collect()) == 2


def test_device_returning_late_in_the_day_counts_once(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    for i, row in enumerate([("a", 1, "01:00"), ("b", 1, "10:00"), ("c", 1, "11:00"), ("a", 1, "20:00")]):
        _land(landing, i, [row])
    _run_dau(spark, landing, run)
    assert _keys(read_dau_table(spark, f"{run}/dau")) == {
        ("a", "2024-01-01", "01"),
        ("b", "2024-01-01", "10"),
        ("c", "2024-01-01", "11"),
    }


def test_state_store_mode_moves_earlier_rows_and_drops_late_days(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    for i, rows in enumerate(BATCHES):
        _land(landing, i, rows)
    records = stream_folder(spark, landing, "log_records", max_files_per_trigger=1)
    run_until_drained(watermarked.start_watermarked(records, f"{run}/dau", f"{run}/checkpoint"))
    got = _keys(watermarked.read_latest(spark, f"{run}/dau"))
    expected = (LEDGER_RESULT - {("a", "2024-01-01", "09"), ("f", "2024-01-01", "07")}) | {("a", "2024-01-01", "08")}
    assert got == expected


def test_new_devices_stream_moves_a_device_to_an_earlier_late_date(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    _land(landing, 0, [("x", 5, "10:00"), ("y", 5, "11:00")])
    _land(landing, 1, [("x", 3, "09:00"), ("y", 6, "09:00")])
    records = stream_folder(spark, landing, "log_records", max_files_per_trigger=1)
    run_until_drained(new_devices.start_new_devices(records, f"{run}/changes", f"{run}/checkpoint"))
    counts = {r["log_date"].isoformat(): r["new_devices"] for r in new_devices.read_new_devices(spark, f"{run}/changes").collect()}
    assert counts == {"2024-01-03": 1, "2024-01-05": 1}


def test_new_devices_are_combined_in_arrow_and_share_the_frames_of_a_day():
    days = [dt.date(2024, 1, d) for d in (5, 3, 4, 3)]
    batch = pa.RecordBatch.from_arrays([pa.array(["x", "x", "X", " x"]), pa.array(days)], ["mid", "log_date"])
    combined = [tuple(r.values()) for b in new_devices.earliest_per_device([batch, batch[:0]]) for r in b.to_pylist()]
    assert sorted(combined) == [(" x", days[1]), ("X", days[2]), ("x", days[1])]

    def changes(dates: list, known: dt.date | None = None) -> list:
        state = SimpleNamespace(exists=known is not None, get=(known,), update=lambda value: None)
        return list(new_devices.first_date_changes(("x",), iter([pd.DataFrame({"log_date": d}) for d in dates]), state))

    (first,), (second,) = changes([days[:1], days[1:3]]), changes([[days[1]]])
    assert first is second and first.values.tolist() == [[days[1], 1]]
    assert changes([[]]) == changes([days], known=days[1]) == []
    assert changes([days], known=days[0])[0].values.tolist() == [[days[0], -1], [days[1], 1]]


def test_new_devices_count_once_through_late_repeated_and_unusable_records(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    batches = [[("x", 5, "10:00"), ("x", 5, "10:00"), ("X", 5, "11:00"), ("", 1, "01:00")], [("x", 4, "09:00"), ("y", 6, "09:00")], [("x", 2, "09:00"), ("X", 7, "09:00")]]
    for i, rows in enumerate(batches):
        _land(landing, i, rows)
        # Started anew for every file, it goes on where it stopped.
        records = stream_folder(spark, landing, "log_records")
        run_until_drained(new_devices.start_new_devices(records, f"{run}/changes", f"{run}/checkpoint"))
    counts = {r["log_date"].day: r["new_devices"] for r in new_devices.read_new_devices(spark, f"{run}/changes").collect()}
    assert counts == {2: 1, 5: 1, 6: 1}


def test_closed_days_are_compacted_without_changing_rows(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    batches = [
        [("a", 1, "01:00"), ("b", 1, "02:00")],
        [("c", 1, "03:00"), ("d", 1, "04:00")],
        [("e", 1, "05:00"), ("a", 2, "01:00")],
        [("f", 2, "06:00"), ("g", 3, "07:00")],
    ]
    for i, rows in enumerate(batches):
        _land(landing, i, rows)
    records = stream_folder(spark, landing, "log_records", max_files_per_trigger=1)
    query = sdau.start_dau_stream(records, f"{run}/dau", f"{run}/checkpoint", compact_after_days=1)
    run_until_drained(query)
    assert len(glob.glob(f"{run}/dau/log_date=2024-01-01/*.parquet")) == 1
    assert len(glob.glob(f"{run}/dau/log_date=2024-01-02/*.parquet")) == 1
    assert len(_keys(read_dau_table(spark, f"{run}/dau"))) == 8


def _event_file(folder: str, index: int, rows: list[tuple[int, int, str, str, str]]) -> None:
    """rows: (partition, offset, device, action, 'day hh:mm'); made up for the test."""
    os.makedirs(folder, exist_ok=True)
    records = []
    for part, offset, mid, evid, when in rows:
        day, hhmm = when.split(" ")
        ts = _ms(int(day), hhmm)
        value = {"type": "event", "mid": mid, "evid": evid, "ts": ts}
        records.append({"topic": "app_event", "kafka_partition": part, "kafka_offset": offset,
                        "broker_ts": dt.datetime.fromtimestamp(ts / 1000, UTC), "value": json.dumps(value)})
    schema = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("broker_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(records, schema=schema), path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def test_event_counts_are_exact_across_redeliveries_late_events_and_replays(spark, scratch_dir):
    from shopstream.streaming import events

    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    _event_file(landing, 0, [(0, 1, "a", "cart", "1 10:05"), (0, 2, "b", "cart", "1 10:20"), (0, 3, "a", "cart", "1 10:30")])
    _event_file(landing, 1, [(0, 2, "b", "cart", "1 10:20"), (0, 4, "c", "cart", "1 10:40"), (1, 1, "a", "click", "1 11:00")])
    _event_file(landing, 2, [(1, 2, "d", "cart", "1 10:50"), (1, 3, "a", "cart", "1 10:55")])
    records = stream_folder(spark, landing, "log_records", max_files_per_trigger=1)
    run_until_drained(events.start_event_counts(records, f"{run}/ledger", f"{run}/increments", f"{run}/checkpoint"))
    got = {(r["window_start"].hour, r["evid"]): (r["events"], r["devices"]) for r in events.read_hourly_counts(spark, f"{run}/increments").collect()}
    assert got == {(10, "cart"): (6, 4), (11, "click"): (1, 1)}
    handler = events.event_batch_handler(f"{run}/ledger/records", f"{run}/ledger/triples", f"{run}/increments")
    handler(spark.read.parquet(f"{landing}/batch-002.parquet"), 2)
    again = {(r["window_start"].hour, r["evid"]): (r["events"], r["devices"]) for r in events.read_hourly_counts(spark, f"{run}/increments").collect()}
    assert again == got


def test_a_late_event_renews_the_counts_of_its_hour_alone(spark, scratch_dir):
    from shopstream.streaming import events

    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    handler = events.event_batch_handler(f"{run}/records", f"{run}/triples", f"{run}/counts")
    _event_file(landing, 0, [(0, i, "a", "cart", f"1 {i:02}:05") for i in range(24)])
    _event_file(landing, 1, [(1, 1, "b", "cart", "1 07:50")])
    handler(spark.read.parquet(f"{landing}/batch-000.parquet"), 0)
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(f"{run}/counts") for name in names if name.endswith(".parquet")}
    before = files()
    handler(spark.read.parquet(f"{landing}/batch-001.parquet"), 1)
    assert len(before) == 24 and len(before - files()) == 1
    counts = {r["window_start"].hour: (r["events"], r["devices"]) for r in events.read_hourly_counts(spark, f"{run}/counts").collect()}
    assert counts == {hour: (2, 2) if hour == 7 else (1, 1) for hour in range(24)}


@pytest.mark.parametrize("folder", [True, False], ids=["folder", "file"])
def test_a_table_is_streamed_whether_it_is_a_folder_or_a_file(spark, scratch_dir, folder):
    from shopstream.sources.tables import read_table, stream_table

    # A neighbour whose name begins alike must stay out.
    _event_file(f"{scratch_dir}/log_records_old.parquet", 0, [(9, 9, "z", "cart", "1 10:05")])
    _event_file(f"{scratch_dir}/parts", 0, [(0, 1, "a", "cart", "1 10:05")])
    target = f"{scratch_dir}/log_records.parquet"
    os.rename(f"{scratch_dir}/parts" if folder else f"{scratch_dir}/parts/batch-000.parquet", target)

    def drain() -> int:
        rows = stream_table(spark, scratch_dir, "log_records", max_files_per_trigger=1)
        sink = rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True)
        run_until_drained(sink.start(f"{scratch_dir}/out"))
        return spark.read.parquet(f"{scratch_dir}/out").count()

    assert drain() == read_table(spark, scratch_dir, "log_records").count() == 1
    if folder:
        _event_file(target, 1, [(0, 2, "a", "cart", "1 10:06"), (0, 3, "a", "cart", "1 10:07")])
        assert drain() == 3
