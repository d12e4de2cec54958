"""Order copies, coupon alerts, buying paths and landing gaps, against reference SQL and brute force.

All ids, names and times in the hand-built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import cdc, landing, shopping
from shopstream.plans import shopping as jobs
from shopstream.sinks.latest import merge_changes
from shopstream.sources.tables import stream_folder
from shopstream.streaming import coupons, order_history, orders
from shopstream.streaming.common import run_until_drained
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 5, tzinfo=UTC)


@pytest.mark.parametrize(
    "job,sql",
    [
        (orders.order_table_mirror, orders.ORDER_TABLE_MIRROR_SQL),
        (order_history.order_history, order_history.ORDER_HISTORY_SQL),
        (coupons.coupon_abuse_alerts, coupons.COUPON_ABUSE_ALERTS_SQL),
        (jobs.purchase_attribution, jobs.PURCHASE_ATTRIBUTION_SQL),
        (jobs.purchase_funnel, jobs.PURCHASE_FUNNEL_SQL),
        (jobs.landing_gaps, jobs.LANDING_GAPS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


_ages = itertools.count()


def land(spark, folder: str, rows: list[tuple], schema) -> None:
    """Add one file to a landing folder, newer than those before it."""
    part = f"{folder}-parts/{next(_ages)}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{next(_ages):06d}.parquet"
    os.rename(f"{part}/{name}", target)
    stamp = time.time() - 10_000 + next(_ages)
    os.utime(target, (stamp, stamp))


def image(values: dict | None):
    return None if values is None else [(name, value or "", value is None, name == "id", False, "text") for name, value in values.items()]


def entry(offset: int, kind: str, changes: list[tuple], file: str = "log.1", **other):
    row = dict(log_file=file, log_offset=offset, execute_time=DAY, entry_type="ROWDATA", schema_name="shop", table_name="order_info", event_type=kind, decode_error=None)
    row["row_changes"] = [(image(before), image(after)) for before, after in changes]
    row |= other
    return tuple(row[name] for name in schemas.TABLES["change_entries"].names)


def plain_mirror(entries: list[tuple]) -> dict:
    """Apply entries one after another, as a database would."""
    names = schemas.TABLES["change_entries"].names
    table: dict[int, tuple] = {}
    read = lambda columns: {c[0]: None if c[2] else c[1] for c in columns or []}
    number = lambda text: int(text) if text and text.lstrip("-").isdigit() else None
    for row in sorted({(e[0], e[1]): dict(zip(names, e, strict=True)) for e in entries}.values(), key=lambda r: (r["log_file"], r["log_offset"])):
        if row["decode_error"] or row["table_name"] != "order_info":
            continue
        for before, after in row["row_changes"]:
            table.pop(number(read(before).get("id")), None)
            new = read(after)
            if number(new.get("id")) is not None:
                table[number(new["id"])] = (new.get("order_status"), row["log_file"], row["log_offset"])
    return table


def test_orders_stay_right_with_late_repeated_and_replayed_entries(spark, scratch_dir):
    draw = random.Random(1)
    state = lambda i: {"id": str(i), "order_status": str(draw.randint(1001, 1005)), "total_amount": "1.50"}
    entries = [
        entry(1, "INSERT", [(None, {"id": "x"}), (None, None), (None, {"order_status": "1"})]),
        entry(2, "INSERT", [(None, state(1))], decode_error="broken"),
        entry(3, "INSERT", [(None, state(2))], table_name="user_info"),
    ]
    for offset in range(4, 160):
        kind, i = draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), draw.randint(1, 12)
        moved = state(i if draw.random() < 0.8 else draw.randint(1, 12))
        rows = [(None if kind == "INSERT" else {"id": str(i)}, None if kind == "DELETE" else moved)] * draw.randint(1, 2)
        entries.append(entry(offset, kind, rows, file=f"log.{1 + offset // 60}"))
    shuffled = [*entries, *draw.sample(entries, 30)]
    draw.shuffle(shuffled)
    folder, path = f"{scratch_dir}/feed", f"{scratch_dir}/orders"
    schema = schemas.TABLES["change_entries"]

    def run(checkpoint: str) -> None:
        stream = stream_folder(spark, folder, "change_entries", max_files_per_trigger=1)
        run_until_drained(orders.start_order_mirror(stream, path, f"{scratch_dir}/rejects", f"{scratch_dir}/{checkpoint}", merge_every=2))

    current = lambda: {r.id: (r.order_status, r.log_file, r.log_offset) for r in orders.read_order_table(spark, path).collect()}
    seen: list[tuple] = []
    for part in (shuffled[:70], shuffled[70:130]):
        for rows in (part[::2], part[1::2]):
            land(spark, folder, rows, schema)
        seen += part
        run("first")  # the second time it goes on where it stopped
        assert current() == plain_mirror(seen)
    land(spark, folder, shuffled[130:], schema)
    run("second")  # a new checkpoint reads everything again
    assert current() == plain_mirror(entries)
    merge_changes(spark, path, orders.STATES, orders.KEY, orders.ORDER)
    merge_changes(spark, path, orders.STATES, orders.KEY, orders.ORDER)
    assert current() == plain_mirror(entries)
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 1


def plain_history(entries: list[tuple]) -> dict:
    """Every version with its status and times, from applying entries one after another."""
    names = schemas.TABLES["change_entries"].names
    current: dict[str, tuple] = {}
    versions: dict[tuple, list] = {}
    for row in sorted({(e[0], e[1]): dict(zip(names, e, strict=True)) for e in entries}.values(), key=lambda r: (r["log_file"], r["log_offset"])):
        for i, (before, after) in enumerate(row["row_changes"]):
            for columns in (before, after):
                state = {c[0]: c[1] for c in columns or []}
                if "id" in state:
                    if state["id"] in current:
                        versions[current.pop(state["id"])][2] = row["execute_time"]
                    if columns is after:
                        current[state["id"]] = place = (row["log_file"], row["log_offset"], i)
                        versions[place] = [state["order_status"], row["execute_time"], None]
    return {place: tuple(version) for place, version in versions.items()}


def test_history_stays_right_with_late_repeated_and_replayed_entries(spark, scratch_dir):
    draw = random.Random(7)
    state = lambda i: {"id": str(i), "order_status": str(draw.randint(1001, 1005))}
    entries = []
    for offset in range(120):
        kind, i = draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), draw.choice([1, 1, 1, 2, 3, 4, 2_000_000])
        after = lambda: None if kind == "DELETE" else state(i if draw.random() < 0.8 else draw.randint(1, 4))
        rows = [(None if kind == "INSERT" else {"id": str(i)}, after()) for _ in range(draw.randint(1, 2))]
        # Sixteen entries lie in each slot.
        entries.append(entry(offset << 16, kind, rows, file=f"log.{1 + offset // 50}", execute_time=DAY + dt.timedelta(seconds=offset)))
    shuffled = [*entries, *draw.sample(entries, 20)]
    draw.shuffle(shuffled)
    folder, path, schema = f"{scratch_dir}/feed", f"{scratch_dir}/history", schemas.TABLES["change_entries"]

    def run(checkpoint: str) -> dict:
        stream = stream_folder(spark, folder, "change_entries", max_files_per_trigger=1)
        run_until_drained(order_history.start_order_history(stream, path, f"{scratch_dir}/{checkpoint}", merge_every=2))
        utc = lambda t: t and t.astimezone(UTC)
        rows = order_history.read_order_history(spark, path).collect()
        found = {(r.log_file, r.log_offset, r.row_index): (r.order_status, utc(r.valid_from), utc(r.valid_to)) for r in rows}
        assert len(found) == len(rows)
        return found

    for rows in (shuffled[:50], shuffled[50:80]):
        land(spark, folder, rows, schema)
    assert run("first") == plain_history(shuffled[:80])
    land(spark, folder, shuffled[80:], schema)
    assert run("first") == run("second") == plain_history(entries)  # a new checkpoint reads everything again
    moment = DAY + dt.timedelta(seconds=60)
    stood = order_history.orders_at(order_history.read_order_history(spark, path), moment)
    before = [e for e in entries if e[2] <= moment]
    assert {r.id: r.order_status for r in stood.collect()} == {k: v[0] for k, v in plain_mirror(before).items()}


@pytest.mark.parametrize("slot_bits", [0, 4, 20])
def test_versions_do_not_depend_on_how_the_feed_is_cut(spark, slot_bits):
    entries = [entry(i * 5, "UPDATE", [({"id": "1"}, {"id": str(1 + i % 3 // 2), "order_status": str(i)})], execute_time=DAY + dt.timedelta(seconds=i)) for i in range(40)]
    states = cdc.order_states(spark.createDataFrame(entries, schemas.TABLES["change_entries"]), extra=("execute_time",))
    utc = lambda t: t and t.astimezone(UTC)
    found = {(r.log_file, r.log_offset, r.row_index): (r.order_status, utc(r.valid_from), utc(r.valid_to)) for r in cdc.order_versions(states, slot_bits).collect()}
    assert found == plain_history(entries)


def record(offset: int, partition: int = 0, topic: str = "app_event", **value):
    return topic, partition, offset, DAY, json.dumps(value)


def test_alerts_count_late_and_repeated_claims_once_and_are_published_once(spark, scratch_dir):
    draw = random.Random(2)
    start = int(DAY.timestamp() * 1000)
    claims = [record(i, mid=draw.choice("ab"), uid=draw.choice(["1", "2", "3", " 3", ""]), evid=draw.choice(["coupon", "coupon", "Coupon"]), ts=start + draw.randint(0, 150) * 60_000) for i in range(90)]
    claims += [record(90 + i, mid="c", uid=str(i), evid="coupon", ts=start + i * 1_800_000) for i in range(3)]
    folder, path, schema = f"{scratch_dir}/logs", f"{scratch_dir}/out", schemas.TABLES["log_records"]
    shuffled = [*claims, *claims[:20]]
    draw.shuffle(shuffled)

    def expected(rows: list[tuple]) -> dict:
        windows: dict[tuple, list] = {}
        for *_, value in {r[:3]: r for r in rows}.values():
            log = json.loads(value)
            if log["uid"] and log["evid"] == "coupon":
                for back in range(12):
                    windows.setdefault((log["ts"] // 300_000 * 300_000 - back * 300_000, log["mid"]), []).append(log["uid"])
        return {key: (len(set(users)), len(users)) for key, users in windows.items() if len(set(users)) >= 3}

    def run(checkpoint: str) -> dict:
        stream = stream_folder(spark, folder, "log_records", max_files_per_trigger=1)
        run_until_drained(coupons.start_coupon_alerts(stream, path, f"{scratch_dir}/{checkpoint}"))
        rows = coupons.read_alerts(spark, path).withColumn("at", F.unix_millis("window_start")).collect()
        return {(r["at"], r.mid): (r.users, r.claims) for r in rows}

    land(spark, folder, shuffled[:50], schema)
    assert run("first") == expected(shuffled[:50])
    land(spark, folder, shuffled[50:], schema)
    assert run("first") == run("second") == expected(claims)
    assert all(key[1] != "c" for key in expected(claims))  # its third claim comes as the first one's hour ends
    published = coupons.read_published(spark, path)
    assert published.count() == published.select("window_start", "mid").distinct().count() == len(expected(claims))


@pytest.mark.parametrize("slot_bits", [3, 22])
def test_last_action_is_carried_over_the_cuts(spark, slot_bits):
    draw = random.Random(3)
    actions = [(draw.randint(1, 2), draw.choice("56"), draw.randint(0, 60), draw.randint(0, 1), i, f"e{i}") for i in range(40)]
    lines = [(i, draw.randint(1, 3), draw.choice([5, 6, None]), draw.randint(0, 70)) for i in range(80)]
    found = shopping.last_actions(
        spark.createDataFrame(lines, "order_detail_id int, sku_id long, user_id long, ms long").withColumn("order_time", F.timestamp_millis("ms")),
        spark.createDataFrame([*actions, *actions[:9]], "itemid long, uid string, ts long, kafka_partition int, kafka_offset long, evid string"),
        slot_bits,
    )
    last = lambda sku, user, ms: max((a[2:] for a in actions if a[0] == sku and a[1] == str(user) and a[2] <= ms), default=None)
    assert {r.order_detail_id: r.action and tuple(r.action) for r in found.collect()} == {i: last(*line) for i, *line in lines}


def test_actions_on_items_never_ordered_are_dropped_before_sorting(spark):
    actions = [(item, uid, 10, 0, item, "look") for item in range(50) for uid in ("5", "", None)]
    lines = [(0, 1, 5, 20), (1, 1, 5, 5), (2, 2, None, 20), (3, None, 5, 20), (4, 99, 5, 20), (5, 1, 5, None)]
    found = shopping.last_actions(
        spark.createDataFrame(lines, "order_detail_id int, sku_id long, user_id long, ms long").withColumn("order_time", F.timestamp_millis("ms")),
        spark.createDataFrame(actions, "itemid long, uid string, ts long, kafka_partition int, kafka_offset long, evid string"),
    )
    assert {r.order_detail_id: r.action and r.action.kafka_offset for r in found.collect()} == {0: 1, 1: None, 2: 2, 3: None, 4: None, 5: None}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Union") < plan.index("Join LeftSemi")


def test_funnel_steps_follow_each_other_strictly(spark):
    draw = random.Random(4)
    start = int(DAY.timestamp() * 1000) + 86_390_000  # ten seconds before midnight
    events = [("m", str(draw.randint(1, 6)), draw.choice(["clickItem", "addCart", "other"]), draw.choice([1, 2, None]), start + draw.randint(0, 20) * 1000, i) for i in range(70)]
    bought = [(draw.choice([1, 2, 3, 4, 5, 6, None]), dt.datetime.fromtimestamp(start / 1000 + draw.randint(0, 20), UTC)) for _ in range(12)]
    found = shopping.purchase_funnel(
        spark.createDataFrame([*events, *events[:5]], "mid string, uid string, evid string, pgid int, ts long, kafka_offset long"),
        spark.createDataFrame(bought, "user_id long, create_time timestamp"),
    )
    day, expected = lambda ms: ms // 86_400_000, {}
    for _, uid, evid, page, ts, _ in events:
        if evid == "clickItem" and page:
            carts = [c[4] for c in events if c[1] == uid and c[2] == "addCart" and c[4] > ts and day(c[4]) == day(ts)]
            paid = [o for user, o in bought if str(user) == uid and day(o.timestamp() * 1000) == day(ts) and carts and o.timestamp() * 1000 > min(carts)]
            for step, passed in enumerate([True, carts, paid]):
                expected.setdefault((day(ts), page), [set(), set(), set()])[step].update([uid] if passed else [])
    epoch = dt.date(1970, 1, 1)
    assert {((r.log_date - epoch).days, r.pgid): (r.clicked, r.carted, r.ordered) for r in found.collect()} == {k: tuple(map(len, v)) for k, v in expected.items()}


@pytest.mark.parametrize("block", [4, 1 << 16])
def test_landing_runs_join_over_the_edges_of_blocks(spark, block):
    draw = random.Random(5)
    offsets = {(t, p): sorted({*range(3, 30), *draw.sample(range(30, 90), 25), *range(120, 131)} - {8, 15, 16}) for t in "ab" for p in (0, 1)} | {("c", 0): [7]}
    rows = [(t, p, o, DAY + dt.timedelta(seconds=o), None) for (t, p), own in offsets.items() for o in own for _ in range(1 + o % 2)]
    expected = set()
    for (topic, partition), own in offsets.items():
        for landed, group in itertools.groupby(range(own[0], own[-1] + 1), key=lambda o, own=frozenset(own): o in own):
            run = list(group)
            ends = (run[0], run[-1]) if landed else (run[0] - 1, run[-1] + 1)
            expected.add((topic, partition, run[0], run[-1], landed, sum(1 + o % 2 for o in run) if landed else 0, *[(DAY + dt.timedelta(seconds=o)).timestamp() for o in ends]))
    found = landing.landing_runs(spark.createDataFrame(rows, schemas.TABLES["log_records"]), block)
    stamps = found.withColumns({c: F.unix_micros(c) / 1e6 for c in ("from_ts", "to_ts")})
    assert sorted(map(tuple, stamps.collect())) == sorted(expected)
