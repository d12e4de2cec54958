"""Province device counts and item action rankings on small rows built here.

Devices, areas, provinces and items are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from shopstream import schemas
from shopstream.operators import dau, items, logs, reports

DAY_MS = 86_400_000
JAN_1 = 1_704_067_200_000  # 2024-01-01 00:00 UTC


def _records(spark, values, topic):
    rows = [(topic, 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LOG_RECORDS)


def _provinces(spark):
    rows = [(1, "North", "1", "100"), (2, "South", "1", "200"), (3, "East", "2", "300")]
    return spark.createDataFrame(rows, schemas.BASE_PROVINCE)


def test_province_devices_lists_every_province_and_keeps_unmatched_areas_apart(spark):
    values = [
        json.dumps({"mid": "a", "area": "north", "ts": JAN_1 + 1000}),
        json.dumps({"mid": "a", "area": "south", "ts": JAN_1 + 2000}),
        json.dumps({"mid": "b", "area": "South", "ts": JAN_1 + 1000}),
        json.dumps({"mid": "c", "ts": JAN_1 + 1000}),
        json.dumps({"mid": "d", "area": "nowhere", "ts": JAN_1 + 1000}),
        json.dumps({"mid": "e", "area": "north", "ts": JAN_1 + DAY_MS}),
    ]
    rows = dau.first_per_device(logs.startups(_records(spark, values, "app_startup")))
    got = {
        (r["province_id"], r["province_name"], r["area"]): r["devices"]
        for r in reports.province_devices(rows, _provinces(spark), "2024-01-01").collect()
    }
    assert got == {
        (1, "North", "north"): 1,
        (2, "South", "south"): 0,
        (3, "East", "east"): 0,
        (None, None, "South"): 1,
        (None, None, None): 1,
        (None, None, "nowhere"): 1,
    }


def test_province_devices_on_a_day_without_startups_lists_provinces_at_zero(spark):
    values = [json.dumps({"mid": "a", "area": "north", "ts": JAN_1})]
    rows = dau.first_per_device(logs.startups(_records(spark, values, "app_startup")))
    got = reports.province_devices(rows, _provinces(spark), "2024-03-01").collect()
    assert sorted((r["province_id"], r["devices"]) for r in got) == [(1, 0), (2, 0), (3, 0)]


def _brute_force_ranking(events, top):
    counts = Counter()
    for _, evid, itemid, ts in set(events):
        if evid in items.RANKED_ACTIONS and itemid is not None:
            counts[(dt.date(1970, 1, 1) + dt.timedelta(days=ts // DAY_MS), evid, itemid)] += 1
    groups = {}
    for (day, action, itemid), n in counts.items():
        groups.setdefault((day, action), []).append((-n, itemid))
    out = set()
    for (day, action), entries in groups.items():
        for rank, (neg, itemid) in enumerate(sorted(entries)[:top], start=1):
            out.add((day, action, rank, itemid, -neg))
    return out


def test_item_ranking_matches_brute_force_with_repeats_ties_and_odd_rows(spark):
    rng = random.Random(7)
    actions = ["clickItem", "addCart", "addFavor", "coupon", "share"]
    events = []
    for offset in range(600):
        itemid = rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 999])
        events.append((offset, rng.choice(actions), itemid, JAN_1 + rng.randrange(3 * DAY_MS)))
    values = []
    for _, evid, itemid, ts in events:
        body = {"mid": f"m{rng.randrange(5)}", "evid": evid, "ts": ts}
        if itemid is not None:
            body["itemid"] = itemid
        values.append(json.dumps(body))
    events += events[:40]  # at-least-once landing repeats records unchanged
    values += values[:40]
    rows = [("app_event", 0, off, dt.datetime(2024, 1, 1), v) for (off, *_), v in zip(events, values)]
    records = spark.createDataFrame(rows, schemas.LOG_RECORDS).repartition(4)
    catalog = spark.createDataFrame(
        [(i, 10, f"item {i}", None, 1, 1, None) for i in range(1, 10)], schemas.SKU_INFO
    )
    event_rows = logs.events(records, distinct=False).select("kafka_partition", "kafka_offset", "ts", "evid", "itemid").distinct()
    got = items.item_action_ranking(event_rows, catalog, top=3).collect()
    assert {(r["log_date"], r["action"], r["rank"], r["itemid"], r["events"]) for r in got} == _brute_force_ranking(events, 3)
    assert len(got) == len({(r["log_date"], r["action"], r["rank"]) for r in got})
    names = {r["itemid"]: r["sku_name"] for r in got}
    assert all(names[i] == (None if i == 999 else f"item {i}") for i in names)
