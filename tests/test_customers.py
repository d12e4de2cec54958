"""Customer scores and coupon rings, against reference SQL and brute force.

All ids, names and times in the hand-built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shopstream.operators import coupons, customers
from shopstream.operators.groups import connected_groups
from shopstream.plans import customers as jobs
from tests.oracle import assert_same, duck

HOUR = 3_600_000


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.customer_segments, jobs.CUSTOMER_SEGMENTS_SQL), (jobs.coupon_rings, jobs.COUPON_RINGS_SQL)],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def plain_groups(links: list[tuple]) -> dict:
    """Merge groups link by link."""
    groups: dict = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            joined = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


def test_groups_of_paths_stars_and_random_links(spark):
    draw = random.Random(8)
    path = [f"p{i:03}" for i in range(60)]
    draw.shuffle(path)
    links = [*zip(path, path[1:]), *[("s500", f"s{i:03}") for i in range(40)], ("x", "x"), (None, "y"), ("a ", "A"), ("s001", "s500")]
    links += [(f"r{draw.randint(0, 80)}", f"r{draw.randint(0, 80)}") for _ in range(45)]
    found = connected_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == plain_groups(links)
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_rings_link_claims_less_than_an_hour_apart(spark):
    draw = random.Random(9)
    claims = [(f"m{draw.randint(1, 8)}", f"u{draw.randint(1, 40)}", draw.randint(-30, 30) * HOUR // 2 + draw.choice([0, 0, -1])) for _ in range(70)]
    claims += [("edge", "e1", 0), ("edge", "e2", HOUR), ("near", "n1", 1), ("near", "n2", HOUR)]
    found = {r.uid: (r.ring, r.accounts, r.claims) for r in coupons.coupon_rings(spark.createDataFrame(claims, "mid string, uid string, ts long")).collect()}
    roots = plain_groups([(x[1], y[1]) for x in claims for y in claims if x[0] == y[0] and abs(x[2] - y[2]) < HOUR])
    assert found == {uid: (root, list(roots.values()).count(root), sum(c[1] == uid for c in claims)) for uid, root in roots.items()}
    assert "n1" in found and "e1" not in found


@pytest.mark.parametrize("users", [0, 1, 3, 57])
def test_customer_scores_share_ties(spark, users):
    draw = random.Random(users)
    start = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    orders = [(u, start + dt.timedelta(microseconds=draw.randint(0, 9)), draw.randint(1, 9)) for u in range(users) for _ in range(draw.randint(1, 4))]
    table = spark.createDataFrame([*orders, (None, start, 5)], "user_id long, create_time timestamp, total_amount int").selectExpr("user_id", "create_time", "cast(total_amount as decimal(16,2)) total_amount")
    found = {r.user_id: (r.recency, r.frequency, r.monetary) for r in customers.customer_segments(table).collect()}
    own = {u: [o for o in orders if o[0] == u] for u in range(users)}
    values = {u: (max(o[1] for o in rows), len(rows), sum(o[2] for o in rows)) for u, rows in own.items()}
    score = lambda u, i: 1 + 5 * sum(v[i] < values[u][i] for v in values.values()) // users
    assert found == {u: tuple(score(u, i) for i in range(3)) for u in values}
