"""Change-feed jobs against the plain-Python rules in ``bruteforce``."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from martpulse.operators import feed as operators
from martpulse.plans import feed
from martpulse.plans import orders as order_plans
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ods(folder):
    return bf.ods_rows(os.path.join(folder, "db_feed.parquet"))


def _first_copies(ods, topic):
    best = {}
    for r in ods:
        if r["topic"] != topic or r["row_id"] is None:
            continue
        if r["row_id"] not in best or r["seq"] < best[r["row_id"]]["seq"]:
            best[r["row_id"]] = r
    return best


def test_decode_feed(spark, folder):
    raw = bf.rows(os.path.join(folder, "db_feed.parquet"))
    want = {r["seq"]: bf.decode_feed_row(r) for r in raw}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.seq: r for r in feed.decode_feed(spark, folder).collect()}
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        assert (g.table_name, g.op_type, g.row_id, g.xid) == (w["table_name"], w["op_type"], w["row_id"], w["xid"])
        assert g.commit_time.replace(tzinfo=None) == w["commit_time"].replace(tzinfo=None)
        assert (json.loads(g.data, parse_float=Decimal) if g.data is not None else None) == (
            json.loads(json.dumps(w["data"]), parse_float=Decimal) if w["data"] is not None else None
        )
    bad = {r.seq for r in feed.feed_quarantine(spark, folder).collect()}
    assert bad == {r["seq"] for r in raw} - set(want)


def test_ods_route_batch(spark, folder, ods):
    got = {r.seq: r.topic for r in feed.ods_route(spark, folder).collect()}
    assert got == {r["seq"]: r["topic"] for r in ods}


def test_only_messages_that_may_concern_a_table_are_parsed(spark):
    """Messages made up for this test; one spells the name of its table with an escape."""
    body = lambda table: '{"table":"%s","type":"insert","ts":1,"data":{"id":1}}' % table
    bodies = [body("order_info"), body("order\\u005finfo"), body("order_detail"), body("user_info"), None, "order_info, cut"]
    rows = spark.createDataFrame([(k, None, b) for k, b in enumerate(bodies)], "seq bigint, arrived timestamp, body string")
    kept = operators.may_concern(rows, "order_info")
    assert sorted(r.seq for r in kept.collect()) == [0, 1, 5]
    found = lambda df: sorted(r.seq for r in operators.decode_feed(df).where("table_name = 'order_info'").collect())
    assert found(kept) == found(rows) == [0, 1]


def test_redelivery(spark, folder):
    raw = sorted(bf.rows(os.path.join(folder, "db_feed.parquet")), key=lambda r: r["seq"])
    want, seen = {}, set()
    for r in raw:
        d = bf.decode_feed_row(r)
        if d is None:
            continue
        m, k = want.get(d["table_name"], (0, 0))
        want[d["table_name"]] = (m + 1, k + (r["body"] in seen))
        seen.add(r["body"])
    got = {r.table_name: (r.messages, r.repeats, r.distinct_bodies) for r in feed.feed_redelivery_report(spark, folder).collect()}
    assert got == {t: (m, k, m - k) for t, (m, k) in want.items()}


def test_pairings(spark, folder, ods):
    orders = _first_copies(ods, "ODS_ORDER_INFO")
    lines = _first_copies(ods, "ODS_ORDER_DETAIL")

    def t(r):
        return r["arrived"].timestamp()

    window, cache = set(), set()
    for lid, l in lines.items():
        oid = bf.integer_or_digits(l["data"].get("order_id"))
        o = orders.get(oid)
        if o is None:
            continue
        if abs(int(t(o) // 5) - int(t(l) // 5)) <= 2:
            window.add((oid, lid))
        if abs((o["arrived"] - l["arrived"]).total_seconds()) <= 600:
            cache.add((oid, lid))
    assert {(r.order_id, r.order_detail_id) for r in feed.order_window_join(spark, folder).collect()} == window
    assert {(r.order_id, r.order_detail_id) for r in feed.order_cache_join(spark, folder).collect()} == cache

    lost = {("line", lid, bf.integer_or_digits(l["data"].get("order_id"))) for lid, l in lines.items()
            if lid not in {p[1] for p in cache}}
    lost |= {("order", oid, oid) for oid in orders if oid not in {p[0] for p in cache}}
    assert {(r.side, r.id, r.order_id) for r in feed.late_unmatched(spark, folder).collect()} == lost

    outer = set()
    for lid, l in lines.items():
        oid = bf.integer_or_digits(l["data"].get("order_id"))
        outer.add((oid, lid, "both" if oid in orders else "line_only"))
    with_lines = {p[0] for p in outer if p[2] == "both"}
    outer |= {(oid, None, "order_only") for oid in orders if oid not in with_lines}
    assert {(r.order_id, r.order_detail_id, r.match_status) for r in feed.order_outer_match(spark, folder).collect()} == outer

    counts = Counter()
    for o in orders.values():
        s = int(t(o) // 5)
        for k in range(s - 2, s + 1):
            counts[k * 5] += 1
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r.orders
           for r in feed.sliding_window_counts(spark, folder).collect()}
    assert got == dict(counts)


def test_pair_dedup(spark, folder, ods):
    order_copies = Counter(r["row_id"] for r in ods if r["topic"] == "ODS_ORDER_INFO" and r["row_id"] is not None)
    line_copies = Counter(
        (bf.integer_or_digits(r["data"].get("order_id")), r["row_id"])
        for r in ods if r["topic"] == "ODS_ORDER_DETAIL" and r["row_id"] is not None
    )
    want = {(o, l): n * order_copies[o] for (o, l), n in line_copies.items() if o in order_copies}
    got = {(r.order_id, r.order_detail_id): r.copies for r in feed.pair_dedup(spark, folder).collect()}
    assert got == want


def test_lag_quantiles_within_bound(spark, folder):
    raw = bf.rows(os.path.join(folder, "db_feed.parquet"))
    lags = {}
    for r in raw:
        d = bf.decode_feed_row(r)
        if d is not None:
            lags.setdefault(d["table_name"], []).append((d["arrived"] - d["commit_time"]).total_seconds())
    for r in feed.feed_lag_quantiles(spark, folder).collect():
        values = sorted(lags[r.table_name])
        n = len(values)
        assert r.messages == n
        for q, est in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(v < est - 1e-6 for v in values)
            hi = sum(v <= est + 1e-6 for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_preview_bounded(spark, folder):
    rows = feed.feed_preview(spark, folder).collect()
    decoded = {r.seq: (r.table_name, r.op_type) for r in feed.decode_feed(spark, folder).collect()}
    assert len(rows) == min(1000, len(decoded))
    assert len({r.seq for r in rows}) == len(rows)
    assert all(decoded[r.seq] == (r.table_name, r.op_type) for r in rows)


def _apply(snapshot_rows, key, images, fields):
    table = {r[key]: {f: r.get(f) for f in fields} for r in snapshot_rows}
    for img in sorted(images, key=lambda r: (r["commit_time"], r["seq"])):
        k = bf.integer_or_digits(img["data"].get(key))
        if k is None:
            continue
        table[k] = {f: img["data"].get(f) for f in fields}
    return table


def test_user_state(spark, folder, ods):
    hist = bf.rows(os.path.join(folder, "order_info.parquet"))
    cand = [(r["user_id"], r["create_time"].replace(tzinfo=None), r["id"]) for r in hist]
    for oid, r in _first_copies(ods, "ODS_ORDER_INFO").items():
        uid = bf.integer_or_digits(r["data"].get("user_id"))
        ct = r["data"].get("create_time")
        cand.append((uid, dt.datetime.strptime(ct, "%Y-%m-%d %H:%M:%S") if ct else None, oid))
    best = {}
    for uid, ct, oid in cand:
        if uid is None:
            continue
        key = (ct is not None, ct or dt.datetime.min, oid)
        if uid not in best or key < best[uid][0]:
            best[uid] = (key, oid)
    got = {r.user_id: (r.if_consumed, r.first_order_id) for r in order_plans.user_state(spark, folder).collect()}
    assert got == {u: ("1", oid) for u, (_, oid) in best.items()}
