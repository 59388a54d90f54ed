"""Dashboard, search, snapshot and feed-wide jobs against plain-Python versions over the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter
from decimal import Decimal

import pytest

from martpulse.plans import activity, orders
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _day(ts):
    return ts.astimezone(dt.timezone.utc).date()


def _shares(spark, folder):
    return {r.order_detail_id: r for r in orders.allocate_remainder(spark, folder).collect()}


def test_realtime_total_and_hour(spark, folder):
    dau = {r.dt: r.dau for r in activity.dau_total(spark, folder).collect()}
    new = {r.dt: r.new_mid for r in activity.new_devices(spark, folder).collect()}
    amount = {r.dt: r.amount for r in orders.order_amount_total(spark, folder).collect()}
    got = {(r.dt, r.position): (r.id, r.name, r.value) for r in orders.realtime_total(spark, folder).collect()}
    days = set(dau) | set(amount)
    assert {d for d, _ in got} == days
    for d in days:
        assert got[(d, 1)] == ("dau", "新增日活", Decimal(dau.get(d, 0)))
        assert got[(d, 2)] == ("new_mid", "新增设备", Decimal(new.get(d, 0)))
        assert got[(d, 3)] == ("order_amount", "新增交易额", amount.get(d, Decimal(0)))

    hourly = {}
    for r in activity.dau_hourly(spark, folder).collect():
        hourly.setdefault(r.dt, {})[r.hr] = str(r.devices)
    money = {}
    for r in orders.order_amount_hourly(spark, folder).collect():
        money.setdefault(r.dt, {})[r.hr] = f"{r.amount:.2f}"
    got = {(r.dt, r.metric): (dict(r.today), dict(r.yesterday)) for r in orders.realtime_hour(spark, folder).collect()}
    want = {}
    for metric, maps, days in (("dau", hourly, dau), ("order_amount", money, amount)):
        for d in days:
            want[(d, metric)] = (maps.get(d, {}), maps.get(d - dt.timedelta(days=1), {}))
    assert got == want


def test_amount_vs_yesterday(spark, folder):
    hourly = {(r.dt, r.hr): r.amount for r in orders.order_amount_hourly(spark, folder).collect()}
    days = {d for d, _ in hourly}
    want = {}
    for (d, h), v in hourly.items():
        want[(d, h)] = (v, hourly.get((d - dt.timedelta(days=1), h)))
        nd = d + dt.timedelta(days=1)
        if nd in days and (nd, h) not in hourly:
            want[(nd, h)] = (None, v)
    got = {(r.dt, r.hr): (r.today, r.yesterday) for r in orders.order_amount_vs_yesterday(spark, folder).collect()}
    assert got == want


def test_approximate_counts_within_five_percent(spark, folder):
    exact = {r.dt: r.dau for r in activity.dau_total(spark, folder).collect()}
    approx = {r.dt: r.dau_estimate for r in activity.dau_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())

    buyers = {}
    for r in bf.rows(os.path.join(folder, "order_info.parquet")):
        s = buyers.setdefault(_day(r["create_time"]), set())
        if r["user_id"] is not None:
            s.add(r["user_id"])
    got = {r.dt: r.buyers_estimate for r in orders.distinct_buyers_approx(spark, folder).collect()}
    assert set(got) == set(buyers)
    assert all(abs(got[d] - len(u)) <= 0.05 * len(u) for d, u in buyers.items())


def _tokens(name):
    return re.findall(r"[^\W_]+", name.lower()) if name else []


def test_snapshot_read_every_row_once(spark, folder):
    ids = Counter(r["id"] for r in bf.rows(os.path.join(folder, "order_info.parquet")))
    for slices, lower, upper in ((1, 0, 10), (8, 0, 1_000_000), (5, 21000, 21010), (3, 10**12, 10**13)):
        got = Counter(r.id for r in orders.table_snapshot_read(spark, folder, slices, lower, upper).collect())
        assert got == ids


def test_encode_orders_round_trip(spark, folder):
    rows = {r["id"]: r for r in bf.rows(os.path.join(folder, "order_info.parquet"))}
    for r in orders.encode_orders_json(spark, folder).collect():
        src = rows[int(r.key)]
        obj = json.loads(r.value, parse_float=Decimal)
        for col, value in src.items():
            if value is None:
                assert col not in obj
            elif isinstance(value, dt.datetime):
                assert obj[col] == value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            elif isinstance(value, Decimal):
                assert Decimal(str(obj[col])) == value
            else:
                assert obj[col] == value


def test_feed_order_wide_batch(spark, folder):
    ods = bf.ods_rows(os.path.join(folder, "db_feed.parquet"))

    def firsts(topic):
        best = {}
        for r in ods:
            if r["topic"] == topic and r["row_id"] is not None:
                if r["row_id"] not in best or r["seq"] < best[r["row_id"]]["seq"]:
                    best[r["row_id"]] = r
        return best

    feed_orders, feed_lines = firsts("ODS_ORDER_INFO"), firsts("ODS_ORDER_DETAIL")

    def cents(v):
        return int(Decimal(str(v)) * 100) if v is not None else None

    want = {}
    by_order = {}
    for lid, l in feed_lines.items():
        oid = bf.integer_or_digits(l["data"].get("order_id"))
        if oid in feed_orders:
            by_order.setdefault(oid, []).append(lid)
    for oid, lids in by_order.items():
        o = feed_orders[oid]["data"]
        f, total = cents(o.get("final_total_amount")), cents(o.get("original_total_amount"))
        running, shared, free_seen = 0, 0, 0
        for lid in sorted(lids):
            d = feed_lines[lid]["data"]
            g = cents(d.get("order_price")) * int(d.get("sku_num"))
            running += g
            if total == 0:
                share = (f if free_seen == 0 else 0) if g == 0 else None
                free_seen += g == 0
            elif g > 0 and running == total:
                share = f - shared
            else:
                share = (2 * f * g + total) // (2 * total)
            if share is not None and total != 0 and not (g > 0 and running == total):
                shared += share
            want[lid] = None if share is None else Decimal(share).scaleb(-2)
    got = {r.order_detail_id: r.final_detail_amount for r in orders.feed_order_wide_batch(spark, folder).collect()}
    assert got == want
