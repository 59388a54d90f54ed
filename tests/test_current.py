"""Orders as they stand now, SKU versions, visits and late days: against reference SQL and the rules' own laws."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martpulse.operators import behaviour
from martpulse.operators import dimensions as dims
from martpulse.plans import activity, orders
from martpulse.sources.sinks import read_current
from martpulse.streaming import orders as order_jobs
from tests import bruteforce as bf
from tests.sqlcheck import assert_same


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rebuilt_wide_table(spark, folder, tmp_path):
    path = str(tmp_path / "wide")
    orders.rebuild_order_wide(spark, folder, path)
    first = Counter(map(tuple, read_current(spark, path).collect()))
    orders.rebuild_order_wide(spark, folder, path)
    rows = read_current(spark, path).collect()
    assert Counter(map(tuple, rows)) == first
    assert len({r.order_detail_id for r in rows}) == len(rows)
    gross, paid = defaultdict(Decimal), defaultdict(Decimal)
    for r in rows:
        if r.final_total_amount is not None and r.original_total_amount is not None and r.sku_price is not None and r.sku_num is not None:
            gross[r.order_id] += r.sku_price * r.sku_num
            paid[r.order_id] += r.final_detail_amount or 0
    whole = [r for r in rows if r.original_total_amount and gross[r.order_id] == r.original_total_amount]
    assert whole and all(paid[r.order_id] == r.final_total_amount for r in whole)


def test_sku_funnel(spark, folder):
    seen, want = set(), Counter()
    for r in sorted(bf.rows(f"{folder}/app_log.parquet"), key=lambda r: r["log_id"]):
        row, _ = bf.decode_log(r)
        if row is None or r["line"] in seen:
            continue
        seen.add(r["line"])
        log, day = json.loads(r["line"]), row["dt"]

        def add(kind, element):
            if isinstance(element, dict) and element.get("item_type") == "sku_id" and str(element.get("item")).isdecimal():
                want[day, int(element["item"]), kind] += 1

        for e in log.get("displays") or []:
            add("displays", e)
        for e in log.get("actions") or []:
            if isinstance(e, dict) and e.get("action_id") == "cart_add":
                add("cart_adds", e)
        page = log.get("page")
        if isinstance(page, dict) and page.get("page_id") == "good_detail":
            add("views", page)
    for r in orders.order_wide_rebuild(spark, folder).select("dt", "sku_id", "order_id").distinct().collect():
        if r.sku_id is not None:
            want[r.dt, r.sku_id, "orders"] += 1
    got = Counter()
    for r in activity.sku_funnel_daily(spark, folder).collect():
        got.update({(r.dt, r.sku_id, k): r[k] for k in ("displays", "views", "cart_adds", "orders") if r[k]})
    assert got == want


def test_streamed_brands_against_batch(spark, sf001):
    rows = order_jobs.brand_revenue_stream_vs_batch(spark, sf001).collect()
    batch = orders.feed_order_wide_batch(spark, sf001).agg(F.count("*").alias("n"), F.sum("final_detail_amount").alias("s")).first()
    assert sum(r.batch_lines for r in rows) == batch.n and sum(r.batch_amount for r in rows) == batch.s
    assert all(0 <= r.streamed_lines <= r.batch_lines for r in rows) and any(r.streamed_lines for r in rows)


def test_visit_starts_only_after_more_than_the_gap(spark):
    minute = 60_000
    rows = [(i, "a", ts, "page", f"p{i}") for i, ts in enumerate([0, 30 * minute, 60 * minute + 1, -minute])]
    made = spark.createDataFrame(rows, "log_id bigint, mid string, ts bigint, kind string, page_id string")
    got = {(r.logs, r.entry_page, r.exit_page) for r in behaviour.app_visits(made).collect()}
    assert got == {(3, "p3", "p1"), (1, "p2", "p2")}
