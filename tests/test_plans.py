"""Physical plans: parsing once, no Python in batch jobs, broadcast lookups, shared partitioning, pruning."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from martpulse.plans import activity, feed, orders


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("plan", [
    activity.decode_app_log, activity.dau_first_seen, activity.dau_hourly, activity.log_redelivery_report,
    feed.decode_feed, feed.order_cache_join, orders.order_wide_table, orders.trademark_amount,
    orders.allocate_remainder, orders.revenue_by_province_day,
])
def test_batch_plans_stay_in_the_jvm(spark, sf001, plan):
    text = plan_of(plan(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text]


def test_log_line_parsed_once(spark, sf001):
    text = plan_of(activity.decode_app_log(spark, sf001))
    physical = text.split("\n\n")[0]
    assert physical.count("Generate") == 3
    assert text.count("parseJson") == 1


def test_change_messages_read_once(spark, sf001):
    text = plan_of(feed.ods_route(spark, sf001))
    assert text.count("trim(body") == 1
    assert text.count("$.table, StringType") == 1
    assert text.count("StructsToJsonEvaluator") == 1


def test_sku_lookup_is_broadcast(spark, sf001):
    text = plan_of(orders.detail_enrich(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_allocation_window_reuses_join_partitioning(spark, sf001):
    text = plan_of(orders.allocate_remainder(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Arguments: hashpartitioning(order_id" in line]
    assert "Window" in text and len(exchanges) <= 2


def test_day_read_prunes_partitions(spark, sf001):
    wide = orders.order_wide_batch(spark, sf001)
    path = wide.inputFiles()[0].split("/dt=")[0]
    day = orders.read_wide_day(spark, path.replace("file:", ""), "2024-05-20")
    text = plan_of(day)
    assert "PartitionFilters: [isnotnull(dt" in text and "2024-05-20" in text
    assert os.path.basename(path) == "order_wide"
