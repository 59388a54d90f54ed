"""Small hand-built inputs for the boundaries of each rule. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from martpulse.operators import activity, applog, dimensions, feed, orders, pairing, revenue

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, final_total_amount decimal(18,2), original_total_amount decimal(18,2)"
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, "id bigint, order_id bigint, order_price decimal(18,2), sku_num bigint")


def _shares(spark, order_rows, line_rows, remainder=True):
    out = orders.allocate_lines(_orders(spark, order_rows), _lines(spark, line_rows), remainder)
    return [r.final_detail_amount for r in out.orderBy("order_detail_id").collect()]


def test_allocation_three_equal_lines(spark):
    o = [(1, D("20.00"), D("30.00"))]
    lines = [(11, 1, D("10.00"), 1), (12, 1, D("10.00"), 1), (13, 1, D("10.00"), 1)]
    assert _shares(spark, o, lines) == [D("6.67"), D("6.67"), D("6.66")]
    assert _shares(spark, o, lines, remainder=False) == [D("6.67")] * 3


def test_allocation_missing_line_stays_proportional(spark):
    o = [(1, D("20.00"), D("30.00"))]
    assert _shares(spark, o, [(11, 1, D("10.00"), 1), (12, 1, D("10.00"), 1)]) == [D("6.67"), D("6.67")]


def test_allocation_second_line_completes(spark):
    o = [(1, D("0.27"), D("0.30"))]
    assert _shares(spark, o, [(11, 1, D("0.10"), 1), (12, 1, D("0.20"), 1)]) == [D("0.09"), D("0.18")]


def test_allocation_zero_original(spark):
    assert _shares(spark, [(1, D("5.00"), D("0.00"))], [(11, 1, D("0.00"), 1)]) == [D("5.00")]
    two_free_one_paid = [(11, 1, D("0.00"), 1), (12, 1, D("3.00"), 1), (13, 1, D("0.00"), 2)]
    assert _shares(spark, [(1, D("5.00"), D("0.00"))], two_free_one_paid) == [D("5.00"), None, D("0.00")]


def test_allocation_large_amounts_exact(spark):
    o = [(1, D("9999999999999.99"), D("9999999999999.99"))]
    lines = [(11, 1, D("3333333333333.33"), 1), (12, 1, D("3333333333333.33"), 2)]
    assert _shares(spark, o, lines) == [D("3333333333333.33"), D("6666666666666.66")]


def test_first_order_flag_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 7, T0), (2, 7, T0), (3, 7, T0 - dt.timedelta(hours=1)), (4, None, T0), (5, 8, T0)],
        "id bigint, user_id bigint, create_time timestamp",
    )
    got = {r.id: r.if_first_order for r in orders.first_order_flag(df).collect()}
    assert got == {1: "0", 2: "0", 3: "1", 4: "0", 5: "1"}


def test_age_groups_and_gender(spark):
    rows = [(1, dt.date(2004, 2, 6), "M"), (2, dt.date(2004, 2, 5), "F"), (3, dt.date(1993, 2, 8), None),
            (4, dt.date(1993, 2, 7), ""), (5, None, "m"), (6, dt.date(2030, 1, 1), "M")]
    users = spark.createDataFrame(rows, "id bigint, birthday date, gender string")
    got = {r.id: (r.age_group, r.gender_name) for r in dimensions.with_user_labels(users, "2024-01-31").collect()}
    assert got == {
        1: (dimensions.AGE_GROUP_YOUNG, "男"), 2: (dimensions.AGE_GROUP_MIDDLE, "女"),
        3: (dimensions.AGE_GROUP_MIDDLE, "女"), 4: (dimensions.AGE_GROUP_OLD, "女"),
        5: (None, "女"), 6: (dimensions.AGE_GROUP_YOUNG, "男"),
    }


def _logs(spark, lines):
    return spark.createDataFrame(
        [(i + 1, T0, line) for i, line in enumerate(lines)], "log_id bigint, arrived timestamp, line string"
    )


def test_start_field_variants_and_reasons(spark):
    base = '"common":{"mid":"m1"},"ts":1714557600000'
    lines = [
        "{" + base + "}",
        "{" + base + ',"start":null}',
        "{" + base + ',"start":""}',
        "{" + base + ',"start":{}}',
        '  {"common":{"mid":"m1"},"ts":"1714557600000","page":{"page_id":"home"}}\n',
        '{"common":{"mid":"m1"},"ts":',
        '{"common":{"uid":"1"},"ts":1}',
        '{"common":{"mid":5},"ts":1}',
        '{"common":{"mid":"m2"},"ts":1.5}',
        '{"common":{"mid":"m2"},"ts":"12a"}',
        '[1, 2]',
    ]
    routed = [r.topic for r in applog.route_app_log(_logs(spark, lines)).orderBy("log_id").collect()]
    assert routed == ["EVENT_LOG", "EVENT_LOG", "EVENT_LOG", "START_LOG", "EVENT_LOG",
                      "REJECT", "EVENT_LOG", "EVENT_LOG", "EVENT_LOG", "EVENT_LOG", "REJECT"]
    decoded = {r.log_id: (r.kind, r.page_id, r.ts) for r in applog.decode_app_log(_logs(spark, lines)).collect()}
    assert decoded == {1: ("other", None, 1714557600000), 2: ("other", None, 1714557600000),
                       3: ("other", None, 1714557600000), 4: ("start", None, 1714557600000),
                       5: ("page", "home", 1714557600000)}
    reasons = {r.log_id: r.reason for r in applog.app_log_quarantine(_logs(spark, lines)).collect()}
    assert reasons == {6: "not_json", 7: "no_mid", 8: "no_mid", 9: "bad_ts", 10: "bad_ts", 11: "not_json"}


def test_device_days_and_hours(spark):
    def start(mid, ts):
        return '{"common":{"mid":"%s"},"start":{"entry":"icon"},"ts":%d}' % (mid, ts)

    day = int(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hour = 3_600_000
    lines = [start("d", day + 23 * hour), start("d", day + hour), start("d", day + 24 * hour + 60_000),
             start("d", day + hour)]
    starts = applog.start_logs(applog.decode_app_log(_logs(spark, lines)))
    got = sorted((r.dt, r.hr, r.mi) for r in activity.dau_first_seen(starts).collect())
    assert got == [(dt.date(2024, 5, 1), "01", "00"), (dt.date(2024, 5, 2), "00", "01")]


def _feed(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, T0, b) for i, b in enumerate(bodies)], "seq bigint, arrived timestamp, body string"
    )


def test_feed_filter_and_decode(spark):
    bodies = [
        '{"table":"order_info","type":"update","ts":1,"data":{"id":1}}',
        '{"table":"order_info","type":"bootstrap-insert","ts":1,"data":{"id":2}}',
        '{"table":"base_trademark","type":"update","ts":1,"data":{}}',
        '{"table":"payment_info","type":"insert","ts":1,"data":{"id":3}}',
        '{"table":"order_info","type":"insert","ts":1,"data":{"id":"12"}}',
        '{"table":"base_trademark","type":"delete","ts":1,"data":{"tm_id":"7","tm_name":"A_B "}}',
        '{"table":"order_info","type":"insert","ts":1,"data":{"id":',
        '{"table":null,"type":"insert","ts":1,"data":{"id":5}}',
        '{"table":"order_info","type":"insert","ts":"1","data":{"id":6}}',
    ]
    decoded = feed.decode_feed_with_image(_feed(spark, bodies))
    ods = {r.seq: (r.topic, r.row_id) for r in feed.ods_route(decoded).collect()}
    assert ods == {5: ("ODS_ORDER_INFO", 12), 6: ("ODS_BASE_TRADEMARK", 7)}
    bad = {r.seq for r in feed.feed_quarantine(_feed(spark, bodies)).collect()}
    assert bad == {7, 8, 9}


def test_dimension_upsert_order_and_deletes(spark):
    snapshot = spark.createDataFrame([(7, "Old"), (8, "Kept")], "tm_id bigint, tm_name string")
    bodies = [
        '{"table":"base_trademark","type":"update","ts":20,"data":{"tm_id":7,"tm_name":"Late"}}',
        '{"table":"base_trademark","type":"insert","ts":10,"data":{"tm_id":7,"tm_name":"Early"}}',
        '{"table":"base_trademark","type":"delete","ts":30,"data":{"tm_id":8,"tm_name":"Kept"}}',
        '{"table":"base_trademark","type":"insert","ts":30,"data":{"tm_id":"9","tm_name":"a_b "}}',
    ]
    ods = feed.route_to_ods(feed.decode_feed_with_image(_feed(spark, bodies)))
    images = dimensions.dimension_images(ods, dimensions.TRADEMARK)
    kept = {r.id: r.tm_name for r in dimensions.apply_changes(snapshot, images, dimensions.TRADEMARK).collect()}
    assert kept == {7: "Late", 8: "Kept", 9: "a_b "}
    removed = dimensions.apply_changes(snapshot, images, dimensions.TRADEMARK, remove_deleted=True)
    assert {r.id for r in removed.collect()} == {7, 9}


def test_missing_keys_keep_rows_with_nulls(spark):
    lines = spark.createDataFrame([(1, 10, 99)], "id bigint, order_id bigint, sku_id bigint")
    skus = spark.createDataFrame([(5, 1, 1, 1, "s", "t", "c")],
                                 "id bigint, spu_id bigint, tm_id bigint, category3_id bigint, spu_name string, "
                                 "tm_name string, category3_name string")
    row = orders.enrich_lines(lines, skus).collect()[0]
    assert row.id == 1 and row.spu_id is None and row.tm_name is None


def _timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_window_and_cache_boundaries(spark):
    base = dt.datetime(2024, 5, 1, 0, 0, 0)
    o = _timed(spark, [(1, base), (2, base + dt.timedelta(seconds=4))], "id bigint, arrived timestamp")
    lines = _timed(spark, [(11, 1, base + dt.timedelta(seconds=14)), (12, 1, base + dt.timedelta(seconds=15)),
                           (21, 2, base + dt.timedelta(seconds=15))], "id bigint, order_id bigint, arrived timestamp")
    assert {(r.order_id, r.order_detail_id) for r in pairing.order_window_join(o, lines).collect()} == {(1, 11)}

    o = _timed(spark, [(1, base + dt.timedelta(seconds=1000))], "id bigint, arrived timestamp")
    lines = _timed(spark, [(11, 1, base + dt.timedelta(seconds=400)), (12, 1, base + dt.timedelta(seconds=1600)),
                           (13, 1, base + dt.timedelta(seconds=1601))], "id bigint, order_id bigint, arrived timestamp")
    assert {r.order_detail_id for r in pairing.order_cache_join(o, lines).collect()} == {11, 12}
    lost = {(r.side, r.id) for r in pairing.late_unmatched(o, lines).collect()}
    assert lost == {("line", 13)}


def test_brand_names_stay_whole(spark):
    wide = spark.createDataFrame(
        [(dt.date(2024, 5, 1), 1, "A_B", D("1.00")), (dt.date(2024, 5, 1), 1, "A_B", D("2.50")),
         (dt.date(2024, 5, 1), 2, "a_b", D("1.00")), (dt.date(2024, 5, 1), None, None, None)],
        "dt date, tm_id bigint, tm_name string, final_detail_amount decimal(18,2)",
    )
    got = {(r.tm_id, r.tm_name): r.amount for r in revenue.brand_revenue_total(wide).collect()}
    assert got == {(1, "A_B"): D("3.50"), (2, "a_b"): D("1.00"), (None, None): None}


def test_previous_day_across_leap_day(spark):
    hourly = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "05", 3), (dt.date(2024, 2, 29), "06", 2)], "dt date, hr string, devices bigint"
    )
    got = {(r.dt, r.hr): (r.today, r.yesterday) for r in activity.compare_with_previous_day(hourly, "devices").collect()}
    assert got == {
        (dt.date(2024, 3, 1), "05"): (3, None),
        (dt.date(2024, 3, 1), "06"): (None, 2),
        (dt.date(2024, 2, 29), "06"): (2, None),
    }


def test_encode_json_round_trip(spark):
    import json

    # A made-up order row; the names are invented.
    df = spark.createDataFrame(
        [(5, "王小明", D("12.30"), None, dt.datetime(2024, 5, 1, 8, 9, 10))],
        "id bigint, consignee string, final_total_amount decimal(18,2), order_comment string, create_time timestamp",
    )
    row = orders.encode_json(df).collect()[0]
    assert row.key == "5"
    obj = json.loads(row.value, parse_float=D)
    assert obj == {"id": 5, "consignee": "王小明", "final_total_amount": D("12.30"),
                   "create_time": "2024-05-01 08:09:10"}


def test_realtime_total_rows(spark):
    dau = spark.createDataFrame([(dt.date(2024, 5, 1), 3)], "dt date, dau bigint")
    new = spark.createDataFrame([(dt.date(2024, 5, 1), 2)], "dt date, new_mid bigint")
    amount = spark.createDataFrame([(dt.date(2024, 5, 2), D("1.50"))], "dt date, amount decimal(18,2)")
    got = sorted((r.dt, r.position, r.id, r.value) for r in revenue.realtime_total(dau, new, amount).collect())
    assert got == [
        (dt.date(2024, 5, 1), 1, "dau", D("3.00")), (dt.date(2024, 5, 1), 2, "new_mid", D("2.00")),
        (dt.date(2024, 5, 1), 3, "order_amount", D("0.00")), (dt.date(2024, 5, 2), 1, "dau", D("0.00")),
        (dt.date(2024, 5, 2), 2, "new_mid", D("0.00")), (dt.date(2024, 5, 2), 3, "order_amount", D("1.50")),
    ]


def test_missing_dimension_keys_always_four_rows(spark):
    oi = spark.createDataFrame([(1, 99, 5), (2, None, 5), (3, 99, 6)], "id bigint, province_id bigint, user_id bigint")
    od = spark.createDataFrame([(1, 1, 7)], "id bigint, order_id bigint, sku_id bigint")
    prov = spark.createDataFrame([(1,)], "id bigint")
    users = spark.createDataFrame([(5,), (6,)], "id bigint")
    skus = spark.createDataFrame([(7, 1)], "id bigint, category3_id bigint")
    cats = spark.createDataFrame([(1,)], "id bigint")
    got = {r.reference: (r.rows, r.distinct_keys)
           for r in dimensions.missing_dimension_keys(oi, od, prov, users, skus, cats).collect()}
    assert got == {"order_info.province_id": (2, 1), "order_info.user_id": (0, 0),
                   "order_detail.sku_id": (0, 0), "sku_info.category3_id": (0, 0)}


def test_split_running_sums_match_single_task(spark, sf001):
    import os

    info = spark.read.parquet(os.path.join(sf001, "order_info.parquet"))
    detail = spark.read.parquet(os.path.join(sf001, "order_detail.parquet"))
    joined = orders.lines_with_orders(info, detail)
    plain = orders.allocate(joined, hot_lines=10**9)
    split = orders.allocate(joined, hot_lines=1, split_parts=7)
    cols = ["order_detail_id", "final_detail_amount"]
    assert plain.select(*cols).exceptAll(split.select(*cols)).count() == 0
    assert split.select(*cols).exceptAll(plain.select(*cols)).count() == 0
    assert split.count() == plain.count()


def test_split_running_sums_one_huge_order(spark):
    # A made-up order of 2000 lines spread over several tasks.
    n = 2000
    o = [(1, D("1000.00"), D("3000.00"))]
    lines = [(i, 1, D("1.50"), 1) for i in range(1, n + 1)]
    joined = orders.lines_with_orders(
        _orders(spark, o), _lines(spark, lines)
    )
    split = orders.allocate(joined, hot_lines=100, split_parts=5).collect()
    plain = orders.allocate(joined, hot_lines=10**9).collect()
    assert sorted((r.order_detail_id, r.final_detail_amount) for r in split) == sorted(
        (r.order_detail_id, r.final_detail_amount) for r in plain)
    assert sum(r.final_detail_amount for r in split) == D("1000.00")


def test_lookup_without_broadcast_gives_same_rows(spark):
    from martpulse.operators.lookup import fits_broadcast, lookup

    facts = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (4, None)], "id bigint, k bigint")
    dim = spark.createDataFrame([(10, "a"), (11, "b")], "k bigint, name string")
    assert fits_broadcast(dim, 1000) and not fits_broadcast(dim, 10)
    small = sorted(tuple(r) for r in lookup(facts, dim, "k", max_bytes=1000).select("id", "name").collect())
    large = sorted(tuple(r) for r in lookup(facts, dim, "k", max_bytes=1).select("id", "name").collect())
    assert small == large == [(1, "a"), (2, "a"), (3, None), (4, None)]


def test_materialize_cuts_lineage_in_checkpoint_folder(spark):
    from martpulse.session import checkpoint_root, materialize

    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    stored = materialize(df)
    assert sorted(r.twice for r in stored.collect()) == [2 * i for i in range(10)]
    assert checkpoint_root(spark)
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        stored.explain()
    assert "ExistingRDD" in out.getvalue() and "Range" not in out.getvalue()
