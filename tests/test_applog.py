"""App-log jobs against the plain-Python rules in ``bruteforce``."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from martpulse.plans import activity
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return bf.decoded_logs(os.path.join(folder, "app_log.parquet"))


def test_decode_matches_rules(spark, folder, expected):
    valid, rejects = expected
    got = {r.log_id: r.asDict() for r in activity.decode_app_log(spark, folder).collect()}
    assert set(got) == {r["log_id"] for r in valid}
    for r in valid:
        g = got[r["log_id"]]
        for col in ("mid", "uid", "ar", "ch", "vc", "md", "os", "kind", "page_id", "ts"):
            assert g[col] == r[col], (r["log_id"], col, g[col], r[col])
    quarantine = {r.log_id: r.reason for r in activity.app_log_quarantine(spark, folder).collect()}
    assert quarantine == {r["log_id"]: r["reason"] for r in rejects}


def test_rejects_per_day(spark, folder, expected):
    _, rejects = expected
    want = bf.count_by(rejects, lambda r: (r["arrived"].date(), r["reason"]))
    got = {(r.arrival_date, r.reason): r.lines for r in activity.app_log_rejects(spark, folder).collect()}
    assert got == dict(want)


def test_dau_first_seen(spark, folder, expected):
    best = bf.dau_first_seen(expected[0])
    got = {(r.dt, r.mid): r for r in activity.dau_first_seen(spark, folder).collect()}
    assert set(got) == set(best)
    for key, r in best.items():
        g = got[key]
        assert (g.uid, g.ar, g.ch, g.vc, g.ts) == (r["uid"], r["ar"], r["ch"], r["vc"], r["ts"])
        assert g.hr == r["event_time"].strftime("%H") and g.mi == r["event_time"].strftime("%M")


def test_dau_counts(spark, folder, expected):
    best = bf.dau_first_seen(expected[0])
    totals = Counter(k[0] for k in best)
    assert {r.dt: r.dau for r in activity.dau_total(spark, folder).collect()} == dict(totals)
    hourly = Counter((k[0], r["event_time"].strftime("%H")) for k, r in best.items())
    assert {(r.dt, r.hr): r.devices for r in activity.dau_hourly(spark, folder).collect()} == dict(hourly)
    maps = {r.dt: r.hour_counts for r in activity.dau_hour_map(spark, folder).collect()}
    assert {d: sum(m.values()) for d, m in maps.items()} == dict(totals)


def test_new_devices_and_retention(spark, folder, expected):
    starts = [r for r in expected[0] if r["kind"] == "start"]
    days_of = bf.group_lists(starts, lambda r: r["mid"])
    first = {m: min(r["dt"] for r in rs) for m, rs in days_of.items()}
    active = {(r["mid"], r["dt"]) for r in starts}
    assert {r.dt: r.new_mid for r in activity.new_devices(spark, folder).collect()} == dict(Counter(first.values()))
    import datetime as dt

    got = {r.dt: (r.new_mid, r.retained) for r in activity.device_next_day_retention(spark, folder).collect()}
    want = {}
    for m, d in first.items():
        n, k = want.get(d, (0, 0))
        want[d] = (n + 1, k + ((m, d + dt.timedelta(days=1)) in active))
    assert got == want


def test_channel_province_late_pages(spark, folder, expected):
    valid = expected[0]
    starts = [r for r in valid if r["kind"] == "start"]
    pairs = {(r["dt"], r["ch"], r["mid"]) for r in starts}
    ch = Counter((d, c) for d, c, _ in pairs)
    assert {(r.dt, r.ch): r.devices for r in activity.dau_by_channel(spark, folder).collect()} == dict(ch)

    late = {}
    for r in valid:
        n, l, e = late.get(r["dt"], (0, 0, 0))
        late[r["dt"]] = (n + 1, l + (r["arrived"].date() > r["dt"]), e + (r["arrived"] < r["event_time"]))
    got = {r.dt: (r.lines, r.late_lines, r.early_lines) for r in activity.late_log_report(spark, folder).collect()}
    assert got == late

    pages = Counter(r["page_id"] for r in valid if r["kind"] == "page" and r["page_id"] is not None)
    top = sorted(pages.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:24]
    got = [(r.page_id, r.logs, r.rank) for r in activity.top_page_ids(spark, folder).orderBy("rank").collect()]
    assert got == [(p, n, i + 1) for i, (p, n) in enumerate(top)]


def test_province_groups_sum_to_dau(spark, folder, expected):
    totals = Counter(k[0] for k in bf.dau_first_seen(expected[0]))
    got = Counter()
    for r in activity.dau_by_province(spark, folder).collect():
        got[r.dt] += r.devices
    assert got == totals


def test_redelivery_and_route_counts(spark, folder):
    rows = sorted(bf.rows(os.path.join(folder, "app_log.parquet")), key=lambda r: r["log_id"])
    seen, want = set(), {}
    for r in rows:
        d = r["arrived"].date()
        n, k = want.get(d, (0, 0))
        want[d] = (n + 1, k + (r["line"] in seen))
        seen.add(r["line"])
    got = {r.arrival_date: (r.lines, r.repeats) for r in activity.log_redelivery_report(spark, folder).collect()}
    assert got == want
    per_day = Counter()
    for r in activity.log_route_counts(spark, folder).collect():
        per_day[r.archive_date] += r.lines
    assert dict(per_day) == {d: n for d, (n, _) in want.items()}


def test_dau_vs_yesterday_edges(spark, folder):
    hourly = {(r.dt, r.hr): r.devices for r in activity.dau_hourly(spark, folder).collect()}
    days = {d for d, _ in hourly}
    import datetime as dt

    want = {}
    for (d, h), n in hourly.items():
        want[(d, h)] = (n, hourly.get((d - dt.timedelta(days=1), h)))
        nd = d + dt.timedelta(days=1)
        if nd in days and (nd, h) not in hourly:
            want[(nd, h)] = (None, n)
    got = {(r.dt, r.hr): (r.today, r.yesterday) for r in activity.dau_vs_yesterday(spark, folder).collect()}
    assert got == want


def test_dau_by_version(spark, folder, expected):
    pairs = {(r["dt"], r["vc"], r["mid"]) for r in expected[0] if r["kind"] == "start"}
    want = Counter((d, v) for d, v, _ in pairs)
    assert {(r.dt, r.vc): r.devices for r in activity.dau_by_version(spark, folder).collect()} == dict(want)
