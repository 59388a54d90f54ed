"""Streaming jobs against their batch forms, over several micro-batches and across restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from martpulse.plans import feed
from martpulse.sources.sinks import last_batch, read_batches, write_batch
from martpulse.sources.topic_log import read_topic
from martpulse.sources.tables import stream_table
from martpulse.streaming import feed as feed_jobs
from martpulse.streaming import orders as order_jobs
from martpulse.streaming.runtime import await_done, start_batches, stream_files
from tests import bruteforce as bf


def _chunks(src: str, name: str, key: str, parts: int, write_now: int | None = None):
    """Split a table into ``parts`` files ordered by ``key``, so a stream reads it in several batches.

    Only the first ``write_now`` files are written at once; the returned
    function writes the rest, as if they arrived later.
    """
    folder = tempfile.mkdtemp(prefix=f"chunks-{name}-")
    table = pq.read_table(src).sort_by(key)
    step = (table.num_rows + parts - 1) // parts
    pieces = [table.slice(i * step, step) for i in range(parts)]

    def write(first: int, last: int) -> None:
        for i in range(first, last):
            pq.write_table(pieces[i], os.path.join(folder, f"{name}-{i:03d}.parquet"))

    now = parts if write_now is None else write_now
    write(0, now)
    return folder, (lambda: write(now, parts))


def assert_same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _stream(spark, folder, name):
    schema = spark.read.parquet(os.path.join(folder, f"{name}-000.parquet")).schema
    return stream_files(spark, folder, schema, glob=f"{name}-*.parquet", max_files_per_trigger=1)


@pytest.mark.parametrize("limit, batches", [({}, 1), ({"max_bytes_per_trigger": 1}, 6), ({"max_files_per_trigger": 2}, 3)])
def test_micro_batches_follow_the_size_of_a_table_not_its_files(spark, tmp_path, limit, batches):
    spark.range(60).repartition(6).write.parquet(str(tmp_path / "numbers.parquet"))
    out = str(tmp_path / "out")
    await_done(start_batches(
        stream_table(spark, str(tmp_path), "numbers", **limit), lambda batch, batch_id: write_batch(batch, out, batch_id),
        str(tmp_path / "checkpoint"), "numbers"))
    assert last_batch(spark, out) == batches - 1
    assert sorted(r.id for r in read_batches(spark, out).collect()) == list(range(60))


def test_write_batch_replay_keeps_one_copy(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    path = str(tmp_path / "t")
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    write_batch(df.limit(1), path, 1)
    assert read_batches(spark, path).count() == 3


def test_folded_change_logs_give_the_same_dimensions(spark, sf001, tmp_path):
    chunks, _ = _chunks(os.path.join(sf001, "db_feed.parquet"), "db_feed", "seq", 3)
    plain, folded = str(tmp_path / "plain"), str(tmp_path / "folded")
    await_done(feed_jobs.start_ods_route(_stream(spark, chunks, "db_feed"), plain))
    await_done(feed_jobs.start_ods_route(_stream(spark, chunks, "db_feed"), folded, fold_every=2))
    assert last_batch(spark, os.path.join(folded, "folded", "user_info")) == 1  # the third batch is read from the log
    stores = [feed_jobs.DimensionStore(spark, sf001, root) for root in (plain, folded)]
    for dim in feed_jobs.dims.DIMENSIONS.values():
        for remove_deleted in (False, True):
            assert_same(*(s.table(dim, remove_deleted) for s in stores))


@pytest.fixture(scope="module")
def order_layers(spark, sf001):
    """The order and line jobs run over the feed in three micro-batches, then the later layers."""
    chunks, _ = _chunks(os.path.join(sf001, "db_feed.parquet"), "db_feed", "seq", 3)
    root = tempfile.mkdtemp(prefix="order-layers-")
    ods_root = feed_jobs.run_ods_route(spark, sf001, os.path.join(root, "ods"))
    store = feed_jobs.DimensionStore(spark, sf001, ods_root)
    order_jobs.seed_user_state(spark.read.parquet(os.path.join(sf001, "order_info.parquet")),
                               os.path.join(root, "user_state"))
    await_done(order_jobs.start_order_job(_stream(spark, chunks, "db_feed"), store, root))
    await_done(order_jobs.start_line_job(_stream(spark, chunks, "db_feed"), store, root))
    o = order_jobs._dwd_stream(spark, os.path.join(root, "dwd_order_info"))
    l = order_jobs._dwd_stream(spark, os.path.join(root, "dwd_order_detail"))
    await_done(order_jobs.start_wide_job(o, l, root))
    o = order_jobs._dwd_stream(spark, os.path.join(root, "dwd_order_info"))
    l = order_jobs._dwd_stream(spark, os.path.join(root, "dwd_order_detail"))
    await_done(order_jobs.start_allocate_job(o, l, root))
    await_done(order_jobs.start_brand_job(order_jobs._dwd_stream(spark, os.path.join(root, "order_wide")), root))
    return root


def test_order_job_flags(spark, sf001, order_layers):
    got = read_batches(spark, os.path.join(order_layers, "dwd_order_info")).collect()
    assert len(got) == len({r.id for r in got})
    history_users = {r["user_id"] for r in bf.rows(os.path.join(sf001, "order_info.parquet"))}
    by_user = bf.group_lists(got, lambda r: r.user_id)
    for user, rows in by_user.items():
        flags = [r.if_first_order for r in rows]
        if user is None or user in history_users:
            assert set(flags) == {"0"}
        else:
            assert flags.count("1") == 1
    state = read_batches(spark, os.path.join(order_layers, "user_state")).collect()
    assert len(state) == len({r.user_id for r in state})


def test_wide_stream_pairs_and_shares(spark, sf001, order_layers):
    wide = read_batches(spark, os.path.join(order_layers, "order_wide")).collect()
    pairs = {(r.order_id, r.order_detail_id) for r in wide}
    assert len(pairs) == len(wide)
    assert pairs == {(r.order_id, r.order_detail_id) for r in feed.order_window_join(spark, sf001).collect()}
    by_order = bf.group_lists(wide, lambda r: r.order_id)
    for rows in by_order.values():
        f, o = rows[0].final_total_amount, rows[0].original_total_amount
        gross = sum((r.sku_price * r.sku_num for r in rows), Decimal(0))
        if o > 0 and gross == o and all(r.sku_price * r.sku_num >= 0 for r in rows):
            assert sum(r.final_detail_amount for r in rows) == f
        for r in rows:
            g = r.sku_price * r.sku_num
            if o > 0 and not (gross == o and g > 0):
                share = (2 * int(f * 100) * int(g * 100) + int(o * 100)) // (2 * int(o * 100))
                assert r.final_detail_amount == Decimal(share).scaleb(-2)


def test_allocate_stream_laws(spark, sf001, order_layers):
    got = read_batches(spark, os.path.join(order_layers, "allocated")).collect()
    assert {(r.order_id, r.order_detail_id) for r in got} == {
        (r.order_id, r.order_detail_id) for r in feed.order_cache_join(spark, sf001).collect()
    }


def test_brand_totals_add_up(spark, order_layers):
    stats = read_batches(spark, os.path.join(order_layers, "trademark_stat"), keep_batch=True).collect()
    wide = read_batches(spark, os.path.join(order_layers, "order_wide")).collect()
    per_brand = Counter()
    for r in stats:
        per_brand[(r.tm_id, r.tm_name)] += r.amount or 0
    want = Counter()
    for r in wide:
        want[(r.tm_id, r.tm_name)] += r.final_detail_amount or 0
    assert per_brand == want
    assert len(stats) == len({(r.batch_id, r.tm_id, r.tm_name) for r in stats})


def test_allocation_carries_sums_over_batches(spark, tmp_path):
    """Three equal lines of a made-up order, one in each batch; the last batch comes twice, as after a failure."""
    sums, out = str(tmp_path / "sums"), []
    for batch in (0, 1, 2, 2):
        pair = spark.range(1).selectExpr(
            "1L order_id", f"{batch}L order_detail_id", "20.00BD final_total_amount", "30.00BD original_total_amount",
            "10.00BD sku_price", "1L sku_num", f"timestamp'2024-05-28 23:55:00' + interval {9 * batch} minutes l_arrived")
        out.append(order_jobs._share_out(pair, sums, batch).first()["final_detail_amount"])
    assert out == [Decimal("6.67"), Decimal("6.67"), Decimal("6.66"), Decimal("6.66")]


def _forget_last_commit(checkpoint: str) -> int:
    """Drop the checkpoint's record that the last batch committed, as if the job died after writing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_order_job_replay_gives_same_rows_and_flags(spark, sf001, tmp_path):
    from martpulse.streaming.runtime import checkpoint_of

    chunks, _ = _chunks(os.path.join(sf001, "db_feed.parquet"), "db_feed", "seq", 3)
    root = str(tmp_path / "orders")
    ods_root = feed_jobs.run_ods_route(spark, sf001, os.path.join(root, "ods"))
    store = feed_jobs.DimensionStore(spark, sf001, ods_root)
    order_jobs.seed_user_state(spark.read.parquet(os.path.join(sf001, "order_info.parquet")),
                               os.path.join(root, "user_state"))
    await_done(order_jobs.start_order_job(_stream(spark, chunks, "db_feed"), store, root))
    before = sorted((r.id, r.if_first_order) for r in read_batches(spark, os.path.join(root, "dwd_order_info")).collect())
    replayed = _forget_last_commit(checkpoint_of(root, "dwd_order_info"))
    query = order_jobs.start_order_job(_stream(spark, chunks, "db_feed"), store, root)
    await_done(query)
    assert [p["batchId"] for p in query.recentProgress][:1] == [replayed]
    after = sorted((r.id, r.if_first_order) for r in read_batches(spark, os.path.join(root, "dwd_order_info")).collect())
    assert after == before
    state = read_batches(spark, os.path.join(root, "user_state")).collect()
    assert len(state) == len({r.user_id for r in state})


def test_sliding_window_stream_matches_batch(spark, sf001, tmp_path):
    chunks, _ = _chunks(os.path.join(sf001, "db_feed.parquet"), "db_feed", "seq", 3)
    root = str(tmp_path / "windows")
    await_done(order_jobs.start_sliding_window_job(_stream(spark, chunks, "db_feed"), root))
    got = order_jobs.read_sliding_window_counts(spark, root)
    want = feed.sliding_window_counts(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_unmatched_stream(spark, tmp_path):
    import datetime as dt

    from martpulse.operators import pairing as pairing_ops

    # Made-up orders and lines; the last pair, far in the future, moves the watermark past the rest.
    base = dt.datetime(2024, 5, 28, 0, 0, 0)
    orders_rows = [(1, base), (2, base + dt.timedelta(seconds=30)), (3, base + dt.timedelta(seconds=60)),
                   (9, base + dt.timedelta(days=2))]
    lines_rows = [(11, 1, base + dt.timedelta(seconds=600)), (12, 1, base + dt.timedelta(seconds=601)),
                  (21, 2, base - dt.timedelta(seconds=500)), (41, 4, base + dt.timedelta(seconds=5)),
                  (91, 9, base + dt.timedelta(days=2, seconds=1))]
    o_dir, l_dir = str(tmp_path / "o"), str(tmp_path / "l")
    o_df = spark.createDataFrame(orders_rows, "id bigint, arrived timestamp")
    l_df = spark.createDataFrame(lines_rows, "id bigint, order_id bigint, arrived timestamp")
    o_df.where("id < 9").coalesce(1).write.parquet(o_dir + "/a")
    l_df.where("id < 91").coalesce(1).write.parquet(l_dir + "/a")
    o_df.where("id = 9").coalesce(1).write.parquet(o_dir + "/b")
    l_df.where("id = 91").coalesce(1).write.parquet(l_dir + "/b")
    root = str(tmp_path / "lost")
    o_stream = stream_files(spark, o_dir + "/*", o_df.schema, max_files_per_trigger=1)
    l_stream = stream_files(spark, l_dir + "/*", l_df.schema, max_files_per_trigger=1)
    await_done(order_jobs.start_late_unmatched_job(o_stream, l_stream, root))
    got = {(r.side, r.id, r.order_id) for r in read_batches(spark, root + "/late_unmatched").collect()}
    want = {(r.side, r.id, r.order_id) for r in pairing_ops.late_unmatched(o_df, l_df).collect()} - {("order", 9, 9)}
    assert want == {("line", 12, 1), ("line", 41, 4), ("order", 3, 3)}
    assert got == want


def _check_shares(rows):
    """Shares of orders whose lines reach the original total add up; other lines keep their own share."""
    by_order = bf.group_lists(rows, lambda r: r["order_id"])
    for lines in by_order.values():
        f, o = lines[0]["paid"], lines[0]["total"]
        gross = sum(r["gross"] for r in lines)
        if o > 0 and gross == o:
            assert sum(r["share"] for r in lines) == f
        for r in lines:
            if o > 0 and r["gross"] > 0 and gross < o:
                assert r["share"] == (2 * f * r["gross"] + o) // (2 * o)


def test_allocate_stream_shares(spark, order_layers):
    shares = {(r.order_id, r.order_detail_id): r.final_detail_amount
              for r in read_batches(spark, os.path.join(order_layers, "allocated")).collect()}
    orders_by_id = {r.id: r for r in read_batches(spark, os.path.join(order_layers, "dwd_order_info")).collect()}
    lines_by_id = {r.id: r for r in read_batches(spark, os.path.join(order_layers, "dwd_order_detail")).collect()}
    rows = []
    for (oid, lid), share in shares.items():
        o, l = orders_by_id[oid], lines_by_id[lid]
        rows.append({"order_id": oid, "paid": int(o.final_total_amount * 100), "total": int(o.original_total_amount * 100),
                     "gross": int(l.order_price * 100) * l.sku_num, "share": int(share * 100)})
    _check_shares(rows)
