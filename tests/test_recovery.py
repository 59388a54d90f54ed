"""Inputs and failures that production brings: part files, replays, quiet feeds, broken and odd messages."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from martpulse.operators import applog, feed, orders
from martpulse.sources import sinks, topics
from martpulse.sources.sinks import batch_schema, read_batches, write_batch
from martpulse.sources.tables import stream_table
from martpulse.streaming.orders import DWD_LINE_COLUMNS, OrderPipeline, start_brand_job, start_line_job, start_wide_job, _dwd_stream
from martpulse.streaming.runtime import await_done, start_batches, stream_files


def rows(df):
    return sorted(map(repr, df.collect()))


def linked(sf001, tmp_path, **tables):
    """A data folder with links to the tables of ``sf001``; those given are written instead."""
    folder = tmp_path / "data"
    folder.mkdir()
    for path in glob.glob(f"{sf001}/*.parquet"):
        if os.path.basename(path)[:-8] not in tables:
            os.symlink(path, folder / os.path.basename(path))
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_a_finished_batch_keeps_its_files(spark, tmp_path):
    path = str(tmp_path / "table")
    write_batch(spark.range(3), path, 0)
    files = glob.glob(f"{path}/batch_id=0/*.parquet")
    write_batch(spark.range(5), path, 0)
    assert glob.glob(f"{path}/batch_id=0/*.parquet") == files
    assert read_batches(spark, path).count() == 3


def test_an_unfinished_batch_shows_nothing(spark, tmp_path, monkeypatch):
    """The job dies after the last file of a batch, before the batch is noted as finished; a stream reads the table meanwhile."""
    path, read = str(tmp_path / "table"), []
    write_batch(spark.range(3), path, 0)

    def follow():
        stream = stream_files(spark, path, batch_schema(spark, path))
        await_done(start_batches(stream, lambda batch, _: read.extend(r["id"] for r in batch.collect()), str(tmp_path / "read"), "follower"))

    with monkeypatch.context() as broken:
        broken.setattr(sinks, "_note", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_batch(spark.range(3, 9), path, 1)
    follow()
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "_reveal", lambda *_: 1 / 0)  # now it dies before the files have moved
        with pytest.raises(ZeroDivisionError):
            write_batch(spark.range(3, 9), path, 1)
    follow()
    assert sorted(read) == [0, 1, 2] and read_batches(spark, path).count() == 3
    write_batch(spark.range(3, 9), path, 1)
    follow()
    assert sorted(read) == list(range(9)) and read_batches(spark, path).count() == 9


def test_replayed_layers_double_nothing(spark, sf001):
    """Each job loses its last commit in turn; it and those after it start again."""
    p = OrderPipeline(spark, sf001, "replay")
    p.brands()
    before = rows(p.read("order_wide"))
    total = p.read("trademark_stat").agg(F.sum("amount")).first()[0]
    assert before and total == p.read("order_wide").agg(F.sum("final_detail_amount")).first()[0]
    restart = {
        "dwd_order_detail": lambda: start_line_job(stream_table(spark, sf001, "db_feed"), p.store, p.root),
        "order_wide": lambda: start_wide_job(*p._dwd_streams(), p.root),
        "trademark_stat": lambda: start_brand_job(_dwd_stream(spark, os.path.join(p.root, "order_wide")), p.root),
    }
    for name in restart:
        commits = glob.glob(os.path.join(p.root.removeprefix("file:"), "_checkpoints", name, "commits", "[0-9]*"))
        last = max(commits, key=lambda c: int(os.path.basename(c)))
        # The note of the finished batch may be lost too.
        note = os.path.join(p.root.removeprefix("file:"), name, "_batches", f"{os.path.basename(last)}.done")
        for file in (last, note):
            for own in (file, os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc")):
                if os.path.exists(own):
                    os.remove(own)
        for later in list(restart)[list(restart).index(name):]:
            await_done(restart[later]())
        assert rows(p.read("order_wide")) == before
        assert p.read("trademark_stat").agg(F.sum("amount")).first()[0] == total


def test_a_feed_without_orders_gives_empty_tables(spark, sf001, tmp_path):
    quiet = spark.read.parquet(f"{sf001}/db_feed.parquet").where(~F.col("body").contains("order_"))
    p = OrderPipeline(spark, linked(sf001, tmp_path, db_feed=quiet.coalesce(1)), "quiet")
    p.brands()
    assert p.read("dwd_order_detail").select(*DWD_LINE_COLUMNS).count() == 0
    assert p.read("order_wide").select(*orders.ORDER_WIDE_COLUMNS).count() == 0


@pytest.mark.parametrize("tail, valid", [("", True), (" \n", True), (" xyz", False), ("{}", False), (",{}", False), ("],[1", False), ("}", False)])
def test_a_line_is_one_object_and_nothing_else(spark, tail, valid):
    line = '{"common": {"mid": "mid_1"}, "start": {"entry": "icon"}, "ts": 1715000000000}' + tail
    df = spark.createDataFrame([(1, line)], "log_id bigint, line string").withColumn("arrived", F.lit("2024-05-10").cast("timestamp"))
    assert applog.decode_app_log(df).count() == int(valid)
    assert [r["reason"] for r in applog.app_log_quarantine(df).collect()] == [] if valid else ["not_json"]


def test_huge_times_fail_no_job(spark):
    line = '{"common": {"mid": "mid_1"}, "start": {"entry": "icon"}, "ts": 1715000000000000000}'
    df = spark.createDataFrame([(1, line)], "log_id bigint, line string").withColumn("arrived", F.lit("2024-05-10").cast("timestamp"))
    decoded = applog.decode_app_log(df)
    assert [r["event_time"] for r in decoded.collect()] == [None]
    assert applog.start_logs(decoded).count() == 0
    body = '{"table": "t", "type": "insert", "ts": 1715000000000000, "data": {"id": 1}}'
    change = spark.createDataFrame([(1, body)], "seq bigint, body string").withColumn("arrived", F.lit("2024-05-10").cast("timestamp"))
    assert [r["commit_time"] for r in feed.decode_feed(change).collect()] == [None]


def test_topic_messages_become_job_inputs(spark):
    messages = spark.createDataFrame([("k", "v", "t", 1, 7)], "key string, value string, topic string, partition int, offset bigint").withColumn("timestamp", F.current_timestamp())
    line, change = topics.log_lines(messages).first(), topics.feed_changes(messages).first()
    assert (line["log_id"], line["line"]) == (change["seq"], change["body"]) == ((1 << 48) + 7, "v")


def test_day_filter_reaches_the_orders(spark, sf001):
    from martpulse.plans import orders as plans

    plan = plans.orders_of_day(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    scan = plan[:plan.index("Window")].count("Window"), plan[plan.index("Window"):]
    assert "create_time" in scan[1] and ">= 2024-05-20" in scan[1]
