"""Topics kept as files, the jobs that read and publish them, and the state these jobs keep."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from martpulse.operators import feed
from martpulse.sources import topic_log
from martpulse.sources.tables import read_table
from martpulse.streaming import orders as jobs
from martpulse.streaming.runtime import await_done, start_batches


@pytest.fixture(scope="module")
def messages(spark):
    """Numbered messages made up for the test; one key has a third of them, some have none."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 10 == 1, None).otherwise((F.col("id") % 50).cast("string"))
    return spark.range(5000).repartition(6).select(key.alias("key"), F.col("id").cast("string").alias("value"), "id")


def test_keys_keep_their_order_and_offsets_have_no_gaps(spark, messages, tmp_path):
    path = str(tmp_path / "topic")
    for batch, (low, high) in enumerate([(0, 3000), (3000, 3000), (3000, 5000)]):
        topic_log.append(messages.where(F.col("id").between(low, high - 1)), path, batch, ["id"], partitions=5)
    before = sorted(topic_log.read_topic(spark, path).collect())
    topic_log.append(messages.where("id >= 3000"), path, 2, ["id"], partitions=5)
    assert sorted(topic_log.read_topic(spark, path).collect()) == before
    offsets, keys = collections.defaultdict(list), collections.defaultdict(list)
    for m in before:
        offsets[m.partition].append(m.offset)
        keys[m.key].append((m.partition, m.offset, int(m.value)))
    assert len(before) == 5000 and all(o == list(range(len(o))) for o in offsets.values()) and len(offsets) == 5
    assert topic_log.positions_after(spark, path) == {p: len(o) for p, o in offsets.items()}
    for key, own in keys.items():
        assert key is None or (len({p for p, *_ in own}) == 1 and [v for *_, v in own] == sorted(v for *_, v in own))


def test_a_reader_goes_on_from_its_positions(spark, messages, tmp_path):
    """It fails after publishing, before its position is confirmed; then more messages arrive."""
    path, seen = str(tmp_path / "topic"), []
    topic_log.append(messages.where("id < 2000"), path, 0, ["id"])

    def run(fail, positions=None, name="reader"):
        def handle(batch, batch_id):
            seen.append({(m.partition, m.offset) for m in batch.collect()})
            if fail:
                raise RuntimeError("made up")
        await_done(start_batches(topic_log.topic_stream(spark, path, positions), handle, str(tmp_path / name), name))

    with pytest.raises(Exception, match="made up"):
        run(True)
    topic_log.append(messages.where("id >= 2000"), path, 1, ["id"])
    run(False)  # repeats the failed micro-batch
    run(False)
    assert seen[0] == seen[1] and not seen[1] & seen[2] and len(seen[1] | seen[2]) == 5000
    given = {0: 7, 1: 100}
    run(False, given, "other")
    assert seen[3] == {(p, o) for p, o in seen[1] | seen[2] if o >= given.get(p, 0)}


@pytest.fixture(scope="module")
def change_topic(spark, sf001, tmp_path_factory):
    """The feed as a topic whose partitions hold copies of one message, in two batches."""
    path = str(tmp_path_factory.mktemp("changes") / "topic")
    rows = read_table(spark, sf001, "db_feed").select(
        F.lit(None).cast("string").alias("key"), F.col("body").alias("value"), F.col("arrived").alias("timestamp"),
        (F.col("seq") % 4).cast("int").alias("partition"), "seq")
    middle = rows.agg(F.percentile_approx("seq", 0.8)).first()[0]
    topic_log.append(rows.where(F.col("seq") < middle), path, 0, ["seq"])
    topic_log.append(rows.where(F.col("seq") >= middle), path, 1, ["seq"])
    return path


def test_topic_job_publishes_each_order_and_line_once(spark, sf001, change_topic, monkeypatch):
    p = jobs.OrderPipeline(spark, sf001, "topic_job")
    with monkeypatch.context() as broken:
        write = jobs._write_user_state
        broken.setattr(jobs, "_write_user_state", lambda users, path, batch: write(users, path, batch) if batch < 0 else 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):  # orders are published, lines and positions are not
            p.topic_to_topic(change_topic)
    await_done(jobs.start_topic_job(topic_log.topic_stream(spark, change_topic), p.store, p.root))
    found = jobs.read_fact_topics(spark, p.root).collect()
    ods = feed.route_to_ods(feed.decode_feed_with_image(read_table(spark, sf001, "db_feed")))
    orders, lines = ({r["id"]: r for r in table(ods, ("arrived", "seq")).collect()} for table in (feed.feed_orders, feed.feed_lines))
    assert sorted((m.topic, m.id) for m in found) == sorted([(jobs.ORDER_TOPIC, i) for i in orders] + [(jobs.LINE_TOPIC, i) for i in lines])
    for m in found:
        value, source = json.loads(m.value), (orders if m.topic == jobs.ORDER_TOPIC else lines)[m.id]
        assert m.key == (str(m.id) if m.topic == jobs.ORDER_TOPIC else None)
        assert value.get("create_time") == (source["create_time"] and str(source["create_time"]))
        assert value.get("user_id") == source.asDict().get("user_id") and value.get("sku_id") == source.asDict().get("sku_id")
    broken = p.read("topic_quarantine")
    assert broken.columns == ["partition", "offset", "arrived", "body", "reason"]
    lost = broken.join(topic_log.read_topic(spark, change_topic), ["partition", "offset"]).where("body = value").count()
    assert lost == feed.feed_quarantine(read_table(spark, sf001, "db_feed")).count() > 0


def test_changes_of_an_order_stay_in_sequence(spark, sf001):
    found = jobs.order_change_messages(spark, sf001).collect()
    changes = {r.seq: r for r in feed.decode_feed(read_table(spark, sf001, "db_feed")).where("table_name = 'order_info' and row_id is not null").collect()}
    assert sorted(m.seq for m in found) == sorted(changes)
    last = {}
    for m in sorted(found, key=lambda m: (m.partition, m.offset)):
        value, source = json.loads(m.value), changes[m.seq]
        assert (m.key, m.op_type, value["ts"]) == (str(source.row_id), source.op_type, int(source.commit_time.timestamp()))
        assert value["data"] == (None if source.data is None else json.loads(source.data))
        assert last.get(m.key, (m.partition, -1)) < (m.partition, m.seq)
        last[m.key] = (m.partition, m.seq)


def test_a_batch_reads_only_the_buckets_of_its_users(spark, tmp_path):
    path = os.path.join(tmp_path, "state")
    history = spark.range(5000).select(F.col("id").alias("user_id"), F.lit("1").alias("if_consumed"), F.col("id").alias("first_order_id"))
    jobs._write_user_state(history, path, 0)
    known = jobs.users_known(spark.createDataFrame([(7,), (None,), (99999,)], "user_id bigint").where("user_id is not null"), path, 1)
    assert [r.user_id for r in known.collect()] == [7]
    assert len({os.path.dirname(f) for f in known.inputFiles()}) == jobs.USER_BUCKETS
    scans = [line for line in known._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    assert scans and all("bucket#" in line.split("PartitionFilters")[1] for line in scans)
