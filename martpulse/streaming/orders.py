"""Order streaming jobs: enriched orders and lines, the wide table, pairings and brand totals.

Jobs are layered and connected by tables: the ODS router feeds the
dimension store; the order and line jobs publish enriched rows (DWD); the
wide job joins the two DWD streams and allocates payments; the brand job
totals the wide stream per micro-batch. ``OrderPipeline`` runs the layers
in order over one data folder.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martpulse.functions.time import utc_date
from martpulse.operators import current, feed, orders, pairing, revenue
from martpulse.operators.dimensions import DEFAULT_AS_OF, PROVINCE
from martpulse.operators.lookup import fits_broadcast, lookup
from martpulse.plans.orders import feed_order_wide_batch
from martpulse.session import job_dir
from martpulse.sources.sinks import (
    batch_schema, declare_table, insert_new_keys, key_range, keys_already_held, read_batches, write_batch,
)
from martpulse.sources.topic_log import SCHEMA, append, read_topic, topic_stream
from martpulse.sources.topics import feed_changes, message_place
from martpulse.sources.tables import read_table, spread, stream_table
from martpulse.streaming.feed import DimensionStore, run_ods_route
from martpulse.streaming.runtime import await_done, checkpoint_of, few_partitions, start_batches, stream_files

DWD_ORDER_COLUMNS = (
    "id", "province_id", "order_status", "user_id", "final_total_amount", "benefit_reduce_amount",
    "original_total_amount", "feight_fee", "expire_time", "create_time", "operate_time", "create_date",
    "create_hour", "if_first_order", "province_name", "province_area_code", "province_3166_2_code",
    "user_age_group", "user_gender",
)
DWD_LINE_COLUMNS = (
    "id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time", "spu_id", "tm_id",
    "category3_id", "spu_name", "tm_name", "category3_name",
)
ORDER_TOPIC = "DWD_ORDER_INFO"
LINE_TOPIC = "DWD_ORDER_DETAIL"
WIDE_TOPIC = "DWS_ORDER_WIDE"
CHANGE_TOPIC = "ORDER_CHANGES"
WATERMARK = "600 seconds"
WINDOW_RANGE = "15 seconds"


#: The user state is stored in so many buckets by a hash of the user; a micro-batch reads those of its own users.
USER_BUCKETS = 64


def _user_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")


def _ods_rows(batch: DataFrame, table: str) -> DataFrame:
    return feed.route_to_ods(feed.decode_feed_with_image(feed.may_concern(spread(batch), table)))


# ---------------------------------------------------------------- order job (DWD)

def seed_user_state(order_history: DataFrame, state_path: str) -> None:
    """Record the users of the order history as known, with their first order (batch -1)."""
    _write_user_state(orders.user_state(order_history), state_path, -1)


def _write_user_state(users: DataFrame, state_path: str, batch_id: int) -> None:
    bucketed = users.withColumn("bucket", _user_bucket())
    write_batch(bucketed.repartition("bucket"), state_path, batch_id, ("bucket",))


def users_known(users: DataFrame, state_path: str, batch_id: int) -> DataFrame:
    """The state, before ``batch_id``, of those who are in the one column of ``users``; only their buckets are read."""
    buckets = [r[0] for r in users.select(_user_bucket()).distinct().collect()]  # USER_BUCKETS at most
    state = read_batches(users.sparkSession, state_path, before=batch_id).where(F.col("bucket").isin(buckets))
    held = keys_already_held(state, users, ["user_id"])
    return state.join(F.broadcast(held) if fits_broadcast(held) else held, "user_id", "left_semi")


def start_order_job(feed_stream: DataFrame, store: DimensionStore, root: str, as_of: str = DEFAULT_AS_OF,
                    available_now: bool = True) -> StreamingQuery:
    """Flag first orders, add date parts, province and user attributes; publish; keep user state.

    Per micro-batch: the batch's orders, one per id (first copy), minus ids
    already published; a user absent from the state gets '1' on the batch's
    earliest order by (create_time, id); dimensions are re-read from the
    store. Orders are written and published before the new user state, and
    all lookups use only earlier batches, so a replay gives the same flags.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        process_orders(feed.feed_orders(_ods_rows(batch, "order_info")), store, root, batch_id, as_of)

    return start_batches(feed_stream, handle, checkpoint_of(root, "dwd_order_info"), "dwd_order_info", available_now)


def process_orders(arrived: DataFrame, store: DimensionStore, root: str, batch_id: int, as_of: str = DEFAULT_AS_OF) -> None:
    """The order job's work on the orders of one micro-batch; see ``start_order_job``."""
    spark, table, state_path = arrived.sparkSession, os.path.join(root, "dwd_order_info"), os.path.join(root, "user_state")
    arrived = arrived.persist()
    fresh = arrived
    published = read_batches(spark, table, before=batch_id)
    if published is not None:
        # Order ids grow over time: only published files overlapping the batch's ids are read.
        low, high = key_range(arrived, "id")
        if low is not None:
            published = published.where(F.col("id").between(low, high))
        fresh = arrived.join(keys_already_held(published, arrived, ["id"]), "id", "left_anti")
    try:
        batch_users = fresh.select("user_id").where(F.col("user_id").isNotNull())
        known = users_known(batch_users, state_path, batch_id).select("user_id", F.col("first_order_id").alias("known_first"))
        flagged = lookup(fresh, known, "user_id")
        new_firsts = (
            flagged.where(F.col("known_first").isNull() & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min_by("id", F.struct("create_time", "id")).alias("new_first"))
        ).persist()
        # Flags join back on the order id, so a heavy buyer is not a skewed join key.
        first_ids = new_firsts.select(F.col("new_first").alias("id"), F.lit(True).alias("_new"))
        flagged = flagged.join(first_ids, "id", "left").withColumn(
            "if_first_order",
            F.when(F.col("_new"), F.lit(orders.FIRST)).otherwise(F.lit(orders.REPEAT)),
        )
        enriched = orders.enrich_orders(
            flagged, store.table(PROVINCE), store.user(as_of, of=batch_users), as_of,
        ).select(*DWD_ORDER_COLUMNS, "seq", "arrived").persist()
        write_batch(enriched, table, batch_id)
        messages = orders.encode_json(enriched.select(*DWD_ORDER_COLUMNS, "seq"), beside=("seq",))
        append(messages, os.path.join(root, "topics", ORDER_TOPIC), batch_id, ["seq"])
        _write_user_state(
            new_firsts.select("user_id", F.lit(orders.FIRST).alias("if_consumed"), F.col("new_first").alias("first_order_id")),
            state_path, batch_id,
        )
        enriched.unpersist()
        new_firsts.unpersist()
    finally:
        arrived.unpersist()


def start_line_job(feed_stream: DataFrame, store: DimensionStore, root: str,
                   available_now: bool = True) -> StreamingQuery:
    """Add SKU product family, brand and category to each new line; publish it.

    The SKU dimension is re-read from the store on every micro-batch, so a
    line sees the SKU as it is when the line is processed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        process_lines(feed.feed_lines(_ods_rows(batch, "order_detail")), store, root, batch_id)

    return start_batches(feed_stream, handle, checkpoint_of(root, "dwd_order_detail"), "dwd_order_detail",
                         available_now)


def process_lines(lines: DataFrame, store: DimensionStore, root: str, batch_id: int) -> None:
    """The line job's work on the lines of one micro-batch; see ``start_line_job``. Messages have no key."""
    enriched = orders.enrich_lines(lines, store.sku()).select(*DWD_LINE_COLUMNS, "seq", "arrived").persist()
    try:
        fresh = insert_new_keys(enriched, os.path.join(root, "dwd_order_detail"), batch_id, ["id"], within={"id": key_range(enriched, "id")})
        messages = orders.encode_json(fresh.select(*DWD_LINE_COLUMNS, "seq"), beside=("seq",)).withColumn("key", F.lit(None).cast("string"))
        append(messages, os.path.join(root, "topics", LINE_TOPIC), batch_id, ["seq", "value"])
    finally:
        enriched.unpersist()


# ---------------------------------------------------------------- topic to topic

def start_topic_job(changes: DataFrame, store: DimensionStore, root: str, as_of: str = DEFAULT_AS_OF,
                    available_now: bool = True) -> StreamingQuery:
    """Read change messages from a topic (``topic_stream``), publish enriched orders and lines to theirs.

    Orders and lines are treated as by the order and line jobs; of several
    copies the first by time, partition and offset counts. Broken messages go
    to the table ``topic_quarantine`` with their place. The query's checkpoint keeps
    the position in each partition and confirms it after a micro-batch is
    published, so one that fails is repeated, and what it had published stays.
    """
    quarantine = os.path.join(root, "topic_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        parsed = feed.parse_feed(spread(feed_changes(batch))).persist()
        try:
            valid, rejects = feed.split_feed(parsed)
            write_batch(rejects.select(*message_place("seq"), "arrived", "body", "reason"), quarantine, batch_id)
            ods = feed.route_to_ods(valid)
            process_orders(feed.feed_orders(ods, ("arrived", "seq")), store, root, batch_id, as_of)
            process_lines(feed.feed_lines(ods, ("arrived", "seq")), store, root, batch_id)
        finally:
            parsed.unpersist()

    return start_batches(changes, handle, checkpoint_of(root, "fact_topics"), "fact_topics", available_now)


def read_fact_topics(spark: SparkSession, root: str) -> DataFrame:
    """All messages that ``start_topic_job`` has published: ``topic, id, key, value``."""
    both = [read_topic(spark, os.path.join(root, "topics", name)).withColumn("topic", F.lit(name)) for name in (ORDER_TOPIC, LINE_TOPIC)]
    return both[0].unionByName(both[1]).select("topic", F.get_json_object("value", "$.id").cast("bigint").alias("id"), "key", "value")


def start_change_topic(feed_stream: DataFrame, root: str, partitions: int = 4, available_now: bool = True) -> StreamingQuery:
    """Publish every change of an order, keyed by the order, so that the next jobs read its changes in sequence."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append(current.order_change_messages(feed.decode_feed(feed.may_concern(spread(batch), "order_info"))), os.path.join(root, "topics", CHANGE_TOPIC), batch_id, ["seq"], partitions)

    return start_batches(feed_stream, handle, checkpoint_of(root, "order_change_topic"), "order_change_topic", available_now)


def order_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all order changes of the feed to a topic, and read it back as a stream."""
    root = job_dir(spark, "order_change_messages")
    await_done(start_change_topic(stream_table(spark, data_dir, "db_feed"), root))
    table = os.path.join(root, "read")
    await_done(start_batches(
        topic_stream(spark, os.path.join(root, "topics", CHANGE_TOPIC)), lambda batch, batch_id: write_batch(batch, table, batch_id),
        checkpoint_of(root, "order_change_reader"), "order_change_reader"))
    rows = read_batches(spark, table)
    if rows is None:
        rows = spark.createDataFrame([], SCHEMA)
    return rows.select("partition", "offset", "key", "value", F.get_json_object("value", "$.seq").cast("bigint").alias("seq"), F.get_json_object("value", "$.type").alias("op_type"))


# ---------------------------------------------------------------- joins of the DWD streams

def _dwd_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_files(spark, path, batch_schema(spark, path), max_files_per_trigger=None).drop("batch_id")


def _order_side(orders_stream: DataFrame) -> DataFrame:
    return orders_stream.select(
        F.col("id").alias("o_id"), "order_status", "create_time", "user_id", "benefit_reduce_amount",
        "original_total_amount", "feight_fee", "final_total_amount", "if_first_order", "province_name",
        "province_area_code", "user_age_group", "user_gender", F.col("create_date").alias("dt"),
        F.col("arrived").alias("o_arrived"),
    ).withWatermark("o_arrived", WATERMARK).dropDuplicatesWithinWatermark(["o_id"])


def _line_side(lines_stream: DataFrame) -> DataFrame:
    return lines_stream.select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"), "sku_id",
        F.col("order_price").alias("sku_price"), "sku_num", "sku_name", "spu_id", "tm_id", "category3_id",
        "spu_name", "tm_name", "category3_name", F.col("arrived").alias("l_arrived"),
    ).withWatermark("l_arrived", WATERMARK).dropDuplicatesWithinWatermark(["order_detail_id"])


def window_pairs(orders_stream: DataFrame, lines_stream: DataFrame) -> DataFrame:
    """Stream-stream join inside the sliding window: a ±15 s range bounds the state,
    the 5-second slice condition decides the match."""
    o, l = _order_side(orders_stream), _line_side(lines_stream)
    cond = (
        (F.col("o_id") == F.col("l_order_id"))
        & F.col("l_arrived").between(
            F.col("o_arrived") - F.expr(f"INTERVAL {WINDOW_RANGE}"), F.col("o_arrived") + F.expr(f"INTERVAL {WINDOW_RANGE}")
        )
        & pairing.window_condition(F.col("o_arrived"), F.col("l_arrived"))
    )
    return o.join(l, cond).withColumnRenamed("o_id", "order_id")


def cache_pairs(orders_stream: DataFrame, lines_stream: DataFrame, seconds: int = pairing.CACHE_SECONDS) -> DataFrame:
    """Stream-stream join of orders and lines arriving at most ``seconds`` apart, either first."""
    o, l = _order_side(orders_stream), _line_side(lines_stream)
    span = F.expr(f"INTERVAL {seconds} SECONDS")
    cond = (F.col("o_id") == F.col("l_order_id")) & F.col("l_arrived").between(
        F.col("o_arrived") - span, F.col("o_arrived") + span
    )
    return o.join(l, cond).withColumnRenamed("o_id", "order_id")


#: Lines of an order lie up to 600 s on either side of it, so sums of its earlier lines are needed for twice that time.
CARRY_SECONDS = 2 * pairing.CACHE_SECONDS


def _share_out(pairs: DataFrame, sums: str, batch_id: int) -> DataFrame:
    """Adds ``final_detail_amount`` to a micro-batch of paired lines, which follow those of earlier batches.

    The table ``sums`` holds what each batch's lines added up to per order,
    partitioned by day of arrival. Only rows of the last ``CARRY_SECONDS`` are
    read. This batch's own sums are added; a replay reads only earlier ones and
    so gives the same shares.
    """
    carried = read_batches(pairs.sparkSession, sums, before=batch_id)
    first = pairs.agg(F.min(F.unix_micros("l_arrived"))).first()[0]
    if carried is not None and first is not None:
        since = F.timestamp_micros(F.lit(first - CARRY_SECONDS * 1_000_000))
        carried = carried.where((F.col("day") >= utc_date(since)) & (F.col("arrived") >= since)).groupBy("order_id").agg(
            *(F.sum(c).alias(c) for c in ("gross", "proportional", "free")))
    own = orders.order_sums(pairs, F.max("l_arrived").alias("arrived")).withColumn("day", utc_date(F.col("arrived")))
    write_batch(own, sums, batch_id, ("day",))
    return orders.allocate(pairs, carried=carried)


def _with_share(pairs: DataFrame, columns: tuple[str, ...]) -> StructType:
    return pairs.withColumn("final_detail_amount", F.lit(None).cast("decimal(18,2)")).select(*columns).schema


def start_wide_job(orders_stream: DataFrame, lines_stream: DataFrame, root: str,
                   available_now: bool = True) -> StreamingQuery:
    """Join orders and lines in the sliding window, allocate payments, write and publish the wide rows.

    The join emits each (order, line) pair once; each micro-batch continues
    the running sums of the orders it meets; the wide table is partitioned by
    ``dt`` and written per micro-batch idempotently.
    """
    table = os.path.join(root, "order_wide")
    pairs = window_pairs(orders_stream, lines_stream)
    declare_table(pairs.sparkSession, table, _with_share(pairs, orders.ORDER_WIDE_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = _share_out(batch, os.path.join(root, "order_wide_sums"), batch_id).select(*orders.ORDER_WIDE_COLUMNS).persist()
        try:
            write_batch(rows, table, batch_id, ("dt",))
            messages = orders.encode_json(rows, "order_detail_id").withColumn("line", F.col("key").cast("bigint"))
            append(messages, os.path.join(root, "topics", WIDE_TOPIC), batch_id, ["line"])
        finally:
            rows.unpersist()
            batch.unpersist()

    return start_batches(pairs, handle, checkpoint_of(root, "order_wide"), "order_wide_stream", available_now)


def start_cache_job(orders_stream: DataFrame, lines_stream: DataFrame, root: str, preview_rows: int = 1000,
                    show: bool = False, available_now: bool = True) -> StreamingQuery:
    """Pair orders and lines arriving up to 600 s apart, in either order; each pair once.

    Each micro-batch's first ``preview_rows`` pairs are kept in a preview
    table (and printed when ``show``) for a quick look.
    """
    table = os.path.join(root, "order_wide_cache")
    preview = os.path.join(root, "preview")
    pairs = cache_pairs(orders_stream, lines_stream).select("order_id", "order_detail_id", "user_id", "sku_id", "sku_num")
    declare_table(pairs.sparkSession, table, pairs.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch, table, batch_id)
            head = batch.limit(preview_rows)
            write_batch(head, preview, batch_id)
            if show:
                head.show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    return start_batches(pairs, handle, checkpoint_of(root, "order_wide_cache"), "order_wide_cache", available_now)


def start_allocate_job(orders_stream: DataFrame, lines_stream: DataFrame, root: str,
                       available_now: bool = True) -> StreamingQuery:
    """Allocate payments over lines paired by the 600-second join, carrying sums across batches."""
    table = os.path.join(root, "allocated")
    columns = ("order_id", "order_detail_id", "final_detail_amount")
    pairs = cache_pairs(orders_stream, lines_stream).select(
        "order_id", "order_detail_id", "l_arrived", "final_total_amount", "original_total_amount", "sku_price", "sku_num")
    declare_table(pairs.sparkSession, table, _with_share(pairs, columns))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(_share_out(batch, os.path.join(root, "allocated_sums"), batch_id).select(*columns), table, batch_id)
        finally:
            batch.unpersist()

    return start_batches(pairs, handle, checkpoint_of(root, "allocate_stream"), "allocate_stream", available_now)


def start_brand_job(wide_stream: DataFrame, root: str, available_now: bool = True,
                    clock=None) -> StreamingQuery:
    """Per non-empty micro-batch, revenue per brand, stamped with the batch's wall-clock time.

    The rows of batch ``b`` are written to partition ``batch_id = b`` in one
    overwrite, committed with the stream position by the checkpoint: a batch
    replayed after a failure replaces its own rows, so each batch counts once.
    ``clock`` returns the stamp time (the current UTC time by default).
    """
    clock = clock or (lambda: _dt.datetime.now(_dt.timezone.utc))
    table = os.path.join(root, "trademark_stat")
    declare_table(wide_stream.sparkSession, table, StructType.fromDDL(
        "stat_time timestamp, tm_id bigint, tm_name string, amount decimal(18,2), stat_date date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = clock()
        totals = batch.groupBy("tm_id", "tm_name").agg(F.sum("final_detail_amount").cast("decimal(18,2)").alias("amount"))
        stamped = totals.select(
            F.lit(now).cast("timestamp").alias("stat_time"), "tm_id", "tm_name", "amount"
        ).withColumn("stat_date", utc_date(F.col("stat_time")))
        write_batch(stamped, table, batch_id)

    return start_batches(wide_stream, handle, checkpoint_of(root, "trademark_stat"), "trademark_stat", available_now)


# ---------------------------------------------------------------- running the layers

class OrderPipeline:
    """Runs the order layers over the tables of one data folder, each stage once, in order."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str = "orders", as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.root = job_dir(spark, name)
        self.as_of = as_of
        self._done: set[str] = set()

    def _once(self, stage: str, run) -> None:
        if stage not in self._done:
            run()
            self._done.add(stage)

    @property
    def store(self) -> DimensionStore:
        self.ods()
        return DimensionStore(self.spark, self.data_dir, self.root)

    def ods(self) -> None:
        self._once("ods", lambda: run_ods_route(self.spark, self.data_dir, self.root))

    def dwd(self) -> None:
        def run():
            store = self.store
            seed_user_state(read_table(self.spark, self.data_dir, "order_info"), os.path.join(self.root, "user_state"))
            await_done(start_order_job(stream_table(self.spark, self.data_dir, "db_feed"), store, self.root, self.as_of))
            await_done(start_line_job(stream_table(self.spark, self.data_dir, "db_feed"), store, self.root))

        self._once("dwd", run)

    def topic_to_topic(self, changes: str) -> None:
        """Process the topic of change messages at ``changes`` as ``start_topic_job`` does."""
        def run():
            store = self.store
            seed_user_state(read_table(self.spark, self.data_dir, "order_info"), os.path.join(self.root, "user_state"))
            await_done(start_topic_job(topic_stream(self.spark, changes), store, self.root, self.as_of))

        self._once("topics", run)

    def _dwd_streams(self) -> tuple[DataFrame, DataFrame]:
        self.dwd()
        return (
            _dwd_stream(self.spark, os.path.join(self.root, "dwd_order_info")),
            _dwd_stream(self.spark, os.path.join(self.root, "dwd_order_detail")),
        )

    def wide(self) -> None:
        self._once("wide", lambda: await_done(start_wide_job(*self._dwd_streams(), self.root)))

    def cache(self) -> None:
        self._once("cache", lambda: await_done(start_cache_job(*self._dwd_streams(), self.root)))

    def allocate(self) -> None:
        self._once("allocate", lambda: await_done(start_allocate_job(*self._dwd_streams(), self.root)))

    def brands(self) -> None:
        def run():
            self.wide()
            wide = _dwd_stream(self.spark, os.path.join(self.root, "order_wide"))
            await_done(start_brand_job(wide, self.root))

        self._once("brands", run)

    def read(self, table: str) -> DataFrame:
        return read_batches(self.spark, os.path.join(self.root, table))


def dwd_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router and the order job as streams; return the enriched, flagged feed orders."""
    p = OrderPipeline(spark, data_dir, "dwd_order_info")
    p.dwd()
    return p.read("dwd_order_info").select(*DWD_ORDER_COLUMNS)


def dwd_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router and the line job as streams; return the enriched feed lines."""
    p = OrderPipeline(spark, data_dir, "dwd_order_detail")
    p.dwd()
    return p.read("dwd_order_detail").select(*DWD_LINE_COLUMNS)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user state kept by the order job: history users plus the stream's new users."""
    p = OrderPipeline(spark, data_dir, "user_state")
    p.dwd()
    return p.read("user_state").select("user_id", "if_consumed", "first_order_id")


def order_wide_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers up to the wide job as streams; return the wide rows it wrote."""
    p = OrderPipeline(spark, data_dir, "order_wide_stream")
    p.wide()
    return p.read("order_wide").select(*orders.ORDER_WIDE_COLUMNS)


def order_wide_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers up to the 600-second join as streams; return its pairs."""
    p = OrderPipeline(spark, data_dir, "order_wide_cache")
    p.cache()
    return p.read("order_wide_cache").select("order_id", "order_detail_id", "user_id", "sku_id", "sku_num")


def allocate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers up to the streamed allocation; return each pair's share."""
    p = OrderPipeline(spark, data_dir, "allocate_stream")
    p.allocate()
    return p.read("allocated").select("order_id", "order_detail_id", "final_detail_amount")


def trademark_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers up to the brand job as streams; return its per-batch brand totals."""
    p = OrderPipeline(spark, data_dir, "trademark_stat")
    p.brands()
    return read_batches(spark, os.path.join(p.root, "trademark_stat"), keep_batch=True).select(
        "batch_id", "stat_date", "stat_time", "tm_id", "tm_name", "amount"
    )


def brand_revenue_stream_vs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, what the streamed wide table holds beside all feed orders and lines, joined without a time limit."""
    p = OrderPipeline(spark, data_dir, "brand_revenue")
    p.wide()
    return revenue.compare_brands(p.read("order_wide"), feed_order_wide_batch(spark, data_dir), p.store.sku())


# ---------------------------------------------------------------- orders as they stand now

def start_order_changes(feed_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest change of each order per micro-batch; readers apply them to the order table in commit order."""
    table = os.path.join(root, "order_changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(current.order_changes(feed.decode_feed_with_image(feed.may_concern(spread(batch), "order_info"))), table, batch_id)

    schema = current.order_changes(feed.decode_feed_with_image(feed_stream)).schema
    declare_table(feed_stream.sparkSession, table, schema)
    return start_batches(feed_stream, handle, checkpoint_of(root, "order_changes"), "order_changes", available_now)


def read_order_status_funnel(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Orders per day and status from the changes that ``start_order_changes`` has kept, beside the order table's."""
    table = read_table(spark, data_dir, "order_info")
    return current.order_status_funnel(current.current_orders(table, read_batches(spark, os.path.join(root, "order_changes"))), table)


def order_status_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that keeps orders current over the feed as a stream; return orders per day and status."""
    root = job_dir(spark, "order_status_funnel")
    await_done(start_order_changes(stream_table(spark, data_dir, "db_feed"), root))
    return read_order_status_funnel(spark, data_dir, root)


# ---------------------------------------------------------------- order counts in sliding windows

def start_sliding_window_job(feed_stream: DataFrame, root: str, length: str = "15 seconds",
                             slide: str = "5 seconds", lateness: str = WATERMARK,
                             available_now: bool = True) -> StreamingQuery:
    """Feed orders counted in arrival-time windows of ``length`` sliding by ``slide``.

    Orders are deduplicated by id within the lateness bound (the first copy
    counts), windowed on their arrival time, and the query runs in update
    mode: each micro-batch writes the windows whose counts changed, and a
    read keeps the latest count per window. Windows therefore appear as
    soon as they have orders and stay correct as late orders arrive.
    """
    table = os.path.join(root, "sliding_window_counts")
    decoded = feed.route_to_ods(feed.decode_feed_with_image(feed_stream)).where(F.col("topic") == feed.ORDER_TOPIC)
    orders_stream = (
        decoded.select(F.col("row_id").alias("id"), "arrived")
        .where(F.col("id").isNotNull())
        .withWatermark("arrived", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )
    counts = (
        orders_stream.groupBy(F.window("arrived", length, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = (
        counts.writeStream.queryName("sliding_window_counts").outputMode("update")
        .option("checkpointLocation", checkpoint_of(root, "sliding_window_counts")).foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    with few_partitions(feed_stream.sparkSession):
        return writer.start()


def read_sliding_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of every window written by ``start_sliding_window_job``."""
    rows = read_batches(spark, os.path.join(root, "sliding_window_counts"), keep_batch=True)
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "orders"), "batch_id").alias("r")
    )
    return latest.select("window_start", "r.window_end", "r.orders")


def sliding_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sliding-window order count over ``db_feed`` as a stream; return the counts."""
    root = job_dir(spark, "sliding_window_counts")
    await_done(start_sliding_window_job(stream_table(spark, data_dir, "db_feed"), root))
    return read_sliding_window_counts(spark, root)


# ---------------------------------------------------------------- rows the 600-second join loses

def start_late_unmatched_job(orders_stream: DataFrame, lines_stream: DataFrame, root: str,
                             seconds: int = pairing.CACHE_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Report orders and lines that find no partner within ``seconds`` of arrival.

    A full outer stream-stream join on the order id within the time bound;
    an order or line is reported once the watermark has passed its arrival
    plus the bound without a partner, so its state is dropped at the same
    time. Rows: ``side`` ('order' or 'line'), ``id``, ``order_id``.
    """
    table = os.path.join(root, "late_unmatched")
    o = orders_stream.select(F.col("id").alias("o_id"), F.col("arrived").alias("o_arrived")).withWatermark(
        "o_arrived", WATERMARK
    )
    l = lines_stream.select(
        F.col("id").alias("l_id"), F.col("order_id").alias("l_order_id"), F.col("arrived").alias("l_arrived")
    ).withWatermark("l_arrived", WATERMARK)
    span = F.expr(f"INTERVAL {seconds} SECONDS")
    cond = (F.col("o_id") == F.col("l_order_id")) & F.col("l_arrived").between(
        F.col("o_arrived") - span, F.col("o_arrived") + span
    )
    joined = o.join(l, cond, "full_outer")
    lost = joined.where(F.col("o_id").isNull() | F.col("l_id").isNull()).select(
        F.when(F.col("o_id").isNull(), F.lit("line")).otherwise(F.lit("order")).alias("side"),
        F.coalesce("l_id", "o_id").alias("id"),
        F.coalesce("l_order_id", "o_id").alias("order_id"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return start_batches(lost, handle, checkpoint_of(root, "late_unmatched"), "late_unmatched", available_now)
