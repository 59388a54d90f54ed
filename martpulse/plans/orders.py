"""Batch jobs over orders and order lines: flags, enrichment, allocation, wide table, revenue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.functions.time import utc_date
from martpulse.operators import activity, current, feed, orders, revenue
from martpulse.operators.dimensions import DEFAULT_AS_OF, PROVINCE
from martpulse.plans.common import (
    current_dimension, current_sku, current_user, feed_orders_and_lines, order_wide, orders_and_lines_now, raw_feed,
    remainder_shares, starts, tables,
)
from martpulse.session import job_dir, materialize
from martpulse.sources.sinks import read_current, replace_table
from martpulse.sources.snapshot import read_parquet_in_slices


def first_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with '1' on its user's earliest order by (create_time, id), else '0'."""
    return orders.first_order_flag(tables(spark, data_dir).order_info).select("id", "user_id", "if_first_order")


def order_enrich(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every order with UTC date parts, province attributes and the user's age group and gender."""
    t = tables(spark, data_dir)
    return orders.enrich_orders(t.order_info, t.base_province, t.user_info, as_of).select(
        *orders.ORDER_ENRICH_COLUMNS
    )


def detail_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the ids and names of its SKU's product family, brand and category."""
    t = tables(spark, data_dir)
    skus = orders.snapshot_sku_names(t.sku_info, t.spu_info, t.base_trademark, t.base_category3)
    return orders.enrich_lines(t.order_detail, skus).select(*orders.DETAIL_ENRICH_COLUMNS)


def allocate_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's share of its order's payment in cents; complete orders add up exactly."""
    return remainder_shares(tables(spark, data_dir))


def allocate_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's own rounded proportional share of its order's payment."""
    t = tables(spark, data_dir)
    return orders.allocate_lines(t.order_info, t.order_detail, remainder=False)


def unbalanced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose line shares do not add up to the amount paid, with the gap."""
    t = tables(spark, data_dir)
    return orders.unbalanced_orders(t.order_info, remainder_shares(t))


def order_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order-line table (not written; see ``martpulse.streaming`` for the written form)."""
    return order_wide(tables(spark, data_dir))


def encode_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as keyed JSON messages for publishing."""
    return orders.encode_json(tables(spark, data_dir).order_info)


def orphan_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order is missing, with the UTC day of the line."""
    t = tables(spark, data_dir)
    return orders.orphan_lines(t.order_detail, t.order_info)


def top_skus_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 SKUs sold in the largest quantity over lines with an order."""
    t = tables(spark, data_dir)
    return orders.top_skus_by_quantity(t.order_detail, t.order_info)


def user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who have ever ordered, with their first order over the history and the feed."""
    t = tables(spark, data_dir)
    feed_orders, _ = feed_orders_and_lines(t)
    cols = ["id", "user_id", "create_time"]
    return orders.user_state(t.order_info.select(*cols).unionByName(feed_orders.select(*cols)))


def _brand_shares(t) -> DataFrame:
    """Line shares with their day and brand: no other dimension is read."""
    skus = orders.snapshot_sku_names(t.sku_info, t.spu_info, t.base_trademark, t.base_category3)
    return orders.enrich_lines(orders.dated_shares(t.order_info, t.order_detail), skus)


def trademark_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and brand from allocated line shares."""
    return revenue.trademark_amount(_brand_shares(tables(spark, data_dir)))


def brand_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per brand over all orders, with no date filter."""
    return revenue.brand_revenue_total(_brand_shares(tables(spark, data_dir)))


def brand_top_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten brands with the highest revenue on each day."""
    return revenue.brand_top_daily(trademark_amount(spark, data_dir))


def sku_top_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten SKUs with the highest allocated revenue on each day."""
    return revenue.sku_top_daily(_dated(tables(spark, data_dir)))


def _dated(t):
    return orders.dated_shares(t.order_info, t.order_detail)


def order_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated revenue per UTC day of order creation."""
    return revenue.order_amount_total(_dated(tables(spark, data_dir)))


def order_amount_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated revenue per day and two-digit hour of order creation."""
    return revenue.order_amount_hourly(_dated(tables(spark, data_dir)))


def order_amount_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue of each day beside the same hour of the day before."""
    return revenue.order_amount_vs_yesterday(order_amount_hourly(spark, data_dir))


def _first_seen_stored(t) -> DataFrame:
    # The parsed and reduced start logs feed several results; store them once.
    return materialize(activity.dau_first_seen(starts(t)))


def _dau_days(first_seen: DataFrame) -> DataFrame:
    return first_seen.groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))


def _new_devices(first_seen: DataFrame) -> DataFrame:
    firsts = first_seen.groupBy("mid").agg(F.min("dt").alias("dt"))
    return firsts.groupBy("dt").agg(F.count(F.lit(1)).alias("new_mid"))


def realtime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ordered dashboard rows per day: active devices, new devices, revenue."""
    t = tables(spark, data_dir)
    first_seen = _first_seen_stored(t)
    return revenue.realtime_total(
        _dau_days(first_seen), _new_devices(first_seen), revenue.order_amount_total(_dated(t))
    )


REALTIME_METRICS = ("dau", "order_amount")


def realtime_hour(spark: SparkSession, data_dir: str, metrics: tuple[str, ...] = REALTIME_METRICS) -> DataFrame:
    """Today's and yesterday's hour maps per day for the requested metrics ('dau', 'order_amount')."""
    unknown = [m for m in metrics if m not in REALTIME_METRICS]
    if unknown:
        raise ValueError(f"unknown metric: {', '.join(unknown)}")
    t = tables(spark, data_dir)
    amount_hourly = revenue.order_amount_hourly(_dated(t))
    amount_days = amount_hourly.select("dt").distinct()
    first_seen = _first_seen_stored(t)
    both = revenue.realtime_hour(
        _dau_days(first_seen), activity.dau_hourly(first_seen), amount_days, amount_hourly,
    )
    return both.where(F.col("metric").isin(*metrics))


def revenue_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and buyers per day and province."""
    return revenue.revenue_by_province_day(order_wide(tables(spark, data_dir)))


def revenue_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and buyers per user age group and gender."""
    return revenue.revenue_by_age_gender(order_wide(tables(spark, data_dir)))


def first_order_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per day, first orders apart from repeat orders."""
    return revenue.first_order_revenue_daily(order_wide(tables(spark, data_dir)))


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount paid per creation day and status."""
    return revenue.order_status_daily(tables(spark, data_dir).order_info)


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per day (HyperLogLog++, 1% target error)."""
    return revenue.distinct_buyers_approx(tables(spark, data_dir).order_info)


def tumbling_brand_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand revenue per 5-second window of order creation."""
    return revenue.tumbling_brand_amount(order_wide(tables(spark, data_dir)))


def orders_of_day(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """The wide rows of one day (default 2024-05-20), as the dashboard reads them."""
    return revenue.orders_of_day(order_wide(tables(spark, data_dir), day), day)


def feed_order_wide_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streamed wide table: every feed line with its feed order, allocated by line id."""
    feed_orders, feed_lines = feed_orders_and_lines(tables(spark, data_dir))
    o = feed_orders.select(
        F.col("id").alias("order_id"), "final_total_amount", "original_total_amount",
        utc_date(F.col("create_time")).alias("dt"),
    )
    l = feed_lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("order_price").alias("sku_price"), "sku_num"
    )
    return orders.allocate(l.join(o, "order_id")).select(
        "order_detail_id", "order_id", "dt", "sku_id", "sku_price", "sku_num", "final_detail_amount"
    )


def table_snapshot_read(spark: SparkSession, data_dir: str, slices: int = 8, lower: int | None = None,
                        upper: int | None = None) -> DataFrame:
    """The order table read in ``slices`` parallel ranges of its ids (or from ``lower`` to ``upper``), every row exactly once."""
    path = os.path.join(data_dir, "order_info.parquet")
    return read_parquet_in_slices(spark, path, "id", lower, upper, slices).select(
        "id", "user_id", "order_status", "final_total_amount", "create_time"
    )


def order_wide_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order-line table, write it partitioned by ``dt`` and read it back."""
    path = os.path.join(job_dir(spark, "order_wide_batch"), "order_wide")
    order_wide(tables(spark, data_dir)).write.partitionBy("dt").parquet(path)
    return spark.read.parquet(path).select(*orders.ORDER_WIDE_COLUMNS)


def read_wide_day(spark: SparkSession, wide_path: str, day: str) -> DataFrame:
    """The rows of one day from a written wide table; only that day's partition is read."""
    return revenue.orders_of_day(spark.read.parquet(wide_path), day)


def rebuild_order_wide(spark: SparkSession, data_dir: str, path: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Write the wide table at ``path`` anew from the order history and the feed, partitioned by ``dt``.

    Unlike the streaming jobs it pairs orders and lines however far apart they
    arrived. A rerun replaces the table.
    """
    t = tables(spark, data_dir)
    found, lines, ods_rows = orders_and_lines_now(t)
    wide = orders.build_order_wide(
        orders.first_order_flag(found), lines, current_dimension(t, PROVINCE, ods_rows), current_user(t, as_of, ods_rows),
        current_sku(t, ods_rows), as_of)
    replace_table(wide, path, ("dt",))


def order_wide_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide table from the order history and the feed; return it."""
    path = os.path.join(job_dir(spark, "order_wide_rebuild"), "order_wide")
    rebuild_order_wide(spark, data_dir, path)
    return read_current(spark, path).select(*orders.ORDER_WIDE_COLUMNS)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order owes beside the payments received for it."""
    t = tables(spark, data_dir)
    decoded = materialize(feed.decode_feed_with_image(raw_feed(t)).where(F.col("table_name").isin("order_info", "payment_info")))
    return current.payment_reconciliation(current.current_orders(t.order_info, current.order_changes(decoded)), current.payments(decoded))
