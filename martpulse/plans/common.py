"""Shared intermediate tables of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.operators import applog, current, dimensions as dims, feed, orders
from martpulse.session import materialize
from martpulse.sources.tables import Tables, spread


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def raw_logs(t: Tables) -> DataFrame:
    """``app_log`` spread over the cores for parsing."""
    return spread(t.app_log)


def raw_feed(t: Tables) -> DataFrame:
    """``db_feed`` spread over the cores for parsing."""
    return spread(t.db_feed)


def starts(t: Tables) -> DataFrame:
    """Valid start logs with their UTC day."""
    return applog.start_logs(applog.decode_app_log(raw_logs(t)))


def ods(t: Tables) -> DataFrame:
    """Routed change-feed rows with ``arrived`` and the row image ``_data``."""
    return feed.route_to_ods(feed.decode_feed_with_image(raw_feed(t)))


def current_dimension(t: Tables, dim: dims.Dimension, ods_rows: DataFrame | None = None) -> DataFrame:
    ods_rows = ods(t) if ods_rows is None else ods_rows
    return dims.apply_changes(getattr(t, dim.table), dims.dimension_images(ods_rows, dim), dim)


def current_user(t: Tables, as_of: str = dims.DEFAULT_AS_OF, ods_rows: DataFrame | None = None) -> DataFrame:
    return dims.with_user_labels(current_dimension(t, dims.USER, ods_rows), as_of)


def current_sku(t: Tables, ods_rows: DataFrame | None = None) -> DataFrame:
    """SKUs with their current parents' names; the routed feed is parsed once for all four tables."""
    if ods_rows is None:
        topics = [d.topic for d in (dims.SKU, dims.CATEGORY3, dims.SPU, dims.TRADEMARK)]
        ods_rows = materialize(ods(t).where(F.col("topic").isin(topics)))
    skus = current_dimension(t, dims.SKU, ods_rows)
    return dims.sku_with_names(
        skus,
        current_dimension(t, dims.CATEGORY3, ods_rows),
        current_dimension(t, dims.SPU, ods_rows),
        current_dimension(t, dims.TRADEMARK, ods_rows),
    ).select(*dims.SKU_COLUMNS)


def order_wide(t: Tables, day: str | None = None) -> DataFrame:
    """The wide order-line table over the database copies, of all orders or those of one day."""
    return orders.order_wide_from_snapshot(
        t.order_info, t.order_detail, t.base_province, t.user_info, t.sku_info, t.spu_info,
        t.base_trademark, t.base_category3, day=day,
    )


def remainder_shares(t: Tables) -> DataFrame:
    return orders.allocate_lines(t.order_info, t.order_detail, remainder=True)


def feed_orders_and_lines(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Feed orders and feed lines, one per id; the feed is parsed once for both."""
    rows = materialize(ods(t).where(F.col("topic").isin(feed.ORDER_TOPIC, feed.LINE_TOPIC)))
    return feed.feed_orders(rows), feed.feed_lines(rows)


def orders_and_lines_now(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All orders as they stand now, all lines, and the feed's dimension changes; the feed is parsed once."""
    decoded = materialize(feed.decode_feed_with_image(raw_feed(t)))
    routed = feed.route_to_ods(decoded)
    changed = current.current_orders(t.order_info, current.order_changes(decoded))
    return changed, current.all_lines(t.order_detail, feed.feed_lines(routed)), routed
