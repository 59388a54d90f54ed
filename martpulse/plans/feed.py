"""Batch jobs over the change feed: decoding, routing and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.operators import feed, pairing
from martpulse.plans.common import feed_orders_and_lines, ods, raw_feed, tables


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change messages as a typed envelope."""
    return feed.decode_feed(raw_feed(tables(spark, data_dir)))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that cannot be decoded, with their reason."""
    return feed.feed_quarantine(raw_feed(tables(spark, data_dir)))


def ods_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order inserts and dimension changes with their ODS topic (batch form)."""
    return feed.ods_route(feed.decode_feed_with_image(raw_feed(tables(spark, data_dir))))


def feed_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated change messages per table."""
    return feed.feed_redelivery_report(raw_feed(tables(spark, data_dir)))


def feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival lag quantiles per table."""
    return feed.feed_lag_quantiles(feed.decode_feed(raw_feed(tables(spark, data_dir))))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 1000 decoded messages for a quick look."""
    return feed.feed_preview(feed.decode_feed(raw_feed(tables(spark, data_dir))))


def pair_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order-line pairs over all delivered copies."""
    return feed.pair_dedup(ods(tables(spark, data_dir)))


def order_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders and lines paired inside the sliding arrival window."""
    o, l = feed_orders_and_lines(tables(spark, data_dir))
    return pairing.order_window_join(o, l)


def order_cache_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders and lines arriving at most 600 s apart (batch form)."""
    o, l = feed_orders_and_lines(tables(spark, data_dir))
    return pairing.order_cache_join(o, l)


def order_outer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders and lines matched by order id, with unmatched rows of each side."""
    o, l = feed_orders_and_lines(tables(spark, data_dir))
    return pairing.order_outer_match(o, l)


def late_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders and lines the 600-second join loses."""
    o, l = feed_orders_and_lines(tables(spark, data_dir))
    return pairing.late_unmatched(o, l)


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders per 15-second arrival window sliding by 5 seconds."""
    o, _ = feed_orders_and_lines(tables(spark, data_dir))
    return pairing.sliding_window_counts(o)
