"""Pairing streamed orders with their lines by arrival time.

Orders and lines come from the change feed, one row per id, timed by the
arrival of their first copy. Two pairings exist:

* window join: both arrive in 15-second windows sliding by 5 seconds, i.e.
  ``|floor(t_order/5) - floor(t_line/5)| <= 2`` on epoch seconds -- always
  within 10 s, never 15 s or more apart;
* cache join: the two arrive at most 600 s apart, either first.

These are the batch forms, which define the answer; ``martpulse.streaming``
runs the same conditions as watermarked stream-stream joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.functions.time import epoch_bucket

WINDOW_SECONDS = 5
WINDOW_SPAN = 2  # neighbouring 5 s slices that share a 15 s window
CACHE_SECONDS = 600


def _sides(orders: DataFrame, lines: DataFrame):
    o = orders.select(F.col("id").alias("o_id"), F.col("arrived").alias("o_arrived"))
    l = lines.select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
        F.col("arrived").alias("l_arrived"),
    )
    return o, l


def window_condition(o_arrived, l_arrived):
    return F.abs(epoch_bucket(o_arrived, WINDOW_SECONDS) - epoch_bucket(l_arrived, WINDOW_SECONDS)) <= WINDOW_SPAN


def cache_condition(o_arrived, l_arrived, seconds: int = CACHE_SECONDS):
    return F.abs(F.unix_micros(o_arrived) - F.unix_micros(l_arrived)) <= F.lit(seconds * 1_000_000)


def order_window_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, order_detail_id`` of pairs inside the sliding join window."""
    o, l = _sides(orders, lines)
    return o.join(l, (F.col("o_id") == F.col("l_order_id")) & window_condition(F.col("o_arrived"), F.col("l_arrived"))).select(
        F.col("o_id").alias("order_id"), "order_detail_id"
    )


def order_cache_join(orders: DataFrame, lines: DataFrame, seconds: int = CACHE_SECONDS) -> DataFrame:
    """``order_id, order_detail_id`` of pairs arriving at most ``seconds`` apart, inclusive."""
    o, l = _sides(orders, lines)
    cond = (F.col("o_id") == F.col("l_order_id")) & cache_condition(F.col("o_arrived"), F.col("l_arrived"), seconds)
    return o.join(l, cond).select(F.col("o_id").alias("order_id"), "order_detail_id")


def order_outer_match(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line and every order: matched ('both'), 'line_only' or 'order_only', no time limit."""
    o, l = _sides(orders, lines)
    joined = o.join(l, F.col("o_id") == F.col("l_order_id"), "full_outer")
    status = (
        F.when(F.col("o_id").isNotNull() & F.col("order_detail_id").isNotNull(), F.lit("both"))
        .when(F.col("order_detail_id").isNotNull(), F.lit("line_only"))
        .otherwise(F.lit("order_only"))
    )
    return joined.select(
        F.coalesce(F.col("o_id"), F.col("l_order_id")).alias("order_id"), "order_detail_id", status.alias("match_status")
    )


def late_unmatched(orders: DataFrame, lines: DataFrame, seconds: int = CACHE_SECONDS) -> DataFrame:
    """Lines and orders the cache join leaves without a partner: ``side, id, order_id``."""
    pairs = order_cache_join(orders, lines, seconds)
    lost_lines = lines.join(pairs.select(F.col("order_detail_id").alias("id")), "id", "left_anti").select(
        F.lit("line").alias("side"), "id", "order_id"
    )
    lost_orders = orders.join(pairs.select(F.col("order_id").alias("id")).distinct(), "id", "left_anti").select(
        F.lit("order").alias("side"), "id", F.col("id").alias("order_id")
    )
    return lost_lines.unionByName(lost_orders)


def sliding_window_counts(orders: DataFrame, length: str = "15 seconds", slide: str = "5 seconds") -> DataFrame:
    """Orders per arrival window ``[s, s + length)`` for every ``s`` a multiple of ``slide``."""
    w = F.window("arrived", length, slide)
    return (
        orders.groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders")
    )
