"""Batch jobs over the app logs: routing, decoding, daily active devices and log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.functions.time import utc_date
from martpulse.operators import activity, applog, behaviour
from martpulse.plans.common import orders_and_lines_now, raw_logs, starts, tables


def decode_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid app log lines as typed rows."""
    return applog.decode_app_log(raw_logs(tables(spark, data_dir)))


def app_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid app log lines with their reason."""
    return applog.app_log_quarantine(raw_logs(tables(spark, data_dir)))


def app_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per arrival day and reason."""
    return activity.app_log_rejects(applog.app_log_quarantine(raw_logs(tables(spark, data_dir))))


def log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's topic and archive day of every line (batch form)."""
    return applog.route_app_log(raw_logs(tables(spark, data_dir)))


def log_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per arrival day and topic."""
    return activity.log_route_counts(log_route(spark, data_dir))


def dau_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's earliest start log per UTC day."""
    return activity.dau_first_seen(starts(tables(spark, data_dir)))


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices per day."""
    return activity.dau_total(starts(tables(spark, data_dir)))


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day and hour of their first start."""
    return activity.dau_hourly(dau_first_seen(spark, data_dir))


def dau_hour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's hourly device counts as one map."""
    return activity.dau_hour_map(dau_hourly(spark, data_dir))


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first seen per day."""
    return activity.new_devices(starts(tables(spark, data_dir)))


def dau_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly active devices beside the same hour of the previous day."""
    return activity.compare_with_previous_day(dau_hourly(spark, data_dir), "devices")


def dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day and channel."""
    return activity.dau_by_channel(starts(tables(spark, data_dir)))


def dau_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day and app version."""
    return activity.dau_by_version(starts(tables(spark, data_dir)))


def dau_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day and province of their first start."""
    t = tables(spark, data_dir)
    return activity.dau_by_province(activity.dau_first_seen(starts(t)), t.base_province)


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active devices per day."""
    return activity.dau_approx(starts(tables(spark, data_dir)))


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per event day, late arrivals and fast device clocks."""
    return activity.late_log_report(applog.decode_app_log(raw_logs(tables(spark, data_dir)), keep_arrived=True))


def top_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 most visited page ids."""
    return activity.top_page_ids(applog.decode_app_log(raw_logs(tables(spark, data_dir))))


def device_next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new devices that start again the next day."""
    return activity.device_next_day_retention(starts(tables(spark, data_dir)))


def log_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of identical lines per arrival day."""
    return activity.log_redelivery_report(tables(spark, data_dir).app_log)


def app_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each device with their length, pages, and entry and exit page."""
    return behaviour.app_visits(behaviour.distinct_logs(raw_logs(tables(spark, data_dir))), gap_minutes)


def sku_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays, detail views, cart adds and orders per day and SKU."""
    t = tables(spark, data_dir)
    orders, lines, _ = orders_and_lines_now(t)
    created = orders.select(F.col("id").alias("order_id"), utc_date(F.col("create_time")).alias("dt"))
    return behaviour.sku_funnel_daily(behaviour.sku_events(raw_logs(t)), lines.select("order_id", "sku_id").join(created, "order_id"))
