"""What devices do in the app: visits, and the interest each SKU meets before it is ordered.

Phones deliver some lines again. Reports here count each distinct line once,
by the copy with the smallest ``log_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions import json as J
from martpulse.functions.time import time_of, utc_date
from martpulse.operators.activity import APP_LOG_CTES
from martpulse.operators.applog import decode_app_log, parse_app_log


def distinct_logs(app_log: DataFrame) -> DataFrame:
    """Decoded valid lines, each distinct text once (only a digest of it is shuffled)."""
    rows = decode_app_log(app_log, digest=True)
    columns = [c for c in rows.columns if c not in ("log_id", "_digest")]
    return (
        rows.groupBy("_digest")
        .agg(F.min("log_id").alias("log_id"), F.min_by(F.struct(*columns), "log_id").alias("r"))
        .select("log_id", "r.*")
    )


def app_visits(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each device: a log more than ``gap_minutes`` after the one before starts a new one.

    Logs within one slice of time as long as the gap always share a visit, so
    they are combined first; only these slices, a few dozen a day for even
    the busiest device, are put in order per device.
    """
    gap = gap_minutes * 60_000
    place = F.struct("ts", "log_id")
    page = F.when((F.col("kind") == "page") & F.col("page_id").isNotNull(), place)
    slices = logs.groupBy("mid", F.floor(F.col("ts") / F.lit(max(gap, 1)).cast("decimal(19,0)")).alias("_slice")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("kind") == "page").alias("pages"),
        F.min(page).alias("entry"), F.min_by("page_id", page).alias("entry_page"),
        F.max(page).alias("exit"), F.max_by("page_id", page).alias("exit_page"),
    )
    by_time = Window.partitionBy("mid").orderBy("first")
    pause = F.col("first").cast("decimal(20,0)") - F.lag("last").over(by_time)
    visits = slices.withColumn("_new", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn(
        "_visit", F.sum("_new").over(by_time))
    return visits.groupBy("mid", "_visit").agg(
        time_of(F.min("first"), 1000).alias("started"), time_of(F.max("last"), 1000).alias("ended"),
        F.sum("logs").alias("logs"), F.sum("pages").alias("pages"),
        F.min_by("entry_page", "entry").alias("entry_page"), F.max_by("exit_page", "exit").alias("exit_page"),
    ).drop("_visit")


def _sku_of(element: Column) -> Column:
    """The SKU id that a display, page or action names; null for anything else."""
    return F.when(J.text(element, "$.item_type") == "sku_id", J.integer(element, "$.item"))


def _elements(path: str) -> Column:
    return F.coalesce(F.try_variant_get("_v", path, "array<variant>"), F.array().cast("array<variant>"))


def sku_events(app_log: DataFrame) -> DataFrame:
    """``dt, sku_id, event`` for every display, detail view and cart add of a SKU in the distinct valid lines."""
    named = lambda element, event: F.struct(_sku_of(element).alias("sku_id"), F.lit(event).alias("event"))
    page = J.node(F.col("_v"), "$.page")
    events = F.concat(
        F.transform(_elements("$.displays"), lambda e: named(e, "display")),
        F.transform(F.filter(_elements("$.actions"), lambda e: J.text(e, "$.action_id") == "cart_add"), lambda e: named(e, "cart_add")),
        F.when(J.text(page, "$.page_id") == "good_detail", F.array(named(page, "view"))).otherwise(F.array()),
    )
    found = parse_app_log(app_log).where(F.col("reason").isNull()).select(
        F.sha2("line", 256).alias("_digest"), utc_date(time_of(F.col("_ts"), 1000)).alias("dt"),
        F.filter(events, lambda e: e["sku_id"].isNotNull()).alias("events"),
    )
    once = found.where(F.size("events") > 0).groupBy("_digest").agg(F.first(F.struct("dt", "events")).alias("r"))
    return once.select("r.dt", F.inline("r.events"))


def sku_funnel_daily(events: DataFrame, ordered: DataFrame) -> DataFrame:
    """Displays, detail views, cart adds and orders per day and SKU.

    ``events`` is ``sku_events``; ``ordered`` holds ``dt, sku_id, order_id`` of
    the order lines, each order counting once per SKU.
    """
    orders = ordered.where(F.col("sku_id").isNotNull()).select("dt", "sku_id", "order_id").distinct()
    both = events.unionByName(orders.select("dt", "sku_id", F.lit("order").alias("event")))
    count = lambda event, name: F.count_if(F.col("event") == event).alias(name)
    return both.groupBy("dt", "sku_id").agg(
        count("display", "displays"), count("view", "views"), count("cart_add", "cart_adds"), count("order", "orders"))


def late_start_days(starts: DataFrame, bound_days: int = 1) -> DataFrame:
    """Per day, the start logs that come later than ``bound_days`` after the latest day seen before them.

    ``starts`` holds ``dt, mid, arrived, log_id``. The first arrival of any day
    beyond the bound is the moment from which a day's logs are dropped, so a
    table of days (the calendar bounds it) decides on all logs.
    """
    arrival = F.struct("arrived", "log_id")
    devices = starts.groupBy("dt", "mid").agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    days = devices.groupBy("dt").agg(F.min("first").alias("first"), F.max("last").alias("last")).withColumn(
        "day", F.unix_date("dt").cast("bigint"))
    beyond = Window.orderBy("day").rangeBetween(bound_days + 1, Window.unboundedFollowing)
    closed = days.select("dt", F.min("first").over(beyond).alias("closed"))

    # Days in order of arrival: the latest day that began before each day's last log.
    moments = days.select(F.col("first").alias("at"), "day", F.lit(None).cast("date").alias("dt")).unionByName(
        days.select(F.col("last").alias("at"), F.lit(None).cast("bigint").alias("day"), "dt"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lags = moments.withColumn("latest", F.max("day").over(so_far)).where(F.col("dt").isNotNull()).select(
        "dt", F.greatest(F.lit(0), F.coalesce("latest", F.lit(0)) - F.unix_date("dt")).cast("int").alias("max_lag_days"))

    judged = closed.join(lags, "dt")
    late = starts.join(F.broadcast(judged), "dt")  # one row a day
    dropped = late.groupBy("dt").agg(F.count_if(arrival > F.col("closed")).alias("dropped"), F.first("max_lag_days").alias("max_lag_days"))
    lost = devices.join(F.broadcast(judged), "dt").groupBy("dt").agg(F.count_if(F.col("first") > F.col("closed")).alias("lost_devices"))
    return dropped.join(lost, "dt").select("dt", "dropped", "lost_devices", "max_lag_days")


# Reference SQL (DuckDB dialect): visits of each device with pauses of at most 30 minutes.
APP_VISITS_SQL = APP_LOG_CTES + """, once AS (
  SELECT d.* FROM decoded d JOIN (SELECT min(log_id) AS log_id FROM app_log GROUP BY line) USING (log_id)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY mid ORDER BY ts, log_id) AS visit FROM (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) <= 1800000 THEN 0 ELSE 1 END AS is_new FROM once)
)
SELECT mid, min(event_time) AS started, max(event_time) AS ended, count(*) AS logs,
       count(*) FILTER (WHERE kind = 'page') AS pages,
       first(page_id ORDER BY ts, log_id) FILTER (WHERE kind = 'page' AND page_id IS NOT NULL) AS entry_page,
       last(page_id ORDER BY ts, log_id) FILTER (WHERE kind = 'page' AND page_id IS NOT NULL) AS exit_page
FROM numbered GROUP BY mid, visit
"""

# Start logs per day that come more than one day after the latest day seen before them.
LATE_START_DAYS_SQL = APP_LOG_CTES + """, lagged AS (
  SELECT dt, mid, greatest(0, coalesce(datediff('day', dt, max(dt) OVER (
    ORDER BY arrived, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0)) AS lag FROM starts
)
SELECT d.dt, d.dropped, l.lost_devices, CAST(d.max_lag_days AS INTEGER) AS max_lag_days
FROM (SELECT dt, count(*) FILTER (WHERE lag > 1) AS dropped, max(lag) AS max_lag_days FROM lagged GROUP BY dt) d
JOIN (SELECT dt, count(*) FILTER (WHERE least_lag > 1) AS lost_devices
      FROM (SELECT dt, mid, min(lag) AS least_lag FROM lagged GROUP BY dt, mid) GROUP BY dt) l USING (dt)
"""
