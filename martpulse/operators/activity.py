"""Daily active devices (DAU) and app-log reports.

The device key is ``mid`` and the day is the UTC date of the event's ``ts``.
Per-device work is an aggregation with a map-side partial step, so a device
that sends a large share of all lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from martpulse.functions.time import utc_date
from martpulse.operators.applog import dau_row_columns
from martpulse.operators.lookup import lookup

DAU_COLUMNS = ("dt", "mid", "uid", "ar", "ch", "vc", "hr", "mi", "ts")


def dau_first_seen(starts: DataFrame) -> DataFrame:
    """Each device's earliest start log per UTC day (smallest ``ts``, then ``log_id``)."""
    row = F.struct("uid", "ar", "ch", "vc", "ts", "event_time")
    first = (
        starts.groupBy("dt", "mid")
        .agg(F.min_by(row, F.struct("ts", "log_id")).alias("r"))
        .select("dt", "mid", "r.*")
    )
    return dau_row_columns(first)


def device_days(starts: DataFrame) -> DataFrame:
    """Distinct ``(dt, mid)`` pairs with a start log.

    Daily counts and first days both derive from this one aggregation, so a
    plan that needs both reads and shuffles the logs once.
    """
    return starts.select("dt", "mid").distinct()


def dau_total(starts: DataFrame) -> DataFrame:
    """Distinct devices with a start log per day: ``dt, dau``."""
    return device_days(starts).groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(first_seen: DataFrame) -> DataFrame:
    """Devices per day and two-digit hour of their first start: ``dt, hr, devices``."""
    return first_seen.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def dau_hour_map(hourly: DataFrame) -> DataFrame:
    """Each day's hourly counts folded into one ``hour -> devices`` map (at most 24 entries)."""
    return hourly.groupBy("dt").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hr", "devices")))).alias("hour_counts")
    )


def device_first_days(starts: DataFrame) -> DataFrame:
    """``mid, first_dt``: the first UTC day each device has a start log."""
    return device_days(starts).groupBy("mid").agg(F.min("dt").alias("first_dt"))


def new_devices(starts: DataFrame) -> DataFrame:
    """Devices seen for the first time per day: ``dt, new_mid``."""
    return (
        device_first_days(starts)
        .groupBy(F.col("first_dt").alias("dt"))
        .agg(F.count(F.lit(1)).alias("new_mid"))
    )


def compare_with_previous_day(daily: DataFrame, value: str) -> DataFrame:
    """``dt, hr, today, yesterday`` from a ``(dt, hr, value)`` table.

    One row per hour present on ``dt`` or on the day before, for every ``dt``
    that has at least one row; a missing side is null.
    """
    today = daily.select("dt", "hr", F.col(value).alias("today"))
    yesterday = daily.select(F.date_add("dt", 1).alias("dt"), "hr", F.col(value).alias("yesterday"))
    days = daily.select("dt").distinct()
    return (
        today.join(yesterday, ["dt", "hr"], "full_outer")
        .join(days, "dt", "left_semi")
        .select("dt", "hr", "today", "yesterday")
    )


def dau_by_channel(starts: DataFrame) -> DataFrame:
    """Distinct devices per day and channel; a device counts in each channel it used."""
    return (
        starts.select("dt", "ch", "mid").distinct()
        .groupBy("dt", "ch").agg(F.count(F.lit(1)).alias("devices"))
    )


def dau_by_version(starts: DataFrame) -> DataFrame:
    """Distinct devices per day and app version ``vc``; a device counts under each version it ran."""
    return (
        starts.select("dt", "vc", "mid").distinct()
        .groupBy("dt", "vc").agg(F.count(F.lit(1)).alias("devices"))
    )


def dau_by_province(first_seen: DataFrame, province: DataFrame) -> DataFrame:
    """Devices per day and province of their first start; unknown provinces group under null."""
    ar_id = F.when(F.col("ar").rlike("^[0-9]+$"), F.col("ar").try_cast("bigint"))
    names = province.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"))
    return (
        lookup(first_seen.select("dt", ar_id.alias("_pid")), names, "_pid")
        .groupBy("dt", "province_name")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def dau_approx(starts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day: ``dt, dau_estimate``."""
    return starts.groupBy("dt").agg(
        F.approx_count_distinct("mid", rsd=relative_error).cast("double").alias("dau_estimate")
    )


def late_log_report(decoded: DataFrame) -> DataFrame:
    """Per event day: valid lines, lines that arrived after that day ended, and lines from fast clocks.

    ``decoded`` must carry ``arrived``.
    """
    dt = utc_date(F.col("event_time"))
    return (
        decoded.withColumn("dt", dt)
        .where(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(utc_date(F.col("arrived")) > F.col("dt")).alias("late_lines"),
            F.count_if(F.col("arrived") < F.col("event_time")).alias("early_lines"),
        )
    )


def top_page_ids(decoded: DataFrame, k: int = 24) -> DataFrame:
    """The ``k`` most logged page ids, ties by page id: ``page_id, logs, rank``.

    Counting is a partial aggregation; only the ``k`` best rows reach the
    single-partition ranking step.
    """
    pages = decoded.where(F.col("kind") == "page")
    return top_terms(pages, "page_id", k).select("page_id", F.col("count").alias("logs"), "rank")


def _rank_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_terms(df: DataFrame, column: str, k: int = 24) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``: ``<column>, count, rank``.

    Ties go to the smaller value. Counting is a partial aggregation and only
    ``k`` rows reach the ranking step, so the column may have any number of
    distinct values.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return _rank_top(counts, [F.desc("count"), F.asc(column)], k)


def device_next_day_retention(starts: DataFrame) -> DataFrame:
    """Share of each day's new devices that start again the next day."""
    firsts = device_first_days(starts)
    active = starts.select(F.col("mid"), F.col("dt").alias("active_dt")).distinct()
    returned = (
        firsts.join(active, (firsts.mid == active.mid) & (active.active_dt == F.date_add(firsts.first_dt, 1)), "left")
        .select(firsts.mid, firsts.first_dt, active.active_dt.isNotNull().alias("back"))
    )
    return (
        returned.groupBy(F.col("first_dt").alias("dt"))
        .agg(F.count(F.lit(1)).alias("new_mid"), F.count_if("back").alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("new_mid"))
    )


def log_redelivery_report(app_log: DataFrame) -> DataFrame:
    """Lines per arrival day and how many repeat the exact text of an earlier ``log_id``.

    The first copy of each distinct line is found with one aggregation on the
    line (partial per task, so a line repeated many times is combined before
    the shuffle); repeats are the day's lines minus its first copies.
    """
    with_day = app_log.select("log_id", "line", utc_date(F.col("arrived")).alias("arrival_date"))
    lines = with_day.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("lines"))
    firsts = (
        with_day.groupBy(F.sha2("line", 256).alias("digest"))
        .agg(F.min_by("arrival_date", "log_id").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return (
        lines.join(firsts, "arrival_date", "left")
        .select("arrival_date", "lines", (F.col("lines") - F.coalesce("firsts", F.lit(0))).alias("repeats"))
    )


def app_log_rejects(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per UTC arrival day and reason."""
    return (
        quarantine.groupBy(utc_date(F.col("arrived")).alias("arrival_date"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def log_route_counts(routed: DataFrame) -> DataFrame:
    """Lines per arrival day and topic."""
    return routed.groupBy("archive_date", "topic").agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB dialect) over ``app_log``: the decoding rules as CTEs
# ``judged`` (every line with its quarantine reason) and ``decoded`` (valid lines).
APP_LOG_CTES = """
WITH src AS (
  SELECT log_id, arrived, line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM app_log
), parsed AS (
  SELECT log_id, arrived, line, CASE WHEN starts_with(t, '{') AND json_valid(t) THEN t::JSON END AS j FROM src
), typed AS (
  SELECT log_id, arrived, line, j,
         json_type(j, '$.common.mid') AS mid_type,
         json_type(j, '$.ts') AS ts_type, j->>'$.ts' AS ts_text,
         json_type(j, '$.start') AS start_type, j->>'$.start' AS start_text,
         json_type(j, '$.page') AS page_type
  FROM parsed
), checked AS (
  SELECT *,
         CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
              WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
         END AS ts
  FROM typed
), judged AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN mid_type IS DISTINCT FROM 'VARCHAR' THEN 'no_mid'
              WHEN ts IS NULL THEN 'bad_ts' END AS reason
  FROM checked
), decoded AS (
  SELECT log_id, arrived,
         j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid, j->>'$.common.ar' AS ar,
         j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc,
         CASE WHEN start_type IS NOT NULL AND start_type <> 'NULL'
                   AND NOT (start_type = 'VARCHAR' AND start_text = '') THEN 'start'
              WHEN page_type = 'OBJECT' THEN 'page' ELSE 'other' END AS kind,
         j->>'$.page.page_id' AS page_id,
         ts, epoch_ms(ts) AS event_time, CAST(epoch_ms(ts) AS DATE) AS dt
  FROM judged WHERE reason IS NULL
), starts AS (
  SELECT * FROM decoded WHERE kind = 'start'
), first_seen AS (
  SELECT dt, mid, uid, ar, ch, vc, strftime(event_time, '%H') AS hr, strftime(event_time, '%M') AS mi, ts
  FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_id) AS rn FROM starts)
  WHERE rn = 1
)
"""

# Distinct devices with a valid start log per UTC day.
DAU_TOTAL_SQL = APP_LOG_CTES + "SELECT dt, count(DISTINCT mid) AS dau FROM starts GROUP BY dt"

# Each device's earliest start log per UTC day.
DAU_FIRST_SEEN_SQL = APP_LOG_CTES + "SELECT * FROM first_seen"

# Devices per day and hour of their first start.
DAU_HOURLY_SQL = APP_LOG_CTES + "SELECT dt, hr, count(*) AS devices FROM first_seen GROUP BY dt, hr"

# Devices first seen per day.
NEW_DEVICES_SQL = APP_LOG_CTES + """
SELECT dt, count(*) AS new_mid FROM (SELECT mid, min(dt) AS dt FROM starts GROUP BY mid) GROUP BY dt
"""

# Distinct devices per day and channel.
DAU_BY_CHANNEL_SQL = APP_LOG_CTES + "SELECT dt, ch, count(DISTINCT mid) AS devices FROM starts GROUP BY dt, ch"

# Distinct devices per day and app version.
DAU_BY_VERSION_SQL = APP_LOG_CTES + "SELECT dt, vc, count(DISTINCT mid) AS devices FROM starts GROUP BY dt, vc"

# Valid lines per event day, lines that arrived after that day, lines from fast clocks.
LATE_LOG_REPORT_SQL = APP_LOG_CTES + """
SELECT dt, count(*) AS lines,
       count(*) FILTER (WHERE CAST(timezone('UTC', arrived) AS DATE) > dt) AS late_lines,
       count(*) FILTER (WHERE timezone('UTC', arrived) < event_time) AS early_lines
FROM decoded GROUP BY dt
"""

# Rejected lines per UTC arrival day and reason.
APP_LOG_REJECTS_SQL = APP_LOG_CTES + """
SELECT CAST(timezone('UTC', arrived) AS DATE) AS arrival_date, reason, count(*) AS lines
FROM judged WHERE reason IS NOT NULL GROUP BY 1, reason
"""

# Lines per arrival day and how many repeat an earlier line exactly.
LOG_REDELIVERY_REPORT_SQL = """
SELECT CAST(timezone('UTC', arrived) AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE rn > 1) AS repeats
FROM (SELECT arrived, row_number() OVER (PARTITION BY line ORDER BY log_id) AS rn FROM app_log)
GROUP BY 1
"""

# The 24 most logged page ids.
TOP_PAGE_IDS_SQL = APP_LOG_CTES + """
SELECT page_id, logs, CAST(row_number() OVER (ORDER BY logs DESC, page_id) AS INTEGER) AS rank
FROM (SELECT page_id, count(*) AS logs FROM decoded WHERE kind = 'page' AND page_id IS NOT NULL GROUP BY page_id)
ORDER BY logs DESC, page_id LIMIT 24
"""
