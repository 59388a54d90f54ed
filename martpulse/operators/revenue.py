"""Revenue reports over allocated line shares, and the dashboard's response shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from martpulse.functions.time import bucket_start, utc_date
from martpulse.operators.activity import compare_with_previous_day
from martpulse.operators.lookup import lookup
from martpulse.operators.orders import ORDER_WIDE_CTES

MONEY = "decimal(18,2)"


def _sum_money(col: str = "final_detail_amount", zero_when_empty: bool = False):
    total = F.sum(col).cast(MONEY)
    return F.coalesce(total, F.lit(0).cast(MONEY)) if zero_when_empty else total


def trademark_amount(wide: DataFrame) -> DataFrame:
    """Revenue per day and brand: ``dt, tm_id, tm_name, amount`` (names grouped exactly)."""
    return wide.groupBy("dt", "tm_id", "tm_name").agg(_sum_money().alias("amount"))


def brand_revenue_total(wide: DataFrame) -> DataFrame:
    """Revenue per brand over all days: ``tm_id, tm_name, amount``."""
    return wide.groupBy("tm_id", "tm_name").agg(_sum_money().alias("amount"))


def brand_top_daily(daily_brand: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest revenue per day, ties by brand id then name.

    A day holds one row per brand, so each window partition is bounded by the
    number of brands.
    """
    ranked = daily_brand.where(F.col("tm_id").isNotNull() & F.col("amount").isNotNull()).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("amount"), F.asc("tm_id"), F.asc("tm_name"))),
    )
    return ranked.where(F.col("rank") <= k).select("dt", F.col("rank").cast("int"), "tm_id", "tm_name", "amount")


def sku_top_daily(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest allocated revenue per day, ties by SKU id.

    Per-day ranking runs over one row per (day, SKU) after a partial
    aggregation, so a popular SKU never gathers its lines in one task.
    """
    per_sku = wide.where(F.col("sku_id").isNotNull()).groupBy("dt", "sku_id").agg(
        _sum_money().alias("amount"), F.sum("sku_num").alias("quantity")
    )
    ranked = per_sku.where(F.col("amount").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("amount"), F.asc("sku_id")))
    )
    return ranked.where(F.col("rank") <= k).select("dt", F.col("rank").cast("int"), "sku_id", "amount", "quantity")


def order_amount_total(dated: DataFrame) -> DataFrame:
    return dated.groupBy("dt").agg(_sum_money(zero_when_empty=True).alias("amount"))


def order_amount_hourly(dated: DataFrame) -> DataFrame:
    return dated.groupBy("dt", "hr").agg(_sum_money(zero_when_empty=True).alias("amount"))


def order_amount_vs_yesterday(hourly: DataFrame) -> DataFrame:
    return compare_with_previous_day(hourly, "amount")


# Dashboard rows of the daily totals, in their order: id and label
# ("new daily active", "new devices", "new turnover").
REALTIME_TOTAL_ROWS = (
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
)


def realtime_total(dau: DataFrame, new_mid: DataFrame, amount: DataFrame) -> DataFrame:
    """Three ordered rows per day: active devices, new devices, revenue (0 when missing)."""
    days = dau.select("dt").unionByName(amount.select("dt")).distinct()
    values = (
        days.join(dau, "dt", "left")
        .join(new_mid, "dt", "left")
        .join(amount, "dt", "left")
    )
    value_of = {"dau": F.col("dau"), "new_mid": F.col("new_mid"), "order_amount": F.col("amount")}
    entries = F.array(*[
        F.struct(
            F.lit(pos).alias("position"), F.lit(key).alias("id"), F.lit(label).alias("name"),
            F.coalesce(value_of[key].cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias("value"),
        )
        for pos, key, label in REALTIME_TOTAL_ROWS
    ])
    return values.select("dt", F.inline(entries)).select(
        "dt", F.col("position").cast("int"), "id", "name", "value"
    )


def hour_maps(hourly: DataFrame, value: str, as_text) -> DataFrame:
    """``dt, m``: each day's hours folded into an ``hour -> text`` map (at most 24 entries)."""
    return hourly.groupBy("dt").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hr", as_text(F.col(value)))))).alias("m")
    )


def realtime_hour(dau_days: DataFrame, dau_hourly: DataFrame, amount_days: DataFrame,
                  amount_hourly: DataFrame) -> DataFrame:
    """Per day and metric ('dau', 'order_amount'): today's and yesterday's hour maps."""
    empty = F.create_map().cast("map<string,string>")

    def one(metric, days, hourly, value, as_text):
        maps = hour_maps(hourly, value, as_text)
        today = maps.select("dt", F.col("m").alias("today"))
        yesterday = maps.select(F.date_add("dt", 1).alias("dt"), F.col("m").alias("yesterday"))
        return (
            days.select("dt").join(today, "dt", "left").join(yesterday, "dt", "left")
            .select(
                "dt", F.lit(metric).alias("metric"),
                F.coalesce("today", empty).alias("today"), F.coalesce("yesterday", empty).alias("yesterday"),
            )
        )

    counts = one("dau", dau_days, dau_hourly, "devices", lambda c: c.cast("string"))
    amounts = one("order_amount", amount_days, amount_hourly, "amount", lambda c: c.cast(MONEY).cast("string"))
    return counts.unionByName(amounts)


def _revenue_orders_buyers(wide: DataFrame, keys: list[str], buyers: bool = True) -> DataFrame:
    # One row per order first: the order's share sum and buyer; then the groups.
    per_order = wide.groupBy(*keys, "order_id").agg(
        F.sum("final_detail_amount").alias("_amount"), F.first("user_id", ignorenulls=True).alias("user_id")
    )
    aggs = [
        F.coalesce(F.sum("_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"),
        F.count(F.lit(1)).alias("orders"),
    ]
    if buyers:
        aggs.append(F.count_distinct("user_id").alias("buyers"))
    return per_order.groupBy(*keys).agg(*aggs)


def revenue_by_province_day(wide: DataFrame) -> DataFrame:
    return _revenue_orders_buyers(wide, ["dt", "province_name"])


def revenue_by_age_gender(wide: DataFrame) -> DataFrame:
    return _revenue_orders_buyers(wide, ["user_age_group", "user_gender"])


def first_order_revenue_daily(wide: DataFrame) -> DataFrame:
    return _revenue_orders_buyers(wide, ["dt", "if_first_order"], buyers=False)


def order_status_daily(order_info: DataFrame) -> DataFrame:
    """Orders and amount paid per UTC creation day and order status: ``dt, order_status, orders, amount``."""
    return order_info.groupBy(utc_date(F.col("create_time")).alias("dt"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("final_total_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"),
    )


def distinct_buyers_approx(order_info: DataFrame, relative_error: float = 0.01) -> DataFrame:
    return order_info.groupBy(utc_date(F.col("create_time")).alias("dt")).agg(
        F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("buyers_estimate")
    )


def tumbling_brand_amount(wide: DataFrame, seconds: int = 5) -> DataFrame:
    """Brand revenue per ``seconds``-wide event-time window of order creation."""
    return wide.groupBy(bucket_start(F.col("create_time"), seconds).alias("window_start"), "tm_id", "tm_name").agg(
        _sum_money().alias("amount")
    )


def orders_of_day(wide: DataFrame, day: str) -> DataFrame:
    """The wide rows of one day, as the dashboard reads them."""
    return wide.where(F.col("dt") == F.lit(day).cast("date")).select(
        "order_detail_id", "order_id", "dt", "tm_id", "final_detail_amount"
    )


def compare_brands(streamed: DataFrame, batch: DataFrame, skus: DataFrame) -> DataFrame:
    """Lines and revenue per brand of the streamed wide rows beside the batch ones, by each SKU's brand of today."""
    per_sku = lambda rows, side: rows.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("final_detail_amount").alias("amount")).withColumn("side", F.lit(side))
    sums = per_sku(streamed, "streamed").unionByName(per_sku(batch, "batch"))
    brands = lookup(sums, skus.select(F.col("id").alias("sku_id"), "tm_id", "tm_name"), "sku_id")
    total = lambda column, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))
    return brands.groupBy("tm_id", "tm_name").agg(
        *(total("amount", side).cast("decimal(18,2)").alias(f"{side}_amount") for side in ("streamed", "batch")),
        *(total("lines", side).alias(f"{side}_lines") for side in ("streamed", "batch")),
    ).where(F.col("batch_lines") > 0)


# Reference SQL (DuckDB dialect) over the database copies; ``wide`` is the wide table.

# Revenue per day and brand.
TRADEMARK_AMOUNT_SQL = ORDER_WIDE_CTES + """
SELECT dt, tm_id, tm_name, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount
FROM wide GROUP BY dt, tm_id, tm_name
"""

# Revenue per brand over all days.
BRAND_REVENUE_TOTAL_SQL = ORDER_WIDE_CTES + """
SELECT tm_id, tm_name, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount
FROM wide GROUP BY tm_id, tm_name
"""

# The ten brands with the highest revenue on each day.
BRAND_TOP_DAILY_SQL = ORDER_WIDE_CTES + """
SELECT dt, rank, tm_id, tm_name, amount FROM (
  SELECT dt, tm_id, tm_name, amount,
         CAST(row_number() OVER (PARTITION BY dt ORDER BY amount DESC, tm_id, tm_name) AS INTEGER) AS rank
  FROM (SELECT dt, tm_id, tm_name, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount
        FROM wide GROUP BY dt, tm_id, tm_name)
  WHERE tm_id IS NOT NULL AND amount IS NOT NULL
) WHERE rank <= 10
"""

_DATED_SHARES = """
SELECT s.final_detail_amount, CAST(timezone('UTC', o.create_time) AS DATE) AS dt,
       strftime(timezone('UTC', o.create_time), '%H') AS hr
FROM shares s JOIN order_info o ON o.id = s.order_id"""

# Allocated revenue per day.
ORDER_AMOUNT_TOTAL_SQL = ORDER_WIDE_CTES + """
SELECT dt, CAST(coalesce(sum(final_detail_amount), 0) AS DECIMAL(18,2)) AS amount
FROM (""" + _DATED_SHARES + """) GROUP BY dt
"""

# Allocated revenue per day and hour of order creation.
ORDER_AMOUNT_HOURLY_SQL = ORDER_WIDE_CTES + """
SELECT dt, hr, CAST(coalesce(sum(final_detail_amount), 0) AS DECIMAL(18,2)) AS amount
FROM (""" + _DATED_SHARES + """) GROUP BY dt, hr
"""

# Revenue, orders and buyers per province and day.
REVENUE_BY_PROVINCE_DAY_SQL = ORDER_WIDE_CTES + """
SELECT dt, province_name, CAST(coalesce(sum(final_detail_amount), 0) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM wide GROUP BY dt, province_name
"""

# Revenue, orders and buyers per user age group and gender.
REVENUE_BY_AGE_GENDER_SQL = ORDER_WIDE_CTES + """
SELECT user_age_group, user_gender, CAST(coalesce(sum(final_detail_amount), 0) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM wide GROUP BY user_age_group, user_gender
"""

# Revenue and orders per day, first orders apart from repeat orders.
FIRST_ORDER_REVENUE_DAILY_SQL = ORDER_WIDE_CTES + """
SELECT dt, if_first_order, CAST(coalesce(sum(final_detail_amount), 0) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT order_id) AS orders
FROM wide GROUP BY dt, if_first_order
"""

# Brand revenue per 5-second window of order creation.
TUMBLING_BRAND_AMOUNT_SQL = ORDER_WIDE_CTES + """
SELECT to_timestamp(floor(epoch(create_time) / 5) * 5) AS window_start, tm_id, tm_name,
       CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount
FROM wide GROUP BY 1, tm_id, tm_name
"""

# The wide rows of 2024-05-20.
ORDERS_OF_DAY_SQL = ORDER_WIDE_CTES + """
SELECT order_detail_id, order_id, dt, tm_id, final_detail_amount FROM wide WHERE dt = DATE '2024-05-20'
"""

# Orders and amount paid per UTC creation day and status.
ORDER_STATUS_DAILY_SQL = """
SELECT CAST(timezone('UTC', create_time) AS DATE) AS dt, order_status, count(*) AS orders,
       CAST(coalesce(sum(final_total_amount), 0) AS DECIMAL(18,2)) AS amount
FROM order_info GROUP BY 1, order_status
"""

# The ten SKUs with the highest allocated revenue per day.
SKU_TOP_DAILY_SQL = ORDER_WIDE_CTES + """
SELECT dt, rank, sku_id, amount, quantity FROM (
  SELECT dt, sku_id, amount, quantity,
         CAST(row_number() OVER (PARTITION BY dt ORDER BY amount DESC, sku_id) AS INTEGER) AS rank
  FROM (SELECT dt, sku_id, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount, sum(sku_num) AS quantity
        FROM wide WHERE sku_id IS NOT NULL GROUP BY dt, sku_id)
  WHERE amount IS NOT NULL
) WHERE rank <= 10
"""
