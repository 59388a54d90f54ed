"""Orders as they stand now: the order table with the feed's changes applied, and reports on them.

The feed repeats changes and delivers them out of commit order. The latest
change of an order by commit time, then sequence number, decides; a delete
removes the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.functions import json as J
from martpulse.functions.time import utc_date
from martpulse.operators.feed import FEED_CTES, ORDER_FIELDS, image_fields

#: Statuses of orders that have been paid for and not given back: paid, shipped or finished, and returns still open.
OWING = ("1002", "1004", "1005", "1006")


def order_changes(decoded: DataFrame) -> DataFrame:
    """The latest change per order among ``decoded`` messages: its fields, ``op_type, commit_time, seq``."""
    rows = decoded.where((F.col("table_name") == "order_info") & F.col("row_id").isNotNull()).select(
        F.col("row_id").alias("id"), F.struct(*image_fields(ORDER_FIELDS), "op_type").alias("row"),
        F.struct("commit_time", "seq").alias("place"))
    return rows.groupBy("id").agg(F.max_by("row", "place").alias("row"), F.max("place").alias("place")).select("id", "row.*", "place.*")


def order_change_messages(decoded: DataFrame) -> DataFrame:
    """``key, value, seq`` of every change of an order: its id, and ``seq, type, ts, data`` as a JSON object."""
    rows = decoded.where((F.col("table_name") == "order_info") & F.col("row_id").isNotNull())
    head = F.to_json(F.struct("seq", F.col("op_type").alias("type"), F.unix_seconds("commit_time").alias("ts")))
    value = F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"data":'), F.coalesce("data", F.lit("null")), F.lit("}"))
    return rows.select(F.col("row_id").cast("string").alias("key"), value.alias("value"), "seq")


def current_orders(order_info: DataFrame, changes: DataFrame) -> DataFrame:
    """All orders that exist now, with ``in_table``: whether the order table holds the id too.

    ``changes`` may hold several changes of an order, as a log of
    ``order_changes`` per micro-batch does.
    """
    fields = list(ORDER_FIELDS)
    place = lambda source, time, seq: F.struct(F.lit(source).alias("source"), time.alias("time"), seq.alias("seq")).alias("place")
    table = order_info.select("id", F.struct(*fields, F.lit(None).cast("string").alias("op_type")).alias("row"),
                              place(0, F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")))
    feed = changes.select("id", F.struct(*fields, "op_type").alias("row"), place(1, F.col("commit_time"), F.col("seq")))
    latest = table.unionByName(feed).groupBy("id").agg(
        F.max_by("row", "place").alias("row"), (F.min("place.source") == 0).alias("in_table"))
    return latest.where(~F.col("row.op_type").eqNullSafe("delete")).select(
        "id", *(F.col(f"row.{c}").alias(c) for c in fields), "in_table")


def order_status_funnel(orders: DataFrame, order_info: DataFrame) -> DataFrame:
    """Orders per creation day and status, as they are now and as the order table has them."""
    rows = orders.select("create_time", "order_status", F.lit(1).alias("now"), F.lit(0).alias("copy")).unionByName(
        order_info.select("create_time", "order_status", F.lit(0).alias("now"), F.lit(1).alias("copy")))
    return rows.groupBy(utc_date(F.col("create_time")).alias("dt"), "order_status").agg(
        F.sum("now").alias("orders"), F.sum("copy").alias("table_orders"))


def payments(decoded: DataFrame) -> DataFrame:
    """Payments received, one per id (its first copy): ``order_id, amount``."""
    rows = decoded.where((F.col("table_name") == "payment_info") & (F.col("op_type") == "insert") & F.col("row_id").isNotNull())
    paid = F.struct(J.integer(F.col("_data"), "$.order_id").alias("order_id"), J.money(F.col("_data"), "$.total_amount").alias("amount"))
    return rows.select("row_id", "seq", paid.alias("paid")).groupBy("row_id").agg(F.min_by("paid", "seq").alias("p")).select("p.*")


def payment_reconciliation(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """What each order owes beside what was paid for it.

    Covers every order that a payment names and every order known from the
    feed alone; the payments of older orders came before the feed began.
    """
    money = lambda c: c.cast("decimal(18,2)")
    per_order = paid.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        money(F.sum("amount")).alias("paid"), F.count(F.lit(1)).alias("payments"))
    due = F.when(F.col("order_status").isin(*OWING), F.col("final_total_amount")).otherwise(money(F.lit(0)))
    owed = orders.select(F.col("id").alias("order_id"), "order_status", money(due).alias("due"), "in_table")
    both = owed.join(per_order, "order_id", "full").where(F.col("payments").isNotNull() | ~F.col("in_table"))
    none = money(F.lit(0))
    both = both.withColumn("due", F.when(F.col("in_table").isNull(), none).otherwise(F.col("due"))).withColumn("paid", F.coalesce("paid", none))
    return both.select("order_id", "order_status", "due", "paid", F.coalesce("payments", F.lit(0)).alias("payments"),
                       money(F.col("due") - F.col("paid")).alias("gap"))


def all_lines(order_detail: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The lines of the table and those that only the feed has."""
    columns = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name"]
    missing = feed_lines.join(order_detail.select("id"), "id", "left_anti")
    return order_detail.select(*columns).unionByName(missing.select(*columns))


_ORDER_ID_SQL = """CASE WHEN json_type(j, '$.data.{0}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.data.{0}' AS BIGINT)
         WHEN json_type(j, '$.data.{0}') = 'VARCHAR' AND regexp_full_match(j->>'$.data.{0}', '[0-9]+')
           THEN TRY_CAST(j->>'$.data.{0}' AS BIGINT) END"""

# Reference SQL (DuckDB dialect): orders as they stand now, as a CTE named ``current_orders``.
CURRENT_ORDERS_CTES = FEED_CTES + f""", changes AS (
  SELECT {_ORDER_ID_SQL.format("id")} AS id, op_type, j->>'$.data.order_status' AS order_status,
         TRY_CAST(j->>'$.data.final_total_amount' AS DECIMAL(18,2)) AS final_total_amount,
         TRY_CAST(j->>'$.data.create_time' AS TIMESTAMP) AS create_time, 1 AS src, TRY_CAST(j->>'$.ts' AS BIGINT) AS ts, seq
  FROM valid WHERE table_name = 'order_info'
), current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, ts DESC, seq DESC) AS rn,
           min(src) OVER (PARTITION BY id) = 0 AS in_table
    FROM (SELECT id, NULL AS op_type, order_status, final_total_amount, timezone('UTC', create_time) AS create_time, 0 AS src, NULL AS ts, NULL AS seq
          FROM order_info UNION ALL SELECT * FROM changes WHERE id IS NOT NULL))
  WHERE rn = 1 AND op_type IS DISTINCT FROM 'delete'
)"""

# Orders per creation day and status, now and in the order table.
ORDER_STATUS_FUNNEL_SQL = CURRENT_ORDERS_CTES + """
SELECT dt, order_status, CAST(sum(now) AS BIGINT) AS orders, CAST(sum(copy) AS BIGINT) AS table_orders FROM (
  SELECT CAST(create_time AS DATE) AS dt, order_status, 1 AS now, 0 AS copy FROM current_orders
  UNION ALL SELECT CAST(timezone('UTC', create_time) AS DATE), order_status, 0, 1 FROM order_info)
GROUP BY dt, order_status
"""

# What each order owes beside what was paid for it.
PAYMENT_RECONCILIATION_SQL = CURRENT_ORDERS_CTES + f""", paid AS (
  SELECT order_id, coalesce(sum(amount), 0) AS paid, count(*) AS payments FROM (
    SELECT {_ORDER_ID_SQL.format("id")} AS id, {_ORDER_ID_SQL.format("order_id")} AS order_id,
           TRY_CAST(j->>'$.data.total_amount' AS DECIMAL(18,2)) AS amount,
           row_number() OVER (PARTITION BY {_ORDER_ID_SQL.format("id")} ORDER BY seq) AS rn
    FROM valid WHERE table_name = 'payment_info' AND op_type = 'insert')
  WHERE rn = 1 AND id IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
), owed AS (
  SELECT *, CASE WHEN order_status IN ('1002', '1004', '1005', '1006') THEN final_total_amount ELSE 0 END AS due FROM current_orders
)
SELECT coalesce(o.id, p.order_id) AS order_id, o.order_status, CASE WHEN o.id IS NULL THEN 0 ELSE o.due END AS due,
       coalesce(p.paid, 0) AS paid, coalesce(p.payments, 0) AS payments,
       CASE WHEN o.id IS NULL THEN 0 ELSE o.due END - coalesce(p.paid, 0) AS gap
FROM owed o FULL OUTER JOIN paid p ON p.order_id = o.id
WHERE p.order_id IS NOT NULL OR NOT o.in_table
"""
