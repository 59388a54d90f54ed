"""Orders and order lines: first-order flags, enrichment, payment allocation, the wide table.

Amounts are split over an order's lines in whole cents. With F the amount
paid (``final_total_amount``), O the original total and g a line's gross
(``order_price × sku_num``):

* proportional share: ``(2·F·g + O) div (2·O)`` -- F·g/O rounded half up;
* remainder rule: lines taken by ascending id; the line that brings the
  running gross to exactly O (with g > 0) completes the order and takes F
  minus the earlier shares, so a complete order's shares add up to F. An
  order with a missing line never completes and keeps proportional shares.
  When O is 0, the first free line takes F and a paid line gets null.

All of it is column arithmetic over one window per order, which reuses the
partitioning of the join of lines to orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from martpulse.functions.money import cents, from_cents, proportional_share
from martpulse.functions.time import two_digit_hour, utc_date
from martpulse.operators.dimensions import DEFAULT_AS_OF, sku_with_names, with_user_labels
from martpulse.operators.lookup import BROADCAST_MAX_BYTES, lookup, lookup_side
from martpulse.session import default_parallelism

FIRST = "1"
REPEAT = "0"

ORDER_WIDE_COLUMNS = (
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price", "sku_num",
    "sku_name", "benefit_reduce_amount", "original_total_amount", "feight_fee", "final_total_amount",
    "final_detail_amount", "if_first_order", "province_name", "province_area_code", "user_age_group",
    "user_gender", "dt", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)


# ---------------------------------------------------------------- first orders

def first_order_ids(orders: DataFrame) -> DataFrame:
    """``user_id, first_order_id``: each user's order with the smallest (create_time, id).

    A per-user aggregation with a map-side step, so a heavy buyer is combined
    inside each task instead of being sorted whole in one.
    """
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by("id", F.struct("create_time", "id")).alias("first_order_id"))
    )


def first_order_flag(orders: DataFrame) -> DataFrame:
    """Adds ``if_first_order``: '1' on each user's earliest order, '0' elsewhere.

    The flag is joined back on the order id, which is unique, rather than on
    the user id, so a user with very many orders creates no skewed join key.
    """
    firsts = first_order_ids(orders).select(F.col("first_order_id").alias("id"), F.lit(FIRST).alias("_first"))
    return (
        orders.join(firsts, "id", "left")
        .withColumn("if_first_order", F.coalesce(F.col("_first"), F.lit(REPEAT)))
        .drop("_first")
    )


def user_state(orders: DataFrame) -> DataFrame:
    """``user_id, if_consumed, first_order_id`` for every user with an order."""
    return first_order_ids(orders).select("user_id", F.lit(FIRST).alias("if_consumed"), "first_order_id")


# ---------------------------------------------------------------- enrichment

def province_attributes(province: DataFrame) -> DataFrame:
    return province.select(
        F.col("id").alias("province_id"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
    )


def user_attributes(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``user_id, user_age_group, user_gender`` from a user table (labels derived when absent)."""
    if "age_group" not in users.columns:
        users = with_user_labels(users, as_of)
    return users.select(
        F.col("id").alias("user_id"),
        F.col("age_group").alias("user_age_group"),
        F.col("gender_name").alias("user_gender"),
    )


def enrich_orders(orders: DataFrame, province: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Adds date parts, province attributes and user age group and gender; no order is dropped."""
    dated = orders.withColumn("create_date", utc_date(F.col("create_time"))).withColumn(
        "create_hour", two_digit_hour(F.col("create_time"))
    )
    with_province = lookup(dated, province_attributes(province), "province_id")
    return lookup(with_province, user_attributes(users, as_of), "user_id")


ORDER_ENRICH_COLUMNS = (
    "id", "province_id", "user_id", "create_date", "create_hour", "province_name", "province_area_code",
    "province_3166_2_code", "user_age_group", "user_gender",
)


def sku_attributes(skus_with_names: DataFrame) -> DataFrame:
    return skus_with_names.select(
        F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"
    )


def enrich_lines(lines: DataFrame, skus_with_names: DataFrame) -> DataFrame:
    """Adds product family, brand and category ids and names of each line's SKU (null when unknown).

    The SKU table has a fixed size; when it fits under the broadcast
    threshold the join needs no shuffle of the lines, which also keeps a hot
    SKU from gathering in one task.
    """
    return lookup(lines, sku_attributes(skus_with_names), "sku_id")


DETAIL_ENRICH_COLUMNS = (
    "id", "order_id", "sku_id", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)


def snapshot_sku_names(sku_info: DataFrame, spu_info: DataFrame, base_trademark: DataFrame,
                       base_category3: DataFrame) -> DataFrame:
    """SKUs of the database copy carrying their parents' names from the copies too."""
    return sku_with_names(
        sku_info, base_category3, spu_info, base_trademark.withColumnRenamed("tm_id", "id")
    )


# ---------------------------------------------------------------- allocation

# Orders with more lines than this are split across tasks for the running sums; the result is the same either way.
HOT_ORDER_LINES = 1_000_000


def _cents_columns(df: DataFrame, paid: str, total: str, price: str, qty: str) -> DataFrame:
    f_c = cents(F.col(paid))
    o_c = cents(F.col(total))
    g_c = (cents(F.col(price)) * F.col(qty).cast("decimal(38,0)")).cast("decimal(38,0)")
    return df.withColumn("_f", f_c).withColumn("_o", o_c).withColumn("_g", g_c).withColumn(
        "_p", proportional_share(F.col("_f"), F.col("_g"), F.col("_o"))
    )


def _share(running_gross, earlier_prop, earlier_free):
    """The remainder rule, given the order's prefix sums at the line."""
    f_c, o_c, g_c = F.col("_f"), F.col("_o"), F.col("_g")
    return (
        F.when(f_c.isNull() | o_c.isNull(), F.lit(None).cast("bigint"))
        .when(o_c == 0, F.when(g_c == 0, F.when(earlier_free == 0, f_c.cast("bigint")).otherwise(F.lit(0))))
        .when((g_c > 0) & (running_gross == o_c), f_c.cast("bigint") - earlier_prop)
        .otherwise(F.col("_p"))
    )


def _prefix_sums(df: DataFrame, keys: list[str], line_key: str) -> DataFrame:
    """Adds ``_s`` (gross up to and including the line), ``_ep`` (earlier proportional shares)
    and ``_ef`` (earlier free lines) within ``keys``, lines ordered by ``line_key``."""
    w = Window.partitionBy(*keys).orderBy(line_key)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_s", F.sum("_g").over(upto))
        .withColumn("_ep", F.coalesce(F.sum("_p").over(before), F.lit(0)).cast("decimal(38,0)"))
        .withColumn("_ef", F.coalesce(F.count_if(F.col("_g") == 0).over(before), F.lit(0)))
    )


def _split_prefix_sums(df: DataFrame, order_key: str, line_key: str, parts: int) -> DataFrame:
    """The prefix sums of ``_prefix_sums`` for very large orders, computed across tasks.

    Each large order is cut into ``parts`` consecutive blocks of lines at
    approximate quantiles of the line key (a mergeable sketch, so the cut
    points are computed in parallel too). Blocks get local sums in their own
    tasks; the totals of the earlier blocks of the same order (at most
    ``parts`` rows per order) are added as offsets.
    """
    fractions = [i / parts for i in range(1, parts)] or [0.5]
    cuts = df.groupBy(order_key).agg(F.percentile_approx(line_key, fractions, 10000).alias("_cuts"))
    blocked = df.join(lookup_side(cuts, BROADCAST_MAX_BYTES // parts), order_key).withColumn(
        "_block", F.size(F.filter("_cuts", lambda c: c < F.col(line_key)))
    ).drop("_cuts").repartition(order_key, "_block")  # else the blocks stay where the join has put their order
    local = _prefix_sums(blocked, [order_key, "_block"], line_key)
    totals = blocked.groupBy(order_key, "_block").agg(
        F.sum("_g").alias("_tg"), F.coalesce(F.sum("_p"), F.lit(0)).alias("_tp"),
        F.count_if(F.col("_g") == 0).alias("_tf"),
    )
    earlier = Window.partitionBy(order_key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        order_key, "_block",
        F.coalesce(F.sum("_tg").over(earlier), F.lit(0)).alias("_og"),
        F.coalesce(F.sum("_tp").over(earlier), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_tf").over(earlier), F.lit(0)).alias("_of"),
    )
    return (
        local.join(offsets, [order_key, "_block"])
        .withColumn("_s", F.col("_s") + F.col("_og"))
        .withColumn("_ep", (F.col("_ep") + F.col("_op")).cast("decimal(38,0)"))
        .withColumn("_ef", F.col("_ef") + F.col("_of"))
        .drop("_block", "_og", "_op", "_of")
    )


def hot_orders(lines: DataFrame, order_key: str, hot_lines: int) -> DataFrame:
    """Ids of orders with more than ``hot_lines`` lines: one of ``hot_lines`` rows of ``lines`` at most."""
    counts = lines.groupBy(order_key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_lines).select(order_key)


def allocate(lines_with_order: DataFrame, remainder: bool = True, *, order_key: str = "order_id",
             line_key: str = "order_detail_id", paid: str = "final_total_amount",
             total: str = "original_total_amount", price: str = "sku_price", qty: str = "sku_num",
             hot_lines: int = HOT_ORDER_LINES, split_parts: int | None = None,
             raw_lines: DataFrame | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Adds ``final_detail_amount`` to lines joined with their order's amounts.

    ``remainder=True`` applies the remainder rule over lines by ascending
    ``line_key``; ``False`` gives every line its own rounded proportional
    share. The running sums of the remainder rule are window sums per order
    on the partitioning of the join by order; orders with more than
    ``hot_lines`` lines are found by a count per order and computed across
    tasks instead (``_split_prefix_sums``), so one huge order cannot hold a
    task for a large share of the data. ``raw_lines`` are the lines before any
    join, with ``order_key``: counting those spares running the joins twice.
    ``carried`` are the ``order_sums`` of lines allocated earlier: these come
    before all lines here.
    """
    cols = lines_with_order.columns
    priced = _cents_columns(lines_with_order, paid, total, price, qty)
    if not remainder:
        share = F.when(F.col("_o") == 0, F.when(F.col("_g") == 0, F.col("_f").cast("bigint"))).otherwise(F.col("_p"))
        return priced.withColumn("final_detail_amount", from_cents(share)).select(*cols, "final_detail_amount")
    hot = hot_orders(lines_with_order if raw_lines is None else raw_lines, order_key, hot_lines)
    if hot.isEmpty():
        both = _prefix_sums(priced, [order_key], line_key)
    else:
        parts = split_parts or max(2, default_parallelism(lines_with_order.sparkSession))
        normal = _prefix_sums(priced.join(lookup_side(hot), order_key, "left_anti"), [order_key], line_key)
        large = _split_prefix_sums(priced.join(lookup_side(hot), order_key, "left_semi"), order_key, line_key, parts)
        both = normal.unionByName(large)
    if carried is not None:
        both = both.join(carried.select(F.col(order_key), "gross", "proportional", "free"), order_key, "left")
        for sum_, earlier in (("_s", "gross"), ("_ep", "proportional"), ("_ef", "free")):
            both = both.withColumn(sum_, F.coalesce(sum_, F.lit(0)) + F.coalesce(earlier, F.lit(0)))
    share = _share(F.col("_s"), F.col("_ep"), F.col("_ef"))
    return both.withColumn("final_detail_amount", from_cents(share)).select(*cols, "final_detail_amount")


def order_sums(lines_with_order: DataFrame, *further: Column, order_key: str = "order_id",
               paid: str = "final_total_amount", total: str = "original_total_amount", price: str = "sku_price",
               qty: str = "sku_num") -> DataFrame:
    """What ``allocate`` must know of an order's earlier lines: their gross, their proportional shares (both in cents) and
    the number of free ones. Sums of several sets of lines add up. ``further`` are more aggregates per order."""
    return _cents_columns(lines_with_order, paid, total, price, qty).groupBy(order_key).agg(
        F.coalesce(F.sum("_g"), F.lit(0)).cast("decimal(38,0)").alias("gross"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("decimal(38,0)").alias("proportional"),
        F.count_if(F.col("_g") == 0).alias("free"), *further)


def lines_with_orders(order_info: DataFrame, order_detail: DataFrame, order_columns: tuple[str, ...] = (),
                      line_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lines joined to their orders (inner): line id, order id, price, quantity, the order's amounts and further columns."""
    orders = order_info.select(
        F.col("id").alias("order_id"), "final_total_amount", "original_total_amount", *order_columns
    )
    lines = order_detail.select(
        F.col("id").alias("order_detail_id"), "order_id", F.col("order_price").alias("sku_price"), "sku_num", *line_columns
    )
    return lines.join(orders, "order_id")


def allocate_lines(order_info: DataFrame, order_detail: DataFrame, remainder: bool = True) -> DataFrame:
    """``order_detail_id, order_id, final_detail_amount`` for every line with an order."""
    return allocate(lines_with_orders(order_info, order_detail), remainder, raw_lines=order_detail).select(
        "order_detail_id", "order_id", "final_detail_amount"
    )


def dated_shares(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """The share of every line with an order, with its SKU and the order's UTC day ``dt`` and hour ``hr``."""
    lines = lines_with_orders(order_info, order_detail, ("create_time",), ("sku_id",))
    shares = allocate(lines, raw_lines=order_detail)
    return shares.withColumn("dt", utc_date(F.col("create_time"))).withColumn("hr", two_digit_hour(F.col("create_time")))


def unbalanced_orders(order_info: DataFrame, shares: DataFrame) -> DataFrame:
    """Orders whose shares (nulls skipped) do not add up to the amount paid, with the gap."""
    per_order = shares.groupBy("order_id").agg(
        F.sum("final_detail_amount").cast("decimal(18,2)").alias("allocated"), F.count(F.lit(1)).alias("lines")
    )
    paid = order_info.select(F.col("id").alias("order_id"), F.col("final_total_amount").alias("paid"))
    return (
        per_order.join(paid, "order_id")
        .where(~F.col("allocated").eqNullSafe(F.col("paid")))
        .select(
            "order_id", "paid", "allocated",
            (F.col("paid") - F.col("allocated")).cast("decimal(18,2)").alias("gap"), "lines",
        )
    )


# ---------------------------------------------------------------- wide table

def build_order_wide(orders: DataFrame, lines: DataFrame, province: DataFrame, users: DataFrame,
                     skus_with_names: DataFrame, as_of: str = DEFAULT_AS_OF, remainder: bool = True) -> DataFrame:
    """Each line with its order, dimensions, first-order flag and allocated share.

    ``orders`` carries ``if_first_order``; lines without an order and orders
    without lines are left out.
    """
    o = enrich_orders(orders, province, users, as_of).select(
        F.col("id").alias("order_id"), "order_status", "create_time", "user_id", "benefit_reduce_amount",
        "original_total_amount", "feight_fee", "final_total_amount", "if_first_order", "province_name",
        "province_area_code", "user_age_group", "user_gender", F.col("create_date").alias("dt"),
    )
    l = enrich_lines(
        lines.select(
            F.col("id").alias("order_detail_id"), "order_id", "sku_id",
            F.col("order_price").alias("sku_price"), "sku_num", "sku_name",
        ),
        skus_with_names,
    )
    wide = l.join(o, "order_id")
    return allocate(wide, remainder, raw_lines=lines).select(*ORDER_WIDE_COLUMNS)


def order_wide_from_snapshot(order_info, order_detail, base_province, user_info, sku_info, spu_info,
                             base_trademark, base_category3, as_of: str = DEFAULT_AS_OF,
                             day: str | None = None) -> DataFrame:
    """The wide table over the database copies alone, of all orders or those created on one UTC day."""
    skus = snapshot_sku_names(sku_info, spu_info, base_trademark, base_category3)
    flagged = first_order_flag(order_info)
    if day:
        start = F.lit(day).cast("timestamp")
        flagged = flagged.where((F.col("create_time") >= start) & (F.col("create_time") < start + F.expr("INTERVAL 1 DAY")))
    return build_order_wide(flagged, order_detail, base_province, user_info, skus, as_of)


# ---------------------------------------------------------------- publishing and reports

def encode_json(df: DataFrame, key: str = "id", beside: tuple[str, ...] = ()) -> DataFrame:
    """``key, value``: the key as decimal text and the row as a JSON object; columns ``beside`` stay out of it and follow.

    Times are written as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC),
    amounts as JSON numbers, and null columns are left out.
    """
    options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "true"}
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in beside]), options).alias("value"), *beside,
    )


def orphan_lines(order_detail: DataFrame, order_info: DataFrame) -> DataFrame:
    """Lines whose order is not in the order table, with the UTC day of the line."""
    return (
        order_detail.join(order_info.select(F.col("id").alias("order_id")), "order_id", "left_anti")
        .select("id", "order_id", "sku_id", utc_date(F.col("create_time")).alias("dt"))
    )


def top_skus_by_quantity(order_detail: DataFrame, order_info: DataFrame, k: int = 24) -> DataFrame:
    """The ``k`` SKUs sold in the largest total quantity over lines with an order."""
    totals = (
        order_detail.join(order_info.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .groupBy("sku_id")
        .agg(F.sum("sku_num").alias("quantity"))
    )
    order = [F.desc("quantity"), F.asc("sku_id")]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "sku_id", "quantity", "rank"
    )


# Reference SQL (DuckDB dialect) over the database copies, registered as views
# under their table names. Times are converted to UTC before taking dates and hours.

_ALLOCATION_CTES = """
alloc_lines AS (
  SELECT d.id AS order_detail_id, d.order_id,
         CAST(o.final_total_amount * 100 AS HUGEINT) AS f,
         CAST(o.original_total_amount * 100 AS HUGEINT) AS o,
         CAST(d.order_price * 100 AS HUGEINT) * d.sku_num AS g
  FROM order_detail d JOIN order_info o ON d.order_id = o.id
), alloc_running AS (
  SELECT *,
         sum(g) OVER (PARTITION BY order_id ORDER BY order_detail_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         CASE WHEN o <> 0 THEN (2 * f * g + o) // (2 * o) END AS p
  FROM alloc_lines
), alloc_before AS (
  SELECT *,
         coalesce(sum(p) OVER (PARTITION BY order_id ORDER BY order_detail_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_p,
         coalesce(count(*) FILTER (WHERE g = 0) OVER (PARTITION BY order_id ORDER BY order_detail_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_free
  FROM alloc_running
), shares AS (
  SELECT order_detail_id, order_id,
         CAST(CAST(CASE WHEN o = 0 THEN CASE WHEN g = 0 THEN CASE WHEN before_free = 0 THEN f ELSE 0 END END
                        WHEN g > 0 AND s = o THEN f - before_p
                        ELSE p END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS final_detail_amount
  FROM alloc_before
), proportional_shares AS (
  SELECT order_detail_id, order_id,
         CAST(CAST(CASE WHEN o = 0 THEN CASE WHEN g = 0 THEN f END ELSE p END AS DECIMAL(38,0)) / 100
              AS DECIMAL(18,2)) AS final_detail_amount
  FROM alloc_running
)"""

# Remainder-rule allocation of each order's payment over its lines, in cents.
ALLOCATE_REMAINDER_SQL = "WITH" + _ALLOCATION_CTES + "\nSELECT * FROM shares"

# Every line's own rounded proportional share.
ALLOCATE_PROPORTIONAL_SQL = "WITH" + _ALLOCATION_CTES + "\nSELECT * FROM proportional_shares"

# Orders whose shares do not add up to the amount paid.
UNBALANCED_ORDERS_SQL = "WITH" + _ALLOCATION_CTES + """
SELECT o.id AS order_id, o.final_total_amount AS paid, CAST(sum(s.final_detail_amount) AS DECIMAL(18,2)) AS allocated,
       CAST(o.final_total_amount - sum(s.final_detail_amount) AS DECIMAL(18,2)) AS gap, count(*) AS lines
FROM shares s JOIN order_info o ON o.id = s.order_id
GROUP BY o.id, o.final_total_amount
HAVING sum(s.final_detail_amount) IS DISTINCT FROM o.final_total_amount
"""

_FIRST_ORDER_CTE = """
first_orders AS (
  SELECT id, user_id,
         CASE WHEN user_id IS NOT NULL
               AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 THEN '1' ELSE '0' END
           AS if_first_order
  FROM order_info
)"""

# '1' on each user's order with the smallest (create_time, id), '0' elsewhere.
FIRST_ORDER_FLAG_SQL = "WITH" + _FIRST_ORDER_CTE + "\nSELECT id, user_id, if_first_order FROM first_orders"

_USER_LABELS_CTE = """
user_labels AS (
  SELECT id,
         CASE WHEN birthday IS NULL THEN NULL
              WHEN floor(datediff('day', birthday, DATE '2024-06-01') / 365.0) < 20 THEN '20岁及以下'
              WHEN floor(datediff('day', birthday, DATE '2024-06-01') / 365.0) > 30 THEN '30岁以上'
              ELSE '21岁到30岁' END AS user_age_group,
         CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS user_gender
  FROM user_info
)"""

# Orders with UTC date parts, province attributes and user labels.
ORDER_ENRICH_SQL = "WITH" + _USER_LABELS_CTE + """
SELECT o.id, o.province_id, o.user_id,
       CAST(timezone('UTC', o.create_time) AS DATE) AS create_date,
       strftime(timezone('UTC', o.create_time), '%H') AS create_hour,
       p.name AS province_name, p.area_code AS province_area_code, p.iso_3166_2 AS province_3166_2_code,
       u.user_age_group, u.user_gender
FROM order_info o
LEFT JOIN base_province p ON p.id = o.province_id
LEFT JOIN user_labels u ON u.id = o.user_id
"""

_SKU_NAMES_SELECT = """
  SELECT k.id AS sku_id, k.spu_id, k.tm_id, k.category3_id, sp.spu_name, tm.tm_name, c3.name AS category3_name
  FROM sku_info k
  LEFT JOIN spu_info sp ON sp.id = k.spu_id
  LEFT JOIN base_trademark tm ON tm.tm_id = k.tm_id
  LEFT JOIN base_category3 c3 ON c3.id = k.category3_id"""

# Lines with the ids and names of their SKU's product family, brand and category.
DETAIL_ENRICH_SQL = "WITH sku_names AS (" + _SKU_NAMES_SELECT + """
)
SELECT d.id, d.order_id, d.sku_id, k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name, k.category3_name
FROM order_detail d LEFT JOIN sku_names k ON k.sku_id = d.sku_id
"""

# The wide order-line table as a CTE named ``wide``; the reports below select from it.
ORDER_WIDE_CTES = "WITH" + _ALLOCATION_CTES + "," + _FIRST_ORDER_CTE + "," + _USER_LABELS_CTE + """,
sku_names AS (""" + _SKU_NAMES_SELECT + """
), wide AS (
  SELECT d.id AS order_detail_id, d.order_id, o.order_status, o.create_time, o.user_id, d.sku_id,
         d.order_price AS sku_price, d.sku_num, d.sku_name, o.benefit_reduce_amount, o.original_total_amount,
         o.feight_fee, o.final_total_amount, s.final_detail_amount, f.if_first_order,
         p.name AS province_name, p.area_code AS province_area_code, u.user_age_group, u.user_gender,
         CAST(timezone('UTC', o.create_time) AS DATE) AS dt,
         k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name, k.category3_name
  FROM order_detail d
  JOIN order_info o ON o.id = d.order_id
  JOIN first_orders f ON f.id = o.id
  JOIN shares s ON s.order_detail_id = d.id
  LEFT JOIN base_province p ON p.id = o.province_id
  LEFT JOIN user_labels u ON u.id = o.user_id
  LEFT JOIN sku_names k ON k.sku_id = d.sku_id
)
"""

# The wide order-line table.
ORDER_WIDE_BATCH_SQL = ORDER_WIDE_CTES + "SELECT * FROM wide"

# Lines whose order is missing, with the UTC day of the line.
ORPHAN_LINES_SQL = """
SELECT d.id, d.order_id, d.sku_id, CAST(timezone('UTC', d.create_time) AS DATE) AS dt
FROM order_detail d WHERE d.order_id NOT IN (SELECT id FROM order_info)
"""

# The 24 SKUs sold in the largest quantity over lines with an order.
TOP_SKUS_BY_QUANTITY_SQL = """
SELECT sku_id, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, sku_id) AS INTEGER) AS rank
FROM (SELECT sku_id, sum(sku_num) AS quantity FROM order_detail
      WHERE order_id IN (SELECT id FROM order_info) GROUP BY sku_id)
ORDER BY quantity DESC, sku_id LIMIT 24
"""
