"""The database change feed: decoding, routing to per-table topics, feed facts.

A message body is JSON text::

    {"database", "table", "type", "ts" (commit, epoch seconds), "xid",
     "data": {row image}, "old": {previous values, updates only}}

Bodies may be truncated, repeat, arrive out of commit order, carry ids as
text or an empty ``data``. Each body is parsed once into a VARIANT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.functions import json as J
from martpulse.functions.time import time_of

# Tables whose row images the router publishes: orders and their lines
# (inserts only), and the six dimension tables (every change type).
FACT_TABLES = ("order_info", "order_detail")
DIMENSION_TABLES = ("base_province", "user_info", "sku_info", "base_trademark", "base_category3", "spu_info")

DECODED_FEED_COLUMNS = ("seq", "arrived", "table_name", "op_type", "commit_time", "xid", "row_id", "data")
ODS_COLUMNS = ("seq", "topic", "op_type", "commit_time", "row_id", "data")

ORDER_TOPIC = "ODS_ORDER_INFO"
LINE_TOPIC = "ODS_ORDER_DETAIL"


def ods_topic(table_name: str) -> str:
    return "ODS_" + table_name.upper()


def _integer_only(v, path):
    return F.when(J.kind(v, path).isin(*J.INTEGER_KINDS), F.try_variant_get(v, path, "bigint"))


def may_concern(db_feed: DataFrame, table: str) -> DataFrame:
    """Messages whose text has the name ``table`` anywhere, or an escape that may spell it; the others needn't be parsed."""
    return db_feed.where(F.contains("body", F.lit(table)) | F.contains("body", F.lit("\\")))


def parse_feed(db_feed: DataFrame) -> DataFrame:
    """Adds the parsed body ``_v``, its ``_table``, ``_type`` and ``_ts`` (null if not of their type) and the quarantine ``reason``.

    These fields are read once per message, however many filters ask for them.
    """
    v = F.col("_v")
    typed = J.with_computed_once(J.with_parsed(db_feed, "body"), {
        "_table": F.when(J.is_string(v, "$.table"), J.text(v, "$.table")),
        "_type": F.when(J.is_string(v, "$.type"), J.text(v, "$.type")),
        "_ts": _integer_only(v, "$.ts"),
    })
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(F.col("_table").isNull(), F.lit("bad_table"))
        .when(F.col("_type").isNull(), F.lit("bad_type"))
        .when(F.col("_ts").isNull(), F.lit("bad_ts"))
    )
    return typed.withColumn("reason", reason)


def _decoded_select(parsed: DataFrame) -> DataFrame:
    data = F.col("_data")
    found = J.with_computed_once(parsed, {"_found": J.node(F.col("_v"), "$.data")})
    imaged = J.with_computed_once(found, {"_data": F.when(~F.is_variant_null("_found"), F.col("_found"))})
    row_id = F.when(J.present(data, "$.id"), J.integer(data, "$.id")).otherwise(J.integer(data, "$.tm_id"))
    return imaged.select(
        "seq",
        "arrived",
        F.col("_table").alias("table_name"),
        F.col("_type").alias("op_type"),
        time_of(F.col("_ts"), 1).alias("commit_time"),
        _integer_only(F.col("_v"), "$.xid").alias("xid"),
        row_id.alias("row_id"),
        F.to_json(data).alias("data"),
        "_data",
    )


def decode_feed_with_image(db_feed: DataFrame) -> DataFrame:
    """Valid messages as in ``decode_feed`` plus the row image as a VARIANT ``_data``."""
    return _decoded_select(parse_feed(db_feed).where(F.col("reason").isNull()))


def decode_feed(db_feed: DataFrame) -> DataFrame:
    """Valid messages as a typed envelope; see ``DECODED_FEED_COLUMNS``.

    Valid means a JSON object whose ``table`` and ``type`` are strings and
    whose ``ts`` is an integer. ``row_id`` is ``data.id``, or ``data.tm_id``
    when there is no id, read as an integer (digit strings accepted).
    """
    return decode_feed_with_image(db_feed).select(*DECODED_FEED_COLUMNS)


def feed_quarantine(db_feed: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: ``seq, arrived, body, reason``."""
    return parse_feed(db_feed).where(F.col("reason").isNotNull()).select("seq", "arrived", "body", "reason")


def split_feed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded rows (with ``_data``) and quarantined rows of an already parsed batch."""
    valid = _decoded_select(parsed.where(F.col("reason").isNull()))
    rejects = parsed.where(F.col("reason").isNotNull()).select("seq", "arrived", "body", "reason")
    return valid, rejects


def route_to_ods(decoded: DataFrame) -> DataFrame:
    """Keeps order and line inserts and every dimension change with a non-empty image.

    Adds ``topic`` = 'ODS_' + upper-case table name. Keeps ``arrived`` and
    ``_data`` for the consumers of the topics; ``ods_route`` drops them.
    """
    # The type tells an object with fields; a filter on the text ``data`` would write it anew for each comparison.
    image_type = F.schema_of_variant("_data")
    non_empty = F.coalesce(image_type.startswith("OBJECT<") & (image_type != "OBJECT<>"), F.lit(False))
    wanted = (F.col("table_name").isin(*FACT_TABLES) & (F.col("op_type") == "insert")) | F.col(
        "table_name"
    ).isin(*DIMENSION_TABLES)
    topics = [F.lit(text) for name in FACT_TABLES + DIMENSION_TABLES for text in (name, ods_topic(name))]
    return decoded.where(wanted & non_empty).withColumn("topic", F.create_map(*topics)[F.col("table_name")])


def ods_route(decoded: DataFrame) -> DataFrame:
    """Published ODS rows: ``seq, topic, op_type, commit_time, row_id, data``."""
    return route_to_ods(decoded).select(*ODS_COLUMNS)


def feed_redelivery_report(db_feed: DataFrame) -> DataFrame:
    """Per table: valid messages, repeats of an earlier identical body, distinct bodies.

    Equal bodies always name the same table, so the distinct bodies of a
    table are counted by a two-step aggregation that combines copies of a
    body inside each task before the shuffle.
    """
    per_body = (
        parse_feed(db_feed)
        .where(F.col("reason").isNull())
        .groupBy(F.col("_table").alias("table_name"), F.sha2("body", 256).alias("digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_body.groupBy("table_name")
        .agg(F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("distinct_bodies"))
        .select(
            "table_name",
            "messages",
            (F.col("messages") - F.col("distinct_bodies")).alias("repeats"),
            "distinct_bodies",
        )
    )


def feed_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per table: message count and approximate median and 99th percentile of arrival lag (s)."""
    lag = (F.unix_micros(F.col("arrived")) - F.unix_micros(F.col("commit_time"))) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (
        decoded.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("table_name", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
    )


def feed_preview(decoded: DataFrame, rows: int = 1000) -> DataFrame:
    """A bounded look at decoded messages: at most ``rows`` of ``seq, table_name, op_type``."""
    return decoded.select("seq", "table_name", "op_type").limit(rows)


ORDER_FIELDS = {
    "province_id": "integer",
    "order_status": "text",
    "user_id": "integer",
    "final_total_amount": "money",
    "benefit_reduce_amount": "money",
    "original_total_amount": "money",
    "feight_fee": "money",
    "expire_time": "time",
    "create_time": "time",
    "operate_time": "time",
}

LINE_FIELDS = {
    "order_id": "integer",
    "sku_id": "integer",
    "order_price": "money",
    "sku_num": "integer",
    "sku_name": "text",
    "create_time": "time",
}

_READERS = {"integer": J.integer, "text": J.text, "money": J.money, "time": J.utc_time}


def image_fields(fields: dict[str, str], image: str = "_data") -> list:
    """Typed columns read from a row image VARIANT, one per ``name -> kind``."""
    return [_READERS[k](F.col(image), f"$.{name}").alias(name) for name, k in fields.items()]


def _first_copy_per_id(rows: DataFrame, fields: list[str], order: tuple[str, ...]) -> DataFrame:
    """One row per ``id``: the first copy by ``order``; aggregated map-side first."""
    return (
        rows.groupBy("id")
        .agg(F.min_by(F.struct(*fields, "seq", "arrived"), F.struct(*order)).alias("r"))
        .select("id", "r.*")
    )


def feed_orders(ods: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Orders of the feed, one per id (its first copy by ``order``), typed, with ``seq`` and ``arrived``."""
    rows = ods.where(F.col("topic") == ORDER_TOPIC).select(
        F.col("row_id").alias("id"), *image_fields(ORDER_FIELDS), "seq", "arrived"
    )
    return _first_copy_per_id(rows.where(F.col("id").isNotNull()), list(ORDER_FIELDS), order)


def feed_lines(ods: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Order lines of the feed, one per id (its first copy by ``order``), typed, with ``seq`` and ``arrived``."""
    rows = ods.where(F.col("topic") == LINE_TOPIC).select(
        F.col("row_id").alias("id"), *image_fields(LINE_FIELDS), "seq", "arrived"
    )
    return _first_copy_per_id(rows.where(F.col("id").isNotNull()), list(LINE_FIELDS), order)


def pair_dedup(ods: DataFrame) -> DataFrame:
    """Distinct (order, line) pairs over all delivered copies, with the number of copy pairs.

    Copies are counted per side before the join, so the join sees one row per
    order and one per line however often each was delivered.
    """
    orders = (
        ods.where(F.col("topic") == ORDER_TOPIC)
        .where(F.col("row_id").isNotNull())
        .groupBy(F.col("row_id").alias("order_id"))
        .agg(F.count(F.lit(1)).alias("order_copies"))
    )
    lines = (
        ods.where(F.col("topic") == LINE_TOPIC)
        .select(F.col("row_id").alias("order_detail_id"), J.integer(F.col("_data"), "$.order_id").alias("order_id"))
        .where(F.col("order_detail_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id", "order_detail_id")
        .agg(F.count(F.lit(1)).alias("line_copies"))
    )
    return lines.join(orders, "order_id").select(
        "order_id", "order_detail_id", (F.col("order_copies") * F.col("line_copies")).alias("copies")
    )


# Reference SQL (DuckDB dialect) over ``db_feed``: decoding and routing as CTEs
# ``valid`` (decoded messages), ``ods`` (routed rows), ``feed_orders`` and
# ``feed_lines`` (first copy per id, with its arrival time).
FEED_CTES = """
WITH src AS (
  SELECT seq, arrived, body, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM db_feed
), parsed AS (
  SELECT seq, arrived, body, CASE WHEN starts_with(t, '{') AND json_valid(t) THEN t::JSON END AS j FROM src
), valid AS (
  SELECT seq, arrived, body, j, j->>'$.table' AS table_name, j->>'$.type' AS op_type
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.type') = 'VARCHAR'
    AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
), ods AS (
  SELECT seq, arrived, table_name, op_type, j, 'ODS_' || upper(table_name) AS topic,
         CASE WHEN json_type(j, '$.data.id') IS NOT NULL AND json_type(j, '$.data.id') <> 'NULL' THEN
                CASE WHEN json_type(j, '$.data.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.data.id' AS BIGINT)
                     WHEN json_type(j, '$.data.id') = 'VARCHAR' AND regexp_full_match(j->>'$.data.id', '[0-9]+')
                       THEN TRY_CAST(j->>'$.data.id' AS BIGINT) END
              ELSE
                CASE WHEN json_type(j, '$.data.tm_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.data.tm_id' AS BIGINT)
                     WHEN json_type(j, '$.data.tm_id') = 'VARCHAR' AND regexp_full_match(j->>'$.data.tm_id', '[0-9]+')
                       THEN TRY_CAST(j->>'$.data.tm_id' AS BIGINT) END
         END AS row_id,
         CASE WHEN json_type(j, '$.data.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.data.order_id' AS BIGINT)
              WHEN json_type(j, '$.data.order_id') = 'VARCHAR' AND regexp_full_match(j->>'$.data.order_id', '[0-9]+')
                THEN TRY_CAST(j->>'$.data.order_id' AS BIGINT) END AS data_order_id
  FROM valid
  WHERE json_type(j, '$.data') = 'OBJECT' AND j->>'$.data' <> '{}'
    AND ((table_name IN ('order_info', 'order_detail') AND op_type = 'insert')
         OR table_name IN ('base_province', 'user_info', 'sku_info', 'base_trademark', 'base_category3', 'spu_info'))
), feed_orders AS (
  SELECT row_id AS id, arrived FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY seq) AS rn FROM ods
    WHERE topic = 'ODS_ORDER_INFO' AND row_id IS NOT NULL) WHERE rn = 1
), feed_lines AS (
  SELECT row_id AS id, data_order_id AS order_id, arrived FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY seq) AS rn FROM ods
    WHERE topic = 'ODS_ORDER_DETAIL' AND row_id IS NOT NULL) WHERE rn = 1
)
"""

# Valid messages, repeats of an earlier identical body and distinct bodies, per table.
FEED_REDELIVERY_REPORT_SQL = FEED_CTES + """
SELECT table_name, count(*) AS messages, count(*) - count(DISTINCT body) AS repeats,
       count(DISTINCT body) AS distinct_bodies
FROM valid GROUP BY table_name
"""

# Distinct (order, line) pairs over all delivered copies, with the number of copy pairs.
PAIR_DEDUP_SQL = FEED_CTES + """
SELECT l.order_id, l.order_detail_id, l.n * o.n AS copies
FROM (SELECT data_order_id AS order_id, row_id AS order_detail_id, count(*) AS n FROM ods
      WHERE topic = 'ODS_ORDER_DETAIL' AND row_id IS NOT NULL AND data_order_id IS NOT NULL GROUP BY 1, 2) l
JOIN (SELECT row_id AS order_id, count(*) AS n FROM ods
      WHERE topic = 'ODS_ORDER_INFO' AND row_id IS NOT NULL GROUP BY 1) o ON o.order_id = l.order_id
"""

# Feed orders and lines whose arrivals fall in shared 15-second windows sliding by 5 seconds.
ORDER_WINDOW_JOIN_SQL = FEED_CTES + """
SELECT o.id AS order_id, l.id AS order_detail_id
FROM feed_orders o JOIN feed_lines l ON l.order_id = o.id
WHERE abs(epoch_us(o.arrived) // 5000000 - epoch_us(l.arrived) // 5000000) <= 2
"""

# Feed orders and lines arriving at most 600 seconds apart.
ORDER_CACHE_JOIN_SQL = FEED_CTES + """
SELECT o.id AS order_id, l.id AS order_detail_id
FROM feed_orders o JOIN feed_lines l ON l.order_id = o.id
WHERE abs(epoch_us(o.arrived) - epoch_us(l.arrived)) <= 600000000
"""

# Every feed line and order matched by order id, with each side's unmatched rows.
ORDER_OUTER_MATCH_SQL = FEED_CTES + """
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'both'
            WHEN l.id IS NOT NULL THEN 'line_only' ELSE 'order_only' END AS match_status
FROM feed_orders o FULL OUTER JOIN feed_lines l ON l.order_id = o.id
"""

# Feed lines and orders the 600-second join leaves without a partner.
LATE_UNMATCHED_SQL = FEED_CTES + """
, pairs AS (
  SELECT o.id AS order_id, l.id AS order_detail_id
  FROM feed_orders o JOIN feed_lines l ON l.order_id = o.id
  WHERE abs(epoch_us(o.arrived) - epoch_us(l.arrived)) <= 600000000
)
SELECT 'line' AS side, id, order_id FROM feed_lines WHERE id NOT IN (SELECT order_detail_id FROM pairs)
UNION ALL
SELECT 'order' AS side, id, id AS order_id FROM feed_orders WHERE id NOT IN (SELECT order_id FROM pairs)
"""

# Feed orders per 15-second arrival window sliding by 5 seconds.
SLIDING_WINDOW_COUNTS_SQL = FEED_CTES + """
SELECT make_timestamptz(s * 1000000) AS window_start, make_timestamptz((s + 15) * 1000000) AS window_end,
       count(*) AS orders
FROM (SELECT (epoch_us(arrived) // 5000000) * 5 - k * 5 AS s FROM feed_orders, range(3) t(k))
GROUP BY s
"""
