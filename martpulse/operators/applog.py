"""App logs: routing, decoding and quarantine.

A log line is JSON text posted by a phone::

    {"common": {"mid", "uid", "ar", "ch", "vc", "md", "os", ...},
     "start" | "page" | "displays" | "actions" | "err": ..., "ts": epoch ms}

``mid`` is the device, ``ar`` a province id as text and ``ch`` the install
channel. Lines may be truncated, lack ``mid`` or ``ts``, carry ``ts`` as a
quoted number, or arrive again later. Every line is parsed once into a
VARIANT; all fields are read from it inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.functions import json as J
from martpulse.functions.time import time_of, two_digit_hour, two_digit_minute, utc_date

START_TOPIC = "START_LOG"
EVENT_TOPIC = "EVENT_LOG"
REJECT_TOPIC = "REJECT"

# Reasons a line is quarantined, tested in this order.
NOT_JSON = "not_json"
NO_MID = "no_mid"
BAD_TS = "bad_ts"

TEXT_FIELDS = ("mid", "uid", "ar", "ch", "vc", "md", "os")
# The common fields read in one pass over the object, each as text.
COMMON_TEXT = "struct<" + ", ".join(f"{name}: string" for name in TEXT_FIELDS) + ">"

DECODED_COLUMNS = ("log_id", "mid", "uid", "ar", "ch", "vc", "md", "os", "kind", "page_id", "ts", "event_time")


def _has_start(v, start_kind):
    """A ``start`` field that is present, not null and not the empty string ({} counts)."""
    empty_text = (start_kind == "STRING") & (F.coalesce(J.text(v, "$.start"), F.lit("")) == "")
    return F.coalesce(start_kind.isNotNull() & (start_kind != "VOID") & ~empty_text, F.lit(False))


def parse_app_log(app_log: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the parsed line ``_v``, its epoch-ms ``_ts`` and the quarantine ``reason`` (null when valid).

    The line is parsed once, and the JSON types of the fields the rules test
    are computed once, as their own columns (``_k_*``).
    """
    parsed = J.with_parsed(app_log, line_col)
    v = F.col("_v")
    typed = J.with_computed_once(parsed, {
        "_k_mid": J.kind(v, "$.common.mid"),
        "_k_ts": J.kind(v, "$.ts"),
        "_k_start": J.kind(v, "$.start"),
        "_k_page": J.kind(v, "$.page"),
    })
    ts_text = J.text(v, "$.ts")
    ts = (
        F.when(F.col("_k_ts").isin(*J.INTEGER_KINDS), F.try_variant_get(v, "$.ts", "bigint"))
        .when((F.col("_k_ts") == "STRING") & ts_text.rlike("^[0-9]+$"), ts_text.try_cast("bigint"))
    )
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(F.coalesce(F.col("_k_mid") != "STRING", F.lit(True)), F.lit(NO_MID))
        .when(F.col("_ts").isNull(), F.lit(BAD_TS))
    )
    return typed.withColumn("_ts", ts).withColumn("reason", reason)


def _decoded_select(parsed: DataFrame) -> DataFrame:
    v = F.col("_v")
    kind = (
        F.when(_has_start(v, F.col("_k_start")), F.lit("start"))
        .when(F.coalesce(F.col("_k_page").startswith("OBJECT"), F.lit(False)), F.lit("page"))
        .otherwise(F.lit("other"))
    )
    common = F.try_variant_get(v, "$.common", COMMON_TEXT)
    cols = [F.col("log_id")]
    cols += [common.getField(name).alias(name) for name in TEXT_FIELDS]
    cols += [
        kind.alias("kind"),
        F.when(kind == "page", J.text(v, "$.page.page_id")).alias("page_id"),
        F.col("_ts").alias("ts"),
        time_of(F.col("_ts"), 1000).alias("event_time"),
    ]
    return parsed.select(*cols, *[c for c in parsed.columns if c in ("arrived", "_digest")])


def decode_app_log(app_log: DataFrame, keep_arrived: bool = False, digest: bool = False) -> DataFrame:
    """Valid log lines as typed rows; see ``DECODED_COLUMNS``.

    A line is valid when, without surrounding white space, it is a JSON object
    whose ``common.mid`` is a string and whose ``ts`` is an integer or a string
    of decimal digits. ``kind`` is 'start' for a start log, 'page' when ``page``
    is an object, else 'other'. Repeated lines stay separate rows; ``digest``
    adds a digest of the line, ``_digest``, to tell them by.
    """
    parsed = parse_app_log(app_log).where(F.col("reason").isNull())
    if digest:
        parsed = parsed.withColumn("_digest", F.sha2("line", 256))
    out = _decoded_select(parsed)
    cols = list(DECODED_COLUMNS) + (["arrived"] if keep_arrived else []) + (["_digest"] if digest else [])
    return out.select(*cols)


def app_log_quarantine(app_log: DataFrame) -> DataFrame:
    """Invalid log lines with ``log_id``, ``arrived``, ``line`` and ``reason``."""
    return (
        parse_app_log(app_log)
        .where(F.col("reason").isNotNull())
        .select("log_id", "arrived", "line", "reason")
    )


def split_app_log(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (with ``arrived``) and quarantined rows of an already parsed batch."""
    valid = _decoded_select(parsed.where(F.col("reason").isNull()))
    rejects = parsed.where(F.col("reason").isNotNull()).select("log_id", "arrived", "line", "reason")
    return valid, rejects


def route_app_log(app_log: DataFrame) -> DataFrame:
    """The collector's routing: ``log_id``, ``topic``, ``archive_date``, ``line``.

    'START_LOG' when the line is a JSON object with a start field that is not
    null and not the empty string; 'EVENT_LOG' for any other object; 'REJECT'
    when the line is not a JSON object. The line itself is passed on unchanged
    and archived under its UTC arrival day.
    """
    with_v = J.with_parsed(app_log, "line")
    topic = (
        F.when(F.col("_v").isNull(), F.lit(REJECT_TOPIC))
        .when(_has_start(F.col("_v"), J.kind(F.col("_v"), "$.start")), F.lit(START_TOPIC))
        .otherwise(F.lit(EVENT_TOPIC))
    )
    return with_v.select(
        "log_id", topic.alias("topic"), utc_date(F.col("arrived")).alias("archive_date"), "line"
    )


def start_logs(decoded: DataFrame) -> DataFrame:
    """Start logs of decoded rows, with their UTC day ``dt``."""
    return decoded.where((F.col("kind") == "start") & F.col("event_time").isNotNull()).withColumn("dt", utc_date(F.col("event_time")))


def dau_row_columns(df: DataFrame) -> DataFrame:
    """The daily-active-device row: ``dt, mid, uid, ar, ch, vc, hr, mi, ts``."""
    return df.select(
        "dt", "mid", "uid", "ar", "ch", "vc",
        two_digit_hour(F.col("event_time")).alias("hr"),
        two_digit_minute(F.col("event_time")).alias("mi"),
        "ts",
    )
