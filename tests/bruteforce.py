"""Plain-Python versions of the log and feed rules, row by row, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def as_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


def parse_object(text: str):
    stripped = text.strip(" \t\n\r")
    if not stripped.startswith("{"):
        return None
    try:
        obj = json.loads(stripped)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def integer_or_digits(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, str) and value.isascii() and value.isdigit():
        n = int(value)
        return n if n < 2**63 else None
    return None


def decode_log(row: dict):
    """(decoded row, None) or (None, reason)."""
    obj = parse_object(row["line"])
    if obj is None:
        return None, "not_json"
    common = obj.get("common")
    mid = common.get("mid") if isinstance(common, dict) else None
    if not isinstance(mid, str):
        return None, "no_mid"
    ts = integer_or_digits(obj["ts"]) if "ts" in obj else None
    if ts is None:
        return None, "bad_ts"
    start = obj.get("start")
    if "start" in obj and start is not None and start != "":
        kind = "start"
    elif isinstance(obj.get("page"), dict):
        kind = "page"
    else:
        kind = "other"
    out = {"log_id": row["log_id"], "arrived": row["arrived"]}
    for name in ("mid", "uid", "ar", "ch", "vc", "md", "os"):
        out[name] = as_text(common.get(name))
    out["kind"] = kind
    out["page_id"] = as_text(obj["page"].get("page_id")) if kind == "page" else None
    out["ts"] = ts
    out["event_time"] = dt.datetime.fromtimestamp(ts / 1000, UTC)
    out["dt"] = out["event_time"].date()
    return out, None


def decoded_logs(path: str):
    valid, rejects = [], []
    for row in rows(path):
        out, reason = decode_log(row)
        if out is None:
            rejects.append({**row, "reason": reason})
        else:
            valid.append(out)
    return valid, rejects


def dau_first_seen(valid: list[dict]) -> dict:
    best = {}
    for r in valid:
        if r["kind"] != "start":
            continue
        key = (r["dt"], r["mid"])
        if key not in best or (r["ts"], r["log_id"]) < (best[key]["ts"], best[key]["log_id"]):
            best[key] = r
    return best


def dau_stream_rows(valid: list[dict]) -> dict:
    best = {}
    for r in valid:
        if r["kind"] != "start":
            continue
        key = (r["dt"], r["mid"])
        if key not in best or r["log_id"] < best[key]["log_id"]:
            best[key] = r
    return best


def count_by(items, key) -> Counter:
    return Counter(key(x) for x in items)


def decode_feed_row(row: dict):
    obj = parse_object(row["body"])
    if obj is None:
        return None
    if not isinstance(obj.get("table"), str) or not isinstance(obj.get("type"), str):
        return None
    ts = obj.get("ts")
    if isinstance(ts, bool) or not isinstance(ts, int):
        return None
    data = obj.get("data")
    if isinstance(data, dict) and ("id" in data and data["id"] is not None):
        row_id = integer_or_digits(data["id"])
    elif isinstance(data, dict):
        row_id = integer_or_digits(data.get("tm_id"))
    else:
        row_id = None
    xid = obj.get("xid")
    return {
        "seq": row["seq"], "arrived": row["arrived"], "table_name": obj["table"], "op_type": obj["type"],
        "commit_time": dt.datetime.fromtimestamp(ts, UTC), "xid": xid if isinstance(xid, int) and not isinstance(xid, bool) else None,
        "row_id": row_id, "data": data, "body": row["body"],
    }


FACTS = ("order_info", "order_detail")
DIMS = ("base_province", "user_info", "sku_info", "base_trademark", "base_category3", "spu_info")


def ods_rows(path: str) -> list[dict]:
    out = []
    for row in rows(path):
        d = decode_feed_row(row)
        if d is None or not isinstance(d["data"], dict) or not d["data"]:
            continue
        if (d["table_name"] in FACTS and d["op_type"] == "insert") or d["table_name"] in DIMS:
            d["topic"] = "ODS_" + d["table_name"].upper()
            out.append(d)
    return out


def group_lists(items, key):
    out = defaultdict(list)
    for x in items:
        out[key(x)].append(x)
    return out


def shares(paid: int, total: int, grosses: list[int]) -> list[int | None]:
    """The shares in cents of an order's lines, one line after another: the one that completes the order takes what is left."""
    out, running, given = [], 0, 0
    for gross in grosses:
        running += gross
        if total == 0:
            share = None if gross else paid - given
        elif gross > 0 and running == total:
            share = paid - given
        else:
            share = (2 * paid * gross + total) // (2 * total)
        given += share or 0
        out.append(share)
    return out
