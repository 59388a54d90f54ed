"""Secrets in texts, with a ledger of what has been scanned.

A text is known by its SHA-256 digest, so every version that ever had the same
content is one blob. The ledger holds the findings of each blob under each
version of the rules; a run scans only blobs that the ledger lacks, and joins
the findings back to every document with that content.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm import text as tx

#: Kind, what must occur in a text for it to match, pattern, and the fewest characters of its last group (or of the match).
RULES = (
    ("assign", (":", "="), r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", ("AKIA",), r"AKIA[A-Z0-9]+", 16),
    ("hex", ("",), r"[0-9a-f]{32,}", 32),
    ("private_key", ("PRIVATE KEY-----",), r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0),
    ("github", ("gh",), r"gh[pousr]_[A-Za-z0-9]{36,}", 0),
    ("slack", ("xox",), r"xox[abprs]-[A-Za-z0-9-]{10,}", 0),
    ("jwt", ("eyJ",), r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
)
_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
_COMPILED = [(kind, signs, re.compile(pattern), least) for kind, signs, pattern, least in RULES]


def rules_version() -> str:
    """Changes with the rules, so that all blobs are scanned anew."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def find(text: str) -> list[dict]:
    """Secrets of a text by start, then in the order of the rules; offsets in characters, end exclusive."""
    found = []
    for order, (kind, signs, pattern, least) in enumerate(_COMPILED):
        if any(sign in text for sign in signs):
            for m in pattern.finditer(text):
                if len(m[m.re.groups]) >= least:
                    found.append((m.start(), order, m.end(), kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _blob(docs: DataFrame):
    return F.unhex(F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary"), 256)).alias("blob")


def read_ledger(docs: DataFrame, path: str) -> DataFrame:
    """What the ledger at ``path`` holds for the current rules: blob, spans. Empty if there is none yet."""
    session = docs.sparkSession
    try:
        ledger = session.read.schema(f"blob binary, spans {_SPANS}, rules string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return session.createDataFrame([], f"blob binary, spans {_SPANS}")
    return ledger.where(F.col("rules") == rules_version()).select("blob", "spans")


def scan_new(docs: DataFrame, ledger: str) -> None:
    """Scan the contents of ``docs`` that the ledger lacks under the current rules, once each, and add them."""
    blobs = docs.select(_blob(docs), docs["text"].cast("string").alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    unseen = blobs.join(read_ledger(docs, ledger).select("blob"), "blob", "left_anti")

    def search(texts: pa.Array) -> dict[str, pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"spans": pa.array([find(t.as_py() or "") for t in texts], kind)}

    tx.per_text(unseen, search, f"spans {_SPANS}", ["blob"]).select(
        "row.blob", "found.spans", F.lit(rules_version()).alias("rules")).write.mode("append").partitionBy("rules").parquet(ledger)


def secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text): doc_id and ``spans`` (kind, start, end).

    ``ledger`` is a folder that all executors reach; it may be new. A null text
    counts as empty; repeated ids are told apart by their texts.
    """
    scan_new(docs, ledger)
    rows = docs.select("doc_id", _blob(docs))
    known = read_ledger(docs, ledger).dropDuplicates(["blob"])  # runs at the same time may have added one content twice
    return rows.join(known, "blob", "left").select("doc_id", "spans")
