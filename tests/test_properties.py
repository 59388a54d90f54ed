"""Property tests: id slicing, and the allocation rule over lines that arrive in batches."""

from __future__ import annotations

import random
from decimal import Decimal

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martpulse.operators import orders
from martpulse.sources.snapshot import id_slices
from tests import bruteforce as bf


def _slice_counts(preds: list[str], values: list) -> list[int]:
    """For each value, how many predicates hold, evaluated by DuckDB."""
    con = duckdb.connect()
    con.execute("CREATE TABLE t (pos INTEGER, id BIGINT)")
    if values:
        con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    hits = " + ".join(f"CASE WHEN ({p}) THEN 1 ELSE 0 END" for p in preds)
    return [r[0] for r in con.execute(f"SELECT {hits} FROM t ORDER BY pos").fetchall()]


@settings(max_examples=200, deadline=None)
@given(
    lower=st.integers(-10**6, 10**6), span=st.integers(0, 10**6), slices=st.integers(1, 40),
    values=st.lists(st.one_of(st.none(), st.integers(-10**7, 10**7)), max_size=30),
)
def test_every_id_falls_in_exactly_one_slice(lower, span, slices, values):
    preds = id_slices("id", lower, lower + span, slices)
    assert all(n == 1 for n in _slice_counts(preds, values))


def test_shares_over_batches_follow_the_rule_line_by_line(spark):
    """Made-up orders whose lines come in up to three batches, each knowing only the sums of those before it."""
    rng, want, lines = random.Random(7), {}, []
    for order in range(400):
        grosses = [rng.choice([0, 1, rng.randrange(10**6)]) for _ in range(rng.randint(1, 12))]
        if order % 20 == 0:
            grosses = [0] * len(grosses)
        paid, total = rng.randrange(10**8), sum(grosses)
        seen = grosses[:-1] if order % 3 == 0 and len(grosses) > 1 else grosses
        batches = sorted(rng.randrange(3) for _ in seen)
        money = lambda c: Decimal(c).scaleb(-2)
        for k, (gross, share, batch) in enumerate(zip(seen, bf.shares(paid, total, seen), batches, strict=True)):
            want[order * 100 + k] = None if share is None else money(share)
            lines.append((order, order * 100 + k, batch, money(paid), money(total), money(gross), 1))
        own = [want[order * 100 + k] for k in range(len(seen))]
        if sum(seen) == total:
            assert sum(own) == money(paid)
    df = spark.createDataFrame(lines, "order_id bigint, order_detail_id bigint, batch int, final_total_amount decimal(18,2), "
                                      "original_total_amount decimal(18,2), sku_price decimal(18,2), sku_num bigint")
    got = {}
    for batch in range(3):
        earlier = df.where(F.col("batch") < batch)
        shared = orders.allocate(df.where(F.col("batch") == batch), carried=orders.order_sums(earlier) if batch else None)
        got |= {r["order_detail_id"]: r["final_detail_amount"] for r in shared.collect()}
    assert got == want
