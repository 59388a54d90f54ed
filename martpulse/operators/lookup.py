"""Joining facts to dimension tables, broadcasting a dimension only when its size is proven small.

Spark's planner estimates a joined dimension's size from file sizes and the
product of its inputs, which often rules out a broadcast that would be
cheap, and it cannot know that a dimension stays small. Here the dimension
is measured: its rows and the bytes of their values are added up where they
lie, and only the two sums travel. A dimension within the bound is broadcast, so the fact side is never shuffled for the lookup and a
hot key (a popular SKU, a heavy buyer) cannot pile up in one task. Beyond
the bound the join is left to the planner, and adaptive execution splits
skewed partitions of the fact side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of its values, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 128 << 20


def fits_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the values of ``dim`` take at most ``max_bytes``: text by its length, anything else as 16 bytes."""
    text = [F.coalesce(F.octet_length(dim[f.name]), F.lit(0)) for f in dim.schema if f.dataType.typeName() == "string"]
    fixed = F.lit(16 * (1 + len(dim.columns)))
    size = dim.agg(F.sum(sum(text, fixed).cast("bigint"))).first()[0]
    return (size or 0) <= max_bytes


def lookup_side(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``dim``, marked for broadcast when it is proven small."""
    return F.broadcast(dim) if fits_broadcast(dim, max_bytes) else dim


def lookup(facts: DataFrame, dim: DataFrame, on, how: str = "left",
           max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``facts.join(dim, on, how)``, broadcasting ``dim`` when it is proven small."""
    return facts.join(lookup_side(dim, max_bytes), on, how)
