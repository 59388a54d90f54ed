"""Telling new keys of a day from known ones without reading the known ones.

For each day a bitmap notes the hashes of all keys seen. A key whose bit is
clear is new; one whose bit is set may have been seen and needs an exact look.
The bitmap of a day has a fixed size, and each micro-batch stores those of its
own days anew, so a lookup reads one bitmap for each day, however many batches
came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.sources.sinks import BATCH, batch_note, read_batches, write_batch

#: Bits of a day's bitmap, in pages of 2 ** 15.
DAY_BITS = 25
_PAGE_BITS = 15


def _placed(keys: DataFrame, day: str, key: str) -> DataFrame:
    place = F.xxhash64(key).bitwiseAND((1 << DAY_BITS) - 1)
    return keys.withColumn("page", F.shiftright(place, _PAGE_BITS)).withColumn("bit", place.bitwiseAND((1 << _PAGE_BITS) - 1))


def _latest(spark: SparkSession, path: str, batch_id: int) -> dict[str, int]:
    """The last batch below ``batch_id`` that stored each day's bitmap."""
    while (batch_id := batch_id - 1) >= 0:
        note = batch_note(spark, path, batch_id)
        if note:
            return note["days"]
    return {}


def _bitmaps(spark: SparkSession, path: str, batch_id: int, days: list) -> DataFrame | None:
    latest = _latest(spark, path, batch_id)
    wanted = sorted({(latest[str(d)], d) for d in days if str(d) in latest})
    if not wanted:
        return None
    rows = read_batches(spark, path, before=batch_id, keep_batch=True)
    one = F.lit(False)
    for batch, day in wanted:
        one = one | ((F.col(BATCH) == batch) & (F.col("day") == F.lit(day)))
    return rows.where(one).drop(BATCH)


def maybe_seen(keys: DataFrame, path: str, batch_id: int, days: list, day: str, key: str) -> DataFrame | None:
    """The rows of ``keys`` that batches below ``batch_id`` may have had; None if none of their days was met.

    ``days`` are the days in ``keys``.
    """
    bitmaps = _bitmaps(keys.sparkSession, path, batch_id, days)
    if bitmaps is None:
        return None
    met = _placed(keys, day, key).join(bitmaps.withColumnRenamed("day", day), [day, "page"])
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return met.where(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0).select(*keys.columns)


def remember(keys: DataFrame, path: str, batch_id: int, days: list, day: str, key: str) -> None:
    """Add ``keys`` to the bitmaps of ``days``, as micro-batch ``batch_id``."""
    spark = keys.sparkSession
    new = _placed(keys, day, key).groupBy(F.col(day).alias("day"), "page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    before = _bitmaps(spark, path, batch_id, days)
    if before is not None:
        new = new.unionByName(before).groupBy("day", "page").agg(F.bitmap_or_agg("bits").alias("bits"))
    note = {**_latest(spark, path, batch_id), **{str(d): batch_id for d in days}}
    write_batch(new.coalesce(1), path, batch_id, ("day",), {"days": note})
