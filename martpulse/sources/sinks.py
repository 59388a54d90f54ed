"""Idempotent sinks for micro-batch jobs.

A micro-batch writes its files into a hidden folder, notes that attempt in the
table's list of finished batches, and only then moves the files to
``batch_id=<n>``. Readers of the table, streams too, so see the files of
finished batches alone, and these never change. A batch replayed after a
failure leaves a finished one as it is, and completes a move that was
interrupted; what an unfinished attempt has left stays hidden. Outputs sit next
to the checkpoint of the query that writes them, since batch ids restart with a
new checkpoint.

The list and the table's schema lie in the folder ``_batches``. With the schema
a table without any row can be read too.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martpulse.operators.lookup import fits_broadcast

BATCH = "batch_id"


def _side_file(spark: SparkSession, path: str, name: str):
    """The Hadoop file system of ``path`` and the file ``name`` beside its batches."""
    context = spark.sparkContext
    file = context._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_batches", name))
    return file.getFileSystem(context._jsc.hadoopConfiguration()), file


def _text(spark: SparkSession, files, file) -> str:
    stream = files.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _note(files, file, content: dict) -> None:
    out = files.create(file)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()


def batch_note(spark: SparkSession, path: str, batch_id: int) -> dict | None:
    """What was noted with micro-batch ``batch_id`` of the table at ``path``; None if it isn't finished."""
    files, mark = _side_file(spark, path, f"{batch_id}.done")
    return json.loads(_text(spark, files, mark)) if files.exists(mark) else None


def _reveal(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    """Move the files of a finished attempt to where readers look; goes on where an earlier move stopped."""
    files, beside = _side_file(spark, path, "")
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table = beside.getParent()
    source, target = to_path(table, attempt), to_path(table, f"{BATCH}={batch_id}")
    if not files.exists(source):
        return
    if not files.exists(target):
        files.rename(source, target)
        return
    # Where folders move file by file, some may be there already.
    left, root = files.listFiles(source, True), files.makeQualified(source).toString()
    while left.hasNext():
        file = left.next().getPath()
        place = to_path(target, file.toString()[len(root) + 1:])
        if not files.exists(place):
            files.mkdirs(place.getParent())
            files.rename(file, place)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (), note: dict | None = None) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the table at ``path``, unless an earlier attempt finished it.

    ``note`` is kept with the batch, see ``batch_note``.
    """
    spark = df.sparkSession
    done = batch_note(spark, path, batch_id)
    files, mark = _side_file(spark, path, f"{batch_id}.done")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{BATCH}={batch_id}"))
    if done or files.exists(target):
        if done:
            _reveal(spark, path, batch_id, done["attempt"])
        df.write.format("noop").mode("overwrite").save()  # operators that keep state must still see the batch
        return
    attempt = f"_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(os.path.join(path, attempt))
    declare_table(spark, path, df.schema)
    _note(files, mark, {**(note or {}), "attempt": attempt})
    _reveal(spark, path, batch_id, attempt)


def declare_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Note the schema of the table at ``path``, so that it can be read before its first batch."""
    files, file = _side_file(spark, path, "schema.json")
    if not files.exists(file):
        _note(files, file, StructType([*schema.fields, StructField(BATCH, LongType())]).jsonValue())


def batch_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of the table at ``path`` with its ``batch_id``; None if no batch was written."""
    files, schema = _side_file(spark, path, "schema.json")
    if not files.exists(schema):
        return None
    return StructType.fromJson(json.loads(_text(spark, files, schema)))


def read_batches(spark: SparkSession, path: str, before: int | None = None,
                 keep_batch: bool = False) -> DataFrame | None:
    """All batches of the table at ``path`` (those below ``before`` if given); None if no batch was written."""
    schema = batch_schema(spark, path)
    if schema is None:
        return None
    df = spark.read.schema(schema).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df if keep_batch else df.drop(BATCH)


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the next version of the table at ``path``; ``read_current`` then returns it instead of the one before.

    Earlier versions stay for readers that are still at them.
    """
    version = last_batch(df.sparkSession, path)
    write_batch(df, path, 0 if version is None else version + 1, partition_by)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The last finished version of a table written by ``replace_table``; None before the first."""
    version = last_batch(spark, path)
    if version is None:
        return None
    return read_batches(spark, path, keep_batch=True).where(F.col(BATCH) == version).drop(BATCH)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The highest number of a finished batch of the table at ``path``; None before the first."""
    files, marks = _side_file(spark, path, "*.done")
    found = files.globStatus(marks) or []
    return max((int(f.getPath().getName().removesuffix(".done")) for f in found), default=None)


def key_range(df: DataFrame, column: str) -> tuple:
    """``(min, max)`` of ``column`` in ``df``: one small aggregation."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def keys_already_held(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``batch`` that ``existing`` holds.

    When the batch's keys are proven small they are broadcast, so the large
    table is only scanned (never shuffled) to find them; otherwise both sides
    are joined by a shuffle.
    """
    batch_keys = batch.select(*keys).distinct()
    held = existing.select(*keys)
    if fits_broadcast(batch_keys):
        return held.join(F.broadcast(batch_keys), keys, "left_semi").distinct()
    return held.join(batch_keys, keys, "left_semi").distinct()


def insert_new_keys(batch: DataFrame, path: str, batch_id: int, keys: list[str],
                    partition_by: tuple[str, ...] = (), prune: dict[str, list] | None = None,
                    within: dict[str, tuple] | None = None) -> DataFrame:
    """Insert-if-absent: write the rows of ``batch`` whose key no earlier batch holds, and return them.

    ``batch`` must hold one row per key. Earlier rows win, which makes the
    table keep the first arrival of each key. Only batches below
    ``batch_id`` are consulted, so a replay makes the same decision.
    ``prune`` restricts the lookup to partitions (e.g. the days of the
    batch); ``within`` to a value range of a column (e.g. the batch's ids),
    which Parquet row-group statistics turn into skipped files when keys
    grow over time.
    """
    spark = batch.sparkSession
    existing = read_batches(spark, path, before=batch_id)
    fresh = batch
    if existing is not None:
        for col, values in (prune or {}).items():
            existing = existing.where(F.col(col).isin(values))
        for col, (low, high) in (within or {}).items():
            if low is not None:
                existing = existing.where(F.col(col).between(low, high))
        fresh = batch.join(keys_already_held(existing, batch, keys), keys, "left_anti")
    write_batch(fresh, path, batch_id, partition_by)
    return fresh
