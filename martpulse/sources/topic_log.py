"""Message topics kept as files: partitions, offsets, and a streaming source that reads them.

A topic is a table of micro-batches (``sinks.write_batch``) whose messages carry
a ``partition`` and an ``offset`` that counts from 0 within it. Messages of one
key share a partition, so they are read in the order in which they were
written. Each batch notes where its partitions end.

``TopicSource`` reads a topic as a stream. Its position is one offset for each
partition, which Spark notes in the query's checkpoint before a micro-batch and
confirms once its output is written; a restart goes on from there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from martpulse.session import materialize, prepare
from martpulse.sources.sinks import BATCH, batch_note, declare_table, last_batch, read_batches, write_batch

#: Partitions of a new topic.
PARTITIONS = 4
SCHEMA = "partition int, offset bigint, key string, value string, timestamp timestamp"
_COLUMNS = ("partition", "offset", "key", "value", "timestamp")
#: Bits that hold a row's place in ``monotonically_increasing_id``; the task's number is above them.
_ROW_BITS = 33


def _ends(spark: SparkSession, path: str, before: int) -> dict[str, int]:
    """The next offset of each partition after the batches below ``before``."""
    while (before := before - 1) >= 0:
        note = batch_note(spark, path, before)
        if note:
            return note["ends"]
    return {}


def append(messages: DataFrame, path: str, batch_id: int, order: list[str], partitions: int = PARTITIONS) -> None:
    """Append ``messages`` (key, value and perhaps timestamp) to the topic at ``path`` as micro-batch ``batch_id``.

    Within a partition they follow the columns ``order``. Messages without a
    key spread over all partitions. A column ``partition`` is taken as given. A
    batch written before stays as it is, with its offsets.
    """
    spark = messages.sparkSession
    if batch_note(spark, path, batch_id):
        write_batch(messages, path, batch_id)
        return
    if "partition" not in messages.columns:
        place = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64(*order))
        messages = messages.withColumn("partition", F.pmod(place, F.lit(partitions)).cast("int"))
    if "timestamp" not in messages.columns:
        messages = messages.withColumn("timestamp", F.current_timestamp())
    # A partition may stretch over several tasks; how many rows each of them has gives the offset of its first.
    sorted_ = messages.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
    rows = materialize(sorted_.select("partition", "key", "value", "timestamp", F.monotonically_increasing_id().alias("at")))
    task = F.shiftright("at", _ROW_BITS)
    runs = rows.groupBy("partition", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    ends, shifts = dict(_ends(spark, path, batch_id)), []
    for run in sorted(runs.collect()):  # one for each task and each partition at most
        start = ends.get(str(run["partition"]), 0)
        shifts.append((run["partition"], run["task"], start - run["first"]))
        ends[str(run["partition"])] = start + run["rows"]
    shift = spark.createDataFrame(shifts, "partition int, task bigint, shift bigint")
    placed = rows.withColumn("task", task).join(F.broadcast(shift), ["partition", "task"]).withColumn("offset", F.col("at") + F.col("shift"))
    write_batch(placed.select("offset", "key", "value", "timestamp", "partition"), path, batch_id, ("partition",), {"ends": ends})


def read_topic(spark: SparkSession, path: str) -> DataFrame | None:
    """All messages of the topic at ``path``; None if it doesn't exist."""
    rows = read_batches(spark, path)
    return None if rows is None else rows.select(*_COLUMNS)


def topic_stream(spark: SparkSession, path: str, positions: dict[int, int] | None = None) -> DataFrame:
    """The topic at ``path`` as a stream of ``SCHEMA``.

    ``positions`` are the offsets to begin from, by partition (0 if not
    listed). They hold for a query's first run; later ones go on from its
    checkpoint. A run with the trigger ``availableNow`` that has to repeat a
    failed micro-batch ends with it, and the next run reads what came since.
    """
    prepare(spark).dataSource.register(TopicSource)
    declare_table(spark, path, spark.createDataFrame([], SCHEMA).schema)
    return spark.readStream.format("martpulse_topic").option("path", path).option("positions", json.dumps(positions or {})).load()


def positions_after(spark: SparkSession, path: str) -> dict[int, int]:
    """Where the partitions of the topic at ``path`` end now."""
    last = last_batch(spark, path)
    return {} if last is None else {int(k): v for k, v in _ends(spark, path, last + 1).items()}


class _Slice(InputPartition):
    """Messages of one partition in one file."""

    def __init__(self, partition: int, file: str, low: int, high: int):
        self.partition, self.file, self.low, self.high = partition, file, low, high


class TopicReader(DataSourceStreamReader):
    """Plans micro-batches from the notes of finished batches; tasks read the files."""

    def __init__(self, path: str, positions: dict[str, int]):
        self.path, self.positions = path, positions

    def _files(self) -> tuple[fs.FileSystem, str]:
        """The file system of the topic, and the topic's path in it."""
        if "://" in self.path and not self.path.startswith("file:"):
            return fs.FileSystem.from_uri(self.path)
        return fs.LocalFileSystem(), "/" + self.path.removeprefix("file:").lstrip("/")

    def _notes(self) -> Iterator[tuple[int, dict[str, int]]]:
        """Finished batches and where their partitions end, the latest first."""
        files, root = self._files()
        found = files.get_file_info(fs.FileSelector(f"{root}/_batches", allow_not_found=True))
        for batch in sorted((int(f.base_name[:-5]) for f in found if f.base_name.endswith(".done")), reverse=True):
            # Until its files have moved a batch isn't there yet.
            if files.get_file_info(f"{root}/{BATCH}={batch}").type != fs.FileType.NotFound:
                with files.open_input_stream(f"{root}/_batches/{batch}.done") as file:
                    yield batch, json.loads(file.read())["ends"]

    def initialOffset(self) -> dict:
        return self.positions

    def latestOffset(self) -> dict:
        return next((ends for _, ends in self._notes()), self.positions)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files, root = self._files()
        slices = []
        for batch, ends in self._notes():
            if all(n <= start.get(p, 0) for p, n in ends.items()):
                break
            for folder in files.get_file_info(fs.FileSelector(f"{root}/{BATCH}={batch}")):
                partition = folder.base_name.removeprefix("partition=")
                if folder.type == fs.FileType.Directory and start.get(partition, 0) < end.get(partition, 0):
                    slices += [_Slice(int(partition), f.path, start.get(partition, 0), end[partition])
                               for f in files.get_file_info(fs.FileSelector(folder.path)) if f.base_name.endswith(".parquet")]
        return slices

    def read(self, partition: _Slice) -> Iterator[pa.RecordBatch]:
        files, _ = self._files()
        for batch in pq.ParquetFile(partition.file, filesystem=files).iter_batches(columns=["offset", "key", "value", "timestamp"]):
            batch = batch.filter((pc.field("offset") >= partition.low) & (pc.field("offset") < partition.high))
            yield pa.RecordBatch.from_arrays([
                pa.array([partition.partition] * batch.num_rows, pa.int32()), *batch.columns[:3], batch.column(3).cast(pa.timestamp("us", "UTC"))], list(_COLUMNS))

    def commit(self, end: dict) -> None:
        """Spark's checkpoint keeps the position."""


class TopicSource(DataSource):
    """The streaming source ``martpulse_topic``; see ``topic_stream``."""

    @classmethod
    def name(cls) -> str:
        return "martpulse_topic"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options["path"], json.loads(self.options["positions"]))
