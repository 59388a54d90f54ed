"""Starting, running and reading back streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martpulse.session import default_parallelism, prepare

#: Shuffle partitions that a stream may have on few cores. With more cores it may have two for each.
FEW_PARTITIONS = 16


def checkpoint_of(root: str, name: str = "checkpoint") -> str:
    return os.path.join(root, "_checkpoints", name)


def stream_files(spark: SparkSession, path: str, schema: StructType, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, ``max_files_per_trigger`` per micro-batch."""
    prepare(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@contextmanager
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams that start within this block have no more shuffle partitions than keep all cores busy.

    Every partition of a join or deduplication writes its state in each
    micro-batch, however few rows it has, and Spark doesn't merge small
    partitions in streams. The size of a micro-batch is bounded, so they don't
    grow with the table. A stream that goes on from a checkpoint keeps its number.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(2 * default_parallelism(spark), FEW_PARTITIONS))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str, available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch, with a checkpoint.

    ``available_now`` processes what is present and stops (back-fills, tests);
    otherwise the query triggers every ``processing_time``.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with few_partitions(stream.sparkSession):
        return writer.start()


def await_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
