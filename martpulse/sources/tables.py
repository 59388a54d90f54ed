"""Tables of a data folder: one Parquet file or folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martpulse.session import default_parallelism, prepare

#: Stored bytes of new files that one micro-batch takes. Each micro-batch costs some seconds however little it
#: holds, so a table of many small files must not need one for each.
BATCH_BYTES = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a batch DataFrame."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a file stream.

    The table may be one file or a folder of part files. A micro-batch takes
    new files up to ``max_bytes_per_trigger``, or ``max_files_per_trigger`` of
    them if given; the schema is taken from the files present now, since
    streams need it fixed.
    On a live system the same columns come from a message topic instead.
    """
    prepare(spark)
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .parquet(os.path.join(data_dir, f"{name}.parque[t]"))  # a pattern may match a file; a plain path must be a folder
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores before CPU-heavy row work.

    Parsing JSON text costs far more than reading it, so a table stored in a
    few large row groups would keep most cores idle. Inputs that already
    have enough partitions -- any large table -- are left as they are, so
    this never adds a shuffle at scale.
    """
    target = default_parallelism(df.sparkSession)
    try:
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API (Spark Connect) leave the input as it is
        return df
    return df.repartition(target) if current < target else df


class Tables:
    """Lazy access to the tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
