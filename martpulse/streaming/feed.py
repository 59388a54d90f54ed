"""Change-feed streaming jobs: the ODS router and the dimension tables it feeds.

The router writes every published row image to its ``ODS_<TABLE>`` topic
folder, one ``batch_id`` partition per micro-batch. For the six dimension
topics that folder is also the dimension's change log: a dimension table is
merge-on-read -- its database copy plus the logged images, resolved to the
latest image per key when read (``DimensionStore``). Readers therefore see
every upsert as soon as its micro-batch commits, no full table is rewritten
per batch. Every ``FOLD_EVERY`` micro-batches the router folds the log into one
image per key, so a read costs the distinct keys and the latest batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martpulse.operators import dimensions as dims
from martpulse.operators import feed
from martpulse.operators.lookup import lookup_side
from martpulse.session import job_dir
from martpulse.sources.sinks import BATCH, last_batch, read_batches, read_current, write_batch
from martpulse.sources.tables import read_table, spread, stream_table
from martpulse.streaming.runtime import await_done, checkpoint_of, start_batches


#: Micro-batches of the router after which the dimensions' change logs are folded.
FOLD_EVERY = 100


def start_ods_route(feed_stream: DataFrame, root: str, available_now: bool = True,
                    fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Decode each message, quarantine bad bodies and publish row images to their ODS topics.

    Outputs under ``root``: ``ods`` (``seq, arrived, op_type, commit_time,
    row_id, data`` partitioned by ``topic``) and ``quarantine``.
    """
    ods_path = os.path.join(root, "ods")
    quarantine = os.path.join(root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_feed(spread(batch)).persist()
        try:
            valid, rejects = feed.split_feed(parsed)
            write_batch(rejects, quarantine, batch_id)
            routed = feed.route_to_ods(valid).select(
                "seq", "arrived", "topic", "op_type", "commit_time", "row_id", "data"
            )
            write_batch(routed, ods_path, batch_id, ("topic",))
            if (batch_id + 1) % fold_every == 0:
                fold_changes(batch.sparkSession, root, batch_id)
        finally:
            parsed.unpersist()

    return start_batches(feed_stream, handle, checkpoint_of(root), "ods_route", available_now)


def read_ods(spark: SparkSession, root: str, topics: list[str] | None = None, after: int | None = None) -> DataFrame:
    """Published ODS rows, of batches later than ``after`` if given, with the row image parsed again as ``_data``."""
    rows = read_batches(spark, os.path.join(root, "ods"), keep_batch=True)
    if rows is None:
        schema = "seq bigint, arrived timestamp, topic string, op_type string, commit_time timestamp, row_id bigint, data string"
        rows = spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    if after is not None:
        rows = rows.where(F.col(BATCH) > after)
    rows = rows.drop(BATCH)
    if topics is not None:
        rows = rows.where(F.col("topic").isin(topics))
    return rows.withColumn("_data", F.try_parse_json(F.col("data")))


def run_ods_route(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Run the router over ``db_feed`` as a stream until the input is consumed; return its folder."""
    root = root or job_dir(spark, "ods_route")
    await_done(start_ods_route(stream_table(spark, data_dir, "db_feed"), root))
    return root


def ods_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router over ``db_feed`` as a stream; return the published rows."""
    root = run_ods_route(spark, data_dir)
    return read_ods(spark, root).select(*feed.ODS_COLUMNS)


def _change_log(spark: SparkSession, root: str, dim: dims.Dimension) -> DataFrame:
    """The published images of ``dim``: those folded into one per key, and all of later batches."""
    folded = os.path.join(root, "folded", dim.table)
    through = last_batch(spark, folded)
    images = dims.dimension_images(read_ods(spark, root, [dim.topic], after=through), dim)
    return images if through is None else images.unionByName(read_current(spark, folded))


def fold_changes(spark: SparkSession, root: str, batch_id: int) -> None:
    """Keep one image per key of all published up to micro-batch ``batch_id``; later reads of the dimensions start from there."""
    for dim in dims.DIMENSIONS.values():
        write_batch(dims.latest_images(_change_log(spark, root, dim), dim), os.path.join(root, "folded", dim.table), batch_id)


class DimensionStore:
    """Current dimension tables: database copies in ``data_dir`` plus the ODS image log in ``ods_root``.

    Resolved tables are kept in memory until ``refresh`` is called; a
    streaming job calls it at the start of every micro-batch, so each batch
    sees the dimensions as committed before it, and resolves each one once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, ods_root: str):
        self.spark = spark
        self.data_dir = data_dir
        self.ods_root = ods_root
        self._resolved: dict[str, DataFrame] = {}
        self._partial: list[DataFrame] = []

    def refresh(self) -> None:
        """Forget resolved tables, so the next reads see newly committed images."""
        for df in [*self._resolved.values(), *self._partial]:
            df.unpersist()
        self._resolved.clear()
        self._partial.clear()

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._resolved:
            self._resolved[name] = build().persist()
        return self._resolved[name]

    def _resolve(self, dim: dims.Dimension, remove_deleted: bool = False, of: DataFrame | None = None) -> DataFrame:
        base, images = read_table(self.spark, self.data_dir, dim.table), _change_log(self.spark, self.ods_root, dim)
        if of is not None:
            wanted = lookup_side(of.toDF(dim.key).distinct())
            base, images = (df.join(wanted, dim.key, "left_semi") for df in (base, images))
        return dims.apply_changes(base, images, dim, remove_deleted)

    def table(self, dim: dims.Dimension, remove_deleted: bool = False) -> DataFrame:
        return self._keep(f"{dim.table}:{remove_deleted}", lambda: self._resolve(dim, remove_deleted))

    def user(self, as_of: str = dims.DEFAULT_AS_OF, of: DataFrame | None = None) -> DataFrame:
        """Users with their labels: all, or only those whose ids are in the one column of ``of``."""
        if of is None:
            return self._keep(f"user:{as_of}", lambda: dims.with_user_labels(self.table(dims.USER), as_of))
        self._partial.append(dims.with_user_labels(self._resolve(dims.USER, of=of), as_of).persist())
        return self._partial[-1]

    def sku(self) -> DataFrame:
        """SKUs with the names of their current category, product family and brand."""
        return self._keep("sku", lambda: dims.sku_with_names(
            self.table(dims.SKU), self.table(dims.CATEGORY3), self.table(dims.SPU), self.table(dims.TRADEMARK)
        ).select(*dims.SKU_COLUMNS))


def dimension_job(spark: SparkSession, data_dir: str, dim: dims.Dimension, as_of: str = dims.DEFAULT_AS_OF) -> DataFrame:
    """Run the router as a stream and return the current table of ``dim``."""
    root = run_ods_route(spark, data_dir)
    store = DimensionStore(spark, data_dir, root)
    if dim is dims.USER:
        return store.user(as_of)
    if dim is dims.SKU:
        return store.sku()
    return store.table(dim)


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router as a stream; return the current provinces."""
    return dimension_job(spark, data_dir, dims.PROVINCE)


def dim_trademark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router as a stream; return the current brands."""
    return dimension_job(spark, data_dir, dims.TRADEMARK)


def dim_category3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router as a stream; return the current leaf categories."""
    return dimension_job(spark, data_dir, dims.CATEGORY3)


def dim_spu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router as a stream; return the current product families."""
    return dimension_job(spark, data_dir, dims.SPU)


def dim_user(spark: SparkSession, data_dir: str, as_of: str = dims.DEFAULT_AS_OF) -> DataFrame:
    """Run the router as a stream; return the current users with their labels, ages taken on the day ``as_of``."""
    return dimension_job(spark, data_dir, dims.USER, as_of)


def dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router as a stream; return the current SKUs with their parents' names."""
    return dimension_job(spark, data_dir, dims.SKU)
