"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: days and hours derive in UTC,
# and JSON objects that repeat a key keep the last value instead of failing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings of ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "martpulse", **conf: str) -> SparkSession:
    """A session tuned for these jobs; extra settings are passed as keyword arguments.

    Adaptive execution stays on so that joins on skewed keys (a hot device,
    a hot SKU, a heavy buyer) are split at run time and small shuffles are
    coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return prepare(builder.getOrCreate())


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default number of tasks; the shuffle partition count where no context is at hand."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a local context, such as Spark Connect clients
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only
    when neither the setting nor the context's checkpoint folder is set (a
    local run or a test) is a fresh local folder made and given to the
    context, so later calls reuse it. A cluster without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
    root = tempfile.mkdtemp(prefix="martpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used where several results derive from one expensive intermediate (such
    as parsed logs): they read the stored rows instead of recomputing them,
    and the lineage is cut, so a lost executor does not rerun the parse.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of job ``name``.

    A stream's outputs live next to its checkpoint, so batch ids always refer
    to the checkpoint that produced them.
    """
    return os.path.join(checkpoint_root(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
