"""Spark session settings and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job here relies on: UTC timestamps, adaptive execution
# (coalescing small shuffle partitions, splitting skewed ones at joins), and
# a streaming state store that keeps state on local disk instead of the JVM
# heap, so de-duplication state can grow beyond executor memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "holdwise",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session for local runs and tests, with the web UI off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` (a static setting,
    fixed when the session starts).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and written intermediate tables go there, so
    they survive the loss of any executor. When the setting is unset on a
    local master, a fresh local folder is taken and recorded in the session;
    on a cluster an unset setting is an error, since a machine-local folder
    would not be visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and context_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    root = root or context_dir
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster master "
            f"({master}); set it to a path every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="holdwise-")
    spark.sparkContext.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir was unset; using local folder %s", root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/holdwise/{name}-{uuid.uuid4().hex[:12]}"
