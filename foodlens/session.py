"""Session settings the jobs are written for, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing, RocksDB for streaming state (which can
# grow with the number of keys), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "foodlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    ``checkpoint_dir`` should name a folder every executor can reach (HDFS,
    object store, shared mount). When it is omitted on a local master a
    fresh scratch folder is used. ``shuffle_partitions`` overrides the
    cluster's ``spark.sql.shuffle.partitions``; on a cluster leave it unset
    (or set it high) and let adaptive execution merge small partitions.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is None and master.startswith("local"):
        checkpoint_dir = tempfile.mkdtemp(prefix="foodlens-ckpt-")
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only on a local master, where every task runs on
    this machine, is a scratch folder set when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foodlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder shared by all executors")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
