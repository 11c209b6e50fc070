"""Session construction and the shared work folder.

Jobs that write intermediate tables, checkpoints or stream progress put them
under the folder the cluster names in ``spark.checkpoint.dir``: a shared,
fault-tolerant location that survives the loss of any executor.  Only a local
session (tests, a laptop) without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime sizes,
    splits skewed join partitions, coalesces small shuffle partitions and
    turns a sort-merge join into a hash join when every shuffled partition of
    one side measured under 64 MB (so the large side is not sorted), so
    ``shuffle_partitions`` (left at Spark's setting when None) is an upper
    bound sized for the largest shuffle rather than a fixed count.  With
    ``master=None`` the master comes from ``spark-submit`` or the cluster.
    Streaming state lives in RocksDB (on local disk, with changelogs written
    to the checkpoint), so running totals and join state can outgrow memory.
    The web UI is off: no job here opens a port of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64MB")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local temporary folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for "
                "checkpoints and intermediate tables on a cluster")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to a reliable checkpoint and return a DataFrame reading it back.

    Used for small aggregates that several later steps read: the expensive
    input is scanned once, and the lineage is cut at a copy that survives the
    loss of any executor (unlike a cache or a local checkpoint).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
