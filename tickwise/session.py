"""Session settings and the shared work folder used for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Bar times are wall-clock UTC texts, so day boundaries and epoch conversions
    must not depend on the machine's zone. AQE re-plans joins and partition
    counts from runtime sizes, which is how small sides get broadcast only once
    their size is known.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A response body may repeat a key; the last one wins, as in most JSON readers.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    # State on disk may outgrow an executor's memory, and jobs with timers need it.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts go there so that they survive
    the loss of an executor. When the setting is missing on a local-mode session
    (tests, a laptop) a private folder is created and registered; on a cluster
    a missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the context; the setting must be given
        sc = None
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or (sc.getCheckpointDir() if sc else None)
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc is None:
        raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a shared folder")
    master = sc.master
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster session"
        )
    root = tempfile.mkdtemp(prefix="tickwise-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan reads the same intermediate result in two branches (a
    series and its per-day counts, say): without it Spark would recompute the
    whole upstream -- JSON decoding included -- once per branch. The written
    copy also cuts the lineage, so a lost executor only repeats work from here.
    Hash partitioning is kept, so later steps keyed the same way do not shuffle.
    """
    spark = df.sparkSession
    work_root(spark)
    # Plan the write without adaptive execution: an adaptive plan reports its
    # partitioning as unknown to the checkpoint, and later steps would shuffle again.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
