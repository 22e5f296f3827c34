"""Session construction and the shared work folder.

Jobs that write files (exports, the processed-sales table, snapshots) put them
under the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system on a real cluster.  Each run takes a fresh sub-folder, so a
retried or repeated job never clobbers another run's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app: str = "salesflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; UTC keeps zone-less timestamps
    stable; the web UI stays off.  ``driver_memory`` only takes effect when
    this call starts the JVM (in local mode the driver runs every task).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        settings["spark.driver.memory"] = driver_memory
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and
    shared by all executors, so a missing setting is an error there.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="salesflow-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    base = spark.conf.get(CHECKPOINT_KEY, None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/salesflow/{job}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back, so that every later
    use sees the same rows in the same partitions."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
