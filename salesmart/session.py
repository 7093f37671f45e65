"""Session helpers: a local session for tests and tools, and per-run work folders.

Jobs that land files (lake snapshots, rate tables, stream checkpoints) need a folder
that every executor can reach. On a cluster that is the shared folder the session
names in ``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "salesmart") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a private one only locally.

    A cluster session must name ``spark.checkpoint.dir``; a local session without it
    gets a fresh temporary folder, which is also registered as the context's
    checkpoint directory.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a shared folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="salesmart-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of one job.

    The folder is created in, and when the application ends removed from, the file system
    that its path names.
    """
    path = f"{ensure_checkpoint_dir(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, so repeated runs in one session never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
