"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for: ANSI SQL, UTC clock, adaptive
# execution (coalesces small shuffles, splits skewed partitions, converts joins to
# broadcast only when the measured side is under the threshold).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewater", driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    In local mode every task runs inside the driver JVM, so its heap is the executors'
    memory too; the 1 GB default starves joins, broadcasts and shuffles.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, checkpoints and stream state.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder already
    registered on the context). On a cluster it must name a folder every executor can
    reach. Only a local-mode session without the setting gets a fresh private folder,
    which is then registered as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.removeprefix("file:")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a stored-table job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
