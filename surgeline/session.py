"""Session settings and the shared folder jobs write their outputs and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "surgeline", driver_memory: str = "16g"
) -> SparkSession:
    """A single-machine session with the settings the jobs assume (UTC clock, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All trade times are UTC instants; bucket and clock arithmetic assumes a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Stored bytes of trades for each partition that a shuffle starts with, and shuffled bytes that a task may be given.
STORED_IN_PARTITION = 2 << 20
SHUFFLED_IN_TASK = "8m"


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Gives the session's shuffles enough partitions for the trades at ``path``, and its tasks a small share each.

    Trades take about twenty times their shuffled size in memory, to be counted, sorted and framed. A larger table
    so makes more tasks, not larger ones; small tables keep the session's number of partitions.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored // STORED_IN_PARTITION)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_IN_TASK)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, models, stream sinks and stream checkpoints live below it, so every
    executor sees them and a lost executor never takes job state with it. A single-machine
    (``local``) session without the setting gets a fresh folder of its own; any other
    session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for their outputs and checkpoints"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="surgeline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/surgeline/{job}/{uuid.uuid4().hex}"
