"""Session helpers: where jobs keep their tables and checkpoints, and a local session builder."""

from __future__ import annotations

import gc
import hashlib

from pyspark.sql import SparkSession

APP_FOLDER = "reelrank"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every executor
    can reach.  When the session names none, Spark's own warehouse folder is used, and it is
    also registered as the checkpoint folder so ``DataFrame.checkpoint()`` works.  Outside local mode
    that folder must not be on the driver's own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    local = spark.sparkContext.master.split("[")[0] == "local"
    if not local and (":" not in warehouse or warehouse.startswith("file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = warehouse.rstrip("/") + "/" + APP_FOLDER
    spark.sparkContext.setCheckpointDir(base + "/_checkpoints")
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/_checkpoints")


def release_finished_steps(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps whose results are saved.

    Spark deletes them once its driver has collected the objects that stand for them, which may otherwise take
    until long after the disk is needed again.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder where job ``name`` writes its table for the input folder ``data_dir``.

    The folder is keyed by the input so jobs over different inputs never overwrite each other,
    and is the same on every run so that a rerun replaces its earlier output.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    key = hashlib.sha1(store.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{APP_FOLDER}_tables/{key}/{name}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "reelrank",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
