"""Session defaults and the shared work folder that jobs write their tables into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Time stamps are compared in UTC; AQE re-plans
# joins and coalesces small shuffle partitions at run time. Arrow batches are cut at
# 4 MB as well as at 10,000 rows, so that a Python worker needs the same memory for a
# large partition as for a small one. Streaming state (the ingest
# stream remembers every box it has seen) lives in RocksDB, on disk, rather than in
# executor memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "visage") -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_arrow_batches(spark: SparkSession) -> None:
    """Cut Arrow batches at 4 MB when the session sets no byte limit of its own, for stages
    that carry photos or face vectors; a limit set by the user is kept."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, SESSION_DEFAULTS[ARROW_BATCH_BYTES])


CLASS_SUMS = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def keep_sums_in_memory(spark: SparkSession) -> None:
    """Let a task sum the vectors of up to 4,096 classes (about 90 MB at 900 values) before it
    sorts them; Spark's own limit of 128 would sort every row's vector. A larger limit set by
    the user is kept."""
    if int(spark.conf.get(CLASS_SUMS, "128")) < 4096:
        spark.conf.set(CLASS_SUMS, "4096")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, since executors and the driver all need to reach it.
    A local session without it gets a fresh private folder, which is then registered
    as the checkpoint folder so that ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_root = tempfile.mkdtemp(prefix="visage-checkpoints-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/visage/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
