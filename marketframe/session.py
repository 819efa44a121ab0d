"""Session construction and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "marketframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session with the settings the operators expect.

    UTC session time zone (every instant is UTC), adaptive execution on, the
    web UI off, streaming state in RocksDB (it grows with the minutes and
    trade ids seen), and a checkpoint folder when none is configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one in local mode only.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would lose data when an
    executor goes away, so a missing setting is an error there.
    """
    current = _configured_checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marketframe jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/marketframe/{name}-{uuid.uuid4().hex[:12]}"


def reuse(df):
    """Materialise a result that several later branches read.

    A reliable checkpoint in the shared checkpoint folder cuts the lineage,
    so branches neither recompute the upstream plan nor depend on one
    executor's local blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def sparing(spark: SparkSession, rows: int = 64):
    """For eager steps with large rows: Python gets at most so many rows at once, and shuffle files go when a step ends.

    Both bound what a step takes besides its result. Steps have to be defined and written within it, for instance by ``reuse``.
    """
    most = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))  # no limit if not above 0
    wanted = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(min(rows, most) if most > 0 else rows),
              "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
