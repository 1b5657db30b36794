"""Session helpers: where jobs write, and a local session for tests and demos.

Jobs that write tables or cut lineage use the shared folder named by the
cluster's ``spark.checkpoint.dir``. Only on a local master, when that setting
is absent, does cadence create a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    On a local master with no checkpoint directory, a fresh temporary folder
    becomes the checkpoint directory. On a cluster it must be set, because a
    machine-local folder would not survive the loss of an executor.
    """
    d = _checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cadence jobs")
    d = tempfile.mkdtemp(prefix="cadence-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for plans that read it several times over."""
    work_root(df.sparkSession)
    return df.checkpoint()


def local_session(app: str = "cadence", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured the way cadence expects: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if os.environ.get("CADENCE_EVENT_LOG_DIR"):
        builder = builder.config("spark.eventLog.enabled", "true").config(
            "spark.eventLog.dir", os.environ["CADENCE_EVENT_LOG_DIR"]
        )
    return builder.getOrCreate()
