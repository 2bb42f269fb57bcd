"""Session helpers: building a session, and the shared folder jobs write to.

Jobs that store tables or checkpoints write below one shared folder.  It is the
folder named by ``spark.orderstar.workdir`` when that is set, else the cluster's
checkpoint folder (``spark.checkpoint.dir``).  Only a local session without either
gets a fresh private folder of its own, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.orderstar.workdir"


def build_session(master: str = "local[*]", app: str = "orderstar", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, no web UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="orderstar-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Shared folder below which jobs keep their tables."""
    configured = spark.conf.get(WORKDIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder name below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
