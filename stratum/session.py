"""Session helpers: recommended settings and the shared work folder.

Jobs that must persist intermediate state (stream checkpoints, history tables,
copied tables, lineage cuts) write below the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is a shared file system.
Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stratum", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts, from the session settings.

    Reads ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). Raises when neither is set, so a job never
    silently writes to a local disk of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running stateful jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root + "/rdd")
    except Exception:
        pass


def work_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/stratum/{job}/{run_id or uuid.uuid4().hex}"
