"""Session settings and the shared work folder that jobs write to.

Jobs that write (the daily run, exports, publishing, streaming state) put their
files under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system every executor can reach. The library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "lendscope", **conf: str) -> SparkSession:
    """A session with the settings the jobs are planned for (AQE on, UTC, UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (or call sparkContext.setCheckpointDir) "
            "before running jobs that write"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """``<work root>/lendscope/<job>``; with ``fresh``, a new sub-folder for this run only."""
    folder = f"{work_root(spark)}/lendscope/{job}"
    return f"{folder}/run-{uuid.uuid4().hex[:12]}" if fresh else folder
