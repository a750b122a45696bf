"""Writing jobs put their files under the session's shared work folder."""

from __future__ import annotations

from lendscope.session import job_folder, work_root


def test_job_folders_live_under_the_configured_work_folder(spark):
    root = work_root(spark)
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    assert root == configured.rstrip("/")
    assert job_folder(spark, "daily_lending_run") == f"{root}/lendscope/daily_lending_run"
    fresh_a, fresh_b = job_folder(spark, "merge", fresh=True), job_folder(spark, "merge", fresh=True)
    assert fresh_a != fresh_b and fresh_a.startswith(f"{root}/lendscope/merge/run-")
