"""Ingest validation: every row lands once, in staging or in quarantine, and the report adds up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendscope.plans import feed
from lendscope.session import job_folder
from lendscope.sources.tables import read_feed


def test_staging_quarantine_and_report_partition_the_feed(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    marked = feed.ingest_feed_validated(spark, tables)
    folder = job_folder(spark, "ingest_feed_validated")
    staging = spark.read.parquet(f"{folder}/staging")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    report = {r["quarantine_reason"]: r["rows"] for r in spark.read.parquet(f"{folder}/report").collect()}
    total = read_feed(spark, tables).count()
    assert staging.count() + quarantine.count() == total == marked.count()
    assert sum(report.values()) == total
    assert report.get(None, 0) == staging.count()
    assert quarantine.where(F.col("quarantine_reason").isNull()).count() == 0
    assert {r[0] for r in quarantine.select("quarantine_reason").distinct().collect()} <= {
        "missing_key", "symbol_too_long", "sector_too_long", "not_business_day", "bad_symbol_text", "bad_quantity",
    }
    assert staging.select("ingest_seq").distinct().count() == staging.count()
