"""Job parameters: explicit dates, filters, groupings, list names and cutoffs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lendscope.plans import checks, facts, sectors
from lendscope.sources.tables import read_facts
from tests.helpers import assert_same_rows


def test_sector_pressure_on_a_given_date(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    day = dt.date(2026, 3, 31)
    got = sectors.sector_pressure(spark, tables, on_date=day)
    sql = sectors.SECTOR_PRESSURE_SQL.replace(
        "WHERE date = (SELECT max(date) FROM borrow_metrics)", "WHERE date = DATE '2026-03-31'"
    )
    assert_same_rows(got, tables, sql)
    assert {r["date"] for r in got.collect()} == {day}


def test_market_kpis_filter_and_grouping(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    sector = read_facts(spark, tables).where("sector IS NOT NULL").first()["sector"]
    got = facts.market_kpis(spark, tables, row_filter=f"sector = '{sector}'", by=["sector"])
    rows = got.collect()
    assert len(rows) == 1 and rows[0]["sector"] == sector
    expected = read_facts(spark, tables).dropDuplicates().where(F.col("sector") == sector).count()
    assert rows[0]["n_rows"] == expected


def test_eligibility_with_another_list(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = facts.short_eligibility(spark, tables, list_name="H2-2025")
    assert_same_rows(got, tables, facts.SHORT_ELIGIBILITY_SQL.replace("'H1-2026'", "'H2-2025'"))
    report = {r["check"]: r["violations"] for r in checks.check_eligibility(spark, tables, "H1-2026", 0).collect()}
    distinct = spark.read.parquet(os.path.join(tables, "eligibility_list.parquet")).where(
        "list_name = 'H1-2026'").select("symbol").distinct().count()
    assert report["list_size"] == distinct
