"""Sinks: CSV round trip, refused and accepted publication, serving views and reconciliation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.sectors import sector_pressure
from lendscope.operators.serving import snapshot
from lendscope.plans import daily_run
from lendscope.plans.daily_run import PublishRejected, publish_fact_table, reconcile_scores
from lendscope.plans.views import VIEW_NAMES, create_serving_views
from lendscope.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from lendscope.sources.tables import read_facts
from tests.helpers import canonical

DAY = dt.date(2026, 6, 30)


def _fact(symbol, sector, reason="normal", fee=350.0, util=90.0):
    return (DAY, symbol, sector, False, 10, 100, 90, util, fee, 1.0, 100.0, fee - 100.0, None, 110.0, 1.0, 0.0,
            10.0, 90.0, None, None, True, reason, "clean")


def test_export_job_reads_back_the_whole_table(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    back = daily_run.export_outputs_csv(spark, tables)
    assert canonical(back.collect()) == canonical(read_facts(spark, tables).collect())


def test_publication_refused_on_violations_keeps_previous_version(spark, scratch):
    good = spark.createDataFrame([_fact("AAA", "Banks"), _fact("BBB", "Banks")], FACT_SCHEMA)
    publish_fact_table(spark, good, scratch, "t_publish_case")
    before = canonical(spark.table("t_publish_case").select(*FACT_COLUMNS).collect())
    bad = spark.createDataFrame([_fact("AAA", "Banks"), _fact("AAA", "Banks"), _fact("X" * 17, None)], FACT_SCHEMA)
    with pytest.raises(PublishRejected) as refused:
        publish_fact_table(spark, bad, scratch, "t_publish_case")
    assert refused.value.violations["duplicate_key"] == 1
    assert refused.value.violations["symbol_too_long"] == 1 and refused.value.violations["null_sector"] == 1
    assert canonical(spark.table("t_publish_case").select(*FACT_COLUMNS).collect()) == before
    assert before == canonical(good.collect())


def test_published_table_is_partitioned_by_date_with_declared_types(spark, scratch):
    good = spark.createDataFrame([_fact("AAA", "Banks")], FACT_SCHEMA)
    location = publish_fact_table(spark, good, scratch, "t_publish_types")
    assert any(name.startswith("date=") for name in os.listdir(location.replace("file:", "")))
    table = spark.table("t_publish_types").select(*FACT_COLUMNS)
    assert table.schema.simpleString() == FACT_SCHEMA.simpleString()


def test_views_match_direct_computation_and_survive_republishing(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    facts = read_facts(spark, tables).dropDuplicates(["date", "symbol"])
    publish_fact_table(spark, facts, scratch, "t_served")
    create_serving_views(spark, "t_served")
    direct = sector_pressure(snapshot(spark.table("t_served").select(*FACT_COLUMNS)))
    rec = reconcile_scores(direct, spark.table("v_sector_pressure")).collect()
    assert rec and all(r["ok"] for r in rec)
    assert all(r["abs_diff"] == 0.0 for r in rec)
    latest = facts.agg(F.max("date")).first()[0]
    publish_fact_table(spark, facts.where(F.col("date") < latest), scratch, "t_served")
    assert spark.table("v_latest_snapshot").agg(F.max("date")).first()[0] < latest


def test_reconcile_job_all_ok(spark, data_dir):
    rows = daily_run.reconcile_sector_scores(spark, os.path.join(data_dir, "odd")).collect()
    assert rows and all(r["ok"] for r in rows)


def test_view_row_counts_job(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    counts = {r["view_name"]: r["row_count"] for r in daily_run.publish_serving_views(spark, tables).collect()}
    snap = snapshot(read_facts(spark, tables))
    assert counts["v_latest_snapshot"] == snap.count()
    assert counts["v_hard_to_borrow"] == snap.where("hard_to_borrow_flag").count()
    assert counts["v_sector_pressure"] == counts["v_sector_pressure_inputs"] == snap.select("sector").where(
        "sector IS NOT NULL").distinct().count()


def test_daily_run_outputs_agree_and_rerun_replaces_them(spark, data_dir, scratch):
    from lendscope.sources.tables import read_eligibility, read_feed

    tables = os.path.join(data_dir, "sf0.001")
    run = daily_run.run_daily(spark, read_feed(spark, tables), read_eligibility(spark, tables), scratch, "t_daily")
    counts = {r["stage"]: r["rows"] for r in run.stage_counts.collect()}
    assert counts["raw"] == read_feed(spark, tables).count()
    assert counts["clean"] == counts["metrics"] == run.facts.count()
    again = daily_run.run_daily(spark, read_feed(spark, tables), read_eligibility(spark, tables), scratch, "t_daily")
    assert canonical(again.facts.collect()) == canonical(run.facts.collect())
    # The rerun replaced the first run's side outputs, so read them through its own handles.
    latest = again.facts.agg(F.max("date")).first()[0]
    assert {r["date"] for r in again.sector_pressure.collect()} == {latest}
    assert again.memo.count() == 1 and again.diagnostics.count() == 9
    figures = again.memo_facts.collect()[0]
    top = again.sector_pressure.orderBy(F.round("sector_pressure_score", 9).desc(), "sector").first()
    assert figures["date"] == latest and figures["top_sector"] == top["sector"]
    assert figures["top_sector"] in again.memo.collect()[0]["memo"]


def test_a_wrong_published_view_is_reported(spark, data_dir):
    facts = read_facts(spark, os.path.join(data_dir, "sf0.001"))
    daily_run.serve_facts(spark, facts.withColumn("borrow_fee_bps", -F.col("borrow_fee_bps")))
    assert not all(r["ok"] for r in daily_run.reconcile_published_scores(spark, facts).collect())
    other = spark.newSession()
    assert all(other.table(v).count() >= 0 for v in VIEW_NAMES)
