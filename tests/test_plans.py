"""Physical plan shape: shuffles where intended, map-side reduction, no Python in the hot path."""

from __future__ import annotations

import os
import re

from lendscope.operators.cleaning import clean_feed
from lendscope.plans import facts
from lendscope.sources.tables import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning\([^)]*\)|SinglePartition)", plan)


def test_cleaning_shuffles_on_key_then_symbol_with_map_side_top1(spark, data_dir):
    plan = _plan(clean_feed(read_feed(spark, os.path.join(data_dir, "sf0.01"))))
    shuffles = _exchanges(plan)
    assert len(shuffles) == 2, shuffles
    assert re.fullmatch(r"hashpartitioning\(symbol#\d+, date#\d+, \d+\)", shuffles[1]), shuffles
    assert re.fullmatch(r"hashpartitioning\(symbol#\d+, \d+\)", shuffles[0]), shuffles
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(facts.latest_snapshot(spark, os.path.join(data_dir, "sf0.01")))
    assert re.search(r"PushedFilters: \[IsNotNull\(date\)", plan) or "DataFilters: [isnotnull(date" in plan
    assert "Subquery" in plan or "subquery" in plan


def test_single_column_jobs_read_only_their_columns(spark, data_dir):
    plan = _plan(facts.htb_trend(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<date:date,symbol:string,hard_to_borrow_flag:boolean>" in plan
