"""Sector pressure arithmetic against published golden scores, and flat-range rules."""

from __future__ import annotations

import datetime as dt

import pytest

from lendscope.operators.sectors import sector_pressure_scores

DAY = dt.date(2026, 6, 30)
INPUT_SCHEMA = "date date, sector string, avg_utilization double, avg_fee_bps double, htb_ratio double"


def test_golden_scores_exact(spark):
    inputs = spark.createDataFrame(
        [
            (DAY, "first", 66.83101369494344, 366.95, 0.5),
            (DAY, "second", 45.4833309495307, 392.525, 0.5),
            (DAY, "third", 19.81161182958375, 17.6, 0.0),
        ],
        INPUT_SCHEMA,
    )
    scores = {r["sector"]: r["sector_pressure_score"] for r in sector_pressure_scores(inputs).collect()}
    assert scores["first"] == 97.72621190904846
    assert scores["second"] == 84.86604685264328
    assert scores["third"] == 0.0


def test_lone_sector_and_null_component_score_zero(spark):
    inputs = spark.createDataFrame(
        [(DAY, "only", 50.0, None, 0.2), (dt.date(2026, 7, 1), "a", 10.0, 100.0, 0.0),
         (dt.date(2026, 7, 1), "b", 10.0, None, 1.0)],
        INPUT_SCHEMA,
    )
    rows = {(r["date"], r["sector"]): r for r in sector_pressure_scores(inputs).collect()}
    assert rows[(DAY, "only")]["sector_pressure_score"] == 0.0
    b = rows[(dt.date(2026, 7, 1), "b")]
    assert b["n_util"] == 0.0 and b["n_fee"] == 0.0 and b["n_htb"] == 1.0
    assert b["sector_pressure_score"] == pytest.approx(100.0 / 3.0)


def test_full_score_is_exactly_100_with_double_weights(spark):
    inputs = spark.createDataFrame([(DAY, "hi", 90.0, 500.0, 1.0), (DAY, "lo", 10.0, 20.0, 0.0)], INPUT_SCHEMA)
    scores = {r["sector"]: r["sector_pressure_score"] for r in sector_pressure_scores(inputs).collect()}
    assert abs(scores["hi"] - 100.0) < 1e-9
