"""Small hand-made tables with the rows a rule must give."""

from __future__ import annotations

import datetime as dt

from lendscope.operators.quality import eligibility_change_impact, htb_flag_transitions
from lendscope.operators.serving import fee_outliers

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 5)


def test_a_reissued_entry_does_not_move_a_lists_first_day(spark):
    old, new = dt.date(2025, 7, 1), D1
    entries = [("AAA", old, "H2"), ("BBB", old, "H2"), ("BBB", new, "H1"), ("CCC", new, "H1"),
               ("BBB", dt.date(2025, 12, 15), "H1")]
    lists = spark.createDataFrame([(s, d, None, n) for s, d, n in entries],
                                  "symbol string, valid_from date, valid_to date, list_name string")
    facts = spark.createDataFrame([(D1, "CCC", 120.0, 50.0, True, False)],
                                  "date date, symbol string, borrow_fee_bps double, utilization_pct double, "
                                  "short_eligible boolean, hard_to_borrow_flag boolean")
    got = {(r.symbol, r.change): (r.date, r.borrow_fee_bps) for r in eligibility_change_impact(facts, lists).collect()}
    assert got[("CCC", "added")] == (D1, 120.0)


def test_fee_outlier_in_a_sector_of_mostly_equal_fees(spark):
    rows = [(D1, f"S{k}", "Banks", 50.0) for k in range(9)] + [(D1, "TOP", "Banks", 950.0)]
    facts = spark.createDataFrame(rows, "date date, symbol string, sector string, borrow_fee_bps double")
    found = fee_outliers(facts).collect()
    assert [r.symbol for r in found] == ["TOP"] and round(found[0].robust_z, 4) == round(900 / (1.2533 * 90), 4)


def test_flag_transitions_compare_with_the_previous_row(spark):
    rows = [(D1, "AAA", False), (D2, "AAA", True), (D3, "AAA", True), (D1, "BBB", True), (D3, "BBB", False)]
    facts = spark.createDataFrame(rows + rows[:1], "date date, symbol string, hard_to_borrow_flag boolean")
    assert {(r.symbol, r.date) for r in htb_flag_transitions(facts).collect()} == {("AAA", D2), ("BBB", D3)}
