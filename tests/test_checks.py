"""Checks report violations on bad rows and none on good rows."""

from __future__ import annotations

import datetime as dt

from lendscope.operators import quality
from lendscope.sources.schemas import ELIGIBILITY_SCHEMA, FACT_SCHEMA, UNIVERSE_SCHEMA

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


# Fact rows made up for the test; the bad ones are deliberately corrupted.
def fact(date, symbol, sector="Banks", avail=10, total=100, borrowed=90, util=90.0, fee=350.0, dtc=1.0,
         spread=100.0, avail_chg=None, flag=True, eligible=True):
    return (date, symbol, sector, eligible, avail, total, borrowed, util, fee, 2.5, 250.0, spread, dtc, 110.0, 1.0,
            90.0, 10.0, 90.0, avail_chg, None, flag, "supply tight (util 90%); expensive (350 bps)", "clean")


def counts(df):
    return {r["check"]: r["violations"] for r in df.collect()}


def test_clean_rows_pass_every_check(spark):
    good = spark.createDataFrame([fact(D1, "AAA"), fact(D2, "AAA", avail_chg=0.0), fact(D1, "BBB")], FACT_SCHEMA)
    assert set(counts(quality.check_keys(good)).values()) == {0}
    assert set(counts(quality.check_invariants(good)).values()) == {0}


def test_bad_rows_are_counted_per_check(spark):
    bad = spark.createDataFrame(
        [
            fact(D1, "AAA"), fact(D1, "AAA"),                       # repeated key
            fact(D1, "B" * 17, sector=None),                      # long symbol, missing sector
            fact(D1, "CCC", sector="S" * 65, avail=20),           # long sector, pool identity broken
            fact(D1, "DDD", util=120.0, borrowed=120, avail=-20),  # utilization above 100, negative available
            fact(D1, "EEE", dtc=None, spread=-1.0, flag=False, util=90.0, fee=350.0),  # NULL dtc, negative spread, wrong flag
            fact(D2, "FFF", avail_chg=5.0),                       # first row with a change
        ],
        FACT_SCHEMA,
    )
    keys = counts(quality.check_keys(bad))
    assert keys == {"duplicate_key": 1, "null_date": 0, "null_symbol": 0, "null_sector": 1,
                    "symbol_too_long": 1, "sector_too_long": 1}
    inv = counts(quality.check_invariants(bad))
    assert inv["pool_identity"] == 1          # CCC (DDD: -20 + 120 = 100 holds)
    assert inv["utilization_range"] == 1      # DDD
    assert inv["non_negative_qty"] == 1       # DDD
    assert inv["days_to_cover_non_negative"] == 1  # EEE (NULL counts)
    assert inv["spread_non_negative"] == 1    # EEE
    assert inv["flag_rule"] == 1              # EEE
    assert inv["first_change_missing"] == 1   # FFF


def test_sector_score_and_eligibility_checks(spark):
    scores = spark.createDataFrame(
        [("Banks", 100.0), ("Tech", -0.5), ("Food", None)], "sector string, sector_pressure_score double"
    )
    universe = spark.createDataFrame(
        [("Banks", ["AAA"]), ("Energy", []), ("Tech", ["BBB", None])], UNIVERSE_SCHEMA
    )
    assert counts(quality.check_sector_scores(scores, universe)) == {
        "score_out_of_range": 2, "universe_sector_missing": 1,
    }
    facts = spark.createDataFrame(
        [fact(D1, "AAA", eligible=True), fact(D1, "BBB", eligible=True), fact(D1, "CCC", eligible=None)], FACT_SCHEMA
    )
    lists = spark.createDataFrame(
        [("AAA", D1, None, "H1-2026"), ("AAA", D1, None, "H1-2026"), ("CCC", D1, None, "H1-2026"),
         ("BBB", D1, None, "H2-2025")],
        ELIGIBILITY_SCHEMA,
    )
    assert counts(quality.check_eligibility(facts, lists, expected_size=3)) == {
        "list_size": 1, "repeated_entries": 1, "null_flag": 1, "flag_mismatch": 2,
    }
