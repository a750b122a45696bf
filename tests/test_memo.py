"""The desk memo: figures, wording rules, missing values and a UTF-8 round trip."""

from __future__ import annotations

import datetime as dt
import glob
import os
from lendscope.operators.sectors import sector_pressure
from lendscope.operators.serving import snapshot
from lendscope.plans import facts

DAY = dt.date(2026, 6, 30)


# Fact rows below are made up for the test.
def _row(symbol, sector, flag, util, fee_chg, avail_chg, reason="normal"):
    return (
        DAY, symbol, sector, True, 10, 100, 90, util, 350.0, 1.0, 100.0, 250.0, 1.0, 110.0, 1.0, 1.0, 10.0, 90.0,
        avail_chg, fee_chg, flag, reason, "clean",
    )


def test_desk_memo_job_matches_memo_facts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    memo = facts.desk_memo(spark, tables).collect()
    figures = facts.memo_facts(spark, tables).collect()
    assert len(memo) == 1 and memo[0]["date"] == figures[0]["date"]
    assert figures[0]["top_sector"] in memo[0]["memo"]
