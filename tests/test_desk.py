"""Desk jobs on rows written by hand, and against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lendscope.operators import loans, summaries
from lendscope.operators.fees import fee_regimes, level_periods
from lendscope.plans import desk
from lendscope.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from lendscope.sources.tables import read_facts
from tests.helpers import canonical

START = dt.date(2026, 1, 5)


def facts_of(spark, rows: list[dict]):
    """Fact rows with the given columns; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def test_locates_by_hand(spark):
    stock = [("AAA", True, 100, 10.0, 50.0, True, 105.0), ("BBB", False, 900, 1.0, None, False, 105.0), ("CCC", True, 30, 2.0, None, False, 105.0)]
    inventory = spark.createDataFrame(
        stock, "symbol string, short_eligible boolean, available_borrow_qty long, close_price double, borrow_fee_bps double, "
        "hard_to_borrow_flag boolean, collateral_requirement_pct double")
    asked = [(1, "AAA", 60), (2, "AAA", 0), (3, "AAA", 60), (4, "AAA", 5), (5, "BBB", 10), (6, "CCC", 30), (7, None, 3)]
    got = {r.request_id: (r.shares_located, r.status, r.annual_cost) for r in loans.locate_shares(
        spark.createDataFrame(asked, "request_id long, symbol string, shares_requested long"), inventory).collect()}
    assert {k: v for k, v in got.items() if k != 7} == {
        1: (60, "located", 3.0), 2: (0, "invalid", 0.0), 3: (40, "partial", 2.0), 4: (0, "unavailable", 0.0), 5: (0, "ineligible", None),
        6: (30, "located", None)}


def test_a_name_that_half_of_all_requests_want_is_served_in_order(spark):
    inventory = spark.createDataFrame(
        [(s, True, 40_000, 1.0, 1.0, False, 100.0) for s in ("HOT", "COLD")], "symbol string, short_eligible boolean, available_borrow_qty long, "
        "close_price double, borrow_fee_bps double, hard_to_borrow_flag boolean, collateral_requirement_pct double")
    requests = spark.range(20_000).select(
        F.col("id").alias("request_id"), F.when(F.col("id") % 2 == 0, "HOT").otherwise("COLD").alias("symbol"), (F.col("id") % 7).alias("shares_requested"))
    left, expected = {"HOT": 40_000, "COLD": 40_000}, {}
    for k in range(20_000):
        symbol = "COLD" if k % 2 else "HOT"
        expected[k] = min(k % 7, left[symbol])
        left[symbol] -= expected[k]
    got = {r.request_id: r.shares_located for r in loans.locate_shares(requests.repartition(5), inventory).collect()}
    assert got == expected and sum(v for k, v in got.items() if k % 2) <= 40_000


def dearest_first(fees: list[int], cost: int) -> list[tuple[int, int]]:
    """Every way to divide the fees, the best by cost, number of periods and earliest last starts."""
    def priced(starts: tuple[int, ...]):
        parts = [fees[a:b] for a, b in zip(starts, [*starts[1:], len(fees)])]
        levels = [sorted(p)[(len(p) - 1) // 2] for p in parts]
        total = sum(abs(f - level) for p, level in zip(parts, levels) for f in p) + cost * (len(parts) - 1)
        return (total, len(parts), starts[::-1]), list(zip(starts, levels))

    return min(priced((0, *rest)) for n in range(len(fees)) for rest in combinations(range(1, len(fees)), n))[1]


def test_fee_periods_have_the_lowest_cost():
    rng = random.Random(2)
    for _ in range(300):
        fees = [rng.choice([0, 3, 10, 11, 40]) for _ in range(rng.randint(1, 9))]
        for cost in (0, 5, 30):
            assert level_periods(fees, cost) == dearest_first(fees, cost)


def test_fee_regimes_date_a_lasting_shift_and_skip_a_spike(spark):
    flat = [100.0] * 30
    spike = [*flat[:12], 900.0, *flat[13:]]
    shift = [100.0] * 12 + [300.04] * 18
    rows = [{"date": START + dt.timedelta(days=k), "symbol": name + suffix, "borrow_fee_bps": fee + more}
            for name, history in (("FLAT", flat), ("SPIKE", spike), ("SHIFT", shift))
            for suffix, more in (("", 0), ("+50", 50)) for k, fee in enumerate(history)]
    got = sorted((r.symbol, (r.start_date - START).days, r.n_rows, r.level_bps, r.shift_bps) for r in fee_regimes(facts_of(spark, rows * 2)).collect())
    assert got == sorted([
        ("FLAT", 0, 30, 100.0, None), ("FLAT+50", 0, 30, 150.0, None), ("SPIKE", 0, 30, 100.0, None), ("SPIKE+50", 0, 30, 150.0, None),
        ("SHIFT", 0, 12, 100.0, None), ("SHIFT", 12, 18, 300.0, 200.0), ("SHIFT+50", 0, 12, 150.0, None), ("SHIFT+50", 12, 18, 350.0, 200.0)])


def test_stored_summaries_stay_within_their_bounds_and_renew_single_dates(spark, data_dir, scratch):
    facts = read_facts(spark, os.path.join(data_dir, "sf0.1"))
    summaries.store_summaries(facts, scratch + "/s")
    rows = facts.select("date", "symbol", "hard_to_borrow_flag", "borrow_fee_bps").distinct().collect()
    got = summaries.names_and_fees(summaries.read_summaries(spark, scratch + "/s")).collect()
    assert {r.period_end for r in got} == {r.date for r in rows}
    for r in got:
        period = [x for x in rows if 0 <= (r.period_end - x.date).days < 30]
        names = len({x.symbol for x in period if x.hard_to_borrow_flag})
        fees = sorted(x.borrow_fee_bps for x in period if x.borrow_fee_bps is not None and x.borrow_fee_bps == x.borrow_fee_bps)
        assert abs(r.n_htb_names_est - names) <= max(2, 0.05 * names) and r.n_fees == len(fees)
        for q, value in ((0.5, r.p50_fee_bps), (0.9, r.p90_fee_bps)):
            at = [k + 1 for k, f in enumerate(fees) if f == value]
            assert min(abs(k - -(-len(fees) * q // 1)) for k in at) <= 0.01 * len(fees) + 1
    last = max(r.period_end for r in got)
    summaries.store_summaries(facts.where(F.col("date") == F.lit(last)).withColumn("borrow_fee_bps", F.lit(None).cast("double")), scratch + "/s")
    renewed = {r.period_end: r.n_fees for r in summaries.names_and_fees(summaries.read_summaries(spark, scratch + "/s")).collect()}
    assert [d for d, n in renewed.items() if n != {r.period_end: r.n_fees for r in got}[d]] == [last]


def test_migrating_twice_changes_nothing(spark, data_dir):
    facts = read_facts(spark, os.path.join(data_dir, "odd"))
    once = desk.repaired_facts(facts)
    assert set(once.select("date", "symbol").collect()) == set(facts.select("date", "symbol").collect())
    published = once.where("quarantine_reason is null").drop("quarantine_reason")
    assert canonical(desk.repaired_facts(published).drop("quarantine_reason").collect()) == canonical(published.collect())
