"""Laws the jobs must obey: idempotence, partition independence, brute-force agreement."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lendscope.operators import cleaning, serving
from lendscope.plans import facts, feed
from lendscope.sources.schemas import FACT_BASE_COLUMNS, PANEL_COLUMNS
from lendscope.sources.tables import read_facts, read_feed
from tests.helpers import canonical


def test_clean_feed_is_idempotent(spark, data_dir):
    once = cleaning.clean_feed(read_feed(spark, os.path.join(data_dir, "odd")))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = cleaning.clean_feed(once)
    assert canonical(once.collect()) == canonical(twice.collect())


def test_clean_feed_does_not_depend_on_partitioning(spark, data_dir):
    raw = read_feed(spark, os.path.join(data_dir, "sf0.01"))
    a = cleaning.clean_feed(raw.repartition(1)).collect()
    b = cleaning.clean_feed(raw.repartition(13, "ingest_seq").sortWithinPartitions(F.desc("ingest_seq"))).collect()
    assert canonical(a) == canonical(b)


def test_approx_distinct_within_allowed_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    est = {r["date"]: r["n_htb_names_est"] for r in facts.approx_distinct_flagged_names(spark, tables).collect()}
    exact = {r["date"]: r["n_htb_names"] for r in facts.distinct_name_counts(spark, tables).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(2, 0.05 * n)
        if n == 0:
            assert est[d] == 0


def test_approx_quantiles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = facts.approx_fee_quantiles_by_sector(spark, tables).collect()
    rows = serving.distinct_rows(read_facts(spark, tables)).where("sector IS NOT NULL AND borrow_fee_bps IS NOT NULL")
    groups: dict = {}
    for r in rows.select("date", "sector", "borrow_fee_bps").collect():
        groups.setdefault((r["date"], r["sector"]), []).append(r["borrow_fee_bps"])
    assert len(got) == len(groups)
    for r in got:
        fees = sorted(groups[(r["date"], r["sector"])])
        n = len(fees)
        assert r["n_fees"] == n
        for q, value in ((0.5, r["p50_fee_bps"]), (0.9, r["p90_fee_bps"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(fees) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_inject_faults_rates_determinism_and_clean_law(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    dirty = feed.inject_faults(spark, tables, seed=7).cache()
    again = feed.inject_faults(spark, tables, seed=7)
    assert canonical(dirty.collect()) == canonical(again.collect())
    base = read_facts(spark, tables).select(*FACT_BASE_COLUMNS).dropDuplicates()
    n = base.count()
    counts = {r["data_quality_note"]: r["count"] for r in dirty.groupBy("data_quality_note").count().collect()}
    for note, rate in (("missing_fee", 0.006), ("negative_qty", 0.004), ("duplicate", 0.004)):
        sd = math.sqrt(n * rate * (1 - rate))
        assert abs(counts.get(note, 0) - n * rate) <= 3 * sd + 1, note
    originals = dirty.where(F.col("data_quality_note") != "duplicate")
    assert originals.count() == n
    seqs = [r[0] for r in originals.select("ingest_seq").orderBy("symbol", "date").collect()]
    assert seqs == list(range(1, n + 1))
    cleaned = cleaning.clean_feed(dirty)
    assert cleaned.select("symbol", "date").distinct().count() == base.select("symbol", "date").distinct().count()
    joined = cleaned.join(base, ["symbol", "date"]).where(
        (cleaned["total_lendable_qty"] != base["total_lendable_qty"]) | (cleaned["borrowed_qty"] != base["borrowed_qty"])
    )
    assert joined.count() == 0


def test_business_day_gaps_against_brute_force_grid(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    gaps = canonical(feed.business_day_gaps(spark, tables).collect())
    raw = read_feed(spark, tables).select("symbol", "date").collect()
    seen = {(r["symbol"], r["date"]) for r in raw}
    symbols = {r["symbol"] for r in raw}
    lo, hi = min(r["date"] for r in raw), max(r["date"] for r in raw)
    import datetime as dt

    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    grid = [(s, d) for s in symbols for d in days if d.weekday() < 5 and (s, d) not in seen]
    assert gaps == canonical(grid)


def test_panel_columns_survive_cleaning(spark, data_dir):
    out = cleaning.clean_feed(read_feed(spark, os.path.join(data_dir, "sf0.001")))
    assert out.columns == PANEL_COLUMNS


def test_fee_outliers_against_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = {(r["date"], r["symbol"]): r for r in facts.fee_outliers(spark, tables).collect()}
    rows = read_facts(spark, tables).select("date", "symbol", "sector", "borrow_fee_bps").dropDuplicates().collect()
    groups: dict = {}
    for r in rows:
        if r["sector"] is not None and r["borrow_fee_bps"] is not None:
            groups.setdefault((r["date"], r["sector"]), []).append(r)

    def lower_median(values):
        values = sorted(values)
        return values[math.ceil(0.5 * len(values)) - 1]

    expected = {}
    for members in groups.values():
        med = lower_median([m["borrow_fee_bps"] for m in members])
        mad = lower_median([abs(m["borrow_fee_bps"] - med) for m in members])
        if mad == 0:
            continue
        for m in members:
            z = (m["borrow_fee_bps"] - med) / (1.4826 * mad)
            if abs(z) >= 3.5:
                expected[(m["date"], m["symbol"])] = z
    assert set(got) == set(expected)
    for key, z in expected.items():
        assert math.isclose(got[key]["robust_z"], z, rel_tol=1e-12)


def test_htb_streaks_against_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = canonical(facts.htb_streaks(spark, tables).collect())
    rows = read_facts(spark, tables).select("date", "symbol", "hard_to_borrow_flag").dropDuplicates().collect()
    by_symbol: dict = {}
    for r in rows:
        if r["symbol"] is not None and r["date"] is not None:
            by_symbol.setdefault(r["symbol"], []).append((r["date"], bool(r["hard_to_borrow_flag"])))
    expected = []
    for symbol, series in by_symbol.items():
        series.sort()
        last = series[-1][0]
        run = []
        for day, flag in series + [(None, False)]:
            if flag:
                run.append(day)
            elif run:
                expected.append((symbol, run[0], run[-1], len(run), run[-1] == last))
                run = []
    assert got == canonical(expected)
    assert any(r[3] > 1 for r in expected)
