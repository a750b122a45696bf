"""Data-quality checks and diagnostics over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import quality, sectors, serving
from lendscope.sources.tables import read_eligibility, read_facts, read_universe


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key rules before publishing: unique (date, symbol), required keys, text lengths."""
    return quality.check_keys(read_facts(spark, tables_dir))


CHECK_KEYS_SQL = """
SELECT 'duplicate_key' AS "check",
       (SELECT count(*) - count(DISTINCT (date, symbol)) FROM borrow_metrics WHERE date IS NOT NULL AND symbol IS NOT NULL) AS violations
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM borrow_metrics
UNION ALL SELECT 'null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM borrow_metrics
UNION ALL SELECT 'null_sector', count(*) FILTER (WHERE sector IS NULL) FROM borrow_metrics
UNION ALL SELECT 'symbol_too_long', count(*) FILTER (WHERE length(symbol) > 16) FROM borrow_metrics
UNION ALL SELECT 'sector_too_long', count(*) FILTER (WHERE length(sector) > 64) FROM borrow_metrics
"""


def check_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the fact table's invariants, per check."""
    return quality.check_invariants(read_facts(spark, tables_dir))


CHECK_INVARIANTS_SQL = """
WITH b AS (SELECT * FROM borrow_metrics),
firsts AS (SELECT * FROM b WHERE date = (SELECT min(date) FROM b b2 WHERE b2.symbol IS NOT DISTINCT FROM b.symbol))
SELECT 'pool_identity' AS "check", count(*) FILTER (WHERE NOT coalesce(available_borrow_qty + borrowed_qty = total_lendable_qty, false)) AS violations FROM b
UNION ALL SELECT 'utilization_range', count(*) FILTER (WHERE NOT coalesce(utilization_pct BETWEEN 0 AND 100, false)) FROM b
UNION ALL SELECT 'non_negative_qty', count(*) FILTER (WHERE NOT coalesce(available_borrow_qty >= 0 AND borrowed_qty >= 0, false)) FROM b
UNION ALL SELECT 'days_to_cover_non_negative', count(*) FILTER (WHERE NOT coalesce(days_to_cover_proxy >= 0, false)) FROM b
UNION ALL SELECT 'spread_non_negative', count(*) FILTER (WHERE NOT coalesce(intermediary_spread_bps >= -1e-6, false)) FROM b
UNION ALL SELECT 'flag_rule', count(*) FILTER (WHERE NOT coalesce(hard_to_borrow_flag = (
    (coalesce(utilization_pct >= 85, false)::INT + coalesce(borrow_fee_bps >= 300, false)::INT
     + coalesce(days_to_cover_proxy >= 2, false)::INT) >= 2), false)) FROM b
UNION ALL SELECT 'first_change_missing', count(*) FILTER (WHERE daily_available_change_pct IS NOT NULL) FROM firsts
"""


def check_axis_distinctness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pairwise axis correlation below 0.9 in absolute value."""
    return quality.check_axis_distinctness(read_facts(spark, tables_dir))


def axis_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3 Pearson correlation matrix of utilization, fee and days to cover."""
    return quality.axis_correlations(read_facts(spark, tables_dir))


_CORR_ROWS = """
WITH b AS (SELECT DISTINCT * FROM borrow_metrics),
p AS (SELECT
  CASE WHEN regr_count(borrow_fee_bps, utilization_pct) >= 2 AND regr_sxx(borrow_fee_bps, utilization_pct) > 0 AND regr_syy(borrow_fee_bps, utilization_pct) > 0
       THEN regr_sxy(borrow_fee_bps, utilization_pct) / sqrt(regr_sxx(borrow_fee_bps, utilization_pct) * regr_syy(borrow_fee_bps, utilization_pct)) END AS uf,
  CASE WHEN regr_count(days_to_cover_proxy, utilization_pct) >= 2 AND regr_sxx(days_to_cover_proxy, utilization_pct) > 0 AND regr_syy(days_to_cover_proxy, utilization_pct) > 0
       THEN regr_sxy(days_to_cover_proxy, utilization_pct) / sqrt(regr_sxx(days_to_cover_proxy, utilization_pct) * regr_syy(days_to_cover_proxy, utilization_pct)) END AS ud,
  CASE WHEN regr_count(days_to_cover_proxy, borrow_fee_bps) >= 2 AND regr_sxx(days_to_cover_proxy, borrow_fee_bps) > 0 AND regr_syy(days_to_cover_proxy, borrow_fee_bps) > 0
       THEN regr_sxy(days_to_cover_proxy, borrow_fee_bps) / sqrt(regr_sxx(days_to_cover_proxy, borrow_fee_bps) * regr_syy(days_to_cover_proxy, borrow_fee_bps)) END AS fd
  FROM b)
"""

CHECK_AXIS_DISTINCTNESS_SQL = _CORR_ROWS + """
SELECT pair, r, coalesce(abs(r) < 0.9, false) AS ok FROM (
  SELECT 'utilization_pct|borrow_fee_bps' AS pair, uf AS r FROM p
  UNION ALL SELECT 'utilization_pct|days_to_cover_proxy', ud FROM p
  UNION ALL SELECT 'borrow_fee_bps|days_to_cover_proxy', fd FROM p)
"""


AXIS_CORRELATIONS_SQL = _CORR_ROWS + """,
d AS (SELECT
  CASE WHEN regr_count(utilization_pct, utilization_pct) >= 2 AND regr_sxx(utilization_pct, utilization_pct) > 0 THEN 1.0::DOUBLE END AS uu,
  CASE WHEN regr_count(borrow_fee_bps, borrow_fee_bps) >= 2 AND regr_sxx(borrow_fee_bps, borrow_fee_bps) > 0 THEN 1.0::DOUBLE END AS ff,
  CASE WHEN regr_count(days_to_cover_proxy, days_to_cover_proxy) >= 2 AND regr_sxx(days_to_cover_proxy, days_to_cover_proxy) > 0 THEN 1.0::DOUBLE END AS dd
  FROM b)
SELECT 'utilization_pct' AS x, 'utilization_pct' AS y, uu AS r FROM d
UNION ALL SELECT 'utilization_pct', 'borrow_fee_bps', uf FROM p
UNION ALL SELECT 'utilization_pct', 'days_to_cover_proxy', ud FROM p
UNION ALL SELECT 'borrow_fee_bps', 'utilization_pct', uf FROM p
UNION ALL SELECT 'borrow_fee_bps', 'borrow_fee_bps', ff FROM d
UNION ALL SELECT 'borrow_fee_bps', 'days_to_cover_proxy', fd FROM p
UNION ALL SELECT 'days_to_cover_proxy', 'utilization_pct', ud FROM p
UNION ALL SELECT 'days_to_cover_proxy', 'borrow_fee_bps', fd FROM p
UNION ALL SELECT 'days_to_cover_proxy', 'days_to_cover_proxy', dd FROM d
"""


def axis_firing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows firing each axis over the whole table and on the latest date."""
    return quality.axis_firing_rates(read_facts(spark, tables_dir))


AXIS_FIRING_RATES_SQL = """
WITH b AS (SELECT DISTINCT * FROM borrow_metrics),
l AS (SELECT * FROM b WHERE date = (SELECT max(date) FROM b))
SELECT 'panel' AS scope, 'A' AS axis, avg(coalesce(utilization_pct >= 85, false)::INT)::DOUBLE AS rate FROM b
UNION ALL SELECT 'panel', 'B', avg(coalesce(borrow_fee_bps >= 300, false)::INT)::DOUBLE FROM b
UNION ALL SELECT 'panel', 'C', avg(coalesce(days_to_cover_proxy >= 2, false)::INT)::DOUBLE FROM b
UNION ALL SELECT 'latest', 'A', avg(coalesce(utilization_pct >= 85, false)::INT)::DOUBLE FROM l
UNION ALL SELECT 'latest', 'B', avg(coalesce(borrow_fee_bps >= 300, false)::INT)::DOUBLE FROM l
UNION ALL SELECT 'latest', 'C', avg(coalesce(days_to_cover_proxy >= 2, false)::INT)::DOUBLE FROM l
"""


def htb_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations and firing rates of the hard-to-borrow axes in one report."""
    return quality.htb_diagnostics(read_facts(spark, tables_dir))


HTB_DIAGNOSTICS_SQL = _CORR_ROWS + """,
l AS (SELECT * FROM b WHERE date = (SELECT max(date) FROM b))
SELECT section, item, value, (SELECT max(date) FROM b) AS latest_date FROM (
  SELECT 'corr' AS section, 'utilization_pct|borrow_fee_bps' AS item, uf AS value FROM p
  UNION ALL SELECT 'corr', 'utilization_pct|days_to_cover_proxy', ud FROM p
  UNION ALL SELECT 'corr', 'borrow_fee_bps|days_to_cover_proxy', fd FROM p
  UNION ALL SELECT 'firing_panel', 'A', avg(coalesce(utilization_pct >= 85, false)::INT)::DOUBLE FROM b
  UNION ALL SELECT 'firing_panel', 'B', avg(coalesce(borrow_fee_bps >= 300, false)::INT)::DOUBLE FROM b
  UNION ALL SELECT 'firing_panel', 'C', avg(coalesce(days_to_cover_proxy >= 2, false)::INT)::DOUBLE FROM b
  UNION ALL SELECT 'firing_latest', 'A', avg(coalesce(utilization_pct >= 85, false)::INT)::DOUBLE FROM l
  UNION ALL SELECT 'firing_latest', 'B', avg(coalesce(borrow_fee_bps >= 300, false)::INT)::DOUBLE FROM l
  UNION ALL SELECT 'firing_latest', 'C', avg(coalesce(days_to_cover_proxy >= 2, false)::INT)::DOUBLE FROM l)
"""


def check_sector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest sector scores lie in 0..100 and cover every universe sector."""
    latest = sectors.sector_pressure(serving.snapshot(read_facts(spark, tables_dir), columns=sectors.SCORE_INPUTS))
    return quality.check_sector_scores(latest, read_universe(spark, tables_dir))


def _check_sector_scores_sql() -> str:
    from lendscope.plans.sectors import SECTOR_PRESSURE_SQL

    return (
        "WITH scored AS (" + SECTOR_PRESSURE_SQL + ")\n"
        + """SELECT 'score_out_of_range' AS "check",
       count(*) FILTER (WHERE sector_pressure_score IS NULL OR sector_pressure_score < -1e-9
                        OR sector_pressure_score > 100 + 1e-9) AS violations FROM scored
UNION ALL
SELECT 'universe_sector_missing', count(*) FROM (SELECT DISTINCT sector FROM sector_universe WHERE sector IS NOT NULL) u
WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.sector = u.sector)
"""
    )


CHECK_SECTOR_SCORES_SQL = _check_sector_scores_sql()


def check_eligibility(
    spark: SparkSession, tables_dir: str, list_name: str = "H1-2026", expected_size: int | None = None
) -> DataFrame:
    """Short-eligible list size and repeats, never-null flag, flag agrees with the list."""
    return quality.check_eligibility(
        read_facts(spark, tables_dir), read_eligibility(spark, tables_dir), list_name, expected_size
    )


CHECK_ELIGIBILITY_SQL = """
WITH l AS (SELECT * FROM eligibility_list WHERE list_name = 'H1-2026')
SELECT 'list_size' AS "check", 0::BIGINT AS violations
UNION ALL SELECT 'repeated_entries', (SELECT count(*) - count(DISTINCT symbol) FROM l)
UNION ALL SELECT 'null_flag', (SELECT count(*) FROM borrow_metrics WHERE short_eligible IS NULL)
UNION ALL SELECT 'flag_mismatch', (SELECT count(*) FROM borrow_metrics b
  WHERE short_eligible IS DISTINCT FROM EXISTS (SELECT 1 FROM l WHERE l.symbol = b.symbol))
"""


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols traded but in no sector list, listed but never traded, or listed twice."""
    return quality.universe_coverage(read_facts(spark, tables_dir), read_universe(spark, tables_dir))


UNIVERSE_COVERAGE_SQL = """
WITH traded AS (SELECT symbol, count(*) AS n_fact_rows FROM borrow_metrics WHERE symbol IS NOT NULL GROUP BY symbol),
listed AS (SELECT symbol, count(DISTINCT sector) AS n_sectors
           FROM (SELECT unnest(symbols) AS symbol, sector FROM sector_universe) WHERE symbol IS NOT NULL GROUP BY symbol),
j AS (SELECT coalesce(t.symbol, l.symbol) AS symbol, t.n_fact_rows, l.n_sectors FROM traded t FULL JOIN listed l ON t.symbol = l.symbol)
SELECT symbol,
  CASE WHEN n_sectors IS NULL THEN 'not_in_universe' WHEN n_fact_rows IS NULL THEN 'never_traded'
       WHEN n_sectors > 1 THEN 'several_sectors' END AS status,
  coalesce(n_fact_rows, 0) AS n_fact_rows, coalesce(n_sectors, 0) AS n_sectors
FROM j WHERE n_sectors IS NULL OR n_fact_rows IS NULL OR n_sectors > 1
"""


def eligibility_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols added to or dropped from the short-eligible list from one list period to the next."""
    return quality.eligibility_changes(read_eligibility(spark, tables_dir))


ELIGIBILITY_CHANGES_SQL = """
WITH lists AS (SELECT list_name, min(valid_from) AS s FROM eligibility_list GROUP BY list_name),
pairs AS (SELECT list_name, lag(list_name) OVER (ORDER BY s, list_name) AS previous_list FROM lists),
m AS (SELECT DISTINCT list_name, symbol FROM eligibility_list WHERE symbol IS NOT NULL)
SELECT p.list_name, p.previous_list, n.symbol, 'added' AS change FROM pairs p JOIN m n ON n.list_name = p.list_name
WHERE p.previous_list IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM m o WHERE o.list_name = p.previous_list AND o.symbol = n.symbol)
UNION ALL
SELECT p.list_name, p.previous_list, o.symbol, 'dropped' FROM pairs p JOIN m o ON o.list_name = p.previous_list
WHERE p.previous_list IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m n WHERE n.list_name = p.list_name AND n.symbol = o.symbol)
"""


def eligibility_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrow figures of names entering or leaving the short-eligible list, on the new list's first day."""
    return quality.eligibility_change_impact(read_facts(spark, tables_dir), read_eligibility(spark, tables_dir))


ELIGIBILITY_CHANGE_IMPACT_SQL = (
    "WITH changes AS (" + ELIGIBILITY_CHANGES_SQL + """),
starts AS (SELECT list_name, valid_from AS date FROM (
    SELECT list_name, valid_from, row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, valid_from) AS k
    FROM eligibility_list GROUP BY list_name, valid_from) WHERE k = 1),
f AS (SELECT DISTINCT date, symbol, borrow_fee_bps, utilization_pct, short_eligible, hard_to_borrow_flag FROM borrow_metrics)
SELECT c.list_name, c.previous_list, c.symbol, c.change, s.date, f.borrow_fee_bps, f.utilization_pct,
       f.short_eligible, f.hard_to_borrow_flag
FROM changes c JOIN starts s ON s.list_name = c.list_name
LEFT JOIN f ON f.symbol = c.symbol AND f.date = s.date
"""
)
