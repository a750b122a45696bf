"""Serving queries over the fact table ``borrow_metrics``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import memo as memo_ops
from lendscope.operators import quality, sectors, serving
from lendscope.operators.metrics import daily_changes as daily_changes_op
from lendscope.operators.metrics import htb_flag_reason as htb_flag_reason_op
from lendscope.operators.metrics import period_eligibility as period_eligibility_op
from lendscope.operators.metrics import row_borrow_metrics as row_borrow_metrics_op
from lendscope.operators.metrics import short_eligibility as short_eligibility_op
from lendscope.settings import DEFAULT_SETTINGS
from lendscope.sources.schemas import FACT_COLUMNS
from lendscope.sources.tables import read_eligibility, read_facts

DEFAULT_SNAPSHOT_DATE = dt.date(2026, 3, 31)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row on the table's latest date (repeats once): where serving starts."""
    return serving.snapshot(read_facts(spark, tables_dir)).select(*FACT_COLUMNS)


LATEST_SNAPSHOT_SQL = """
SELECT DISTINCT * FROM borrow_metrics
WHERE date = (SELECT max(date) FROM borrow_metrics)
"""


def snapshot_on_date(spark: SparkSession, tables_dir: str, on_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Every fact row of one given date, with no fallback to an earlier date."""
    return serving.snapshot(read_facts(spark, tables_dir), on_date).select(*FACT_COLUMNS)


SNAPSHOT_ON_DATE_SQL = """
SELECT DISTINCT * FROM borrow_metrics WHERE date = DATE '2026-03-31'
"""


def hard_to_borrow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged names on the latest snapshot, tightest supply first."""
    snap = serving.snapshot(read_facts(spark, tables_dir), columns=[*serving.HTB_LIST_COLUMNS, "hard_to_borrow_flag"])
    return serving.hard_to_borrow_list(snap)


HARD_TO_BORROW_LIST_SQL = """
SELECT DISTINCT date, symbol, sector, available_borrow_qty, borrow_fee_bps, utilization_pct,
       days_to_cover_proxy, daily_available_change_pct, daily_fee_change_bps, short_eligible,
       hard_to_borrow_reason
FROM borrow_metrics
WHERE date = (SELECT max(date) FROM borrow_metrics) AND hard_to_borrow_flag
ORDER BY utilization_pct DESC NULLS LAST, symbol
"""


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard overview: every latest-snapshot name with its headline figures."""
    return serving.market_overview(serving.snapshot(read_facts(spark, tables_dir), columns=serving.OVERVIEW_COLUMNS))


MARKET_OVERVIEW_SQL = """
SELECT DISTINCT symbol, sector, utilization_pct, borrow_fee_bps, days_to_cover_proxy,
       hard_to_borrow_flag, short_eligible
FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)
"""


def stock_detail(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """Detail card of one symbol on the latest snapshot (default: its smallest symbol)."""
    return serving.stock_detail(serving.snapshot(read_facts(spark, tables_dir), columns=serving.DETAIL_COLUMNS), symbol)


STOCK_DETAIL_SQL = """
SELECT DISTINCT symbol, utilization_pct, borrow_fee_bps, days_to_cover_proxy, collateral_requirement_pct,
       hard_to_borrow_flag, short_eligible, hard_to_borrow_reason
FROM borrow_metrics
WHERE date = (SELECT max(date) FROM borrow_metrics)
  AND symbol = (SELECT min(symbol) FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))
"""


def stock_history(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """Time series of one symbol (default: the symbol with the most dates)."""
    facts = read_facts(spark, tables_dir)
    if symbol is not None:
        return serving.stock_history(facts, symbol)
    chosen = serving.busiest_symbol(facts)
    rows = serving.distinct_rows(
        facts.join(F.broadcast(chosen), "symbol", "left_semi"),  # one row: the chosen symbol
        ["available_borrow_qty", "borrow_fee_bps", "utilization_pct", "days_to_cover_proxy"],
    )
    return rows.select(
        "date", "available_borrow_qty", "borrow_fee_bps", "utilization_pct", "days_to_cover_proxy"
    ).orderBy("date")


STOCK_HISTORY_SQL = """
WITH pick AS (
  SELECT symbol FROM borrow_metrics WHERE symbol IS NOT NULL
  GROUP BY symbol ORDER BY count(DISTINCT date) DESC, symbol LIMIT 1)
SELECT DISTINCT date, available_borrow_qty, borrow_fee_bps, utilization_pct, days_to_cover_proxy
FROM borrow_metrics WHERE symbol = (SELECT symbol FROM pick)
ORDER BY date
"""


def htb_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot names with a red/amber/green colour and an actionable marker."""
    return serving.htb_monitor(serving.snapshot(read_facts(spark, tables_dir), columns=serving.MONITOR_COLUMNS))


HTB_MONITOR_SQL = """
SELECT symbol, sector, utilization_pct, borrow_fee_bps, hard_to_borrow_flag, short_eligible,
  CASE WHEN coalesce(hard_to_borrow_flag, false) THEN 'Red'
       WHEN coalesce(utilization_pct >= 75, false) OR coalesce(borrow_fee_bps >= 200, false) THEN 'Amber'
       ELSE 'Green' END AS colour,
  CASE WHEN coalesce(hard_to_borrow_flag, false) AND coalesce(short_eligible, false) THEN 'actionable'
       WHEN coalesce(hard_to_borrow_flag, false) THEN 'informational' END AS marker
FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))
"""


def htb_colour(spark: SparkSession, tables_dir: str, by: list[str] | None = None) -> DataFrame:
    """Red/amber/green per group of fact rows (default grouping: date and sector)."""
    return serving.htb_colour(read_facts(spark, tables_dir), tuple(by or ("date", "sector")))


HTB_COLOUR_SQL = """
SELECT date, sector,
  CASE WHEN bool_and(coalesce(hard_to_borrow_flag, false)) THEN 'Red'
       WHEN coalesce(avg(utilization_pct) >= 75, false) OR coalesce(avg(borrow_fee_bps) >= 200, false) THEN 'Amber'
       ELSE 'Green' END AS colour
FROM (SELECT DISTINCT * FROM borrow_metrics)
GROUP BY date, sector
"""


def market_kpis(
    spark: SparkSession, tables_dir: str, row_filter: str | None = None, by: list[str] | None = None
) -> DataFrame:
    """KPI cards per group (default: per date): total available value, mean fee, mean utilization, rows.

    ``row_filter`` is a SQL predicate over the fact columns, e.g. ``"sector = 'Banks'"``.
    """
    condition = F.expr(row_filter) if row_filter else None
    return serving.market_kpis(read_facts(spark, tables_dir), condition, tuple(by or ("date",)))


MARKET_KPIS_SQL = """
SELECT date, sum(available_borrow_value) AS total_available_value, avg(borrow_fee_bps) AS avg_fee_bps,
       avg(utilization_pct) AS avg_utilization, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM borrow_metrics) GROUP BY date
"""


def htb_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names flagged hard-to-borrow on each date (0 on a calm date)."""
    return serving.htb_trend(read_facts(spark, tables_dir))


HTB_TREND_SQL = """
SELECT date, count(*) FILTER (WHERE hard_to_borrow_flag) AS n_flagged
FROM (SELECT DISTINCT * FROM borrow_metrics) GROUP BY date
"""


def distinct_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: distinct names flagged and distinct names down 15% or more."""
    return serving.distinct_name_counts(read_facts(spark, tables_dir))


DISTINCT_NAME_COUNTS_SQL = """
SELECT date,
  count(DISTINCT CASE WHEN hard_to_borrow_flag THEN symbol END) AS n_htb_names,
  count(DISTINCT CASE WHEN daily_available_change_pct <= -15 THEN symbol END) AS n_declining_names
FROM borrow_metrics GROUP BY date
"""


def approx_distinct_flagged_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct flagged names per date."""
    return serving.approx_distinct_flagged_names(read_facts(spark, tables_dir))


def approx_fee_quantiles_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fee per (date, sector)."""
    return serving.approx_fee_quantiles(read_facts(spark, tables_dir))


def snapshot_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged and sharply declining names on the latest date."""
    snap = serving.snapshot(read_facts(spark, tables_dir), columns=["hard_to_borrow_flag", "daily_available_change_pct"])
    return serving.snapshot_alert_counts(snap)


SNAPSHOT_ALERT_COUNTS_SQL = """
SELECT date, count(*) FILTER (WHERE hard_to_borrow_flag) AS n_flagged,
       count(*) FILTER (WHERE daily_available_change_pct <= -15) AS n_declining
FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))
GROUP BY date
"""


def largest_fee_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot name with the greatest day-over-day fee change."""
    return serving.largest_fee_increase(serving.snapshot(read_facts(spark, tables_dir), columns=serving.MOVER_COLUMNS))


LARGEST_FEE_INCREASE_SQL = """
SELECT symbol, sector, daily_fee_change_bps
FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))
ORDER BY daily_fee_change_bps DESC NULLS LAST, symbol LIMIT 1
"""


def largest_availability_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot name with the lowest day-over-day availability change."""
    return serving.largest_availability_decline(
        serving.snapshot(read_facts(spark, tables_dir), columns=serving.MOVER_COLUMNS)
    )


LARGEST_AVAILABILITY_DECLINE_SQL = """
SELECT symbol, sector, daily_available_change_pct
FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))
ORDER BY daily_available_change_pct ASC NULLS LAST, symbol LIMIT 1
"""


def top_htb_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged name with the highest utilization, or 'none flagged today'."""
    return serving.top_htb_name(serving.snapshot(read_facts(spark, tables_dir), columns=serving.MOVER_COLUMNS))


TOP_HTB_NAME_SQL = """
WITH snap AS (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)),
top AS (SELECT symbol, sector, utilization_pct, hard_to_borrow_reason FROM snap WHERE hard_to_borrow_flag
        ORDER BY utilization_pct DESC NULLS LAST, symbol LIMIT 1)
SELECT t.symbol, t.sector, t.utilization_pct, t.hard_to_borrow_reason,
       CASE WHEN t.symbol IS NULL THEN 'none flagged today'
            ELSE t.symbol || ' (' || coalesce(t.sector, 'n/a') || ') — ' || coalesce(t.hard_to_borrow_reason, 'n/a') END AS summary
FROM (SELECT count(*) AS n FROM snap) s LEFT JOIN top t ON true
WHERE s.n > 0
"""


def leaderboards(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-k latest-snapshot names by utilization, fee rise, availability fall, days to cover."""
    return serving.leaderboards(serving.snapshot(read_facts(spark, tables_dir), columns=serving.MOVER_COLUMNS), k)


LEADERBOARDS_SQL = """
WITH snap AS (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)),
m AS (
  SELECT 'utilization' AS metric, symbol, utilization_pct AS value, utilization_pct AS k FROM snap
  UNION ALL SELECT 'fee_rise', symbol, daily_fee_change_bps, daily_fee_change_bps FROM snap
  UNION ALL SELECT 'availability_fall', symbol, daily_available_change_pct, -daily_available_change_pct FROM snap
  UNION ALL SELECT 'days_to_cover', symbol, days_to_cover_proxy, days_to_cover_proxy FROM snap)
SELECT metric, CAST(rank AS INTEGER) AS rank, symbol, value FROM (
  SELECT metric, symbol, value, row_number() OVER (PARTITION BY metric ORDER BY k DESC, symbol) AS rank
  FROM m WHERE value IS NOT NULL) WHERE rank <= 5
"""


def memo_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The desk memo's figures from the latest snapshot."""
    snap = serving.snapshot(read_facts(spark, tables_dir), columns=serving.MOVER_COLUMNS)
    return memo_ops.memo_facts(snap, sectors.sector_pressure(snap))


MEMO_FACTS_SQL = """
WITH snap AS (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)),
agg AS (SELECT sector, avg(utilization_pct) AS u, avg(borrow_fee_bps) AS f,
               avg(CASE WHEN hard_to_borrow_flag THEN 1.0 ELSE 0.0 END)::DOUBLE AS h
        FROM snap WHERE sector IS NOT NULL GROUP BY sector),
norm AS (SELECT sector,
  CASE WHEN u IS NULL OR max(u) OVER () - min(u) OVER () < 1e-12 THEN 0.0
       ELSE (u - min(u) OVER ()) / (max(u) OVER () - min(u) OVER ()) END AS nu,
  CASE WHEN f IS NULL OR max(f) OVER () - min(f) OVER () < 1e-12 THEN 0.0
       ELSE (f - min(f) OVER ()) / (max(f) OVER () - min(f) OVER ()) END AS nf,
  CASE WHEN h IS NULL OR max(h) OVER () - min(h) OVER () < 1e-12 THEN 0.0
       ELSE (h - min(h) OVER ()) / (max(h) OVER () - min(h) OVER ()) END AS nh
  FROM agg),
top_sector AS (SELECT sector FROM norm
  ORDER BY round(100.0 * ((1.0::DOUBLE/3.0) * nu + (1.0::DOUBLE/3.0) * nf + (1.0::DOUBLE/3.0) * nh), 9) DESC, sector LIMIT 1),
top_htb AS (SELECT symbol, sector, hard_to_borrow_reason FROM snap WHERE hard_to_borrow_flag
  ORDER BY utilization_pct DESC NULLS LAST, symbol LIMIT 1),
fee AS (SELECT symbol, daily_fee_change_bps FROM snap ORDER BY daily_fee_change_bps DESC NULLS LAST, symbol LIMIT 1),
av AS (SELECT symbol, daily_available_change_pct FROM snap ORDER BY daily_available_change_pct ASC NULLS LAST, symbol LIMIT 1),
counts AS (SELECT max(date) AS date,
  count(*) FILTER (WHERE daily_available_change_pct <= -15) AS n_declining,
  count(*) FILTER (WHERE hard_to_borrow_flag) AS n_flagged, count(*) AS n FROM snap)
SELECT c.date, c.n_declining, c.n_flagged, (SELECT sector FROM top_sector) AS top_sector,
  (SELECT symbol FROM top_htb) AS top_htb_symbol, (SELECT sector FROM top_htb) AS top_htb_sector,
  (SELECT hard_to_borrow_reason FROM top_htb) AS top_htb_reason,
  (SELECT symbol FROM fee) AS fee_move_symbol, (SELECT daily_fee_change_bps FROM fee) AS fee_move_bps,
  (SELECT symbol FROM av) AS avail_move_symbol, (SELECT daily_available_change_pct FROM av) AS avail_move_pct
FROM counts c WHERE c.n > 0
"""


def desk_memo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Markdown desk memo for the latest date, also written as a UTF-8 text file."""
    from lendscope.plans.daily_run import write_memo
    from lendscope.session import job_folder

    snap = serving.snapshot(read_facts(spark, tables_dir), columns=serving.MOVER_COLUMNS)
    memo = memo_ops.render_memo(memo_ops.memo_facts(snap, sectors.sector_pressure(snap)))
    folder = job_folder(spark, "desk_memo")
    write_memo(memo, folder)
    return spark.read.schema("date date, memo string").parquet(f"{folder}/memo_rows")


def sort_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table ordered by symbol, then date, for export; all rows kept."""
    return read_facts(spark, tables_dir).orderBy(*serving.export_order("symbol", "date"))


SORT_PANEL_SQL = """
SELECT * FROM borrow_metrics ORDER BY symbol, date
"""


def first_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's earliest row, where the daily changes must be missing."""
    return quality.first_observation(read_facts(spark, tables_dir))


FIRST_OBSERVATION_SQL = """
SELECT symbol, date, daily_available_change_pct, daily_fee_change_bps,
       daily_available_change_pct IS NULL AND daily_fee_change_bps IS NULL AS first_changes_missing
FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) = 1
"""


def htb_flag_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that became hard-to-borrow or stopped being so, against the previous row."""
    return quality.htb_flag_transitions(read_facts(spark, tables_dir))


HTB_FLAG_TRANSITIONS_SQL = """
SELECT date, symbol, CASE WHEN hard_to_borrow_flag THEN 'flagged' ELSE 'cleared' END AS change, previous_date
FROM (SELECT date, symbol, hard_to_borrow_flag,
             lag(hard_to_borrow_flag) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS prev_flag,
             lag(date) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS previous_date
      FROM (SELECT DISTINCT date, symbol, hard_to_borrow_flag FROM borrow_metrics))
WHERE prev_flag IS NOT NULL AND hard_to_borrow_flag <> prev_flag
"""


def _base_rows(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Distinct rows of the named columns.

    Fact rows equal in (date, symbol) are copies of each other, so with the key
    among ``columns`` this equals projecting the de-duplicated table, but it
    shuffles only the columns the job needs.
    """
    return read_facts(spark, tables_dir).select(*columns).dropDuplicates()


def row_borrow_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row lending levels recomputed from the stored base columns."""
    base = _base_rows(
        spark, tables_dir,
        ["date", "symbol", "available_borrow_qty", "total_lendable_qty", "borrowed_qty", "borrow_fee_bps",
         "lending_rate_pct", "close_price", "avg_daily_value"],
    )
    return row_borrow_metrics_op(base).select(
        "date", "symbol", "utilization_pct", "available_borrow_value", "borrowed_value", "days_to_cover_proxy",
        "lending_rate_bps", "intermediary_spread_bps",
    )


ROW_BORROW_METRICS_SQL = """
SELECT date, symbol,
  CASE WHEN total_lendable_qty <> 0 THEN 100.0::DOUBLE * borrowed_qty / total_lendable_qty END AS utilization_pct,
  available_borrow_qty * close_price AS available_borrow_value,
  borrowed_qty * close_price AS borrowed_value,
  CASE WHEN avg_daily_value <> 0 THEN (borrowed_qty * close_price) / avg_daily_value END AS days_to_cover_proxy,
  lending_rate_pct * 100.0::DOUBLE AS lending_rate_bps,
  borrow_fee_bps - lending_rate_pct * 100.0::DOUBLE AS intermediary_spread_bps
FROM (SELECT DISTINCT * FROM borrow_metrics)
"""


def daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day availability (%) and fee (bps) changes against each symbol's previous row."""
    changed = ["date", "symbol", "available_borrow_qty", "borrow_fee_bps"]
    # one shuffle serves both the de-duplication and the windows over a symbol's dates
    base = read_facts(spark, tables_dir).select(*changed).repartition("symbol").dropDuplicates()
    return daily_changes_op(base).select("date", "symbol", "daily_available_change_pct", "daily_fee_change_bps")


DAILY_CHANGES_SQL = """
SELECT date, symbol,
  100.0::DOUBLE * (CASE WHEN prev_a <> 0 THEN available_borrow_qty::DOUBLE / prev_a END - 1.0) AS daily_available_change_pct,
  borrow_fee_bps - prev_f AS daily_fee_change_bps
FROM (SELECT date, symbol, available_borrow_qty, borrow_fee_bps,
             lag(available_borrow_qty) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS prev_a,
             lag(borrow_fee_bps) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS prev_f
      FROM (SELECT DISTINCT * FROM borrow_metrics))
"""


def htb_flag_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag by the 2-of-3 rule and reason text, from the stored ratios and changes."""
    rows = _base_rows(
        spark, tables_dir,
        ["date", "symbol", "utilization_pct", "borrow_fee_bps", "days_to_cover_proxy",
         "daily_available_change_pct", "daily_fee_change_bps"],
    )
    return htb_flag_reason_op(rows, DEFAULT_SETTINGS, with_axes=True).select(
        "date", "symbol", "axis_a", "axis_b", "axis_c", "hard_to_borrow_flag", "hard_to_borrow_reason"
    )


HTB_FLAG_REASON_SQL = """
WITH r AS (
  SELECT date, symbol, utilization_pct u, borrow_fee_bps f, days_to_cover_proxy t,
         coalesce(utilization_pct >= 85, false) a, coalesce(borrow_fee_bps >= 300, false) b,
         coalesce(days_to_cover_proxy >= 2, false) c,
         coalesce(daily_available_change_pct <= -15, false) ed, coalesce(daily_fee_change_bps >= 100, false) ef
  FROM (SELECT DISTINCT * FROM borrow_metrics))
SELECT date, symbol, a AS axis_a, b AS axis_b, c AS axis_c, (a::INT + b::INT + c::INT) >= 2 AS hard_to_borrow_flag,
  coalesce(nullif(concat_ws('; ',
    CASE WHEN a THEN 'supply tight (util ' || printf('%.0f', u) || '%)' END,
    CASE WHEN b THEN 'expensive (' || printf('%.0f', f) || ' bps)' END,
    CASE WHEN c THEN 'crowded (DTC ' || printf('%.1f', t) || ')' END,
    CASE WHEN ed THEN 'availability dropping fast' END,
    CASE WHEN ef THEN 'fee spiking' END), ''), 'normal') AS hard_to_borrow_reason
FROM r
"""


def short_eligibility(spark: SparkSession, tables_dir: str, list_name: str = "H1-2026") -> DataFrame:
    """Short-eligible when the symbol is on the named list (default the current one), ignoring dates."""
    rows = _base_rows(spark, tables_dir, ["date", "symbol"])
    return short_eligibility_op(rows, read_eligibility(spark, tables_dir), list_name).select(
        "date", "symbol", "short_eligible"
    )


SHORT_ELIGIBILITY_SQL = """
SELECT DISTINCT b.date, b.symbol,
  EXISTS (SELECT 1 FROM eligibility_list e WHERE e.list_name = 'H1-2026' AND e.symbol = b.symbol) AS short_eligible
FROM borrow_metrics b
"""


def period_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-eligible from the list entry in force on each row's own date."""
    rows = _base_rows(spark, tables_dir, ["date", "symbol"])
    return period_eligibility_op(rows, read_eligibility(spark, tables_dir)).select("date", "symbol", "short_eligible")


PERIOD_ELIGIBILITY_SQL = """
SELECT DISTINCT b.date, b.symbol,
  EXISTS (SELECT 1 FROM eligibility_list e WHERE e.symbol = b.symbol AND e.valid_from <= b.date
          AND (e.valid_to IS NULL OR b.date <= e.valid_to)) AS short_eligible
FROM borrow_metrics b
"""


def compute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table's derived columns recomputed from its stored base columns."""
    from lendscope.operators.metrics import compute_metrics as compute_metrics_op
    from lendscope.sources.schemas import FACT_BASE_COLUMNS

    base = read_facts(spark, tables_dir).select(*FACT_BASE_COLUMNS).repartition("symbol").dropDuplicates()
    return compute_metrics_op(base, read_eligibility(spark, tables_dir))


COMPUTE_METRICS_SQL = """
WITH base AS (
  SELECT DISTINCT date, symbol, sector, available_borrow_qty, total_lendable_qty, borrowed_qty, borrow_fee_bps,
         lending_rate_pct, collateral_requirement_pct, close_price, avg_daily_value, data_quality_note
  FROM borrow_metrics),
m AS (
  SELECT *,
    CASE WHEN total_lendable_qty <> 0 THEN 100.0::DOUBLE * borrowed_qty / total_lendable_qty END AS utilization_pct,
    available_borrow_qty * close_price AS available_borrow_value,
    borrowed_qty * close_price AS borrowed_value,
    CASE WHEN avg_daily_value <> 0 THEN (borrowed_qty * close_price) / avg_daily_value END AS days_to_cover_proxy,
    lending_rate_pct * 100.0::DOUBLE AS lending_rate_bps,
    borrow_fee_bps - lending_rate_pct * 100.0::DOUBLE AS intermediary_spread_bps,
    total_lendable_qty = 0 AND borrowed_qty > 0 AS util_inf,
    avg_daily_value = 0 AND borrowed_qty * close_price > 0 AS dtc_inf,
    lag(available_borrow_qty) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS prev_a,
    lag(borrow_fee_bps) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS prev_f
  FROM base),
c AS (
  SELECT *,
    100.0::DOUBLE * (CASE WHEN prev_a <> 0 THEN available_borrow_qty::DOUBLE / prev_a END - 1.0) AS daily_available_change_pct,
    borrow_fee_bps - prev_f AS daily_fee_change_bps,
    coalesce(utilization_pct >= 85, false) OR coalesce(util_inf, false) AS a,
    coalesce(borrow_fee_bps >= 300, false) AS b,
    coalesce(days_to_cover_proxy >= 2, false) OR coalesce(dtc_inf, false) AS cc
  FROM m)
SELECT date, symbol, sector,
  EXISTS (SELECT 1 FROM eligibility_list e WHERE e.list_name = 'H1-2026' AND e.symbol = c.symbol) AS short_eligible,
  available_borrow_qty, total_lendable_qty, borrowed_qty, utilization_pct, borrow_fee_bps, lending_rate_pct,
  lending_rate_bps, intermediary_spread_bps, days_to_cover_proxy, collateral_requirement_pct, close_price,
  avg_daily_value, available_borrow_value, borrowed_value, daily_available_change_pct, daily_fee_change_bps,
  (a::INT + b::INT + cc::INT) >= 2 AS hard_to_borrow_flag,
  coalesce(nullif(concat_ws('; ',
    CASE WHEN a THEN 'supply tight (util ' || CASE WHEN coalesce(util_inf, false) THEN 'inf' ELSE printf('%.0f', utilization_pct) END || '%)' END,
    CASE WHEN b THEN 'expensive (' || printf('%.0f', borrow_fee_bps) || ' bps)' END,
    CASE WHEN cc THEN 'crowded (DTC ' || CASE WHEN coalesce(dtc_inf, false) THEN 'inf' ELSE printf('%.1f', days_to_cover_proxy) END || ')' END,
    CASE WHEN coalesce(daily_available_change_pct <= -15, false) THEN 'availability dropping fast' END,
    CASE WHEN coalesce(daily_fee_change_bps >= 100, false) THEN 'fee spiking' END), ''), 'normal') AS hard_to_borrow_reason,
  data_quality_note
FROM c
"""


def fee_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, names whose fee is far outside their sector's fees (robust z-score of 3.5 or more)."""
    return serving.fee_outliers(read_facts(spark, tables_dir))


FEE_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT date, symbol, sector, borrow_fee_bps FROM borrow_metrics
           WHERE sector IS NOT NULL AND borrow_fee_bps IS NOT NULL),
m AS (SELECT date, sector, quantile_disc(borrow_fee_bps, 0.5) AS sector_median_fee FROM r GROUP BY date, sector),
d AS (SELECT r.*, m.sector_median_fee, abs(r.borrow_fee_bps - m.sector_median_fee) AS dev
      FROM r JOIN m USING (date, sector)),
mad AS (SELECT date, sector, quantile_disc(dev, 0.5) AS mad, avg(dev) AS mean_dev FROM d GROUP BY date, sector),
z AS (SELECT d.date, d.symbol, d.sector, d.borrow_fee_bps, d.sector_median_fee,
             CASE WHEN mad.mean_dev > 0 THEN (d.borrow_fee_bps - d.sector_median_fee)
               / (CASE WHEN mad.mad > 0 THEN 1.4826 * mad.mad ELSE 1.2533 * mad.mean_dev END) END AS robust_z
      FROM d JOIN mad USING (date, sector))
SELECT * FROM z WHERE abs(robust_z) >= 3.5
"""


def htb_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hard-to-borrow rows per symbol, with start, end, length and whether ongoing."""
    return quality.htb_streaks(read_facts(spark, tables_dir))


HTB_STREAKS_SQL = """
WITH r AS (SELECT DISTINCT date, symbol, coalesce(hard_to_borrow_flag, false) AS f FROM borrow_metrics
           WHERE symbol IS NOT NULL AND date IS NOT NULL),
i AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date NULLS FIRST)
                - row_number() OVER (PARTITION BY symbol, f ORDER BY date) AS island,
             max(date) OVER (PARTITION BY symbol) AS last_date FROM r)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, max(date) = max(last_date) AS ongoing
FROM i WHERE f GROUP BY symbol, island
"""
