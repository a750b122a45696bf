"""Every job with a stated SQL result agrees with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from lendscope.plans import checks, daily_run, desk, facts, feed, sectors
from tests.helpers import assert_same_rows

PAIRS = {
    "dedup_keep_first": (feed.dedup_keep_first, feed.DEDUP_KEEP_FIRST_SQL),
    "fill_fee_gaps": (feed.fill_fee_gaps, feed.FILL_FEE_GAPS_SQL),
    "repair_quantities": (feed.repair_quantities, feed.REPAIR_QUANTITIES_SQL),
    "relabel_repaired": (feed.relabel_repaired, feed.RELABEL_REPAIRED_SQL),
    "clean_feed": (feed.clean_feed, feed.CLEAN_FEED_SQL),
    "quality_note_counts": (feed.quality_note_counts, feed.QUALITY_NOTE_COUNTS_SQL),
    "restatement_conflicts": (feed.restatement_conflicts, feed.RESTATEMENT_CONFLICTS_SQL),
    "late_arrivals": (feed.late_arrivals, feed.LATE_ARRIVALS_SQL),
    "business_day_gaps": (feed.business_day_gaps, feed.BUSINESS_DAY_GAPS_SQL),
    "ingest_feed_validated": (feed.ingest_feed_validated, feed.INGEST_FEED_VALIDATED_SQL),
    "latest_snapshot": (facts.latest_snapshot, facts.LATEST_SNAPSHOT_SQL),
    "snapshot_on_date": (facts.snapshot_on_date, facts.SNAPSHOT_ON_DATE_SQL),
    "hard_to_borrow_list": (facts.hard_to_borrow_list, facts.HARD_TO_BORROW_LIST_SQL),
    "market_overview": (facts.market_overview, facts.MARKET_OVERVIEW_SQL),
    "stock_detail": (facts.stock_detail, facts.STOCK_DETAIL_SQL),
    "stock_history": (facts.stock_history, facts.STOCK_HISTORY_SQL),
    "htb_monitor": (facts.htb_monitor, facts.HTB_MONITOR_SQL),
    "htb_colour": (facts.htb_colour, facts.HTB_COLOUR_SQL),
    "market_kpis": (facts.market_kpis, facts.MARKET_KPIS_SQL),
    "htb_trend": (facts.htb_trend, facts.HTB_TREND_SQL),
    "distinct_name_counts": (facts.distinct_name_counts, facts.DISTINCT_NAME_COUNTS_SQL),
    "snapshot_alert_counts": (facts.snapshot_alert_counts, facts.SNAPSHOT_ALERT_COUNTS_SQL),
    "largest_fee_increase": (facts.largest_fee_increase, facts.LARGEST_FEE_INCREASE_SQL),
    "largest_availability_decline": (facts.largest_availability_decline, facts.LARGEST_AVAILABILITY_DECLINE_SQL),
    "top_htb_name": (facts.top_htb_name, facts.TOP_HTB_NAME_SQL),
    "leaderboards": (facts.leaderboards, facts.LEADERBOARDS_SQL),
    "memo_facts": (facts.memo_facts, facts.MEMO_FACTS_SQL),
    "sort_panel": (facts.sort_panel, facts.SORT_PANEL_SQL),
    "first_observation": (facts.first_observation, facts.FIRST_OBSERVATION_SQL),
    "htb_flag_transitions": (facts.htb_flag_transitions, facts.HTB_FLAG_TRANSITIONS_SQL),
    "row_borrow_metrics": (facts.row_borrow_metrics, facts.ROW_BORROW_METRICS_SQL),
    "daily_changes": (facts.daily_changes, facts.DAILY_CHANGES_SQL),
    "htb_flag_reason": (facts.htb_flag_reason, facts.HTB_FLAG_REASON_SQL),
    "short_eligibility": (facts.short_eligibility, facts.SHORT_ELIGIBILITY_SQL),
    "period_eligibility": (facts.period_eligibility, facts.PERIOD_ELIGIBILITY_SQL),
    "compute_metrics": (facts.compute_metrics, facts.COMPUTE_METRICS_SQL),
    "sector_pressure_inputs": (sectors.sector_pressure_inputs, sectors.SECTOR_PRESSURE_INPUTS_SQL),
    "sector_pressure": (sectors.sector_pressure, sectors.SECTOR_PRESSURE_SQL),
    "sector_pressure_history": (sectors.sector_pressure_history, sectors.SECTOR_PRESSURE_HISTORY_SQL),
    "top_sectors": (sectors.top_sectors, sectors.TOP_SECTORS_SQL),
    "sector_trend": (sectors.sector_trend, sectors.SECTOR_TREND_SQL),
    "sector_dim": (sectors.sector_dim, sectors.SECTOR_DIM_SQL),
    "universe_dim": (sectors.universe_dim, sectors.UNIVERSE_DIM_SQL),
    "calendar_dim": (sectors.calendar_dim, sectors.CALENDAR_DIM_SQL),
    "sector_slice": (sectors.sector_slice, sectors.SECTOR_SLICE_SQL),
    "check_keys": (checks.check_keys, checks.CHECK_KEYS_SQL),
    "check_invariants": (checks.check_invariants, checks.CHECK_INVARIANTS_SQL),
    "check_axis_distinctness": (checks.check_axis_distinctness, checks.CHECK_AXIS_DISTINCTNESS_SQL),
    "axis_firing_rates": (checks.axis_firing_rates, checks.AXIS_FIRING_RATES_SQL),
    "htb_diagnostics": (checks.htb_diagnostics, checks.HTB_DIAGNOSTICS_SQL),
    "check_eligibility": (checks.check_eligibility, checks.CHECK_ELIGIBILITY_SQL),
    "axis_correlations": (checks.axis_correlations, checks.AXIS_CORRELATIONS_SQL),
    "check_sector_scores": (checks.check_sector_scores, checks.CHECK_SECTOR_SCORES_SQL),
    "daily_lending_run": (daily_run.daily_lending_run, daily_run.DAILY_LENDING_RUN_SQL),
    "universe_coverage": (checks.universe_coverage, checks.UNIVERSE_COVERAGE_SQL),
    "eligibility_changes": (checks.eligibility_changes, checks.ELIGIBILITY_CHANGES_SQL),
    "eligibility_change_impact": (checks.eligibility_change_impact, checks.ELIGIBILITY_CHANGE_IMPACT_SQL),
    "stage_row_counts": (daily_run.stage_row_counts, daily_run.STAGE_ROW_COUNTS_SQL),
    "export_outputs_csv": (daily_run.export_outputs_csv, daily_run.EXPORT_OUTPUTS_CSV_SQL),
    "publish_fact_table": (daily_run.publish_fact_table_job, checks.CHECK_KEYS_SQL),
    "publish_serving_views": (daily_run.publish_serving_views, daily_run.PUBLISH_SERVING_VIEWS_SQL),
    "reconcile_sector_scores": (daily_run.reconcile_sector_scores, daily_run.RECONCILE_SECTOR_SCORES_SQL),
    "fee_outliers": (facts.fee_outliers, facts.FEE_OUTLIERS_SQL),
    "htb_streaks": (facts.htb_streaks, facts.HTB_STREAKS_SQL),
    "flag_rule_backtest": (desk.flag_rule_backtest, desk.FLAG_RULE_BACKTEST_SQL),
    "locate_short_orders": (desk.locate_short_orders, desk.LOCATE_SHORT_ORDERS_SQL),
    "borrower_collateral": (desk.borrower_collateral, desk.BORROWER_COLLATERAL_SQL),
    "lending_revenue": (desk.lending_revenue, desk.LENDING_REVENUE_SQL),
    "borrow_cube": (desk.borrow_cube, desk.BORROW_CUBE_SQL),
    "fee_volatility": (desk.fee_volatility, desk.FEE_VOLATILITY_SQL),
    "panel_as_known": (desk.panel_as_known, desk.PANEL_AS_KNOWN_SQL),
    "symbol_variants": (desk.symbol_variants, desk.SYMBOL_VARIANTS_SQL),
    "migrate_fact_table": (desk.migrate_fact_table, desk.MIGRATE_FACT_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = PAIRS[name]
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, sql)
