"""Declared schemas of the feed, the clean panel, the fact table and the dimensions.

Schemas are always declared, never inferred, so a file whose columns drift
fails loudly at read time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()

# Columns the feed and the clean panel share, in panel order.
PANEL_FIELDS = [
    T.StructField("ingest_seq", _L),
    T.StructField("date", T.DateType()),
    T.StructField("symbol", _S),
    T.StructField("sector", _S),
    T.StructField("available_borrow_qty", _L),
    T.StructField("total_lendable_qty", _L),
    T.StructField("borrowed_qty", _L),
    T.StructField("borrow_fee_bps", _D),
    T.StructField("lending_rate_pct", _D),
    T.StructField("collateral_requirement_pct", _D),
    T.StructField("close_price", _D),
    T.StructField("avg_daily_value", _D),
    T.StructField("data_quality_note", _S),
]

FEED_SCHEMA = T.StructType(
    PANEL_FIELDS[:1] + [T.StructField("received_at", T.TimestampType())] + PANEL_FIELDS[1:]
)
PANEL_SCHEMA = T.StructType(PANEL_FIELDS)
PANEL_COLUMNS = [f.name for f in PANEL_FIELDS]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", _S),
        T.StructField("sector", _S),
        T.StructField("short_eligible", _B),
        T.StructField("available_borrow_qty", _L),
        T.StructField("total_lendable_qty", _L),
        T.StructField("borrowed_qty", _L),
        T.StructField("utilization_pct", _D),
        T.StructField("borrow_fee_bps", _D),
        T.StructField("lending_rate_pct", _D),
        T.StructField("lending_rate_bps", _D),
        T.StructField("intermediary_spread_bps", _D),
        T.StructField("days_to_cover_proxy", _D),
        T.StructField("collateral_requirement_pct", _D),
        T.StructField("close_price", _D),
        T.StructField("avg_daily_value", _D),
        T.StructField("available_borrow_value", _D),
        T.StructField("borrowed_value", _D),
        T.StructField("daily_available_change_pct", _D),
        T.StructField("daily_fee_change_bps", _D),
        T.StructField("hard_to_borrow_flag", _B),
        T.StructField("hard_to_borrow_reason", _S),
        T.StructField("data_quality_note", _S),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Base columns of the fact table: what a clean panel carries into compute_metrics.
FACT_BASE_COLUMNS = [
    "date", "symbol", "sector", "available_borrow_qty", "total_lendable_qty", "borrowed_qty",
    "borrow_fee_bps", "lending_rate_pct", "collateral_requirement_pct", "close_price",
    "avg_daily_value", "data_quality_note",
]

UNIVERSE_SCHEMA = T.StructType(
    [T.StructField("sector", _S), T.StructField("symbols", T.ArrayType(_S))]
)

ELIGIBILITY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("list_name", _S),
    ]
)

SECTOR_PRESSURE_SCHEMA = T.StructType(
    [
        T.StructField("sector", _S),
        T.StructField("avg_utilization", _D),
        T.StructField("avg_fee_bps", _D),
        T.StructField("htb_ratio", _D),
        T.StructField("n_util", _D),
        T.StructField("n_fee", _D),
        T.StructField("n_htb", _D),
        T.StructField("sector_pressure_score", _D),
        T.StructField("date", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "lending_feed": FEED_SCHEMA,
    "borrow_metrics": FACT_SCHEMA,
    "sector_universe": UNIVERSE_SCHEMA,
    "eligibility_list": ELIGIBILITY_SCHEMA,
}
