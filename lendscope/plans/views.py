"""The four SQL views the dashboard reads, generated from the settings.

Weights and the flat-range guard are written as double literals from the same
``Settings`` the DataFrame code uses, so the view and the direct computation
agree to the last bit and a weight exists in one place only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.settings import DEFAULT_SETTINGS, Settings

VIEW_NAMES = ("v_latest_snapshot", "v_sector_pressure_inputs", "v_sector_pressure", "v_hard_to_borrow")


def _double(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def serving_view_sql(table: str, settings: Settings = DEFAULT_SETTINGS, temporary: bool = False) -> dict[str, str]:
    """CREATE OR REPLACE statements for the four views over ``table``."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    w_util, w_fee, w_htb = (_double(w) for w in settings.sector_weights)
    eps = _double(settings.flat_range_eps)

    def scaled(x: str, name: str) -> str:
        lo, hi = f"MIN({x}) OVER ()", f"MAX({x}) OVER ()"
        return (
            f"CASE WHEN {x} IS NULL OR {hi} - {lo} < {eps} THEN CAST(0 AS DOUBLE) "
            f"ELSE ({x} - {lo}) / ({hi} - {lo}) END AS {name}"
        )

    return {
        "v_latest_snapshot": f"""
CREATE OR REPLACE {kind} v_latest_snapshot AS
SELECT DISTINCT * FROM {table} WHERE date = (SELECT MAX(date) FROM {table})""",
        "v_sector_pressure_inputs": f"""
CREATE OR REPLACE {kind} v_sector_pressure_inputs AS
SELECT sector,
       AVG(utilization_pct) AS avg_utilization,
       AVG(borrow_fee_bps) AS avg_fee_bps,
       AVG(CASE WHEN hard_to_borrow_flag THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS htb_ratio
FROM v_latest_snapshot WHERE sector IS NOT NULL
GROUP BY sector""",
        "v_sector_pressure": f"""
CREATE OR REPLACE {kind} v_sector_pressure AS
WITH norm AS (
  SELECT sector, avg_utilization, avg_fee_bps, htb_ratio,
         {scaled("avg_utilization", "n_util")},
         {scaled("avg_fee_bps", "n_fee")},
         {scaled("htb_ratio", "n_htb")}
  FROM v_sector_pressure_inputs)
SELECT sector, avg_utilization, avg_fee_bps, htb_ratio,
       CAST(100 AS DOUBLE) * ({w_util} * n_util + {w_fee} * n_fee + {w_htb} * n_htb) AS sector_pressure_score
FROM norm
ORDER BY ROUND(sector_pressure_score, 9) DESC, sector""",
        "v_hard_to_borrow": f"""
CREATE OR REPLACE {kind} v_hard_to_borrow AS
SELECT date, symbol, sector, available_borrow_qty, borrow_fee_bps, utilization_pct, days_to_cover_proxy,
       daily_available_change_pct, daily_fee_change_bps, short_eligible, hard_to_borrow_reason
FROM v_latest_snapshot
WHERE hard_to_borrow_flag
ORDER BY utilization_pct DESC NULLS LAST, symbol""",
    }


def create_serving_views(
    spark: SparkSession, table: str, settings: Settings = DEFAULT_SETTINGS, temporary: bool = False
) -> list[str]:
    """Create or replace the four views over ``table``; they resolve the table by name at query time.

    Persistent views replace any same-named temporary views of this session first,
    since a temporary view would otherwise shadow them.
    """
    if not temporary:
        for name in VIEW_NAMES:
            spark.catalog.dropTempView(name)
    for statement in serving_view_sql(table, settings, temporary).values():
        spark.sql(statement)
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession) -> DataFrame:
    """One row per serving view with its row count at the time of the query."""
    counts = None
    for name in VIEW_NAMES:
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
