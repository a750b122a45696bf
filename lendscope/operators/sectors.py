"""Sector borrow pressure: per-sector means on a date, min-max scaled across sectors.

Scores rank sectors within one date and are not comparable across dates; the
raw per-sector means (``sector_trend``) are the series to chart over time.
Aggregation happens before any window, so the only unpartitioned-by-symbol work
is over one row per (date, sector).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import minmax_scaled
from lendscope.settings import DEFAULT_SETTINGS, Settings

# Fact columns the sector scores read.
SCORE_INPUTS = ("sector", "utilization_pct", "borrow_fee_bps", "hard_to_borrow_flag")

PRESSURE_COLUMNS = [
    "sector", "avg_utilization", "avg_fee_bps", "htb_ratio",
    "n_util", "n_fee", "n_htb", "sector_pressure_score", "date",
]


def sector_inputs(facts: DataFrame, by: tuple[str, ...] = ("date", "sector")) -> DataFrame:
    """Mean utilization, mean fee (non-null values) and flagged share per group.

    Rows with a NULL sector form no group; names are compared exactly.
    """
    return (
        facts.where(F.col("sector").isNotNull())
        .groupBy(*by)
        .agg(
            F.avg("utilization_pct").alias("avg_utilization"),
            F.avg("borrow_fee_bps").alias("avg_fee_bps"),
            F.avg(F.col("hard_to_borrow_flag").cast("double")).alias("htb_ratio"),
        )
    )


def sector_pressure_scores(inputs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Scale each input across the sectors of its date and take the weighted 0-100 score."""
    w_util, w_fee, w_htb = settings.sector_weights
    eps = settings.flat_range_eps
    scaled = inputs.withColumns(
        {
            "n_util": minmax_scaled("avg_utilization", ["date"], eps),
            "n_fee": minmax_scaled("avg_fee_bps", ["date"], eps),
            "n_htb": minmax_scaled("htb_ratio", ["date"], eps),
        }
    )
    score = F.lit(100.0) * (
        F.lit(w_util) * F.col("n_util") + F.lit(w_fee) * F.col("n_fee") + F.lit(w_htb) * F.col("n_htb")
    )
    return scaled.withColumn("sector_pressure_score", score).select(*PRESSURE_COLUMNS)


def sector_pressure(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Sector pressure for every date present in ``facts`` (filter first for one date)."""
    return sector_pressure_scores(sector_inputs(facts), settings)


def score_order() -> list:
    """Highest score first, ties by sector ascending.

    Scores are compared rounded to 9 decimals, so sectors whose scores differ only
    by floating-point noise (a different summation order) count as tied.
    """
    return [F.round("sector_pressure_score", 9).desc_nulls_last(), F.col("sector").asc()]


def rank_sectors(scores: DataFrame) -> DataFrame:
    """Add ``rank`` within each date in ``score_order``."""
    w = Window.partitionBy("date").orderBy(*score_order())
    return scores.withColumn("rank", F.row_number().over(w))


def sector_trend(facts: DataFrame) -> DataFrame:
    """Raw mean utilization and fee per (date, sector), with the number of rows."""
    return (
        facts.where(F.col("sector").isNotNull())
        .groupBy("date", "sector")
        .agg(
            F.avg("utilization_pct").alias("avg_utilization"),
            F.avg("borrow_fee_bps").alias("avg_fee_bps"),
            F.count(F.lit(1)).alias("n_names"),
        )
    )
