"""Sector pressure, trends, dimensions and slices over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import dimensions, sectors, serving
from lendscope.sources.tables import read_facts, read_universe


SCORE_INPUTS = sectors.SCORE_INPUTS


def _latest_scores(facts: DataFrame) -> DataFrame:
    return sectors.sector_pressure(serving.snapshot(facts, columns=SCORE_INPUTS))


def sector_pressure_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector on the latest snapshot: mean utilization, mean fee, flagged share."""
    return sectors.sector_inputs(serving.snapshot(read_facts(spark, tables_dir), columns=SCORE_INPUTS)).drop("date")


SECTOR_PRESSURE_INPUTS_SQL = """
SELECT sector, avg(utilization_pct) AS avg_utilization, avg(borrow_fee_bps) AS avg_fee_bps,
       avg(CASE WHEN hard_to_borrow_flag THEN 1.0 ELSE 0.0 END)::DOUBLE AS htb_ratio
FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))
WHERE sector IS NOT NULL GROUP BY sector
"""

_PRESSURE_BODY = """
agg AS (SELECT date, sector, avg(utilization_pct) AS avg_utilization, avg(borrow_fee_bps) AS avg_fee_bps,
               avg(CASE WHEN hard_to_borrow_flag THEN 1.0 ELSE 0.0 END)::DOUBLE AS htb_ratio
        FROM snap WHERE sector IS NOT NULL GROUP BY date, sector),
norm AS (SELECT *,
  CASE WHEN avg_utilization IS NULL OR max(avg_utilization) OVER w - min(avg_utilization) OVER w < 1e-12 THEN 0.0
       ELSE (avg_utilization - min(avg_utilization) OVER w) / (max(avg_utilization) OVER w - min(avg_utilization) OVER w) END AS n_util,
  CASE WHEN avg_fee_bps IS NULL OR max(avg_fee_bps) OVER w - min(avg_fee_bps) OVER w < 1e-12 THEN 0.0
       ELSE (avg_fee_bps - min(avg_fee_bps) OVER w) / (max(avg_fee_bps) OVER w - min(avg_fee_bps) OVER w) END AS n_fee,
  CASE WHEN htb_ratio IS NULL OR max(htb_ratio) OVER w - min(htb_ratio) OVER w < 1e-12 THEN 0.0
       ELSE (htb_ratio - min(htb_ratio) OVER w) / (max(htb_ratio) OVER w - min(htb_ratio) OVER w) END AS n_htb
  FROM agg WINDOW w AS (PARTITION BY date))
SELECT sector, avg_utilization, avg_fee_bps, htb_ratio, n_util::DOUBLE AS n_util, n_fee::DOUBLE AS n_fee,
       n_htb::DOUBLE AS n_htb,
       100.0::DOUBLE * ((1.0::DOUBLE / 3.0) * n_util + (1.0::DOUBLE / 3.0) * n_fee + (1.0::DOUBLE / 3.0) * n_htb)
         AS sector_pressure_score,
       date
FROM norm
"""


def sector_pressure(spark: SparkSession, tables_dir: str, on_date=None) -> DataFrame:
    """Sectors ranked by borrow pressure on one date (default: the latest), highest first."""
    facts = read_facts(spark, tables_dir)
    scores = sectors.sector_pressure(serving.snapshot(facts, on_date, columns=SCORE_INPUTS))
    return scores.orderBy(*sectors.score_order())


SECTOR_PRESSURE_SQL = (
    "WITH snap AS (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)),"
    + _PRESSURE_BODY
)


def sector_pressure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector pressure for every date, each date ranked on its own."""
    rows = serving.distinct_rows(
        read_facts(spark, tables_dir), ["sector", "utilization_pct", "borrow_fee_bps", "hard_to_borrow_flag"]
    )
    return sectors.sector_pressure(rows)


SECTOR_PRESSURE_HISTORY_SQL = "WITH snap AS (SELECT DISTINCT * FROM borrow_metrics)," + _PRESSURE_BODY


def top_sectors(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k sectors under the most borrow pressure on the latest date."""
    ranked = sectors.rank_sectors(_latest_scores(read_facts(spark, tables_dir)))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "sector", "sector_pressure_score")


TOP_SECTORS_SQL = (
    "WITH snap AS (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)),"
    + "scored AS (WITH " + _PRESSURE_BODY.strip() + ")"
    + """
SELECT CAST(rank AS INTEGER) AS rank, sector, sector_pressure_score FROM (
  SELECT sector, sector_pressure_score,
         row_number() OVER (ORDER BY round(sector_pressure_score, 9) DESC, sector) AS rank FROM scored)
WHERE rank <= 3
"""
)


def sector_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw mean utilization and fee per sector and date: the comparable trend."""
    rows = serving.distinct_rows(read_facts(spark, tables_dir), ["sector", "utilization_pct", "borrow_fee_bps"])
    return sectors.sector_trend(rows)


SECTOR_TREND_SQL = """
SELECT date, sector, avg(utilization_pct) AS avg_utilization, avg(borrow_fee_bps) AS avg_fee_bps, count(*) AS n_names
FROM (SELECT DISTINCT * FROM borrow_metrics) WHERE sector IS NOT NULL GROUP BY date, sector
"""


def sector_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct sector of the fact table."""
    return dimensions.sector_dim(read_facts(spark, tables_dir))


SECTOR_DIM_SQL = """
SELECT DISTINCT sector FROM borrow_metrics WHERE sector IS NOT NULL
"""


def universe_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sector universe flattened to (symbol, sector) rows."""
    return dimensions.universe_dim(read_universe(spark, tables_dir))


UNIVERSE_DIM_SQL = """
SELECT DISTINCT symbol, sector FROM (SELECT unnest(symbols) AS symbol, sector FROM sector_universe)
WHERE symbol IS NOT NULL
"""


def calendar_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last fact date, with fact rows per day."""
    return dimensions.calendar_dim(read_facts(spark, tables_dir))


CALENDAR_DIM_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM (
  SELECT unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY)) AS d
  FROM borrow_metrics HAVING min(date) IS NOT NULL))
SELECT d.date, CAST(isodow(d.date) AS INTEGER) AS iso_weekday,
       (SELECT count(*) FROM borrow_metrics b WHERE b.date = d.date) AS n_fact_rows
FROM days d
"""


def sector_slice(spark: SparkSession, tables_dir: str, sectors: list[str] | None = None) -> DataFrame:
    """Latest sector scores for chosen sectors (default: the two largest), never rescaled."""
    facts = read_facts(spark, tables_dir)
    rows = serving.distinct_rows(facts, ["sector"])
    return dimensions.sector_slice(_latest_scores(facts), rows, sectors)


SECTOR_SLICE_SQL = (
    "WITH snap AS (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)),"
    + "scored AS (WITH " + _PRESSURE_BODY.strip() + "),"
    + """
counts AS (SELECT sector, count(*) AS n_rows FROM (SELECT DISTINCT * FROM borrow_metrics)
           WHERE sector IS NOT NULL GROUP BY sector),
pick AS (SELECT sector FROM counts ORDER BY n_rows DESC, sector LIMIT 2)
SELECT s.sector, s.sector_pressure_score, c.n_rows
FROM scored s JOIN counts c ON s.sector = c.sector WHERE s.sector IN (SELECT sector FROM pick)
"""
)
