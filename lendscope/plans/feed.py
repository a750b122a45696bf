"""Cleaning and diagnostics over the raw feed ``lending_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators import cleaning, dimensions, faults, quality
from lendscope.session import job_folder
from lendscope.sources.schemas import FACT_BASE_COLUMNS, FEED_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA
from lendscope.sources.tables import read_facts, read_feed

_NAN_FREE_FEED = """
f AS (SELECT ingest_seq, date, symbol, sector, available_borrow_qty, total_lendable_qty, borrowed_qty,
             CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END AS borrow_fee_bps,
             CASE WHEN isnan(lending_rate_pct) THEN NULL ELSE lending_rate_pct END AS lending_rate_pct,
             collateral_requirement_pct, close_price, avg_daily_value, data_quality_note
      FROM lending_feed),
d AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1)
"""

_FILLED = """,
filled AS (
  SELECT ingest_seq, date, symbol, sector, available_borrow_qty, total_lendable_qty, borrowed_qty,
    coalesce(last_value(borrow_fee_bps IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(borrow_fee_bps IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS borrow_fee_bps,
    coalesce(last_value(lending_rate_pct IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(lending_rate_pct IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS lending_rate_pct,
    collateral_requirement_pct, close_price, avg_daily_value, data_quality_note
  FROM d)
"""


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-arrived record of each exact (symbol, date); later copies discarded."""
    return cleaning.dedup_keep_first(read_feed(spark, tables_dir).select(*PANEL_COLUMNS))


DEDUP_KEEP_FIRST_SQL = """
SELECT ingest_seq, date, symbol, sector, available_borrow_qty, total_lendable_qty, borrowed_qty, borrow_fee_bps,
       lending_rate_pct, collateral_requirement_pct, close_price, avg_daily_value, data_quality_note
FROM lending_feed QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1
"""


def fill_fee_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed with fee and rate gaps filled within each symbol."""
    deduped = cleaning.dedup_keep_first(read_feed(spark, tables_dir).select(*PANEL_COLUMNS))
    return cleaning.fill_fee_gaps(cleaning.coerce_types(deduped)).select(*PANEL_COLUMNS)


FILL_FEE_GAPS_SQL = (
    "WITH " + _NAN_FREE_FEED + _FILLED
    + "SELECT * FROM filled WHERE borrow_fee_bps IS NOT NULL AND lending_rate_pct IS NOT NULL"
)


def repair_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with available set to max(total - borrowed, 0) and whether it changed."""
    feed = read_feed(spark, tables_dir)
    new = cleaning.repaired_available()
    return feed.select(
        "ingest_seq", new.alias("available_borrow_qty"), "total_lendable_qty", "borrowed_qty",
        (~new.eqNullSafe(F.col("available_borrow_qty"))).alias("repaired"),
    )


REPAIR_QUANTITIES_SQL = """
SELECT ingest_seq,
  CASE WHEN total_lendable_qty - borrowed_qty < 0 THEN 0 ELSE total_lendable_qty - borrowed_qty END AS available_borrow_qty,
  total_lendable_qty, borrowed_qty,
  (CASE WHEN total_lendable_qty - borrowed_qty < 0 THEN 0 ELSE total_lendable_qty - borrowed_qty END)
    IS DISTINCT FROM available_borrow_qty AS repaired
FROM lending_feed
"""


def relabel_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's note with ``negative_qty`` and ``missing_fee`` relabelled ``repaired``."""
    return cleaning.relabel_repaired(read_feed(spark, tables_dir).select("ingest_seq", "data_quality_note"))


RELABEL_REPAIRED_SQL = """
SELECT ingest_seq, CASE WHEN data_quality_note IN ('negative_qty', 'missing_fee') THEN 'repaired'
                        ELSE data_quality_note END AS data_quality_note
FROM lending_feed
"""


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed to clean daily panel, written to the work folder and read back."""
    panel = cleaning.clean_feed(read_feed(spark, tables_dir))
    folder = job_folder(spark, "clean_feed")
    panel.write.mode("overwrite").parquet(f"{folder}/clean_panel")
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{folder}/clean_panel")


CLEAN_FEED_SQL = (
    "WITH " + _NAN_FREE_FEED + _FILLED
    + """
SELECT ingest_seq, date, symbol, sector,
  CASE WHEN total_lendable_qty - borrowed_qty < 0 THEN 0 ELSE total_lendable_qty - borrowed_qty END AS available_borrow_qty,
  total_lendable_qty, borrowed_qty, borrow_fee_bps, lending_rate_pct, collateral_requirement_pct, close_price,
  avg_daily_value,
  CASE WHEN data_quality_note IN ('negative_qty', 'missing_fee') THEN 'repaired' ELSE data_quality_note END AS data_quality_note
FROM filled WHERE borrow_fee_bps IS NOT NULL AND lending_rate_pct IS NOT NULL
"""
)


def quality_note_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per data-quality note in the raw feed and in the clean panel."""
    feed = read_feed(spark, tables_dir)
    return quality.quality_note_counts(feed, cleaning.clean_feed(feed))


QUALITY_NOTE_COUNTS_SQL = (
    "WITH " + _NAN_FREE_FEED + _FILLED
    + """,
clean AS (SELECT CASE WHEN data_quality_note IN ('negative_qty', 'missing_fee') THEN 'repaired' ELSE data_quality_note END AS data_quality_note
          FROM filled WHERE borrow_fee_bps IS NOT NULL AND lending_rate_pct IS NOT NULL)
SELECT 'raw' AS stage, data_quality_note, count(*) AS rows FROM lending_feed GROUP BY data_quality_note
UNION ALL
SELECT 'clean', data_quality_note, count(*) FROM clean GROUP BY data_quality_note
"""
)


def restatement_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once and how many versions disagree with the first."""
    return quality.restatement_conflicts(read_feed(spark, tables_dir))


RESTATEMENT_CONFLICTS_SQL = """
WITH r AS (
  SELECT *, first_value(available_borrow_qty) OVER w AS fa, first_value(total_lendable_qty) OVER w AS ft,
         first_value(borrowed_qty) OVER w AS fb, first_value(borrow_fee_bps) OVER w AS ff,
         first_value(lending_rate_pct) OVER w AS fr, row_number() OVER w AS rn
  FROM lending_feed WINDOW w AS (PARTITION BY symbol, date ORDER BY ingest_seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT symbol, date, count(*) AS n_rows,
  count(*) FILTER (WHERE rn > 1 AND (available_borrow_qty IS DISTINCT FROM fa OR total_lendable_qty IS DISTINCT FROM ft
        OR borrowed_qty IS DISTINCT FROM fb OR borrow_fee_bps IS DISTINCT FROM ff OR lending_rate_pct IS DISTINCT FROM fr)) AS n_differing,
  min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
  max(abs(CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END - CASE WHEN isnan(ff) THEN NULL ELSE ff END)) AS max_fee_gap_bps
FROM r GROUP BY symbol, date HAVING count(*) > 1
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: rows, rows that arrived after a later date's rows, largest delay in days."""
    return quality.late_arrivals(read_feed(spark, tables_dir))


LATE_ARRIVALS_SQL = """
WITH per AS (SELECT date, count(*) AS n_rows, min(ingest_seq) AS mn,
                    CAST(max(CAST(timezone('UTC', received_at) AS DATE) - date) AS INTEGER) AS max_delay_days
             FROM lending_feed GROUP BY date),
b AS (SELECT *, min(mn) OVER (ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min FROM per)
SELECT b.date, b.n_rows,
       (SELECT count(*) FROM lending_feed f WHERE f.date = b.date AND f.ingest_seq > b.later_min) AS n_late,
       b.max_delay_days
FROM b
"""


def business_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and weekday pairs of the feed's grid with no feed row."""
    return dimensions.business_day_gaps(read_feed(spark, tables_dir))


BUSINESS_DAY_GAPS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM (
  SELECT unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM lending_feed)
  WHERE isodow(CAST(d AS DATE)) <= 5),
syms AS (SELECT DISTINCT symbol FROM lending_feed WHERE symbol IS NOT NULL)
SELECT s.symbol, d.date FROM syms s, days d
WHERE NOT EXISTS (SELECT 1 FROM lending_feed f WHERE f.symbol = s.symbol AND f.date = d.date)
"""


def quarantine_reason(settings=None) -> F.Column:
    """The first failing validation check of a feed row, or NULL for a valid row."""
    from lendscope.settings import DEFAULT_SETTINGS

    s = settings or DEFAULT_SETTINGS
    c = F.col

    def blank(name: str) -> F.Column:
        return c(name).isNull() | (F.char_length(F.trim(c(name))) == 0)

    return (
        F.when(c("date").isNull() | blank("symbol") | blank("sector"), F.lit("missing_key"))
        .when(F.char_length("symbol") > s.max_symbol_len, F.lit("symbol_too_long"))
        .when(F.char_length("sector") > s.max_sector_len, F.lit("sector_too_long"))
        .when(F.weekday("date") >= 5, F.lit("not_business_day"))
        .when(c("symbol") != F.upper(F.trim(c("symbol"))), F.lit("bad_symbol_text"))
        .when(
            c("available_borrow_qty").isNull() | c("total_lendable_qty").isNull() | c("borrowed_qty").isNull()
            | (c("total_lendable_qty") < 0) | (c("borrowed_qty") < 0),
            F.lit("bad_quantity"),
        )
    )


def ingest_feed_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw feed: valid rows to a staging table, the rest to quarantine with a reason.

    Validation is a row-wise expression, so valid and quarantined rows are written
    from two filtered scans of the feed and every row is written exactly once. The
    per-reason counts are written beside them as the ingest report, and the
    returned rows (one per input row) are read back from what was written.
    """
    feed = read_feed(spark, tables_dir)
    folder = job_folder(spark, "ingest_feed_validated")
    marked = feed.withColumn("quarantine_reason", quarantine_reason())
    marked.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason").write.mode("overwrite").parquet(
        f"{folder}/staging"
    )
    marked.where(F.col("quarantine_reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine")
    staged = spark.read.schema(FEED_SCHEMA).parquet(f"{folder}/staging")
    quarantine_schema = T.StructType(FEED_SCHEMA.fields + [T.StructField("quarantine_reason", T.StringType())])
    quarantined = spark.read.schema(quarantine_schema).parquet(f"{folder}/quarantine")
    report = quarantined.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        staged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(None).cast("string").alias("quarantine_reason"), "rows")
    )
    report.write.mode("overwrite").parquet(f"{folder}/report")
    return staged.select("ingest_seq", "date", "symbol", "sector", F.lit(None).cast("string").alias("quarantine_reason")).unionByName(
        quarantined.select("ingest_seq", "date", "symbol", "sector", "quarantine_reason")
    )


INGEST_FEED_VALIDATED_SQL = """
SELECT ingest_seq, date, symbol, sector,
  CASE WHEN date IS NULL OR symbol IS NULL OR length(trim(symbol)) = 0 OR sector IS NULL OR length(trim(sector)) = 0 THEN 'missing_key'
       WHEN length(symbol) > 16 THEN 'symbol_too_long'
       WHEN length(sector) > 64 THEN 'sector_too_long'
       WHEN isodow(date) >= 6 THEN 'not_business_day'
       WHEN symbol <> upper(trim(symbol)) THEN 'bad_symbol_text'
       WHEN available_borrow_qty IS NULL OR total_lendable_qty IS NULL OR borrowed_qty IS NULL
            OR total_lendable_qty < 0 OR borrowed_qty < 0 THEN 'bad_quantity'
  END AS quarantine_reason
FROM lending_feed
"""


def inject_faults(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A dirty feed made from the fact table's base columns, for testing cleaning."""
    base = read_facts(spark, tables_dir).select(*FACT_BASE_COLUMNS).dropDuplicates()
    numbered = faults.number_in_order(base, ["symbol", "date"])
    return faults.inject_faults(numbered.select(*PANEL_COLUMNS), seed)
