"""Jobs for the lending desk: locates, revenue, fee levels, forecasts and what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import nan_to_null
from lendscope.operators import fees, forecast, history, loans, quality, summaries
from lendscope.operators.cleaning import filled_within_symbol, repaired_available
from lendscope.operators.faults import number_in_order
from lendscope.operators.metrics import compute_metrics
from lendscope.operators.serving import snapshot
from lendscope.plans.daily_run import publish_fact_table
from lendscope.session import job_folder
from lendscope.settings import DEFAULT_SETTINGS, Settings
from lendscope.sources.schemas import FACT_BASE_COLUMNS, FACT_COLUMNS, FACT_SCHEMA
from lendscope.sources.tables import read_eligibility, read_facts, read_feed, read_table, read_universe

STOCK_COLUMNS = ("short_eligible", "available_borrow_qty", "close_price", "borrow_fee_bps", "hard_to_borrow_flag", "collateral_requirement_pct")


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stand in for short-sale requests: each asks for one name of the latest snapshot, dealt by order key."""
    inventory = snapshot(read_facts(spark, tables_dir), columns=STOCK_COLUMNS)
    numbered = number_in_order(inventory.select("symbol").distinct(), ["symbol"], "number").withColumn("number", F.col("number") - 1)
    n_symbols = inventory.select(F.count_distinct("symbol")).scalar()
    price = F.col("o_totalprice").cast("double")
    asked = F.when(price >= 100, F.when(~F.isnan(price), F.floor(price / 100))).cast("bigint")
    orders = read_table(spark, tables_dir, "orders").select(
        "o_orderkey", "o_custkey", F.coalesce(asked, F.lit(0)).alias("shares_requested"),
        F.expr("o_orderkey").alias("request_id")).withColumn("n_symbols", F.nullif(n_symbols, F.lit(0)))
    requests = orders.withColumn("number", F.pmod("o_orderkey", "n_symbols")).join(numbered, "number", "left")
    return loans.locate_shares(requests, inventory)


def locate_short_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which short-sale requests can be borrowed today, how many shares each gets and what a year of it costs."""
    return _located(spark, tables_dir).select(
        "o_orderkey", "symbol", "shares_requested", "shares_located", "status", "annual_cost", "hard_to_borrow_flag")


LOCATE_SHORT_ORDERS_SQL = """
WITH inventory AS (SELECT *, row_number() OVER (ORDER BY symbol) - 1 AS number, count(*) OVER () AS n
                   FROM (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics))),
asked AS (SELECT o_orderkey, CASE WHEN isnan(o_totalprice) OR o_totalprice IS NULL OR o_totalprice < 100 THEN 0
                                  ELSE CAST(floor(o_totalprice / 100) AS BIGINT) END AS shares_requested FROM orders),
served AS (SELECT a.*, i.*, coalesce(sum(shares_requested) OVER (PARTITION BY symbol ORDER BY o_orderkey
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
           FROM asked a JOIN inventory i ON a.o_orderkey % i.n = i.number),
located AS (SELECT *, CAST(CASE WHEN short_eligible THEN greatest(0, least(shares_requested, available_borrow_qty - earlier)) ELSE 0 END AS BIGINT)
                     AS shares_located FROM served)
SELECT o_orderkey, symbol, shares_requested, shares_located,
       CASE WHEN shares_requested = 0 THEN 'invalid' WHEN NOT short_eligible THEN 'ineligible' WHEN shares_located = shares_requested THEN 'located'
            WHEN shares_located > 0 THEN 'partial' ELSE 'unavailable' END AS status,
       shares_located * close_price * CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END / 10000 AS annual_cost, hard_to_borrow_flag
FROM located
"""


def borrower_collateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borrower, the collateral for the shares located today and how much hangs on a single name.

    Loans are added up per borrower and name first, so the borrower behind many loans is no heavy group.
    """
    c = F.col
    lent = _located(spark, tables_dir).where("shares_located > 0").withColumn("value", c("shares_located") * c("close_price"))
    names = lent.groupBy("o_custkey", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"), F.sum(c("value") * c("collateral_requirement_pct") / 100).alias("collateral"),
        F.sum(F.when(c("hard_to_borrow_flag"), c("value")).otherwise(0.0)).alias("htb_value"))
    top = F.min(F.struct(-c("value"), "symbol"))
    borrowers = names.groupBy("o_custkey").agg(
        F.sum("n").alias("n_loans"), F.count(F.lit(1)).alias("n_names"), F.sum("value").alias("loan_value"),
        F.sum("collateral").alias("collateral_required"), F.sum("htb_value").alias("htb_loan_value"), top.alias("top"), F.max("value").alias("top_value"))
    return borrowers.select(
        "o_custkey", "n_loans", "n_names", "loan_value", "collateral_required", "htb_loan_value", c("top.symbol").alias("top_symbol"),
        F.try_divide(100 * c("top_value"), c("loan_value")).alias("top_symbol_pct"))


BORROWER_COLLATERAL_SQL = """
WITH lent AS (SELECT o_custkey, l.symbol, shares_located * close_price AS value, collateral_requirement_pct AS pct, l.hard_to_borrow_flag AS htb
              FROM (""" + LOCATE_SHORT_ORDERS_SQL + """) l JOIN orders USING (o_orderkey)
              JOIN (SELECT DISTINCT * FROM borrow_metrics WHERE date = (SELECT max(date) FROM borrow_metrics)) i ON i.symbol = l.symbol
              WHERE shares_located > 0),
names AS (SELECT o_custkey, symbol, sum(value) AS v FROM lent GROUP BY ALL),
top AS (SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY v DESC, symbol) = 1)
SELECT l.o_custkey, count(*) AS n_loans, count(DISTINCT l.symbol) AS n_names, sum(value) AS loan_value, sum(value * pct / 100) AS collateral_required,
       sum(CASE WHEN htb THEN value ELSE 0 END) AS htb_loan_value, any_value(t.symbol) AS top_symbol,
       CASE WHEN sum(value) <> 0 THEN 100 * any_value(t.v) / sum(value) END AS top_symbol_pct
FROM lent l JOIN top t ON l.o_custkey IS NOT DISTINCT FROM t.o_custkey GROUP BY l.o_custkey
"""


def lending_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lending revenue per sector, split between lenders and the intermediary."""
    return loans.lending_revenue(read_facts(spark, tables_dir))


LENDING_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT date, symbol, sector, CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END AS fee, lending_rate_bps, borrowed_value
           FROM borrow_metrics),
f AS (SELECT * REPLACE (coalesce(last_value(fee IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date),
                                 first_value(fee IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
                        AS fee) FROM d),
l AS (SELECT *, borrowed_value * coalesce(lead(date) OVER (PARTITION BY symbol ORDER BY date) - date, 1) AS vd FROM f WHERE fee IS NOT NULL)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, sector, sum(vd * fee) / 3650000 AS borrower_cost, sum(vd * lending_rate_bps) / 3650000 AS lender_income,
       sum(vd * fee) / 3650000 - sum(vd * lending_rate_bps) / 3650000 AS intermediary_income, sum(vd) AS loan_value_days
FROM l GROUP BY ALL
"""


def borrow_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, names and fees by month, sector and flag, with every subtotal."""
    return loans.borrow_cube(read_facts(spark, tables_dir))


BORROW_CUBE_SQL = """
WITH d AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month, date, sector, hard_to_borrow_flag, symbol, borrowed_value,
                  CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END AS fee FROM borrow_metrics)
SELECT month, sector, hard_to_borrow_flag, grouping(month) = 1 AS month_total, grouping(sector) = 1 AS sector_total,
       grouping(hard_to_borrow_flag) = 1 AS flag_total, count(*) AS n_rows, count(DISTINCT symbol) AS n_names, sum(borrowed_value) AS borrowed_value,
       sum(borrowed_value * fee) / nullif(sum(CASE WHEN fee IS NOT NULL THEN borrowed_value END), 0) AS avg_fee_bps
FROM d GROUP BY CUBE (month, sector, hard_to_borrow_flag)
"""


def fee_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unsteady each name's fee was over the 30 days up to each row."""
    return fees.fee_volatility(read_facts(spark, tables_dir))


FEE_VOLATILITY_SQL = """
WITH d AS (SELECT DISTINCT date, symbol, CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END AS fee,
                  CASE WHEN isnan(daily_fee_change_bps) THEN NULL ELSE daily_fee_change_bps END AS change FROM borrow_metrics),
w AS (SELECT date, symbol, count(change) OVER r AS n_changes, stddev_samp(change) OVER r AS s, min(fee) OVER r AS fee_low_bps, max(fee) OVER r AS fee_high_bps
      FROM d WINDOW r AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))
SELECT date, symbol, n_changes, CASE WHEN n_changes >= 2 THEN CASE WHEN s < 0.000001 THEN 0 ELSE s END END AS fee_volatility_bps, fee_low_bps, fee_high_bps FROM w
"""


def fee_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of a steady fee per name, and the shifts between them."""
    return fees.fee_regimes(read_facts(spark, tables_dir))


def forecast_hard_to_borrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the last fifth of the dates, the chance that each name is hard to borrow on its next trading day."""
    return forecast.forecast_hard_to_borrow(read_facts(spark, tables_dir)).select("date", "symbol", "flag_now", "flag_next", "p_next")


def panel_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the desk knew about each name on the evening of every day."""
    return history.panel_as_known(read_feed(spark, tables_dir))


PANEL_AS_KNOWN_SQL = """
WITH f AS (SELECT * REPLACE (CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END AS borrow_fee_bps,
                             CASE WHEN isnan(lending_rate_pct) THEN NULL ELSE lending_rate_pct END AS lending_rate_pct),
                  CAST(timezone('UTC', received_at) AS DATE) AS known_on FROM lending_feed),
days AS (SELECT DISTINCT date AS as_of FROM lending_feed WHERE date IS NOT NULL),
known AS (SELECT * FROM days JOIN f ON f.known_on <= days.as_of QUALIFY row_number() OVER (PARTITION BY as_of, symbol, date ORDER BY ingest_seq) = 1),
filled AS (SELECT * REPLACE (last_value(borrow_fee_bps IGNORE NULLS) OVER w AS borrow_fee_bps, last_value(lending_rate_pct IGNORE NULLS) OVER w AS lending_rate_pct)
           FROM known WINDOW w AS (PARTITION BY as_of, symbol ORDER BY date))
SELECT as_of, symbol, date, sector, greatest(total_lendable_qty - borrowed_qty, 0) AS available_borrow_qty, total_lendable_qty, borrowed_qty,
       borrow_fee_bps, lending_rate_pct, CAST(as_of - date AS INTEGER) AS age_days
FROM (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY as_of, symbol ORDER BY date DESC) = 1)
WHERE borrow_fee_bps IS NOT NULL AND lending_rate_pct IS NOT NULL
"""

RESTATEMENT_BURSTS_SQL = """
WITH r AS (SELECT * FROM lending_feed QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) > 1),
g AS (SELECT *, CASE WHEN received_at - lag(received_at) OVER w <= INTERVAL 60 MINUTES THEN 0 ELSE 1 END AS starts FROM r
      WINDOW w AS (PARTITION BY symbol ORDER BY received_at, ingest_seq)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY received_at, ingest_seq) AS burst FROM g)
SELECT symbol, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_restatements, count(DISTINCT date) AS n_dates
FROM b GROUP BY symbol, burst HAVING count(*) >= 3
"""


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings in the feed that are on no list, and the listed symbol each probably means."""
    return history.symbol_variants(read_feed(spark, tables_dir), read_universe(spark, tables_dir))


SYMBOL_VARIANTS_SQL = """
WITH listed AS (SELECT DISTINCT s FROM (SELECT unnest(symbols) AS s FROM sector_universe) WHERE s IS NOT NULL),
u AS (SELECT symbol, count(*) AS n_rows FROM lending_feed WHERE symbol NOT IN (SELECT s FROM listed) GROUP BY symbol),
p AS (SELECT symbol, s, levenshtein(lower(trim(symbol)), lower(trim(s))) AS distance FROM u, listed),
b AS (SELECT symbol, distance, count(*) AS n, min(s) AS s FROM p WHERE distance <= 1 GROUP BY symbol, distance QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY distance) = 1)
SELECT symbol, CAST(distance AS INTEGER) AS distance, coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN s END AS probable_symbol, n_rows
FROM u LEFT JOIN b USING (symbol)
"""


def flag_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the hard-to-borrow rule, with present and other thresholds, warned of stress to come."""
    return quality.flag_rule_backtest(read_facts(spark, tables_dir))


FLAG_RULE_BACKTEST_SQL = """
WITH d AS (SELECT DISTINCT date, symbol, utilization_pct AS u, borrow_fee_bps AS f, days_to_cover_proxy AS c,
                  coalesce(daily_available_change_pct <= -15, false) OR coalesce(daily_fee_change_bps >= 100 AND NOT isnan(daily_fee_change_bps), false) AS stress
           FROM borrow_metrics),
j AS (SELECT *, bool_or(stress) OVER w AS stressed, count(*) OVER w AS n FROM d
      WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)),
r AS (SELECT * FROM (VALUES (80.0::DOUBLE), (85.0), (90.0)) a(mu), (VALUES (200.0::DOUBLE), (300.0), (400.0)) b(mf), (VALUES (1.0::DOUBLE), (2.0), (3.0)) c(mc)),
x AS (SELECT mu, mf, mc, stressed, CAST(coalesce(u >= mu AND NOT isnan(u), false) AS INT) + CAST(coalesce(f >= mf AND NOT isnan(f), false) AS INT)
                                   + CAST(coalesce(c >= mc AND NOT isnan(c), false) AS INT) >= 2 AS flagged FROM j, r WHERE n = 5)
SELECT mu AS min_utilization_pct, mf AS min_fee_bps, mc AS min_days_to_cover, count(*) AS n_rows, count(*) FILTER (stressed) AS n_stressed,
       count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (flagged AND stressed) AS n_hits,
       count(*) FILTER (flagged AND stressed) / nullif(count(*) FILTER (flagged), 0) AS precision,
       count(*) FILTER (flagged AND stressed) / nullif(count(*) FILTER (stressed), 0) AS recall
FROM x GROUP BY mu, mf, mc
"""


def stored_name_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged names and fee levels of the 30 days up to each date, from one stored summary per date."""
    folder = job_folder(spark, "stored_name_sketches", fresh=True)
    summaries.store_summaries(read_facts(spark, tables_dir), folder)
    return summaries.names_and_fees(summaries.read_summaries(spark, folder))


def repaired_facts(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Base columns of an inherited fact table with gaps and quantities repaired, and why a row is beyond repair.

    A missing sector, fee or rate takes the symbol's nearest earlier value, else the next later one.
    ``quarantine_reason`` is null for rows that can be published.
    """
    c = F.col
    gaps = ("sector", "borrow_fee_bps", "lending_rate_pct")
    rows = facts.select(*FACT_BASE_COLUMNS).dropDuplicates(["date", "symbol"])
    rows = rows.withColumns({name: nan_to_null(name) for name in gaps[1:]})
    changing = (*gaps, "available_borrow_qty")
    rows = rows.withColumn("_before", F.struct(*changing))
    rows = filled_within_symbol(rows, gaps).withColumn("available_borrow_qty", repaired_available())
    note = F.when(F.struct(*changing).eqNullSafe(c("_before")), c("data_quality_note")).otherwise("repaired")
    reason = (
        F.when(F.char_length("symbol") > settings.max_symbol_len, "symbol_too_long")
        .when(F.char_length("sector") > settings.max_sector_len, "sector_too_long")
        .when(c("sector").isNull(), "missing_sector")
        .when(c("borrow_fee_bps").isNull() | c("lending_rate_pct").isNull(), "missing_fee"))
    return rows.withColumns({"data_quality_note": note, "quarantine_reason": reason}).drop("_before")


def migrate_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the inherited fact table, publish what passes the checks and quarantine the rest with a reason."""
    folder = job_folder(spark, "migrate_fact_table", fresh=True)
    repaired_facts(read_facts(spark, tables_dir)).write.parquet(f"{folder}/repaired")
    rows = spark.read.parquet(f"{folder}/repaired")
    quarantined = rows.where("quarantine_reason is not null")
    quarantined.write.parquet(f"{folder}/quarantine")
    quarantined.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/quarantine_report")
    facts = compute_metrics(rows.where("quarantine_reason is null"), read_eligibility(spark, tables_dir))
    facts.write.parquet(f"{folder}/facts")  # the key checks and the publication read it
    publish_fact_table(spark, spark.read.schema(FACT_SCHEMA).parquet(f"{folder}/facts"), folder, "migrated_borrow_metrics")
    return spark.table("migrated_borrow_metrics").select(*FACT_COLUMNS)


def _migrated_sql() -> str:
    from lendscope.plans.facts import COMPUTE_METRICS_SQL

    def filled(column: str) -> str:
        frame = "PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND"
        return (f"coalesce(last_value({column} IGNORE NULLS) OVER ({frame} CURRENT ROW), "
                f"first_value({column} IGNORE NULLS) OVER ({frame} UNBOUNDED FOLLOWING)) AS {column}")

    repaired = f"""WITH once AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(borrow_fee_bps) THEN NULL ELSE borrow_fee_bps END AS borrow_fee_bps,
                                        CASE WHEN isnan(lending_rate_pct) THEN NULL ELSE lending_rate_pct END AS lending_rate_pct) FROM borrow_metrics),
new AS (SELECT * REPLACE ({filled("sector")}, {filled("borrow_fee_bps")}, {filled("lending_rate_pct")},
                          greatest(total_lendable_qty - borrowed_qty, 0) AS available_borrow_qty) FROM once),
migrated AS (SELECT new.* REPLACE (CASE WHEN new.sector IS DISTINCT FROM once.sector OR new.borrow_fee_bps IS DISTINCT FROM once.borrow_fee_bps
                                          OR new.lending_rate_pct IS DISTINCT FROM once.lending_rate_pct
                                          OR new.available_borrow_qty IS DISTINCT FROM once.available_borrow_qty
                                        THEN 'repaired' ELSE new.data_quality_note END AS data_quality_note)
             FROM new JOIN once USING (date, symbol)
             WHERE length(new.symbol) <= 16 AND length(new.sector) <= 64 AND new.borrow_fee_bps IS NOT NULL AND new.lending_rate_pct IS NOT NULL),
"""
    body = COMPUTE_METRICS_SQL.strip().replace("FROM borrow_metrics)", "FROM migrated)", 1)
    return repaired + body[len("WITH "):]


MIGRATE_FACT_TABLE_SQL = _migrated_sql()
