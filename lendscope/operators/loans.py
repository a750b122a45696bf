"""Loans: which short-sale requests can be borrowed, and what loans earn."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import nan_to_null, true_or_false
from lendscope.operators.cleaning import fill_fee_gaps
from lendscope.operators.serving import distinct_rows

REQUEST_BLOCKS = 256


def locate_shares(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Give each request the shares that earlier ones left.

    ``requests`` holds ``request_id``, ``symbol`` and ``shares_requested``; of one symbol, the lowest
    id is served first. ``inventory`` has one row per symbol. A symbol's requests are split into
    blocks of ids, balanced over all requests: totals per block come first, then running totals
    inside each. So no task holds all requests of a symbol that everybody asks for.
    """
    c = F.col
    bounds = requests.select(F.percentile_approx(c("request_id").cast("double"), [k / REQUEST_BLOCKS for k in range(1, REQUEST_BLOCKS)])).first()[0]
    splits = [float("-inf"), *sorted(set(bounds or [0.0])), float("inf")]
    numbered = requests.withColumn("_id", c("request_id").cast("double"))
    numbered = Bucketizer(splits=splits, inputCol="_id", outputCol="_block", handleInvalid="keep").transform(numbered)
    before_block = Window.partitionBy("symbol").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy("symbol", "_block").agg(F.sum("shares_requested").alias("_asked"))
    totals = totals.select("symbol", "_block", F.coalesce(F.sum("_asked").over(before_block), F.lit(0)).alias("_earlier_blocks"))
    inside = Window.partitionBy("symbol", "_block").orderBy("request_id", "shares_requested").rowsBetween(Window.unboundedPreceding, -1)
    asked = numbered.withColumn("_earlier", F.coalesce(F.sum("shares_requested").over(inside), F.lit(0)))
    asked = asked.join(totals, ["symbol", "_block"])

    stock = inventory.select(
        "symbol", "close_price", "borrow_fee_bps", "hard_to_borrow_flag", "collateral_requirement_pct",
        true_or_false(c("short_eligible")).alias("_lends"), "available_borrow_qty")
    left = c("available_borrow_qty") - c("_earlier") - c("_earlier_blocks")
    located = F.when(c("_lends"), F.greatest(F.lit(0), F.least(c("shares_requested"), left))).otherwise(F.lit(0)).cast("bigint")
    status = (
        F.when(c("shares_requested") == 0, "invalid").when(~true_or_false(c("_lends")), "ineligible")
        .when(c("shares_located") == c("shares_requested"), "located").when(c("shares_located") > 0, "partial").otherwise("unavailable")
    )
    cost = c("shares_located") * c("close_price") * nan_to_null("borrow_fee_bps") / 10000
    return asked.join(stock, "symbol", "left").withColumn("shares_located", located).withColumns({"status": status, "annual_cost": cost})


def lending_revenue(facts: DataFrame, days_per_year: int = 365) -> DataFrame:
    """What borrowers paid, lenders earned and the intermediary kept, per month and sector.

    A row is a loan of ``borrowed_value`` that runs until the symbol's next row, or one day for its
    last, and counts in the month it starts. Missing fees take the symbol's nearest earlier one, else
    the next later; rows still without a fee are left out.
    """
    c = F.col
    rows = distinct_rows(facts, ["sector", "borrow_fee_bps", "lending_rate_bps", "borrowed_value"])
    rows = fill_fee_gaps(rows.withColumn("borrow_fee_bps", nan_to_null("borrow_fee_bps")), ("borrow_fee_bps",))
    until = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    value_days = c("borrowed_value") * F.coalesce(F.datediff(until, c("date")), F.lit(1))
    rows = rows.withColumns({"value_days": value_days, "month": F.trunc("date", "month")})
    per_year = F.lit(10000.0 * days_per_year)
    sums = rows.groupBy("month", "sector").agg(
        (F.sum(c("value_days") * c("borrow_fee_bps")) / per_year).alias("borrower_cost"),
        (F.sum(c("value_days") * c("lending_rate_bps")) / per_year).alias("lender_income"),
        F.sum("value_days").alias("loan_value_days"),
    )
    return sums.select(
        "month", "sector", "borrower_cost", "lender_income", (c("borrower_cost") - c("lender_income")).alias("intermediary_income"),
        "loan_value_days")


def borrow_cube(facts: DataFrame) -> DataFrame:
    """Loans, names and fees by month, sector and hard-to-borrow flag, with every subtotal.

    A total's column is null and its marker true; a missing sector is a group of its own. Rows are
    added up per symbol first, so the subtotals are made from few rows.
    """
    c, axes = F.col, ["month", "sector", "hard_to_borrow_flag"]
    rows = distinct_rows(facts, ["sector", "hard_to_borrow_flag", "borrowed_value", "borrow_fee_bps"])
    has_fee = nan_to_null("borrow_fee_bps").isNotNull()
    names = rows.groupBy(F.trunc("date", "month").alias("month"), "sector", "hard_to_borrow_flag", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum("borrowed_value").alias("value"),
        F.sum(F.when(has_fee, c("borrowed_value"))).alias("weight"),
        F.sum(F.when(has_fee, c("borrowed_value") * c("borrow_fee_bps"))).alias("weighted_fee"))
    totals = [F.grouping(a).cast("boolean").alias(m) for a, m in zip(axes, ("month_total", "sector_total", "flag_total"))]
    cube = names.cube(*axes).agg(
        *totals, F.sum("n").alias("n_rows"), F.count_distinct("symbol").alias("n_names"), F.sum("value").alias("borrowed_value"),
        F.try_divide(F.sum("weighted_fee"), F.sum("weight")).alias("avg_fee_bps"))
    return cube.where("n_rows > 0")  # an empty table has no groups, not even a grand total
