"""A small stored summary per date, from which names and fees of any period can be told."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import nan_to_null
from lendscope.operators.serving import distinct_rows

NAME_BITS = 14  # of a sketch of names: 16 KB at most, estimates within 1% or so
FEE_ITEMS = 1000  # of a sketch of fees: ranks within 0.4% or so
SUMMARY_SCHEMA = "date date, written_at long, names binary, fees binary, n_fees long"


def store_summaries(facts: DataFrame, path: str) -> None:
    """Add the summary of every date in ``facts``; give whole dates. A date's newest summary counts.

    To renew dates that changed, pass only their rows: other dates stay as they are.
    """
    flagged = F.when(F.col("hard_to_borrow_flag"), F.col("symbol"))
    fee = nan_to_null("borrow_fee_bps")
    rows = distinct_rows(facts, ["hard_to_borrow_flag", "borrow_fee_bps"])
    summaries = rows.groupBy("date").agg(
        F.hll_sketch_agg(flagged, F.lit(NAME_BITS)).alias("names"), F.kll_sketch_agg_double(fee, F.lit(FEE_ITEMS)).alias("fees"),
        F.count(fee).alias("n_fees"))
    summaries.select("date", F.lit(time.time_ns()).alias("written_at"), "names", "fees", "n_fees").write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each date."""
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return rows.groupBy("date").agg(F.max_by(F.struct("names", "fees", "n_fees"), "written_at").alias("s")).select("date", "s.*")


def names_and_fees(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Flagged names (estimated), number of fees, median and 90th percentile fee of the ``days`` days up to each date."""
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add("date", k)))
    periods = summaries.select(ends.alias("period_end"), "names", "fees", "n_fees").join(
        summaries.select(F.col("date").alias("period_end")), "period_end", "left_semi")
    merged = periods.groupBy("period_end").agg(
        F.hll_union_agg("names").alias("names"), F.sum("n_fees").alias("n_fees"),
        F.kll_merge_agg_double(F.when(F.col("n_fees") > 0, F.col("fees"))).alias("fees"))

    def quantile(q: float) -> F.Column:
        return F.when(F.col("n_fees") > 0, F.kll_sketch_get_quantile_double("fees", F.lit(q)))

    return merged.select(
        "period_end", F.coalesce(F.hll_sketch_estimate("names"), F.lit(0)).cast("bigint").alias("n_htb_names_est"), "n_fees",
        quantile(0.5).alias("p50_fee_bps"), quantile(0.9).alias("p90_fee_bps"))
