"""Dimensions (sectors, universe, calendar) and the business-day gap finder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def universe_dim(universe: DataFrame) -> DataFrame:
    """Sector lists flattened to distinct (symbol, sector) rows; NULL elements skipped."""
    return (
        universe.select(F.explode("symbols").alias("symbol"), "sector")
        .where(F.col("symbol").isNotNull())
        .distinct()
    )


def sector_dim(facts: DataFrame) -> DataFrame:
    """One row per distinct non-null sector, compared exactly."""
    return facts.select("sector").where(F.col("sector").isNotNull()).distinct()


def iso_weekday(date_col) -> F.Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(date_col) + F.lit(1)).cast("int")


def calendar_dim(facts: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last fact date, with fact rows per day.

    The day list is generated from one (min, max) row, so its size is the calendar
    span, not the table; it joins the per-date counts on ``date``.
    """
    span = facts.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).where(F.col("_lo").isNotNull())
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("date"))
    counts = facts.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    return days.join(counts, "date", "left").select(
        "date", iso_weekday(F.col("date")).alias("iso_weekday"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_fact_rows"),
    )


def business_day_gaps(feed: DataFrame) -> DataFrame:
    """(symbol, date) pairs of the Monday-Friday grid with no feed row.

    The grid runs from the feed's first to its last date for every symbol. Rather
    than materialising symbols x days, each symbol's observed dates are ordered
    and only the weekdays strictly between consecutive observations (and before
    the first / after the last, up to the feed's span) are generated, so the work
    is proportional to the feed plus the gaps found.
    """
    c = F.col
    observed = feed.select("symbol", "date").where(c("symbol").isNotNull() & c("date").isNotNull()).distinct()
    lo = feed.select(F.min("date")).scalar()
    hi = feed.select(F.max("date")).scalar()
    w = Window.partitionBy("symbol").orderBy("date")
    neighbours = observed.withColumns({"_prev": F.lag("date").over(w), "_next": F.lead("date").over(w)})
    before = F.struct(F.coalesce(F.date_add("_prev", 1), lo).alias("lo"), F.date_sub("date", 1).alias("hi"))
    after = F.struct(F.date_add("date", 1).alias("lo"), hi.alias("hi"))
    spans = neighbours.select(
        "symbol", F.explode(F.when(c("_next").isNull(), F.array(before, after)).otherwise(F.array(before))).alias("_span")
    ).where(c("_span.lo") <= c("_span.hi"))
    days = spans.select("symbol", F.explode(F.sequence("_span.lo", "_span.hi")).alias("date"))
    return days.where(F.weekday("date") < 5).select("symbol", "date")


def sector_slice(latest_scores: DataFrame, facts: DataFrame, sectors: list[str] | None = None) -> DataFrame:
    """Latest sector scores for chosen sectors (already scored across all sectors), with rows per sector.

    Default selection: the two largest sectors by fact rows, ties by name.
    """
    c = F.col
    counts = facts.where(c("sector").isNotNull()).groupBy("sector").agg(F.count(F.lit(1)).alias("n_rows"))
    if sectors is None:
        chosen = counts.orderBy(c("n_rows").desc(), c("sector").asc()).limit(2).select("sector")
    else:
        chosen = counts.sparkSession.createDataFrame([(s,) for s in sectors], "sector string")
    picked = latest_scores.join(chosen, "sector", "left_semi")
    return picked.join(counts, "sector", "left").select(
        "sector", "sector_pressure_score", F.coalesce(c("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )

