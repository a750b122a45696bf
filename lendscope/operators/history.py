"""The feed as it came in: what was known when, and names that the vendor keeps restating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.cleaning import coerce_types, dedup_keep_first, repaired_available
from lendscope.operators.quality import utc_date


def panel_as_known(feed: DataFrame) -> DataFrame:
    """For every date of the feed, each symbol's newest clean row among those received by its evening.

    A symbol changes only on days when rows of it arrive. So its state is worked out once per such
    day, by running maxima, and then holds for all dates up to the next one. The newest row's missing
    fee or rate is the last earlier one known by then; without any, the symbol is absent.
    """
    c = F.col
    first = coerce_types(dedup_keep_first(feed)).where("date is not null and symbol is not null")
    first = first.withColumn("known_on", utc_date(c("received_at")))
    row = F.struct("date", "sector", repaired_available().alias("available_borrow_qty"), "total_lendable_qty", "borrowed_qty")

    def newest(column: str) -> F.Column:
        return F.max(F.when(c(column).isNotNull(), F.struct("date", column)))

    arrivals = first.groupBy("symbol", "known_on").agg(
        F.max_by(row, "date").alias("row"), newest("borrow_fee_bps").alias("fee"), newest("lending_rate_pct").alias("rate"))
    timeline = Window.partitionBy("symbol").orderBy("known_on")
    until_then = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = arrivals.select(
        "symbol", "known_on", F.lead("known_on").over(timeline).alias("until"), F.max_by("row", c("row.date")).over(until_then).alias("row"),
        F.max("fee").over(until_then).alias("fee"), F.max("rate").over(until_then).alias("rate"))
    # The dates of the feed, as many as the calendar has, in a single row.
    dates = feed.where("date is not null").select(F.array_sort(F.collect_set("date")).alias("dates"))
    states = states.where("fee is not null and rate is not null").crossJoin(F.broadcast(dates))
    holds = F.filter("dates", lambda d: (d >= c("known_on")) & (c("until").isNull() | (d < c("until"))))
    return states.withColumn("as_of", F.explode(holds)).select(
        "as_of", "symbol", "row.*", c("fee.borrow_fee_bps").alias("borrow_fee_bps"), c("rate.lending_rate_pct").alias("lending_rate_pct"),
        F.datediff("as_of", "row.date").alias("age_days"))


def restatement_pieces(feed: DataFrame, minutes: int = 60) -> DataFrame:
    """Restatements of a part of the feed, added up per symbol, date and stretch of ``minutes``.

    Two restatements in one stretch are never further apart than a burst allows, so nothing else is
    needed to find bursts, and a name restated all day long comes down to a few rows. The part's
    first row of each symbol and date stays apart, with its ``ingest_seq``: another part may hold an earlier one.
    """
    c = F.col
    firsts = feed.groupBy("symbol", "date").agg(F.min("ingest_seq").alias("ingest_seq"))
    rows = feed.select("symbol", "date", "received_at", "ingest_seq").join(
        firsts.select("ingest_seq", F.lit(True).alias("is_first")), "ingest_seq", "left")
    stretch = F.floor(F.unix_micros("received_at") / F.lit(minutes * 60_000_000))
    return rows.groupBy("symbol", "date", stretch.alias("stretch"), F.when(c("is_first"), c("ingest_seq")).alias("first_seq")).agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"), F.count(F.lit(1)).alias("n"))


def bursts_of(pieces: DataFrame, minutes: int = 60, at_least: int = 3) -> DataFrame:
    """Restatements of a symbol that follow each other within ``minutes``, where there are ``at_least`` so many."""
    c = F.col
    original = pieces.where("first_seq is not null").groupBy("symbol", "date").agg(F.min("first_seq").alias("first_seq"))
    restated = pieces.join(original.select("first_seq"), "first_seq", "left_anti")
    before = Window.partitionBy("symbol").orderBy("started_at", "ended_at", "date").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.unix_micros("started_at") - F.unix_micros(F.max("ended_at").over(before))
    starts = F.when(gap <= minutes * 60_000_000, 0).otherwise(1)
    upto = Window.partitionBy("symbol").orderBy("started_at", "ended_at", "date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = restated.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(upto))
    found = marked.groupBy("symbol", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n_restatements"),
        F.count_distinct("date").alias("n_dates"))
    return found.where(c("n_restatements") >= at_least).drop("burst")


def symbol_variants(feed: DataFrame, universe: DataFrame, max_distance: int = 1) -> DataFrame:
    """Spellings in the feed that no list holds, and the listed symbol that each probably means.

    Outer white space and case are ignored. Two texts at most ``max_distance`` edits apart become equal
    when so many characters, or fewer, are left out of both. Joining on these shortened texts finds all
    candidates without comparing every pair; the edit distance then decides.
    """
    c = F.col
    plain = F.lower(F.regexp_replace("symbol", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    listed = universe.select(F.explode("symbols").alias("symbol")).where("symbol is not null").distinct()
    unlisted = feed.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")).join(listed, "symbol", "left_anti")

    def shortened(rows: DataFrame) -> DataFrame:
        texts = F.array("plain")
        for _ in range(max_distance):
            texts = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.concat(F.array(t), F.when(F.char_length(t) > 0, F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
                lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.char_length(t))))).otherwise(F.array().cast("array<string>"))))))
        return rows.withColumn("plain", plain).withColumn("short", F.explode(texts))

    candidates = shortened(unlisted.select("symbol")).join(
        shortened(listed).select("short", c("symbol").alias("listed"), c("plain").alias("listed_plain")), "short")
    distance = F.levenshtein("plain", "listed_plain")
    near = candidates.select("symbol", "listed", distance.alias("distance")).where(c("distance") <= max_distance).distinct()
    nearest = near.groupBy("symbol", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("listed").alias("listed"))
    nearest = nearest.groupBy("symbol").agg(F.min(F.struct("distance", "n", "listed")).alias("best"))
    return unlisted.join(nearest, "symbol", "left").select(
        "symbol", "best.distance", F.coalesce("best.n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(c("best.n") == 1, c("best.listed")).alias("probable_symbol"), "n_rows")
