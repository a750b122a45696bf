"""Serving queries over the fact table: snapshots, lists, rankings, dashboard measures.

Every query here starts from a snapshot (one date) or aggregates per date, so a
date filter reaches the scan before any shuffle; on a table partitioned by
date, a snapshot reads one partition. Top-k picks use ``orderBy().limit()`` or
``row_number() <= k`` so Spark plans a bounded top-k, never a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import true_or_false
from lendscope.settings import DEFAULT_SETTINGS, Settings

HTB_LIST_COLUMNS = [
    "date", "symbol", "sector", "available_borrow_qty", "borrow_fee_bps", "utilization_pct",
    "days_to_cover_proxy", "daily_available_change_pct", "daily_fee_change_bps", "short_eligible",
    "hard_to_borrow_reason",
]


KEY = ("date", "symbol")


def distinct_rows(facts: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Identical repeated rows count once.

    Fact rows equal in (date, symbol) are copies of one another, so when only some
    columns are needed they are projected (with the key) before de-duplicating:
    the same rows result, but the shuffle carries a few columns instead of all 23.
    """
    if columns is None:
        return facts.dropDuplicates()
    keep = list(dict.fromkeys([*KEY, *columns]))
    return facts.select(*keep).dropDuplicates()


def latest_date(facts: DataFrame) -> Column:
    """The table-wide latest date as a scalar subquery (planned once, before the scan)."""
    return facts.select(F.max("date")).scalar()


def export_order(*keys: str) -> list[Column]:
    """Sort keys for an export, plus a seeded random tie-breaker.

    Rows equal in every key may come in any order; the tie-breaker lets the range
    partitioner split a key held by very many identical rows across tasks.
    """
    return [F.col(k).asc() for k in keys] + [F.rand(7)]


def snapshot(
    facts: DataFrame, on_date: dt.date | str | None = None, columns: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Rows of exactly one date (default: the latest), repeats removed; no fallback.

    With ``columns``, only those (and the key) are read and kept.
    """
    target = latest_date(facts) if on_date is None else F.lit(on_date).cast("date")
    return distinct_rows(facts.where(F.col("date") == target), columns)


MONITOR_COLUMNS = (
    "symbol", "sector", "utilization_pct", "borrow_fee_bps", "hard_to_borrow_flag", "short_eligible",
)
DETAIL_COLUMNS = (
    "symbol", "utilization_pct", "borrow_fee_bps", "days_to_cover_proxy", "collateral_requirement_pct",
    "hard_to_borrow_flag", "short_eligible", "hard_to_borrow_reason",
)
OVERVIEW_COLUMNS = (
    "symbol", "sector", "utilization_pct", "borrow_fee_bps", "days_to_cover_proxy", "hard_to_borrow_flag",
    "short_eligible",
)
MOVER_COLUMNS = (
    "sector", "hard_to_borrow_flag", "utilization_pct", "hard_to_borrow_reason", "daily_fee_change_bps",
    "daily_available_change_pct", "days_to_cover_proxy", "borrow_fee_bps",
)


def hard_to_borrow_list(snap: DataFrame) -> DataFrame:
    """Flagged names of a snapshot, tightest supply first; ineligible names are kept."""
    return (
        snap.where(F.col("hard_to_borrow_flag"))
        .select(*HTB_LIST_COLUMNS)
        .orderBy(F.col("utilization_pct").desc_nulls_last(), F.col("symbol").asc())
    )


def market_overview(snap: DataFrame) -> DataFrame:
    return snap.select(
        "symbol", "sector", "utilization_pct", "borrow_fee_bps", "days_to_cover_proxy",
        "hard_to_borrow_flag", "short_eligible",
    )


def stock_detail(snap: DataFrame, symbol: str | None = None) -> DataFrame:
    """One symbol's snapshot card (default: the snapshot's smallest symbol)."""
    cols = [
        "symbol", "utilization_pct", "borrow_fee_bps", "days_to_cover_proxy",
        "collateral_requirement_pct", "hard_to_borrow_flag", "short_eligible", "hard_to_borrow_reason",
    ]
    if symbol is None:
        return snap.select(*cols).orderBy(F.col("symbol").asc()).limit(1)
    return snap.where(F.col("symbol") == F.lit(symbol)).select(*cols)


def stock_history(facts: DataFrame, symbol: str) -> DataFrame:
    """One symbol's availability, fee, utilization and days to cover by date."""
    cols = ["available_borrow_qty", "borrow_fee_bps", "utilization_pct", "days_to_cover_proxy"]
    return (
        distinct_rows(facts.where(F.col("symbol") == F.lit(symbol)), cols)
        .select("date", *cols)
        .orderBy("date")
    )


def busiest_symbol(facts: DataFrame) -> DataFrame:
    """The symbol with the most dates, ties by symbol ascending (one row, column ``symbol``)."""
    per_symbol = facts.groupBy("symbol").agg(F.count_distinct("date").alias("_n_dates"))
    return per_symbol.where(F.col("symbol").isNotNull()).orderBy(
        F.col("_n_dates").desc(), F.col("symbol").asc()
    ).limit(1).select("symbol")


def watch_colour(flagged: Column, utilization: Column, fee: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Red when flagged, amber on a high utilization or fee, else green."""
    amber = true_or_false(utilization >= F.lit(settings.amber_util_pct)) | true_or_false(
        fee >= F.lit(settings.amber_fee_bps)
    )
    return F.when(true_or_false(flagged), F.lit("Red")).when(amber, F.lit("Amber")).otherwise(F.lit("Green"))


def htb_monitor(snap: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Snapshot names with a colour and a marker: actionable (eligible) or informational."""
    flag = F.col("hard_to_borrow_flag")
    marker = (
        F.when(true_or_false(flag) & true_or_false(F.col("short_eligible")), F.lit("actionable"))
        .when(true_or_false(flag), F.lit("informational"))
    )
    return snap.select(
        "symbol", "sector", "utilization_pct", "borrow_fee_bps", "hard_to_borrow_flag", "short_eligible",
        watch_colour(flag, F.col("utilization_pct"), F.col("borrow_fee_bps"), settings).alias("colour"),
        marker.alias("marker"),
    )


def htb_colour(facts: DataFrame, by: tuple[str, ...] = ("date", "sector"), settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Group colour: Red when every row is flagged, else Amber on high means, else Green."""
    rows = distinct_rows(facts, [*by, "hard_to_borrow_flag", "utilization_pct", "borrow_fee_bps"])
    grouped = rows.groupBy(*by).agg(
        F.bool_and(true_or_false(F.col("hard_to_borrow_flag"))).alias("_all_flagged"),
        F.avg("utilization_pct").alias("_u"),
        F.avg("borrow_fee_bps").alias("_f"),
    )
    amber = true_or_false(F.col("_u") >= F.lit(settings.amber_util_pct)) | true_or_false(
        F.col("_f") >= F.lit(settings.amber_fee_bps)
    )
    colour = F.when(F.col("_all_flagged"), F.lit("Red")).when(amber, F.lit("Amber")).otherwise(F.lit("Green"))
    return grouped.select(*by, colour.alias("colour"))


def market_kpis(facts: DataFrame, row_filter: Column | None = None, by: tuple[str, ...] = ("date",)) -> DataFrame:
    """KPI cards per group: total available value, mean fee, mean utilization, rows.

    Grouping by date by default, so balances are never added across days.
    """
    if row_filter is not None:
        facts = facts.where(row_filter)
    rows = distinct_rows(facts, [*by, "available_borrow_value", "borrow_fee_bps", "utilization_pct"])
    return rows.groupBy(*by).agg(
        F.sum("available_borrow_value").alias("total_available_value"),
        F.avg("borrow_fee_bps").alias("avg_fee_bps"),
        F.avg("utilization_pct").alias("avg_utilization"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def htb_trend(facts: DataFrame) -> DataFrame:
    """Flagged rows per date; a calm date gives 0."""
    return distinct_rows(facts, ["hard_to_borrow_flag"]).groupBy("date").agg(
        F.count_if(true_or_false(F.col("hard_to_borrow_flag"))).cast("bigint").alias("n_flagged")
    )


def _per_name_day(facts: DataFrame, settings: Settings) -> DataFrame:
    """One row per (date, symbol) holding whether it was flagged / declining that day."""
    return facts.groupBy("date", "symbol").agg(
        F.bool_or(true_or_false(F.col("hard_to_borrow_flag"))).alias("_flagged"),
        F.bool_or(true_or_false(F.col("daily_available_change_pct") <= F.lit(settings.avail_drop_pct))).alias(
            "_declining"
        ),
    )


def distinct_name_counts(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct names flagged and distinct names declining sharply, per date.

    Two grouped aggregations instead of two COUNT(DISTINCT): the first collapses
    each (date, symbol) with map-side partial aggregation, the second counts; every
    date with rows appears, with 0 when nothing qualifies.
    """
    named = F.col("symbol").isNotNull()
    return _per_name_day(facts, settings).groupBy("date").agg(
        F.count_if(F.col("_flagged") & named).cast("bigint").alias("n_htb_names"),
        F.count_if(F.col("_declining") & named).cast("bigint").alias("n_declining_names"),
    )


def approx_distinct_flagged_names(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct flagged names per date (0 on a calm date)."""
    flagged_symbol = F.when(true_or_false(F.col("hard_to_borrow_flag")), F.col("symbol"))
    return facts.groupBy("date").agg(
        F.approx_count_distinct(flagged_symbol, rsd).cast("bigint").alias("n_htb_names_est")
    )


def approx_fee_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile fee per (date, sector), exact count of fees."""
    rows = distinct_rows(facts, ["sector", "borrow_fee_bps"]).where(
        F.col("sector").isNotNull() & F.col("borrow_fee_bps").isNotNull()
    )
    q = F.percentile_approx("borrow_fee_bps", [0.5, 0.9], accuracy)
    return rows.groupBy("date", "sector").agg(q.alias("_q"), F.count("borrow_fee_bps").alias("n_fees")).select(
        "date", "sector",
        F.col("_q")[0].alias("p50_fee_bps"), F.col("_q")[1].alias("p90_fee_bps"), "n_fees",
    )


def snapshot_alert_counts(snap: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """On one snapshot: rows flagged and rows whose availability fell sharply."""
    return snap.groupBy("date").agg(
        F.count_if(true_or_false(F.col("hard_to_borrow_flag"))).cast("bigint").alias("n_flagged"),
        F.count_if(true_or_false(F.col("daily_available_change_pct") <= F.lit(settings.avail_drop_pct)))
        .cast("bigint")
        .alias("n_declining"),
    )


def _pick_order(value: str, descending: bool) -> list[Column]:
    v = F.col(value)
    return [v.desc_nulls_last() if descending else v.asc_nulls_last(), F.col("symbol").asc()]


def largest_fee_increase(snap: DataFrame) -> DataFrame:
    """The snapshot row with the greatest fee change (NULLs last, ties by symbol)."""
    return snap.orderBy(*_pick_order("daily_fee_change_bps", True)).limit(1).select(
        "symbol", "sector", "daily_fee_change_bps"
    )


def largest_availability_decline(snap: DataFrame) -> DataFrame:
    """The snapshot row with the lowest availability change; its value may be positive."""
    return snap.orderBy(*_pick_order("daily_available_change_pct", False)).limit(1).select(
        "symbol", "sector", "daily_available_change_pct"
    )


def top_htb_name(snap: DataFrame) -> DataFrame:
    """Flagged name with the highest utilization, or 'none flagged today' (no row if empty)."""
    key = F.when(
        true_or_false(F.col("hard_to_borrow_flag")),
        F.struct(F.col("utilization_pct").isNull(), -F.col("utilization_pct"), F.col("symbol")),
    )
    pick = F.min_by(F.struct("symbol", "sector", "utilization_pct", "hard_to_borrow_reason"), key)
    one = snap.agg(pick.alias("_t"), F.count(F.lit(1)).alias("_n")).where("_n > 0")
    t = F.col("_t")
    summary = F.when(
        t.isNull(), F.lit("none flagged today")
    ).otherwise(
        F.concat(
            t["symbol"], F.lit(" ("), F.coalesce(t["sector"], F.lit("n/a")), F.lit(") — "),
            F.coalesce(t["hard_to_borrow_reason"], F.lit("n/a")),
        )
    )
    return one.select(
        t["symbol"].alias("symbol"), t["sector"].alias("sector"), t["utilization_pct"].alias("utilization_pct"),
        t["hard_to_borrow_reason"].alias("hard_to_borrow_reason"), summary.alias("summary"),
    )


LEADERBOARD_METRICS = (
    ("utilization", "utilization_pct", True),
    ("fee_rise", "daily_fee_change_bps", True),
    ("availability_fall", "daily_available_change_pct", False),
    ("days_to_cover", "days_to_cover_proxy", True),
)


def leaderboards(snap: DataFrame, k: int = 5) -> DataFrame:
    """Four top-k rankings of a snapshot; NULL values are left out, ties by symbol."""
    stacked = snap.select(
        "symbol",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"),
                             (F.col(col) if desc else -F.col(col)).alias("_key"))
                    for name, col, desc in LEADERBOARD_METRICS
                ]
            )
        ).alias("_m"),
    ).select("symbol", "_m.metric", "_m.value", "_m._key").where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("_key").desc(), F.col("symbol").asc())
    return stacked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "metric", "rank", "symbol", "value"
    )


def fee_outliers(facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Names whose borrow fee sits far from their sector's fees that day (robust z-score).

    ``robust_z = (fee - median) / spread`` per (date, sector), with the exact lower median. The
    spread is 1.4826 times the median absolute deviation or, where over half of a sector's fees
    are equal and that is 0, 1.2533 times the mean absolute deviation; both estimate a standard
    deviation. Rows with ``|robust_z| >= threshold`` are returned.
    """
    c = F.col
    rows = distinct_rows(facts, ["sector", "borrow_fee_bps"]).where(
        c("sector").isNotNull() & c("borrow_fee_bps").isNotNull()
    )
    def lower_median(column: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")

    medians = rows.groupBy("date", "sector").agg(lower_median("borrow_fee_bps").alias("sector_median_fee"))
    deviations = rows.join(medians, ["date", "sector"]).withColumn(
        "_dev", F.abs(c("borrow_fee_bps") - c("sector_median_fee"))
    )
    spread = deviations.groupBy("date", "sector").agg(lower_median("_dev").alias("_mad"), F.avg("_dev").alias("_mean"))
    unit = F.when(c("_mad") > 0, F.lit(1.4826) * c("_mad")).otherwise(F.lit(1.2533) * c("_mean"))
    scored = deviations.join(spread, ["date", "sector"]).withColumn(
        "robust_z", F.try_divide(c("borrow_fee_bps") - c("sector_median_fee"), unit)
    )
    return scored.where(F.abs(c("robust_z")) >= F.lit(threshold)).select(
        "date", "symbol", "sector", "borrow_fee_bps", "sector_median_fee", "robust_z"
    )
