"""Cleaning the raw feed into a daily panel with one row per (symbol, date).

Plan shape, chosen for a skewed feed (one symbol may carry a large share of all
records because the vendor restates it many times a day):

1. ``dedup_keep_first`` shuffles on ``(symbol, date)``, not on ``symbol``. A
   map-side partial top-1 (``WindowGroupLimit``) drops restatements before the
   shuffle, and after it every symbol has at most one row per date.
2. ``fill_fee_gaps`` shuffles the deduplicated rows once on ``symbol``. A
   symbol's clean history is bounded by its number of business days, so this
   window never holds a hot group.
3. Repair and relabel are row-wise projections fused into the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import nan_to_null, non_negative_or_zero
from lendscope.settings import DEFAULT_SETTINGS, Settings
from lendscope.sources.schemas import PANEL_COLUMNS

REPAIRED_NOTES = ("negative_qty", "missing_fee")
FILLED_COLUMNS = ("borrow_fee_bps", "lending_rate_pct")


def coerce_types(feed: DataFrame) -> DataFrame:
    """Missing fees and rates arrive as NULL or NaN; keep only NULL from here on."""
    return feed.withColumns({c: nan_to_null(c) for c in FILLED_COLUMNS})


def arrival_order(columns: list[str], keys: tuple[str, ...] = ("symbol", "date")) -> list[Column]:
    """First-arrived rows of a key first; the remaining columns only break exact ties."""
    tiebreak = [c for c in columns if c not in keys and c != "ingest_seq"]
    return [F.col("ingest_seq").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def dedup_keep_first(feed: DataFrame, keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """Keep the first-arrived record of each key, whatever its values or note.

    Arrival order is ``ingest_seq``; the remaining columns only break exact ties, so
    the result never depends on file order or partitioning. Keys are compared
    exactly as stored: case and trailing spaces make different keys.
    """
    w = Window.partitionBy(*keys).orderBy(*arrival_order(feed.columns, keys))
    return feed.withColumn("_arrival_rank", F.row_number().over(w)).where("_arrival_rank = 1").drop(
        "_arrival_rank"
    )


def filled_within_symbol(panel: DataFrame, columns: tuple[str, ...], versions: tuple[str, ...] = ()) -> DataFrame:
    """Each gap takes the symbol's nearest earlier value of that column, else its nearest later one."""
    by_date = Window.partitionBy("symbol", *versions).orderBy("date")
    upto_now = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return panel.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(upto_now), F.first(c, ignorenulls=True).over(whole)) for c in columns
    })


def fill_fee_gaps(panel: DataFrame, columns: tuple[str, ...] = FILLED_COLUMNS, versions: tuple[str, ...] = ()) -> DataFrame:
    """Fill missing fees and rates within each symbol, then drop rows still missing one.

    A gap takes the latest earlier non-null value of the same symbol (no limit on
    the gap), else the earliest later one. Each column is filled on its own and a
    value never crosses to another symbol, so a symbol that never has a fee drops out.
    """
    return filled_within_symbol(panel, columns, versions).dropna(subset=list(columns))


def repaired_available(total: Column | str = "total_lendable_qty", borrowed: Column | str = "borrowed_qty") -> Column:
    total = F.col(total) if isinstance(total, str) else total
    borrowed = F.col(borrowed) if isinstance(borrowed, str) else borrowed
    return non_negative_or_zero(total - borrowed)


def repair_quantities(df: DataFrame) -> DataFrame:
    """Set available to ``max(total - borrowed, 0)`` on every row; NULL operands give NULL.

    Borrowed above the pool keeps its value, so such a row ends with available 0
    and utilization above 100; the invariant checks report it.
    """
    return df.withColumn("available_borrow_qty", repaired_available())


def relabel_repaired(df: DataFrame) -> DataFrame:
    """Notes ``negative_qty`` and ``missing_fee`` become ``repaired``; others are kept exactly."""
    note = F.col("data_quality_note")
    return df.withColumn(
        "data_quality_note", F.when(note.isin(*REPAIRED_NOTES), F.lit("repaired")).otherwise(note)
    )


def clean_first_rows(first_rows: DataFrame, versions: tuple[str, ...] = ()) -> DataFrame:
    """Cleaning for rows already unique per (symbol, date): fill, drop, repair, relabel.

    Several versions of a panel can be cleaned together: ``versions`` names the columns that tell
    them apart, which are kept. They share a symbol's place, so this moves no more rows.
    """
    return (
        first_rows.select(*PANEL_COLUMNS, *versions)
        .transform(coerce_types)
        .transform(fill_fee_gaps, versions=versions)
        .transform(repair_quantities)
        .transform(relabel_repaired)
        .select(*PANEL_COLUMNS, *versions)
    )


def clean_feed(feed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw feed -> clean daily panel: dedup, fill, drop unfillable, repair, relabel.

    Accepts a raw feed (with ``received_at``) or a clean panel; running it on its own
    output changes nothing.
    """
    panel = feed.select(*PANEL_COLUMNS)
    return clean_first_rows(panel.transform(coerce_types).transform(dedup_keep_first))
