"""Fault injection: make a dirty feed from a clean panel, for testing feed pipelines.

Selection depends only on a seed and the row's key (a 64-bit hash), so the same
arguments always give the same rows, on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.settings import DEFAULT_SETTINGS, Settings
from lendscope.sources.schemas import PANEL_COLUMNS

_UNIT = 1 << 40


def key_uniform(seed: int, salt: str, *keys: str) -> Column:
    """A deterministic pseudo-uniform number in [0, 1) from the seed, a salt and the key columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def number_in_order(df: DataFrame, order: list[str], column: str = "ingest_seq", partitions: int | None = None) -> DataFrame:
    """Add consecutive numbers 1..n following ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted on ``order``; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (partition id in the upper
    bits), and a running total over one count per partition gives the offsets.
    The tagged rows are checkpointed (to the session's checkpoint folder) so the
    counts and the rows come from one materialisation, whatever order the input
    arrives in.
    """
    # Without a given number, adaptive execution sizes the ranges by the data.
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranges.sortWithinPartitions(*order)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(column, F.col("_offset") + local + F.lit(1))
        .drop("_pid", "_mono", "_offset")
    )


def inject_faults(panel: DataFrame, seed: int = 42, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Blank fees, negate quantities and append late copies at the configured rates.

    In order: a fraction gets fee and rate NULL (``missing_fee``); a fraction gets
    available set to ``-abs(available)`` (``negative_qty``); a fraction is copied with
    note ``duplicate`` and a new ``ingest_seq`` above every original one. A later
    note overwrites an earlier one. ``panel`` needs ``ingest_seq`` and one row per key.
    """
    missing_rate, negative_rate, duplicate_rate = settings.fault_rates
    c = F.col
    missing = key_uniform(seed, "missing_fee", "symbol", "date") < F.lit(missing_rate)
    negative = key_uniform(seed, "negative_qty", "symbol", "date") < F.lit(negative_rate)
    duplicate = key_uniform(seed, "duplicate", "symbol", "date") < F.lit(duplicate_rate)
    dirty = (
        panel.withColumns(
            {
                "borrow_fee_bps": F.when(missing, F.lit(None).cast("double")).otherwise(c("borrow_fee_bps")),
                "lending_rate_pct": F.when(missing, F.lit(None).cast("double")).otherwise(c("lending_rate_pct")),
                "data_quality_note": F.when(missing, F.lit("missing_fee")).otherwise(c("data_quality_note")),
            }
        )
        .withColumns(
            {
                "available_borrow_qty": F.when(negative, -F.abs(c("available_borrow_qty"))).otherwise(
                    c("available_borrow_qty")
                ),
                "data_quality_note": F.when(negative, F.lit("negative_qty")).otherwise(c("data_quality_note")),
            }
        )
        .select(*PANEL_COLUMNS)
    )
    top = panel.select(F.max("ingest_seq")).scalar()
    copies = dirty.where(duplicate).withColumns(
        {"ingest_seq": top + c("ingest_seq"), "data_quality_note": F.lit("duplicate")}
    )
    return dirty.unionByName(copies)
