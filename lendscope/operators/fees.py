"""How borrow fees move: volatility over the last days, and lasting shifts."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import nan_to_null
from lendscope.operators.serving import distinct_rows


def fee_volatility(facts: DataFrame, days: int = 30) -> DataFrame:
    """Spread of each name's daily fee changes over the ``days`` calendar days up to each row.

    Missing days are not filled. The sample standard deviation needs two changes; below 0.000001
    it counts as 0. The lowest and highest fee come from the same window.
    """
    rows = distinct_rows(facts, ["borrow_fee_bps", "daily_fee_change_bps"])
    recent = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    change, fee = nan_to_null("daily_fee_change_bps"), nan_to_null("borrow_fee_bps")
    spread = F.stddev_samp(change).over(recent)
    n = F.count(change).over(recent)
    return rows.select(
        "date", "symbol", n.alias("n_changes"), F.when(n >= 2, F.when(spread < 1e-6, 0.0).otherwise(spread)).alias("fee_volatility_bps"),
        F.min(fee).over(recent).alias("fee_low_bps"), F.max(fee).over(recent).alias("fee_high_bps"))


def level_periods(fees: list[int], cost_per_period: int) -> list[tuple[int, int]]:
    """Starts and levels of the periods that divide ``fees`` at the lowest cost.

    The cost is the distance of all fees from their period's lower median, plus a fixed cost for
    each period after the first. Of equal costs the fewest periods win, then the earliest last start.
    A start is given up as soon as a further period would be cheaper, whatever comes later.
    """
    best: list[tuple[int, int, int]] = [(-cost_per_period, 0, -1)] + [None] * len(fees)  # cost, periods, start of the last
    for start in range(len(fees)):
        base, periods, _ = best[start]
        ordered: list[int] = []
        cost = base + cost_per_period
        for end in range(start, len(fees)):
            fee, n = fees[end], len(ordered)
            if n:
                low, high = ordered[(n - 1) // 2], ordered[n // 2]
                cost += max(low - fee, fee - high, 0)
            insort(ordered, fee)
            known = best[end + 1]
            if known is None or (cost, periods + 1) < known[:2]:
                best[end + 1] = (cost, periods + 1, start)
            elif cost - cost_per_period > known[0]:
                break
    found, end = [], len(fees)
    while end:
        start = best[end][2]
        found.append((start, sorted(fees[start:end])[(end - start - 1) // 2]))
        end = start
    return found[::-1]


def fee_regimes(facts: DataFrame, cost_per_shift_bps: float = 1000.0) -> DataFrame:
    """Periods of a steady borrow fee per symbol, with each one's level and its shift from the last.

    A shift must explain fees better than a single level by ``cost_per_shift_bps`` in all, so one-day
    spikes start no period. Costs are exact, in tenths of a basis point. Rows without a fee are left
    out; a symbol's rows, one a date, are handled together.
    """
    fee = nan_to_null("borrow_fee_bps")
    rows = distinct_rows(facts, ["borrow_fee_bps"]).where(fee.isNotNull())
    rows = rows.select("symbol", "date", F.floor(F.col("borrow_fee_bps").cast("decimal(28,10)") * 10 + 0.5).cast("bigint").alias("tenths"))
    cost = round(cost_per_shift_bps * 10)

    def divide(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("date")
        dates = history["date"].tolist()
        periods = level_periods(history["tenths"].tolist(), cost)
        ends = [start for start, _ in periods[1:]] + [len(dates)]
        levels = [level / 10 for _, level in periods]
        shifts = [None] + [(b - a) / 10 for (_, a), (_, b) in zip(periods, periods[1:])]
        return pd.DataFrame({
            "symbol": history["symbol"].iloc[0], "start_date": [dates[s] for s, _ in periods], "end_date": [dates[e - 1] for e in ends],
            "n_rows": [e - s for (s, _), e in zip(periods, ends)], "level_bps": levels, "shift_bps": pd.Series(shifts, dtype="float64")})

    schema = "symbol string, start_date date, end_date date, n_rows long, level_bps double, shift_bps double"
    found = rows.groupBy("symbol").applyInPandas(divide, schema)
    return found.withColumn("shift_bps", nan_to_null("shift_bps"))
