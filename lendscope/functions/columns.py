"""Column-level building blocks.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from lendscope.settings import DEFAULT_SETTINGS, Settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means "missing" in the feed; store it as NULL so it never compares true."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Double division that gives NULL for a zero divisor or a NULL operand."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def non_negative_or_zero(c: Column) -> Column:
    """``c`` clipped below at 0; a NULL stays NULL (``greatest`` would turn it into 0)."""
    return F.when(c < 0, F.lit(0)).otherwise(c)


def true_or_false(predicate: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))


def fixed_text(value: Column, pattern: str, infinite: Column | None = None) -> Column:
    """Format a double with a decimal pattern, rounding half to even on the exact binary value.

    ``pattern`` is a decimal-format pattern such as ``'0'``, ``'0.0'`` or ``'+0;-0'``.
    Where ``infinite`` holds, the text is ``inf`` (a quotient whose divisor was zero).
    """
    text = F.call_function("format_number", value, F.lit(pattern))
    if infinite is not None:
        text = F.when(infinite, F.lit("inf")).otherwise(text)
    return text


def axis_predicates(
    utilization: Column,
    fee: Column,
    days_to_cover: Column,
    settings: Settings = DEFAULT_SETTINGS,
    util_infinite: Column | None = None,
    dtc_infinite: Column | None = None,
) -> tuple[Column, Column, Column]:
    """The three hard-to-borrow axes: supply, cost and crowding. NULL never fires.

    ``util_infinite`` / ``dtc_infinite`` mark rows whose ratio had a zero divisor and
    a positive numerator; such a ratio is infinitely large and fires its axis.
    """
    a = true_or_false(utilization >= F.lit(settings.util_threshold_pct))
    b = true_or_false(fee >= F.lit(settings.fee_threshold_bps))
    c = true_or_false(days_to_cover >= F.lit(settings.dtc_threshold_days))
    if util_infinite is not None:
        a = a | true_or_false(util_infinite)
    if dtc_infinite is not None:
        c = c | true_or_false(dtc_infinite)
    return a, b, c


def flag_from_axes(a: Column, b: Column, c: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """True when at least ``settings.axes_required`` axes fire; never NULL."""
    fired = a.cast("int") + b.cast("int") + c.cast("int")
    return fired >= F.lit(settings.axes_required)


def reason_text(
    a: Column,
    b: Column,
    c: Column,
    utilization: Column,
    fee: Column,
    days_to_cover: Column,
    avail_change: Column,
    fee_change: Column,
    settings: Settings = DEFAULT_SETTINGS,
    util_infinite: Column | None = None,
    dtc_infinite: Column | None = None,
) -> Column:
    """The reason text: the phrases that apply joined by ``'; '``, else ``'normal'``.

    Escalators (a sharp availability drop, a fee spike) add phrases but are
    independent of the flag, so a non-``normal`` reason does not imply a flag.
    """
    esc_drop = true_or_false(avail_change <= F.lit(settings.avail_drop_pct))
    esc_fee = true_or_false(fee_change >= F.lit(settings.fee_jump_bps))
    # The reason phrases, in the order they are joined: supply, cost, crowding, then the two escalators.
    phrases = F.concat_ws(
        "; ",
        F.when(a, F.concat(F.lit("supply tight (util "), fixed_text(utilization, "0", util_infinite), F.lit("%)"))),
        F.when(b, F.concat(F.lit("expensive ("), fixed_text(fee, "0"), F.lit(" bps)"))),
        F.when(c, F.concat(F.lit("crowded (DTC "), fixed_text(days_to_cover, "0.0", dtc_infinite), F.lit(")"))),
        F.when(esc_drop, F.lit("availability dropping fast")),
        F.when(esc_fee, F.lit("fee spiking")),
    )
    return F.when(phrases == F.lit(""), F.lit("normal")).otherwise(phrases)


def minmax_scaled(x: str, partition_by: list[str], eps: float) -> Column:
    """``(x - min) / (max - min)`` across the rows of each partition; 0 when flat or NULL."""
    w = Window.partitionBy(*partition_by)
    lo = F.min(x).over(w)
    span = F.max(x).over(w) - lo
    return (
        F.when(F.col(x).isNull() | span.isNull() | (span < F.lit(eps)), F.lit(0.0))
        .otherwise((F.col(x) - lo) / span)
        .cast("double")
    )


# Per-row lending metrics. Each is defined once here and used by every job.


def utilization(borrowed: Column | str = "borrowed_qty", total: Column | str = "total_lendable_qty") -> Column:
    """100 x borrowed / lendable pool, multiplying first; NULL for an empty pool."""
    return safe_div(F.lit(100.0) * _col(borrowed), _col(total))


def position_value(quantity: Column | str, price: Column | str = "close_price") -> Column:
    """Shares times close price (available or borrowed value)."""
    return _col(quantity).cast("double") * _col(price)


def days_to_cover(borrowed_value: Column | str = "borrowed_value", traded_value: Column | str = "avg_daily_value") -> Column:
    """Borrowed value over average daily traded value; NULL when nothing trades."""
    return safe_div(borrowed_value, traded_value)


def rate_in_bps(rate_pct: Column | str = "lending_rate_pct") -> Column:
    """A rate in percent expressed in basis points."""
    return _col(rate_pct) * F.lit(100.0)


def intermediary_spread(fee_bps: Column | str = "borrow_fee_bps", rate_bps: Column | str = "lending_rate_bps") -> Column:
    """Borrow fee minus the rate paid to the lender, in basis points."""
    return _col(fee_bps) - _col(rate_bps)


def percent_change(current: Column | str, previous: Column) -> Column:
    """100 x (current / previous - 1); NULL without a previous value or after a zero."""
    return F.lit(100.0) * (safe_div(current, previous) - F.lit(1.0))
