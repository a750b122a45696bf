"""Data-quality checks and diagnostics, each returning small long-form DataFrames.

Checks are single aggregations with map-side partial aggregation, so they scan
the table once and shuffle only partial results; each returns ``(check,
violations)`` rows that a publishing job can gate on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import axis_predicates, flag_from_axes, nan_to_null, true_or_false
from lendscope.operators.serving import distinct_rows
from lendscope.settings import DEFAULT_SETTINGS, Settings

AXIS_COLUMNS = ("utilization_pct", "borrow_fee_bps", "days_to_cover_proxy")
AXIS_PAIRS = (
    ("utilization_pct", "borrow_fee_bps"),
    ("utilization_pct", "days_to_cover_proxy"),
    ("borrow_fee_bps", "days_to_cover_proxy"),
)


def long_form(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """One row per named column of a one-row frame: (name, value)."""
    return wide.unpivot([], names, name_col, value_col)


def violation_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Count rows failing each predicate; a NULL predicate counts as a failure."""
    wide = df.agg(
        *[F.count_if(~true_or_false(pred)).cast("bigint").alias(name) for name, pred in checks.items()]
    )
    return long_form(wide, list(checks), "check", "violations")


def check_keys(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Key rules of the published table, on every stored row.

    One grouped aggregation on ``(date, symbol)``: per key the row count and the
    per-row rule failures, then a global sum. Map-side partial aggregation keeps
    the shuffle to one row per key and map task.
    """
    c = F.col
    per_key = facts.groupBy("date", "symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(c("sector").isNull()).alias("_null_sector"),
        F.count_if(F.char_length("symbol") > settings.max_symbol_len).alias("_long_symbol"),
        F.count_if(F.char_length("sector") > settings.max_sector_len).alias("_long_sector"),
    )
    both = c("date").isNotNull() & c("symbol").isNotNull()
    wide = per_key.agg(
        F.coalesce(F.sum(F.when(both, c("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_key"),
        F.coalesce(F.sum(F.when(c("date").isNull(), c("_n"))), F.lit(0)).cast("bigint").alias("null_date"),
        F.coalesce(F.sum(F.when(c("symbol").isNull(), c("_n"))), F.lit(0)).cast("bigint").alias("null_symbol"),
        F.coalesce(F.sum("_null_sector"), F.lit(0)).cast("bigint").alias("null_sector"),
        F.coalesce(F.sum("_long_symbol"), F.lit(0)).cast("bigint").alias("symbol_too_long"),
        F.coalesce(F.sum("_long_sector"), F.lit(0)).cast("bigint").alias("sector_too_long"),
    )
    names = ["duplicate_key", "null_date", "null_symbol", "null_sector", "symbol_too_long", "sector_too_long"]
    return long_form(wide, names, "check", "violations")


def check_invariants(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows breaking the fact table's invariants, on every stored row."""
    c = F.col
    a, b, x = axis_predicates(c("utilization_pct"), c("borrow_fee_bps"), c("days_to_cover_proxy"), settings)
    row_checks = violation_counts(
        facts,
        {
            "pool_identity": c("available_borrow_qty") + c("borrowed_qty") == c("total_lendable_qty"),
            "utilization_range": c("utilization_pct").between(0.0, 100.0),
            "non_negative_qty": (c("available_borrow_qty") >= 0) & (c("borrowed_qty") >= 0),
            "days_to_cover_non_negative": c("days_to_cover_proxy") >= 0.0,
            "spread_non_negative": c("intermediary_spread_bps") >= -1e-6,
            "flag_rule": c("hard_to_borrow_flag") == flag_from_axes(a, b, x, settings),
        },
    )
    # First rows per symbol: counted per (symbol, date), then the earliest date's count kept.
    per_day = facts.groupBy("symbol", "date").agg(
        F.count_if(c("daily_available_change_pct").isNotNull()).alias("_present")
    )
    first_rows = per_day.where(c("date").isNotNull()).groupBy("symbol").agg(F.min_by("_present", "date").alias("_p"))
    first_check = first_rows.agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("first_change_missing"))
    return row_checks.unionByName(long_form(first_check, ["first_change_missing"], "check", "violations"))


def _pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; NULL when undefined."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    defined = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(defined, sxy / F.sqrt(sxx * syy))


def _self_correlation(x: str) -> Column:
    return F.when((F.regr_count(x, x) >= 2) & (F.regr_sxx(x, x) > 0), F.lit(1.0))


def axis_correlations(facts: DataFrame) -> DataFrame:
    """3x3 Pearson matrix of utilization, fee and days to cover, as (x, y, r) rows."""
    rows = distinct_rows(facts, AXIS_COLUMNS)
    aggs = [_self_correlation(col).alias(f"{col}|{col}") for col in AXIS_COLUMNS]
    aggs += [_pearson(x, y).alias(f"{x}|{y}") for x, y in AXIS_PAIRS]
    wide = rows.agg(*aggs)
    cells = []
    for x in AXIS_COLUMNS:
        for y in AXIS_COLUMNS:
            key = f"{x}|{y}" if f"{x}|{y}" in wide.columns else f"{y}|{x}"
            cells.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"`{key}`").alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.x", "_c.y", "_c.r")


def pair_correlations(rows: DataFrame) -> DataFrame:
    """The three off-diagonal correlations as ``(pair, r)``."""
    wide = rows.agg(*[_pearson(x, y).alias(f"{x}|{y}") for x, y in AXIS_PAIRS])
    return long_form(wide, [f"{x}|{y}" for x, y in AXIS_PAIRS], "pair", "r")


def check_axis_distinctness(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every pairwise axis correlation must stay below the limit in absolute value."""
    pairs = pair_correlations(distinct_rows(facts, AXIS_COLUMNS))
    return pairs.withColumn("ok", true_or_false(F.abs("r") < F.lit(settings.max_axis_correlation)))


def _firing_rates(rows: DataFrame, settings: Settings) -> dict[tuple[str, str], Column]:
    """The share of rows that fire each axis, by scope ('panel' or 'latest') and axis, as aggregates."""
    c = F.col
    axes = axis_predicates(c("utilization_pct"), c("borrow_fee_bps"), c("days_to_cover_proxy"), settings)
    latest = true_or_false(c("date") == rows.select(F.max("date")).scalar())
    panel = {("panel", name): F.avg(pred.cast("double")) for name, pred in zip("ABC", axes)}
    return panel | {
        ("latest", name): F.try_divide(F.count_if(pred & latest).cast("double"), F.count_if(latest)) for name, pred in zip("ABC", axes)
    }


def axis_firing_rates(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of rows firing each axis, over all rows ('panel') and the latest date ('latest')."""
    rows = distinct_rows(facts, AXIS_COLUMNS)
    rates = _firing_rates(rows, settings)
    wide = rows.agg(*[rate.alias(f"{scope}|{axis}") for (scope, axis), rate in rates.items()])
    cells = [F.struct(F.lit(scope).alias("scope"), F.lit(axis).alias("axis"), F.col(f"`{scope}|{axis}`").alias("rate")) for scope, axis in rates]
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.scope", "_c.axis", "_c.rate")


def htb_diagnostics(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS, distinct: bool = True) -> DataFrame:
    """Correlations, firing rates (panel and latest) and the latest date in nine rows, from one aggregation.

    ``distinct=False`` skips removing repeated rows, for a table whose keys are known unique.
    """
    rows = distinct_rows(facts, AXIS_COLUMNS) if distinct else facts
    figures = {("corr", f"{x}|{y}"): _pearson(x, y) for x, y in AXIS_PAIRS}
    figures |= {(f"firing_{scope}", axis): rate for (scope, axis), rate in _firing_rates(rows, settings).items()}
    wide = rows.agg(F.max("date").alias("latest_date"), *[f.alias(f"_{k}") for k, f in enumerate(figures.values())])
    cells = [F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), F.col(f"_{k}").alias("value")) for k, (section, item) in enumerate(figures)]
    return wide.select("latest_date", F.explode(F.array(*cells)).alias("_c")).select("_c.section", "_c.item", "_c.value", "latest_date")


def check_sector_scores(latest_scores: DataFrame, universe: DataFrame) -> DataFrame:
    """Latest scores lie in 0..100 and every universe sector has a score."""
    c = F.col
    score = c("sector_pressure_score")
    out_of_range = latest_scores.agg(
        F.count_if(score.isNull() | (score < -1e-9) | (score > 100.0 + 1e-9)).cast("bigint").alias("score_out_of_range")
    )
    missing = (
        universe.select("sector").where(c("sector").isNotNull()).distinct()
        .join(latest_scores.select("sector"), "sector", "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("universe_sector_missing"))
    )
    return long_form(out_of_range, ["score_out_of_range"], "check", "violations").unionByName(
        long_form(missing, ["universe_sector_missing"], "check", "violations")
    )


def check_eligibility(
    facts: DataFrame,
    eligibility: DataFrame,
    list_name: str = DEFAULT_SETTINGS.eligibility_list_name,
    expected_size: int | None = None,
) -> DataFrame:
    """List size and repeats, never-null flag, and agreement of the stored flag with the list."""
    c = F.col
    listed = eligibility.where(c("list_name") == F.lit(list_name))
    sizes = listed.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("symbol").alias("_distinct"))
    size_gap = F.lit(0) if expected_size is None else F.abs(c("_distinct") - F.lit(expected_size))
    list_checks = sizes.select(
        size_gap.cast("bigint").alias("list_size"), (c("_rows") - c("_distinct")).cast("bigint").alias("repeated_entries")
    )
    names = listed.select(c("symbol").alias("_s")).distinct().withColumn("_member", F.lit(True))
    # Fact rows are counted per (symbol, stored flag) first, with map-side partial
    # aggregation, so however many copies a row has they never meet in one task.
    per_flag = facts.groupBy("symbol", "short_eligible").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_flag.join(names, per_flag["symbol"] == names["_s"], "left")
    member = F.coalesce(c("_member"), F.lit(False))
    flag_checks = joined.agg(
        F.coalesce(F.sum(F.when(c("short_eligible").isNull(), c("_n"))), F.lit(0)).cast("bigint").alias("null_flag"),
        F.coalesce(F.sum(F.when(~c("short_eligible").eqNullSafe(member), c("_n"))), F.lit(0))
        .cast("bigint")
        .alias("flag_mismatch"),
    )
    return long_form(list_checks, ["list_size", "repeated_entries"], "check", "violations").unionByName(
        long_form(flag_checks, ["null_flag", "flag_mismatch"], "check", "violations")
    )


def first_observation(facts: DataFrame) -> DataFrame:
    """Each symbol's earliest row, whose daily changes must be missing."""
    c = F.col
    first = facts.where(c("date").isNotNull()).groupBy("symbol").agg(
        F.min("date").alias("date"),
        F.min_by("daily_available_change_pct", "date").alias("daily_available_change_pct"),
        F.min_by("daily_fee_change_bps", "date").alias("daily_fee_change_bps"),
    )
    return first.select(
        "symbol", "date", "daily_available_change_pct", "daily_fee_change_bps",
        (c("daily_available_change_pct").isNull() & c("daily_fee_change_bps").isNull()).alias("first_changes_missing"),
    )


def htb_flag_transitions(facts: DataFrame) -> DataFrame:
    """Names that became hard-to-borrow ('flagged') or stopped being so ('cleared')."""
    w = Window.partitionBy("symbol").orderBy("date")
    rows = distinct_rows(facts.repartition("symbol"), ["hard_to_borrow_flag"])
    with_prev = rows.withColumns(
        {"_prev_flag": F.lag("hard_to_borrow_flag").over(w), "previous_date": F.lag("date").over(w)}
    )
    flag, prev = F.col("hard_to_borrow_flag"), F.col("_prev_flag")
    return with_prev.where(prev.isNotNull() & flag.isNotNull() & (flag != prev)).select(
        "date", "symbol", F.when(flag, F.lit("flagged")).otherwise(F.lit("cleared")).alias("change"), "previous_date"
    )


def quality_note_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows per data-quality note in the raw feed and in the clean panel."""
    def counts(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy("data_quality_note").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "data_quality_note", "rows"
        )

    return counts(raw, "raw").unionByName(counts(clean, "clean"))


def restatement_conflicts(feed: DataFrame) -> DataFrame:
    """Keys delivered more than once and how many later versions disagree with the first.

    Two grouped aggregations, both reduced map-side, so even a key restated a
    huge number of times never gathers its rows in one task:

    1. per (key, compared values): rows, lowest and highest sequence, fee range;
    2. per key: total rows, the group of the first-arrived row (lowest sequence),
       and ``n_differing = rows - rows equal to the first``.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, as required.
    The largest fee gap to the first row is ``max(max_fee - first_fee, first_fee -
    min_fee)`` over fees that are neither NULL nor NaN.
    """
    c = F.col
    compared = ["available_borrow_qty", "total_lendable_qty", "borrowed_qty", "borrow_fee_bps", "lending_rate_pct"]
    fee = nan_to_null("borrow_fee_bps")
    versions = feed.groupBy("symbol", "date", *compared).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("ingest_seq").alias("_min_seq"),
        F.max("ingest_seq").alias("_max_seq"),
        F.min(fee).alias("_min_fee"),
        F.max(fee).alias("_max_fee"),
    )
    # min_by over fixed-width values keeps this a hash aggregation (a struct would force a sort).
    per_key = versions.groupBy("symbol", "date").agg(
        F.sum("_rows").alias("n_rows"),
        F.min_by("_rows", "_min_seq").alias("_first_rows"),
        F.min_by(nan_to_null("borrow_fee_bps"), "_min_seq").alias("_first_fee"),
        F.min("_min_seq").alias("first_seq"),
        F.max("_max_seq").alias("last_seq"),
        F.min("_min_fee").alias("_lo"),
        F.max("_max_fee").alias("_hi"),
    )
    first_fee = c("_first_fee")
    gap = F.greatest(c("_hi") - first_fee, first_fee - c("_lo"))
    return per_key.where(c("n_rows") > 1).select(
        "symbol", "date", "n_rows", (c("n_rows") - c("_first_rows")).cast("bigint").alias("n_differing"),
        "first_seq", "last_seq", gap.alias("max_fee_gap_bps"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per date: rows, rows that arrived after a later date's rows, and the largest delay.

    A row is late when some row of a later date has a lower ``ingest_seq``, i.e.
    when its sequence exceeds the minimum sequence over all later dates. That
    minimum is a running minimum over one row per date, joined back by date.
    """
    c = F.col
    per_date = feed.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingest_seq").alias("_min_seq"),
        F.max(F.datediff(utc_date(c("received_at")), c("date"))).cast("int").alias("max_delay_days"),
    )
    later = Window.orderBy(c("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_date.withColumn("_later_min_seq", F.min("_min_seq").over(later))
    # One row per calendar date of the feed: a proven bound, so it is broadcast and the
    # feed is never shuffled by date (a date holds a whole day of records).
    late = (
        feed.select("date", "ingest_seq")
        .join(F.broadcast(bounds.select("date", "_later_min_seq")), "date")
        .groupBy("date")
        .agg(F.count_if(c("ingest_seq") > c("_later_min_seq")).cast("bigint").alias("n_late"))
    )
    return bounds.join(late, "date").select("date", "n_rows", "n_late", "max_delay_days")


def universe_coverage(facts: DataFrame, universe: DataFrame) -> DataFrame:
    """Symbols where the fact table and the sector universe disagree.

    ``status`` is 'not_in_universe' (traded, listed under no sector),
    'never_traded' (listed, no fact row) or 'several_sectors' (listed under more
    than one sector). Both sides are aggregated to one row per symbol before a
    full join on symbol, so nothing is multiplied.
    """
    c = F.col
    traded = facts.where(c("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_fact_rows"))
    listed = (
        universe.select(F.explode("symbols").alias("symbol"), "sector")
        .where(c("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count_distinct("sector").alias("n_sectors"))
    )
    joined = traded.join(listed, "symbol", "full")
    status = (
        F.when(c("n_sectors").isNull(), F.lit("not_in_universe"))
        .when(c("n_fact_rows").isNull(), F.lit("never_traded"))
        .when(c("n_sectors") > 1, F.lit("several_sectors"))
    )
    return joined.select(
        "symbol", status.alias("status"),
        F.coalesce(c("n_fact_rows"), F.lit(0)).cast("bigint").alias("n_fact_rows"),
        F.coalesce(c("n_sectors"), F.lit(0)).cast("bigint").alias("n_sectors"),
    ).where(c("status").isNotNull())


def eligibility_changes(eligibility: DataFrame) -> DataFrame:
    """Symbols added to or dropped from the short-eligible list between consecutive lists.

    Lists are ordered by their earliest ``valid_from``; each list is compared with
    the one before it. The list of lists is one row per list name (a handful per
    year), and members are compared with a full join on (list pair, symbol).
    """
    c = F.col
    lists = eligibility.groupBy("list_name").agg(F.min("valid_from").alias("_start"))
    order = Window.orderBy("_start", "list_name")
    pairs = lists.withColumn("previous_list", F.lag("list_name").over(order)).where(c("previous_list").isNotNull())
    members = eligibility.select("list_name", "symbol").where(c("symbol").isNotNull()).distinct()
    # ``pairs`` has one row per list period (a handful a year), so it is broadcast.
    current = members.join(F.broadcast(pairs.select("list_name", "previous_list")), "list_name").select(
        "list_name", "previous_list", "symbol", F.lit(True).alias("_now")
    )
    before = members.join(
        F.broadcast(pairs.select(c("list_name").alias("_next"), c("previous_list").alias("_prev"))),
        members["list_name"] == c("_prev"),
    ).select(c("_next").alias("list_name"), c("_prev").alias("previous_list"), "symbol", F.lit(True).alias("_then"))
    compared = current.join(before, ["list_name", "previous_list", "symbol"], "full")
    change = F.when(c("_then").isNull(), F.lit("added")).when(c("_now").isNull(), F.lit("dropped"))
    return compared.select("list_name", "previous_list", "symbol", change.alias("change")).where(
        c("change").isNotNull()
    )


def eligibility_change_impact(facts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Borrow figures of each added or dropped name on the first day of the new list.

    ``date`` is the ``valid_from`` that most of the new list's entries share (the earliest of
    several), so re-issued entries do not move it; the figures are NULL when the
    name has no fact row that day. Changes are one row per (list, symbol), so the
    join on (symbol, date) cannot multiply fact rows.
    """
    c = F.col
    starts = eligibility.groupBy("list_name", "valid_from").count().groupBy("list_name").agg(
        F.min_by("valid_from", F.struct(-c("count"), c("valid_from"))).alias("date")
    )
    changes = eligibility_changes(eligibility).join(starts, "list_name")
    figures = distinct_rows(
        facts, ["borrow_fee_bps", "utilization_pct", "short_eligible", "hard_to_borrow_flag"]
    )
    return changes.join(figures, ["symbol", "date"], "left").select(
        "list_name", "previous_list", "symbol", "change", "date",
        "borrow_fee_bps", "utilization_pct", "short_eligible", "hard_to_borrow_flag",
    ).where(c("symbol").isNotNull())


def htb_streaks(facts: DataFrame) -> DataFrame:
    """Runs of consecutive flagged rows per symbol (consecutive in the symbol's own rows).

    Gaps and islands: within a symbol, row number over all rows minus row number
    over rows with the same flag is constant along a run. Both windows and the
    final grouping are partitioned by symbol, so the rows shuffle once; a symbol's
    rows are bounded by its number of dates. ``ongoing`` marks a run that reaches
    the symbol's latest row.
    """
    c = F.col
    flagged = true_or_false(c("hard_to_borrow_flag"))
    rows = distinct_rows(facts.repartition("symbol"), ["hard_to_borrow_flag"]).where(c("symbol").isNotNull() & c("date").isNotNull())
    rows = rows.withColumn("_flagged", flagged)
    timeline = Window.partitionBy("symbol").orderBy("date")
    same_flag = Window.partitionBy("symbol", "_flagged").orderBy("date")
    islands = rows.withColumns(
        {
            "_island": F.row_number().over(timeline) - F.row_number().over(same_flag),
            "_last": F.max("date").over(Window.partitionBy("symbol")),
        }
    )
    return (
        islands.where(c("_flagged"))
        .groupBy("symbol", "_island")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max("_last").alias("_last"),
        )
        .select("symbol", "start_date", "end_date", "n_rows", (c("end_date") == c("_last")).alias("ongoing"))
    )


def flag_rule_backtest(
    facts: DataFrame, utilization: tuple = (80.0, 85.0, 90.0), fee: tuple = (200.0, 300.0, 400.0), days_to_cover: tuple = (1.0, 2.0, 3.0),
    rows_ahead: int = 5, settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """How often each choice of thresholds warned of stress: a sharp fall in availability or a fee jump soon after.

    A row is judged if its symbol has ``rows_ahead`` later rows. All rules are counted in one
    aggregation over the judged rows.
    """
    c = F.col
    rows = distinct_rows(facts, [*AXIS_COLUMNS, "daily_available_change_pct", "daily_fee_change_bps"])
    values = [nan_to_null(a) for a in AXIS_COLUMNS]
    stress = true_or_false(nan_to_null("daily_available_change_pct") <= settings.avail_drop_pct) | true_or_false(
        nan_to_null("daily_fee_change_bps") >= settings.fee_jump_bps)
    ahead = Window.partitionBy("symbol").orderBy("date").rowsBetween(1, rows_ahead)
    judged = rows.withColumn("_stress", stress).withColumns(
        {"_stressed": F.max("_stress").over(ahead), "_ahead": F.count(F.lit(1)).over(ahead)}).where(c("_ahead") == rows_ahead)
    rules = [(u, f, d) for u in utilization for f in fee for d in days_to_cover]
    counts = []
    for k, rule in enumerate(rules):
        flagged = sum((true_or_false(v >= limit).cast("int") for v, limit in zip(values, rule)), F.lit(0)) >= settings.axes_required
        counts += [F.count_if(flagged).alias(f"_f{k}"), F.count_if(flagged & c("_stressed")).alias(f"_h{k}")]
    wide = judged.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("_stressed").alias("n_stressed"), *counts)
    cells = [F.struct(*[F.lit(float(x)).alias(n) for x, n in zip(rule, ("min_utilization_pct", "min_fee_bps", "min_days_to_cover"))],
                      c(f"_f{k}").alias("n_flagged"), c(f"_h{k}").alias("n_hits")) for k, rule in enumerate(rules)]
    long = wide.select("n_rows", "n_stressed", F.explode(F.array(*cells)).alias("_c")).select("n_rows", "n_stressed", "_c.*")
    return long.select(
        "min_utilization_pct", "min_fee_bps", "min_days_to_cover", "n_rows", "n_stressed", "n_flagged", "n_hits",
        F.try_divide("n_hits", "n_flagged").alias("precision"), F.try_divide("n_hits", "n_stressed").alias("recall"))
