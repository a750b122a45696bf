"""The desk's daily run and its publishing, serving and export jobs.

Shape of the run, with a lineage cut after every stage that is written:

    feed --clean--> clean panel (bucketed by symbol, key-checked) --metrics--> fact table
    published fact table --> sector pressure, memo, views, diagnostics (written)

Cleaning shuffles on (symbol, date) then symbol. The clean panel is stored
bucketed by symbol, so the key check and the metrics read it without another
shuffle of the panel; only the range exchange for the date-partitioned write
moves the fact rows. Everything after publication reads the stored table, where
the latest snapshot is a single date partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import memo as memo_ops
from lendscope.operators import quality, sectors, serving
from lendscope.operators.cleaning import clean_feed
from lendscope.operators.metrics import compute_metrics
from lendscope.plans.views import create_serving_views, view_row_counts
from lendscope.session import job_folder
from lendscope.settings import DEFAULT_SETTINGS, Settings
from lendscope.sources.io import export_csv, point_table, write_text, write_typed_partitioned
from lendscope.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, PANEL_SCHEMA, SECTOR_PRESSURE_SCHEMA
from lendscope.sources.tables import read_eligibility, read_facts, read_feed

FACT_TABLE = "daily_borrow_metrics"


class PublishRejected(RuntimeError):
    """Raised when the key checks find violations; nothing was published."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        failing = ", ".join(f"{k}={v}" for k, v in violations.items() if v)
        super().__init__(f"fact table not published: {failing}")


def key_violations(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> dict[str, int]:
    """The six key checks as a small dict (one aggregation; six rows reach the Spark driver)."""
    return {r["check"]: int(r["violations"]) for r in quality.check_keys(facts, settings).collect()}


def publish_fact_table(
    spark: SparkSession, facts: DataFrame, root: str, table: str = FACT_TABLE, settings: Settings = DEFAULT_SETTINGS
) -> str:
    """Check keys, then write a new version under ``root`` and point ``table`` at it.

    Raises ``PublishRejected`` before writing anything when a check fails, so the
    previously published version stays readable and unchanged.
    """
    violations = key_violations(facts, settings)
    if any(violations.values()):
        raise PublishRejected(violations)
    return _publish_version(spark, facts, root, table)


def _publish_version(spark: SparkSession, facts: DataFrame, root: str, table: str) -> str:
    location = f"{root}/versions/run-{uuid.uuid4().hex[:12]}"
    write_typed_partitioned(facts, location)
    point_table(spark, table, location)
    return location


def write_memo(memo: DataFrame, folder: str) -> None:
    """Write memo rows (date, memo) to ``folder/memo_rows`` and the text to ``folder/memo.md``."""
    memo.write.mode("overwrite").parquet(f"{folder}/memo_rows")
    stored = memo.sparkSession.read.schema("date date, memo string").parquet(f"{folder}/memo_rows")
    write_text(stored.select("memo"), f"{folder}/memo.md")


@dataclass
class DailyRun:
    """Handles to everything one daily run wrote."""

    root: str
    table: str
    facts: DataFrame
    stage_counts: DataFrame
    sector_pressure: DataFrame
    memo_facts: DataFrame
    memo: DataFrame
    diagnostics: DataFrame


def run_daily(
    spark: SparkSession,
    feed: DataFrame,
    eligibility: DataFrame,
    root: str,
    table: str = FACT_TABLE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DailyRun:
    """Feed -> clean panel -> fact table -> sector pressure, memo, views and diagnostics.

    A rerun on the same input replaces every output. The clean and metrics counts
    are observed in the stages that write those rows, and the raw count in the scan
    that cleaning reads (applied once per task even when tasks are retried).
    """
    raw_obs, clean_obs, fact_obs = Observation("raw"), Observation("clean"), Observation("metrics")
    rows = F.count(F.lit(1)).alias("rows")

    # The clean panel leaves cleaning hash-partitioned by symbol; storing it bucketed by
    # symbol (one file per bucket) lets the key check and the metrics read it without
    # shuffling the panel again.
    panel = clean_feed(feed.observe(raw_obs, rows), settings).observe(clean_obs, rows, F.approx_count_distinct("date").alias("dates"))
    run_id = uuid.uuid4().hex[:12]
    panel_table = f"{table}_clean_panel"
    new_panel = f"{panel_table}_{run_id}"  # takes the panel's place once the checks have passed
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        panel.write.mode("overwrite").bucketBy(buckets, "symbol").sortBy("symbol", "date")
        .option("path", f"{root}/clean_panels/run-{run_id}").saveAsTable(new_panel)
    )
    stored_panel = spark.table(new_panel).select(*PANEL_SCHEMA.fieldNames())
    # The fact table has exactly the panel's keys and rows, so its key checks run on the
    # stored panel, before any fact row is written.
    violations = key_violations(stored_panel, settings)
    if any(violations.values()):
        spark.sql(f"DROP TABLE {new_panel}")
        raise PublishRejected(violations)
    spark.sql(f"DROP TABLE IF EXISTS {panel_table}")
    spark.sql(f"ALTER TABLE {new_panel} RENAME TO {panel_table}")
    stored_panel = spark.table(panel_table).select(*PANEL_SCHEMA.fieldNames())

    facts = compute_metrics(stored_panel, eligibility, settings)
    staged = f"{root}/versions/run-{run_id}"
    # Size the date-partitioned write from the observed number of dates: about one
    # shuffle partition's worth of tasks, split evenly over the dates.
    n_dates = max(1, int(clean_obs.get["dates"]))
    per_date = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_dates))
    write_typed_partitioned(facts, staged, observation=fact_obs, files_per_value=per_date)
    if fact_obs.get["rows"] != clean_obs.get["rows"]:
        raise RuntimeError("fact rows differ from clean panel rows; nothing published")
    point_table(spark, table, staged)
    if table == FACT_TABLE:  # the dashboard reads the desk's own table, never that of another job
        create_serving_views(spark, table, settings)

    published = spark.table(table).select(*FACT_COLUMNS)
    latest = fact_obs.get["max_date"]
    snap = serving.snapshot(published, latest, columns=serving.MOVER_COLUMNS)
    sectors.sector_pressure(snap, settings).write.mode("overwrite").parquet(f"{root}/sector_pressure")
    scores = spark.read.schema(SECTOR_PRESSURE_SCHEMA).parquet(f"{root}/sector_pressure")
    memo_ops.memo_facts(snap, scores, settings).write.mode("overwrite").parquet(f"{root}/memo_facts")
    figures = spark.read.parquet(f"{root}/memo_facts")
    write_memo(memo_ops.render_memo(figures, settings), f"{root}/memo")
    quality.htb_diagnostics(published, settings, distinct=False).write.mode("overwrite").parquet(
        f"{root}/diagnostics"
    )

    counts = [("raw", int(raw_obs.get["rows"])), ("clean", int(clean_obs.get["rows"])), ("metrics", int(fact_obs.get["rows"]))]
    spark.createDataFrame(counts, "stage string, rows bigint").write.mode("overwrite").parquet(f"{root}/stage_row_counts")

    return DailyRun(
        root=root,
        table=table,
        facts=published,
        stage_counts=spark.read.parquet(f"{root}/stage_row_counts"),
        sector_pressure=spark.read.parquet(f"{root}/sector_pressure"),
        memo_facts=spark.read.parquet(f"{root}/memo_facts"),
        memo=spark.read.parquet(f"{root}/memo/memo_rows"),
        diagnostics=spark.read.parquet(f"{root}/diagnostics"),
    )


def daily_lending_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily run over the feed; returns the published fact table."""
    run = run_daily(spark, read_feed(spark, tables_dir), read_eligibility(spark, tables_dir), job_folder(spark, "daily_lending_run"))
    return run.facts


def _fact_table_from_clean_feed_sql() -> str:
    from lendscope.plans.facts import COMPUTE_METRICS_SQL
    from lendscope.plans.feed import CLEAN_FEED_SQL

    body = COMPUTE_METRICS_SQL.strip()
    assert body.startswith("WITH base AS")
    body = body.replace("FROM borrow_metrics)", "FROM clean_feed_rows)", 1)
    return "WITH clean_feed_rows AS (" + CLEAN_FEED_SQL + "),\n" + body[len("WITH "):]


DAILY_LENDING_RUN_SQL = _fact_table_from_clean_feed_sql()


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at the raw, clean and metrics stages, as counted while the daily run wrote them."""
    run = run_daily(spark, read_feed(spark, tables_dir), read_eligibility(spark, tables_dir), job_folder(spark, "daily_lending_run"))
    return run.stage_counts


def publish_fact_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-check the fact table and publish it only when every check passes; returns the report.

    With violations the publication is refused (nothing is written) and the
    report says why.
    """
    facts = read_facts(spark, tables_dir)
    violations = key_violations(facts)
    if not any(violations.values()):
        _publish_version(spark, facts, job_folder(spark, "publish_fact_table"), "published_borrow_metrics")
    return spark.createDataFrame(list(violations.items()), "check string, violations bigint")


SERVED_TABLE = "served_borrow_metrics"


def serve_facts(spark: SparkSession, facts: DataFrame, table: str = SERVED_TABLE) -> None:
    """Store ``facts`` as a catalog table and create the dashboard views over it, for every session."""
    location = job_folder(spark, "serving_views", fresh=True)
    write_typed_partitioned(facts, location)
    point_table(spark, table, location)
    create_serving_views(spark, table)


def publish_serving_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the four dashboard views over the fact table; returns each view's row count."""
    serve_facts(spark, read_facts(spark, tables_dir))
    return view_row_counts(spark)


def reconcile_scores(direct: DataFrame, via_view: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Full comparison of two score tables: keys, scores within ``tolerance`` and ranks."""
    from pyspark.sql import Window

    def ranked(df: DataFrame, suffix: str) -> DataFrame:
        # One row per sector of one date, so a single ordered window is small.
        w = Window.orderBy(*sectors.score_order())
        return df.select(
            "sector", F.col("sector_pressure_score").alias(f"score_{suffix}"), F.row_number().over(w).alias(f"rank_{suffix}")
        )

    joined = ranked(direct, "a").join(ranked(via_view, "b"), "sector", "full")
    diff = F.abs(F.col("score_a") - F.col("score_b"))
    ok = F.coalesce(
        F.col("score_a").isNotNull() & F.col("score_b").isNotNull() & (diff <= F.lit(tolerance))
        & (F.col("rank_a") == F.col("rank_b")),
        F.lit(False),
    )
    return joined.select(
        "sector", "score_a", "score_b", diff.alias("abs_diff"), F.col("rank_a").cast("int"), F.col("rank_b").cast("int"),
        ok.alias("ok"),
    )


def reconcile_sector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact table's views, then compare sector pressure computed directly with the view's."""
    facts = read_facts(spark, tables_dir)
    serve_facts(spark, facts)
    return reconcile_published_scores(spark, facts)


def reconcile_published_scores(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Direct sector pressure of ``facts`` against the view as it is now: keys, scores and ranks agree."""
    direct = sectors.sector_pressure(serving.snapshot(facts, columns=sectors.SCORE_INPUTS))
    return reconcile_scores(direct, spark.table("v_sector_pressure"))


def export_outputs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the fact table and latest sector scores as headered CSV; returns the fact rows read back."""
    facts = read_facts(spark, tables_dir)
    folder = job_folder(spark, "export_outputs_csv", fresh=True)
    # Means can differ in the last digit from one computation to the next, so the scores are
    # stored once: what is exported and what it is compared with are the same rows.
    sectors.sector_pressure(serving.snapshot(facts, columns=sectors.SCORE_INPUTS)).write.parquet(f"{folder}/scores")
    export_csv(spark.read.schema(SECTOR_PRESSURE_SCHEMA).parquet(f"{folder}/scores"), f"{folder}/sector_pressure")
    return export_csv(facts.orderBy(*serving.export_order("symbol", "date")), f"{folder}/borrow_metrics")


def _stage_row_counts_sql() -> str:
    from lendscope.plans.feed import CLEAN_FEED_SQL

    return (
        "WITH clean AS (" + CLEAN_FEED_SQL + ")\n"
        "SELECT 'raw' AS stage, (SELECT count(*) FROM lending_feed) AS rows\n"
        "UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)\n"
        "UNION ALL SELECT 'metrics', (SELECT count(*) FROM clean)\n"
    )


STAGE_ROW_COUNTS_SQL = _stage_row_counts_sql()

EXPORT_OUTPUTS_CSV_SQL = """
SELECT * FROM borrow_metrics
"""


def _publish_serving_views_sql() -> str:
    from lendscope.plans.facts import HARD_TO_BORROW_LIST_SQL, LATEST_SNAPSHOT_SQL
    from lendscope.plans.sectors import SECTOR_PRESSURE_INPUTS_SQL, SECTOR_PRESSURE_SQL

    parts = [
        ("v_latest_snapshot", LATEST_SNAPSHOT_SQL),
        ("v_sector_pressure_inputs", SECTOR_PRESSURE_INPUTS_SQL),
        ("v_sector_pressure", SECTOR_PRESSURE_SQL),
        ("v_hard_to_borrow", HARD_TO_BORROW_LIST_SQL.replace("ORDER BY utilization_pct DESC NULLS LAST, symbol", "")),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in parts
    )


PUBLISH_SERVING_VIEWS_SQL = _publish_serving_views_sql()


def _reconcile_sector_scores_sql() -> str:
    from lendscope.plans.sectors import SECTOR_PRESSURE_SQL

    return (
        "WITH s AS (" + SECTOR_PRESSURE_SQL + "),\n"
        "r AS (SELECT sector, sector_pressure_score, CAST(row_number() OVER "
        "(ORDER BY round(sector_pressure_score, 9) DESC, sector) AS INTEGER) AS rk FROM s)\n"
        "SELECT sector, sector_pressure_score AS score_a, sector_pressure_score AS score_b, 0.0::DOUBLE AS abs_diff,\n"
        "       rk AS rank_a, rk AS rank_b, true AS ok FROM r\n"
    )


RECONCILE_SECTOR_SCORES_SQL = _reconcile_sector_scores_sql()
