"""Command line: run the daily run, or any job over a folder of tables.

    python -m lendscope --master yarn daily-run --tables /data/lending --root /shared/work/daily
    python -m lendscope job facts.hard_to_borrow_list --tables /data/lending --show 20
    python -m lendscope job sectors.sector_pressure --tables /data/lending --out /shared/out/pressure
    python -m lendscope job facts.stock_history --tables /data/lending --param symbol=ABC
    python -m lendscope job facts.leaderboards --tables /data/lending --param k=10

A job is named ``<module>.<function>`` within ``lendscope.plans`` and takes
``(spark, tables_dir)`` plus optional keyword parameters (``--param name=value``;
values are read as JSON where they parse, unless the job declares a text). ``--out`` writes the
result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json

from lendscope.session import build_session


def _job(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit("name a job as <module>.<function>, e.g. facts.latest_snapshot")
    return getattr(importlib.import_module(f"lendscope.plans.{module}"), function)


def _params(job, pairs: list[str]) -> dict:
    declared, params = inspect.signature(job).parameters, {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param needs name=value, got {pair!r}")
        if name in declared and str(declared[name].annotation).startswith("str"):
            params[name] = value
            continue
        try:
            params[name] = json.loads(value)
        except json.JSONDecodeError:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    commands = parser.add_subparsers(dest="command", required=True)

    daily = commands.add_parser("daily-run", help="feed -> clean panel -> fact table -> views, scores, memo")
    daily.add_argument("--tables", required=True, help="folder holding lending_feed and eligibility_list")
    daily.add_argument("--root", required=True, help="shared folder for this run's outputs")
    daily.add_argument("--table", default="daily_borrow_metrics", help="catalog name of the fact table")

    job = commands.add_parser("job", help="run one job over a folder of tables")
    job.add_argument("name", help="<module>.<function> in lendscope.plans")
    job.add_argument("--tables", required=True)
    job.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    job.add_argument("--out", default=None, help="write the result as Parquet here")
    job.add_argument("--param", action="append", default=[], help="job parameter as name=value (repeatable)")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "daily-run":
        from lendscope.plans.daily_run import run_daily
        from lendscope.sources.tables import read_eligibility, read_feed

        run = run_daily(spark, read_feed(spark, args.tables), read_eligibility(spark, args.tables), args.root, args.table)
        run.stage_counts.show()
        run.sector_pressure.show(truncate=False)
        return
    job = _job(args.name)
    result = job(spark, args.tables, **_params(job, args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.name == "daily_run.publish_fact_table_job" and not result.where("violations > 0").isEmpty():
        raise SystemExit("the fact table failed its checks and was not published")


if __name__ == "__main__":
    main()
