"""The command-line entry point runs a named job and writes its rows."""

from __future__ import annotations

import os

from lendscope.__main__ import _params, main
from lendscope.plans import facts
from tests.helpers import canonical


def test_job_command_writes_the_job_result(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "snapshot")
    main(["job", "facts.latest_snapshot", "--tables", tables, "--out", out])
    assert canonical(spark.read.parquet(out).collect()) == canonical(facts.latest_snapshot(spark, tables).collect())


def test_job_command_passes_parameters(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "boards")
    main(["job", "facts.leaderboards", "--tables", tables, "--out", out, "--param", "k=2"])
    ranks = {r["rank"] for r in spark.read.parquet(out).collect()}
    assert ranks == {1, 2}


def test_a_text_parameter_stays_text_even_if_it_looks_like_a_number():
    assert _params(facts.stock_history, ["symbol=700"]) == {"symbol": "700"}
    assert _params(facts.leaderboards, ["k=2"]) == {"k": 2}
