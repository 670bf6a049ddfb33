"""The command line lists every job and runs one over a data folder."""

import os

from conftest import data_dir
from ledgerline.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs()) and {"stg_account", "stored_daily_runs", "money_trace"} <= listed


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["run", "dashboard_kpis", "--root", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["run", "no_such_job", "--root", data_dir("sf0.001")]) == 2
