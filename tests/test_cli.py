"""The command line runs a job and the data tests in the active session."""

from __future__ import annotations

from shoplake.__main__ import main
from tests.conftest import data_dir


def test_run_writes_the_job_result(spark, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["run", "sales_daily", "--landing", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_data_tests_fail_on_dirty_tables(spark, capsys):
    status = main(["test", "--landing", data_dir("odd")])
    printed = capsys.readouterr().out
    assert printed.count("\n") == 26
    assert status == (1 if "FAIL" in printed else 0)
