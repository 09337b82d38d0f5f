"""The command-line runner lists jobs and writes a job's result."""

import os

from shoplake.cli import available_jobs, main
from shoplake.session import fresh_dir


def test_lists_jobs():
    jobs = available_jobs()
    assert "top_selling_products" in jobs and "sales_overview" in jobs
    assert "delete_blocker_report" not in jobs  # needs a request table


def test_runs_a_job(spark, data_dir):
    out = fresh_dir(spark, "cli-test")
    assert main(["run", "sales_overview", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 1
