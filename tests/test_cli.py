"""The command line runs jobs by name."""

import os

from fxledger.__main__ import _jobs, main


def test_known_jobs_include_the_ledger_and_reports():
    jobs = _jobs()
    assert {"customer_ledger", "monthly_country_summary", "rate_evolution",
            "stream_transaction_ledger"} <= set(jobs)


def test_write_and_unknown_query(spark, data_dir, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["write", "rate_evolution", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["show", "no_such_query", f"{data_dir}/sf0.001"]) == 2
