"""The command line lists the jobs and runs one into a parquet folder."""

from __future__ import annotations

import tempfile

from runlens.__main__ import job_names, main
from runlens.plans import jobs


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert all(f"{n}:" in out for n in job_names())
    assert "compare_sql_runs" in job_names() and len(job_names()) >= 60


def test_runs_a_job_into_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/bands"
    main(["latency_bands", sf0001, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in jobs.latency_bands(spark, sf0001).collect())
    assert got == want and got
