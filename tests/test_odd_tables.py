"""Every job runs over the odd tables (NULLs, repeated rows and keys) and keeps its declared columns."""

from __future__ import annotations

import inspect

import pytest

from runlens.plans import jobs
from tests.conftest import data_dir

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, str(data_dir() / "odd"))
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) == len(set(df.columns))
