"""Each job that has reference SQL must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from runlens.plans import jobs
from tests.conftest import SQL_DIR, assert_same_rows, data_dir, duck, duck_rows, reference_sql, spark_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    root = str(data_dir() / folder)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), reference_sql(name), df.columns)
    assert_same_rows(got, want)
