"""Jobs give the same instants and values whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.plans import jobs
from tests.conftest import spark_rows

TIME_SENSITIVE = ["harvest_by_execution", "eligible_history", "sql_log_headers", "parse_run_log",
                  "run_timeline", "observed_concurrency", "latest_execution", "drilldown_year",
                  "filtered_measures", "star_view", "archived_runs", "live_counters"]


def _as_micros(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_result_in_another_time_zone(spark, sf0001, name):
    want = spark_rows(_as_micros(getattr(jobs, name)(spark, sf0001)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark_rows(_as_micros(getattr(jobs, name)(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
