"""Inputs that once went missing or changed on the way: quotes, line ends, odd catalog records, hot hashes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from runlens.functions.exprs import pct_change
from runlens.operators import compare
from runlens.plans import jobs
from runlens.sources import logs
from runlens.sources.tables import read_table

# Made-up log lines in the layout of the run logs.
LINE = "2024-06-17 10:00:00 INFO  SqlLogger:12 - kind='marker' runId='007' query_name='Sales \"x\" \\ y' "


def test_quotes_and_backslashes_in_log_values_are_kept(spark):
    rows = spark.createDataFrame([("f", 1, LINE), ("f", 2, LINE + "\r")], "log_file string, line_no long, line string")
    good, bad = logs.parse_run_log(rows).orderBy("line_no").collect()
    assert (good.query_name, good.run_id, good.parse_error) == ('Sales "x" \\ y', "007", False)
    assert bad.parse_error and bad.query_name is None


@pytest.mark.parametrize("a, b, want", [(4_005_999, 6_809_998, 69.99), (6_809_998, 4_005_999, -41.17), (200, 201, 0.5), (3, 4, 33.33)])
def test_percent_change_is_exact(spark, a, b, want):
    assert spark.range(1).select(pct_change(F.lit(a), F.lit(b))).first()[0] == want


def test_one_hash_on_very_many_rows_is_paired_lazily(spark):
    rows = spark.range(140_000).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("run_id"), F.lit("h").alias("query_hash"),
                                       F.lit("q").alias("query_name"), F.when(F.col("id") % 2 == 0, "FAILED").otherwise("SUCCEEDED").alias("status"))
    assert compare.status_diff(rows, "a", "b").limit(5).count() == 5


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    root = tempfile.mkdtemp(prefix="folders-")
    for name in ("run_log_lines", "sql_headers", "redaction_policy"):
        read_table(spark, sf0001, name).repartition(2).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.archive_log_stream, jobs.live_counters):
        got, want = (sorted(map(str, job(spark, r).collect())) for r in (root, sf0001))
        assert got == want and want


def test_runs_and_threshold_can_be_chosen(spark, sf0001):
    failed = jobs.failed_queries(spark, sf0001, run_a=jobs.CANDIDATE_RUN, run_b=jobs.CANDIDATE_RUN)
    assert {r.run_id for r in failed.collect()} == {jobs.CANDIDATE_RUN}
    assert jobs.latency_diff_latest(spark, sf0001, threshold=0).count() >= jobs.latency_diff_latest(spark, sf0001).count()


def test_line_with_very_many_pairs_is_parsed(spark):
    # a made-up line: 20,000 pairs, and the same line without its last quote
    line = "2024-06-01 00:00:01 INFO  SqlLogger:5 - kind='marker' " + "".join(f"k{i}='v' " for i in range(20_000))
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, line[:-2])], "log_file string, line_no long, line string")
    got = logs.parse_run_log(lines).orderBy("line_no").collect()
    assert [(r.kind, r.parse_error) for r in got] == [("marker", False), (None, True)]


def test_pairs_of_one_hash_are_written_by_many_tasks(spark):
    rows = spark.range(0, 8_000, 1, 1).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("run_id"), F.lit("h").alias("query_hash"),
                                              F.lit("q").alias("query_name"), F.when(F.col("id") % 2 == 0, "FAILED").otherwise("SUCCEEDED").alias("status"))
    pairs = compare.status_diff(rows, "a", "b").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in pairs) == 4_000 ** 2 and max(r["count"] for r in pairs) < 2_000_000
