"""Archive loads: runs found in the logs replace their rows, reloads change nothing, verdicts agree with checks."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runlens.__main__ import main
from runlens.operators import compare as cmp
from runlens.plans import jobs
from runlens.sources.run_archive import RunArchive
from runlens.sources.tables import read_table
from tests.conftest import spark_rows


def _load(spark, root, path):
    kept = RunArchive(spark, path)
    if not kept.exists():
        kept.import_tables({n: read_table(spark, root, n) for n in ("sql_headers", "sql_details")})
    return kept.load_logs(read_table(spark, root, "run_log_lines"), read_table(spark, root, "redaction_policy"), ("sql",))


def test_logged_runs_replace_archived_rows_and_reload_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="archive-")
    first = sorted(tuple(r) for r in _load(spark, sf001, out).collect())
    headers_once = spark_rows(RunArchive(spark, out).read("sql_headers"))
    details_once = spark_rows(RunArchive(spark, out).read("sql_details"))
    second = sorted(tuple(r) for r in _load(spark, sf001, out).collect())
    assert first == second
    assert spark_rows(RunArchive(spark, out).read("sql_headers")) == headers_once
    assert spark_rows(RunArchive(spark, out).read("sql_details")) == details_once

    # stored rows of a logged run are exactly the rows derived from its log lines
    fresh = jobs.sql_log_headers(spark, sf001)
    for table_name, run_id, rows in first:
        if table_name == "sql_headers":
            assert rows == fresh.filter(F.col("run_id") == run_id).count()
    # the archive equals the merge of archived and logged headers
    merged = spark_rows(jobs.merge_archive_runs(spark, sf001))
    assert headers_once == merged
    # runs absent from the logs are untouched, repeats included
    logged = {r[1] for r in first}
    kept = read_table(spark, sf001, "sql_headers").filter(~F.col("run_id").isin(list(logged)))
    assert RunArchive(spark, out).read("sql_headers").filter(~F.col("run_id").isin(list(logged))).count() \
        == kept.count()


def test_redaction_applied_before_archiving(spark, sf001):
    out = tempfile.mkdtemp(prefix="archive-")
    _load(spark, sf001, out).collect()
    d = RunArchive(spark, out).read("sql_details").filter(F.col("run_id").isin(jobs.LOGGED_RUN_A, jobs.LOGGED_RUN_B))
    r = jobs.redact_result_rows(spark, sf001)
    assert spark_rows(d.select("run_id", "execution_id", "rownumber", "model", "row_hash", "row_text")) == \
        spark_rows(r)


def test_sql_verdict_counts_equal_individual_checks(spark, sf001):
    v = {r.check_name: (r.violations, r.passed) for r in jobs.compare_sql_runs(spark, sf001).collect()}
    assert v["failed_queries"][0] == jobs.failed_queries(spark, sf001).count()
    assert v["status_diff"][0] == jobs.status_diff(spark, sf001).count()
    assert v["row_diff"][0] == jobs.row_diff(spark, sf001).count()
    assert v["latency_diff"][0] == jobs.latency_diff_latest(spark, sf001).count()
    parity = jobs.count_parity(spark, sf001)
    for table, check in (("sql_headers", "count_parity_headers"), ("sql_details", "count_parity_details")):
        rows = parity.filter(F.col("table_name") == table).collect()
        ok = len(rows) == 2 and rows[0].num_queries == rows[1].num_queries
        assert v[check][0] == (0 if ok else len(rows))
    failed = sum(1 for k, (n, _) in v.items() if k != "overall" and n > 0)
    assert v["overall"] == (failed, failed == 0)
    assert all(p == (n == 0) for n, p in v.values())


def test_xmla_verdict_counts_equal_individual_checks(spark, sf001):
    v = {r.check_name: r.violations for r in jobs.compare_xmla_runs(spark, sf001).collect()}
    assert set(v) == {"failed_queries", "status_diff", "count_parity_headers", "count_parity_responses",
                      "response_diff", "latency_diff", "overall"}
    assert v["status_diff"] == jobs.status_diff_xmla(spark, sf001).count()
    assert v["response_diff"] == jobs.response_diff(spark, sf001).count()
    assert v["latency_diff"] == jobs.latency_diff_by_session(spark, sf001).count()


def test_run_compared_with_itself_passes(spark):
    # made-up archive rows for the test: one run copied under a second id
    h = [("a", "m", "q1", None, "h1", "SUCCEEDED", 1, 1, "t", 10, None, 100),
         ("a", "m", "q2", None, "h2", "FAILED", 1, 2, "t", 10, None, 50)]
    from runlens.sources.tables import SQL_DETAILS, SQL_HEADERS
    headers = spark.createDataFrame(h, SQL_HEADERS).withColumn("header_ts", F.current_timestamp())
    headers = headers.unionByName(headers.withColumn("run_id", F.lit("b")))
    d = [("a", "m", "q1", None, "h1", "SUCCEEDED", 1, 1, 1, "r1", "x")]
    details = spark.createDataFrame(d, SQL_DETAILS)
    details = details.unionByName(details.withColumn("run_id", F.lit("b")))
    v = {r.check_name: r.violations for r in cmp.compare_sql_runs(headers, details, "a", "b").collect()}
    assert v["failed_queries"] == 2 and v["status_diff"] == 0 and v["row_diff"] == 0 and v["latency_diff"] == 0
    assert v["count_parity_headers"] == 0 and v["overall"] == 1


def test_compare_logged_runs_reruns_to_same_verdict(spark, sf001):
    a = sorted(tuple(r) for r in jobs.compare_logged_runs(spark, sf001).collect())
    b = sorted(tuple(r) for r in jobs.compare_logged_runs(spark, sf001).collect())
    assert a == b and len(a) == 8


def test_reloaded_run_without_detail_lines_loses_its_old_details(spark, sf0001):
    from runlens.sources.tables import SQL_DETAILS, SQL_HEADERS
    out = tempfile.mkdtemp(prefix="archive-")
    # made-up archive rows and log lines for the test: run 'r1' is archived with one detail row,
    # then reloaded from a log holding only its header; run 'r2' is not in the log
    headers = spark.createDataFrame([("r1", "m", "q", None, "h", "SUCCEEDED", 1, 1, "t", 1, None, 5),
                                     ("r2", "m", "q", None, "h", "SUCCEEDED", 1, 1, "t", 1, None, 5)], SQL_HEADERS)
    details = spark.createDataFrame([("r1", "m", "q", None, "h", "SUCCEEDED", 1, 1, 1, "x", "raw"),
                                     ("r2", "m", "q", None, "h", "SUCCEEDED", 1, 1, 1, "x", "raw")], SQL_DETAILS)
    RunArchive(spark, out).import_tables({"sql_headers": headers, "sql_details": details})
    line = ("2024-06-01 00:00:01 INFO  SqlLogger:5 - kind='header' runId='r1' execution_id='9' model='m' "
            "query_name='q' query_hash='h' status='FAILED' session_id='1' test_name='t' concurrent_users='1' ")
    lines = spark.createDataFrame([("f", 1, line)], "log_file string, line_no bigint, line string")
    counts = {(r.table_name, r.run_id): r.rows for r in RunArchive(spark, out).load_logs(
        lines, read_table(spark, sf0001, "redaction_policy"), ("sql",)).collect()}
    assert counts == {("sql_headers", "r1"): 1, ("sql_details", "r1"): 0}
    d = RunArchive(spark, out).read("sql_details")
    assert {r.run_id for r in d.collect()} == {"r2"}
    h = RunArchive(spark, out).read("sql_headers")
    assert sorted((r.run_id, r.execution_id) for r in h.collect()) == [("r1", 9), ("r2", 1)]


def test_per_model_verdict_counts_models_with_different_counts(spark, sf001):
    v = {r.check_name: r.violations for r in jobs.compare_sql_runs_per_model(spark, sf001).collect()}
    per = jobs.count_parity_per_model(spark, sf001)
    for table, check in (("sql_headers", "count_parity_headers"), ("sql_details", "count_parity_details")):
        assert v[check] == per.filter((F.col("table_name") == table) & ~F.col("passed")).count()


def test_archive_outlives_the_job_and_is_compared_from_the_command_line(spark, sf0001):
    path, out = tempfile.mkdtemp(prefix="archive-") + "/runs", tempfile.mkdtemp(prefix="cli-") + "/verdict"
    main(["archive_run_logs", sf0001, "--archive", path])
    stored = {f for f in Path(path).rglob("*.parquet")}
    runs = f" {jobs.CANDIDATE_RUN} , {jobs.LOGGED_RUN_B} "
    main(["compare_archive", path, "--runs", runs, "--threshold", "50", "--out", out])
    first = spark_rows(spark.read.parquet(out))
    assert first == spark_rows(jobs.compare_archived_runs(spark, sf0001, archive_path=path)) and len(first) == 14
    # a second load adds the logged runs only
    added = [f for f in Path(path).rglob("*.parquet") if f not in stored]
    assert sum(f.stat().st_size for f in added) < sum(f.stat().st_size for f in stored)
    assert not any(jobs.CANDIDATE_RUN in str(f) for f in added)
    # the rows equal those of the verdicts over the merged tables
    h, d = RunArchive(spark, path).read("sql_headers"), RunArchive(spark, path).read("sql_details")
    want = {r.check_name: r.violations for r in cmp.compare_sql_runs(h, d, jobs.CANDIDATE_RUN, jobs.LOGGED_RUN_B, 50).collect()}
    assert {r[1]: r[2] for r in first if r[0] == "sql"} == want
    with pytest.raises(SystemExit):
        main(["compare_archive", path, "--runs", "only-one"])


def test_corrected_file_leaves_no_quarantine_and_no_raw_text(spark):
    # made-up log lines: the texts must not be stored, also where the line is cut off
    head = "2024-06-01 00:00:01 INFO  SqlLogger:5 - kind='detail' runId='r' execution_id='1' rownumber='1' "
    policy = spark.createDataFrame([("open", False, True, True), ("shut", True, True, True)],
                                   "model_key string, redact_raw_data boolean, log_result_rows boolean, log_response_body boolean")
    lines = lambda *texts: spark.createDataFrame([(f, n, t) for f, n, t in texts], "log_file string, line_no bigint, line string")
    kept = RunArchive(spark, tempfile.mkdtemp(prefix="archive-"))
    kept.load_logs(lines(("f", 1, head + "model='shut' row_text='c2VjcmV0"), ("f", 2, head + "model='open' row_text='b3Blbg"),
                         ("f", 3, head + "row_text='c2VjcmV0' x"), ("g", 1, "stack trace")), policy)
    assert {(r.log_file, r.line_no): r.line for r in kept.quarantine().collect()} == {
        ("f", 1): head + "model='shut' row_text='REDACTED", ("f", 2): head + "model='open' row_text='b3Blbg",
        ("f", 3): head + "row_text='REDACTED", ("g", 1): "stack trace"}
    kept.load_logs(lines(("f", 1, head + "model='shut' row_text='c2VjcmV0' ")), policy)
    assert [tuple(r) for r in kept.quarantine().collect()] == [("g", 1, "stack trace")]
    assert [r.row_text for r in kept.read("sql_details").collect()] == ["REDACTED"]
    assert kept.replaced_loads().count() == 0  # the first load still counts for file g
    assert all(b"c2VjcmV0" not in f.read_bytes() and b"secret" not in f.read_bytes() for f in Path(kept.path).rglob("*.parquet"))
