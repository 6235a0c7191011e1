"""Small hand-written cases for the semantics that are easy to get wrong; all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from runlens.functions.exprs import pct_change, tier_label
from runlens.operators import compare as cmp
from runlens.operators import cube, harvest, stats
from runlens.sources.tables import QUERIES, QUERIES_PLANNED, QUERY_RESULTS, SQL_DETAILS, SQL_HEADERS, SUBQUERIES

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _history(spark, queries, planned, results, subs):
    return {"queries": spark.createDataFrame(queries, QUERIES),
            "queries_planned": spark.createDataFrame(planned, QUERIES_PLANNED),
            "query_results": spark.createDataFrame(results, QUERY_RESULTS),
            "subqueries": spark.createDataFrame(subs, SUBQUERIES)}


def test_harvest_counts_subquery_rows_and_weighted_means(spark):
    q = [(i, "user-query", "sql", "SELECT x") for i in (1, 2, 3)]
    p = [(i, "sales", "p1", T0) for i in (1, 2, 3)]
    r = [(1, True, T0 + dt.timedelta(seconds=1), 10), (2, True, T0 + dt.timedelta(seconds=5), 20),
         (3, True, T0 + dt.timedelta(seconds=9), 30)]
    s = [(1, "fact_1"), (1, "fact_2"), (1, "fact_3"), (2, "fact_1")]
    h = _history(spark, q, p, r, s)
    row = harvest.harvest_queries(h, "2024-03-10 00:00:00", 60).collect()[0]
    assert row.num_times == 4 and row.elapsed_time_in_seconds == 2.0
    assert row.avg_result_size == (3 * 10 + 20) / 4
    by_exec = harvest.harvest_queries(h, "2024-03-10 00:00:00", 60, weight="execution").collect()[0]
    assert by_exec.num_times == 3 and by_exec.elapsed_time_in_seconds == 5.0


def test_harvest_sample_id_is_text_maximum_and_used_agg_is_like(spark):
    q = [(9, "user-query", "sql", "A1"), (10, "user-query", "sql", "A1"), (11, "user-query", "sql", "B1")]
    p = [(i, "c", "p", T0) for i in (9, 10, 11)]
    r = [(i, True, T0, 1) for i in (9, 10, 11)]
    s = [(9, "as_agg_1"), (10, "fact_1"), (11, "as-agg-1")]
    rows = {x.inbound_text: x for x in harvest.harvest_queries(_history(spark, q, p, r, s), "2024-03-10 00:00:00",
                                                                60).collect()}
    assert rows["A1"].source_query_id == "9"
    assert rows["A1"].outbound_text == "fact_1" and rows["A1"].used_agg is False
    assert rows["B1"].used_agg is True


def test_harvest_cutoff_and_length_are_strict(spark):
    cutoff = dt.datetime(2024, 1, 10, tzinfo=UTC)
    q = [(1, "user-query", "sql", "ab"), (2, "user-query", "sql", "a"), (3, "user-query", "sql", "abc")]
    p = [(1, "c", "p", cutoff), (2, "c", "p", T0), (3, "c", "p", T0)]
    r = [(i, True, T0, 1) for i in (1, 2, 3)]
    s = [(i, "x") for i in (1, 2, 3)]
    rows = harvest.harvest_queries(_history(spark, q, p, r, s), "2024-03-10 00:00:00", 60).collect()
    assert [x.inbound_text for x in rows] == ["abc"]


def _details(spark, rows):
    return spark.createDataFrame(rows, SQL_DETAILS)


def test_status_diff_is_many_to_many(spark):
    d = [("a", "m", "q", None, "h", "FAILED", 1, i, 0, None, None) for i in (1, 2)]
    d += [("b", "m", "q", None, "h", "SUCCEEDED", 1, i, 1, "r", None) for i in (1, 2, 3)]
    df = _details(spark, d)
    assert cmp.status_diff(df, "a", "b").count() == 6
    c = cmp.status_diff_collapsed(df, "a", "b").collect()
    assert len(c) == 1 and c[0].pair_count == 6 and c[0].failure_type == cmp.FAILED_IN_A


def test_status_labels(spark):
    d = [("b", "m", "q1", None, "h1", "SUCCEEDED", 1, 1, 1, "r", None),
         ("a", "m", "q2", None, "h2", None, 1, 2, 1, "r", None),
         ("b", "m", "q2", None, "h2", "SUCCEEDED", 1, 2, 1, "r", None)]
    got = {r.query_hash: r.failure_type for r in cmp.status_diff(_details(spark, d), "a", "b").collect()}
    assert got == {"h1": cmp.MISSING_FROM_A, "h2": cmp.MISMATCH}


def test_row_diff_on_hash_alone_and_null_hash_reported(spark):
    d = [("a", "m", "q", None, "h", "SUCCEEDED", 1, 1, 1, "x", None),
         ("a", "m", "q", None, "h", "SUCCEEDED", 1, 1, 2, "x", None),
         ("b", "m", "q", None, "h", "SUCCEEDED", 1, 1, 1, "x", None),
         ("a", "m", "q", None, "h", "FAILED", 1, 2, 0, None, None)]
    rows = cmp.row_diff(_details(spark, d), "a", "b").collect()
    assert len(rows) == 1 and rows[0].row_hash is None
    strict = {(r.row_hash, r.count_a, r.count_b, r.side) for r in cmp.row_diff_strict(_details(spark, d), "a", "b")
              .collect()}
    assert strict == {("x", 2, 1, "both"), (None, 1, 0, "a_only")}


def test_empty_run_counts_as_redacted(spark):
    from runlens.sources.tables import XMLA_RESPONSES
    r = spark.createDataFrame([("b", "m", "q", None, "h", "SUCCEEDED", 1, 1, "x", "y", None)], XMLA_RESPONSES)
    assert cmp.is_redacted(r, "a").collect()[0].redacted is True


def _headers(spark, rows):
    base = dt.datetime(2024, 6, 1, tzinfo=UTC)
    data = [(run, "m", "q", None, h, "SUCCEEDED", s, e, "t", u, base + dt.timedelta(seconds=e), d)
            for run, h, s, e, u, d in rows]
    return spark.createDataFrame(data, SQL_HEADERS)


def test_latest_rows_pair_across_load_levels(spark):
    h = _headers(spark, [("a", "h", 1, 1, 10, 100), ("a", "h", 1, 2, 20, 100),
                         ("b", "h", 1, 3, 10, 300), ("b", "h", 1, 4, 20, 300)])
    assert cmp.latency_diff_latest(h, "a", "b", 0).count() == 4
    assert cmp.latency_diff_latest(h, "a", "b", 0, match_load=True).count() == 2


def test_latency_gate_is_two_sided_and_inclusive(spark):
    h = _headers(spark, [("a", "h1", 1, 1, 10, 100), ("b", "h1", 1, 2, 10, 170),
                         ("a", "h2", 2, 3, 10, 100), ("b", "h2", 2, 4, 10, 30),
                         ("a", "h3", 3, 5, 10, 100), ("b", "h3", 3, 6, 10, 169),
                         ("a", "h4", 4, 7, 10, 0), ("b", "h4", 4, 8, 10, 50)])
    got = {r.query_hash: r.perf_change for r in cmp.latency_diff_by_session(h, "a", "b", 70).collect()}
    assert got == {"h1": "SLOWER", "h2": "FASTER"}


def test_pct_change_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(20000, 20201), (200, 1), (3, 0), (0, 5)], "a long, b long")
    got = [r.p for r in df.select(pct_change("a", "b").alias("p")).collect()]
    assert got == [1.01, -99.5, -100.0, None]


def test_fingerprint_rows_match_plain_python(spark, sf001):
    from runlens.plans import jobs
    import decimal
    cust = spark.read.parquet(f"{sf001}/customer.parquet").collect()

    def money(x):
        if x is None:
            return None
        v = decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return str(v + 0) if v != 0 else "0.00"

    want = sorted((c.c_custkey, hashlib.sha256(json.dumps(
        [None if v is None else str(v) for v in (c.c_custkey, c.c_name, c.c_nationkey)] + [money(c.c_acctbal)]
        + [c.c_mktsegment], separators=(",", ":"), ensure_ascii=False).encode()).hexdigest()) for c in cust)
    got = sorted(tuple(r) for r in jobs.fingerprint_rows(spark, sf001).collect())
    assert got == want


def test_tier_labels_are_padded_not_trimmed(spark):
    df = spark.createDataFrame([(0,), (5,), (50,), (None,)], "t long")
    got = [r.l for r in df.select(tier_label("t").alias("l")).collect()]
    assert got == ["     0-20000", "100000-120000", "1000000-1020000", None]


def test_real_null_member_is_distinct_from_all_and_zero_is_not_empty(spark):
    facts = spark.createDataFrame([(None, 0.0, 0.0, 0.0), ("A", 1.0, 10.0, 0.0)],
                                  "segment string, l_quantity double, l_extendedprice double, l_discount double")
    rows = {(r.is_all, r.segment): r for r in cube.drilldown_level(facts, "segment").collect()}
    assert set(rows) == {(True, None), (False, None), (False, "A")}
    cells = cube.crossjoin_levels(facts, ["segment"]).collect()
    assert len(cells) == 3


def test_percentiles_nearest_rank_and_approx_within_one_percent(spark, sf001):
    from runlens.plans import jobs
    exact = {(r.run_id, r.level, r.query_hash): r for r in jobs.latency_percentiles(spark, sf001).collect()}
    approx = {(r.run_id, r.level, r.query_hash): r for r in jobs.latency_percentiles_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (e.executions, e.failures, e.min_ms, e.max_ms) == (a.executions, a.failures, a.min_ms, a.max_ms)
        if e.level == "run":
            for p in ("p50_ms", "p95_ms"):
                assert (getattr(a, p) is None) == (getattr(e, p) is None)


def test_observed_concurrency_nets_out_touching_executions(spark):
    h = _headers(spark, [("a", "h", 1, 1, 1, 1000), ("a", "h", 1, 2, 1, 1000)])
    # execution 1 runs [1s, 2s), execution 2 runs [2s, 3s): the end and start at 2s cancel
    got = [(r.in_flight, r.peak_so_far) for r in stats.observed_concurrency(h).orderBy("at_ts").collect()]
    assert got == [(1, 1), (0, 1)]


def test_cents_agree_with_decimal_rounding(spark):
    import decimal
    import random
    rnd = random.Random(5)
    values = [1.005, 2.675, -1.005, 0.125, -0.125, 1e7 + 0.005, 123456.785, 0.0, -0.004, 99999.995]
    values += [round(rnd.uniform(-2e5, 2e5), rnd.choice([2, 3, 4, 6])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    from runlens.functions.exprs import cents
    got = [r.c for r in df.select(cents("x").alias("c")).collect()]
    want = [int((decimal.Decimal(repr(v)) * 100).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
            for v in values]
    assert got == want


def test_drilldown_over_no_facts_keeps_the_all_row(spark):
    facts = spark.createDataFrame([], "year int, l_quantity double, l_extendedprice double, l_discount double")
    rows = cube.drilldown_level(facts, "year").collect()
    assert len(rows) == 1 and rows[0].is_all and rows[0].facts == 0 and rows[0].quantity is None


def test_approximate_percentiles_hold_their_rank_bound(spark, sf001):
    import math
    from collections import defaultdict
    from runlens.plans import jobs
    rows = spark.read.parquet(f"{sf001}/sql_headers.parquet").dropDuplicates(["run_id", "execution_id"]).collect()
    pops = defaultdict(list)
    for r in rows:
        if r.status == "SUCCEEDED" and r.duration_ms is not None:
            pops[(r.run_id, "query", r.query_hash)].append(r.duration_ms)
            pops[(r.run_id, "run", None)].append(r.duration_ms)
    for r in jobs.latency_percentiles_approx(spark, sf001).collect():
        pop = sorted(pops.get((r.run_id, r.level, r.query_hash), []))
        n = len(pop)
        for p in (50, 75, 95, 99):
            v = getattr(r, f"p{p}_ms")
            if n == 0:
                assert v is None
                continue
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(pop) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r, p)


def test_count_parity_two_models_fails_and_passes_per_model(spark):
    # made-up archive rows for the test: two models with equal counts in each run
    rows = [(run, m, "q", None, "h", "SUCCEEDED", 1, i, "t", 1, dt.datetime(2024, 6, 1, tzinfo=UTC), 5)
            for run in ("a", "b") for i, m in enumerate(["m1", "m2"])]
    h = spark.createDataFrame(rows, SQL_HEADERS)
    d = spark.createDataFrame([], SQL_DETAILS)
    plain = {r.check_name: r.violations for r in cmp.compare_sql_runs(h, d, "a", "b").collect()}
    per = {r.check_name: r.violations for r in cmp.compare_sql_runs(h, d, "a", "b", per_model=True).collect()}
    assert plain["count_parity_headers"] == 4 and per["count_parity_headers"] == 0


def test_observed_concurrency_does_not_depend_on_blocking(spark, sf0001):
    h = spark.read.parquet(f"{sf0001}/sql_headers.parquet")
    coarse = sorted(tuple(r) for r in stats.observed_concurrency(h, blocks=1).collect())
    fine = sorted(tuple(r) for r in stats.observed_concurrency(h, blocks=64, rows_per_block=3).collect())
    assert coarse == fine and len(coarse) > 0
