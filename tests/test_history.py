"""Histories over all runs, against plain Python and the comparison of two runs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.operators import compare
from runlens.plans import jobs
from runlens.sources.tables import  read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verdict_history_equals_comparing_each_pair(spark, folder):
    root = str(data_dir() / folder)
    got = defaultdict(dict)
    for r in jobs.verdict_history(spark, root).collect():
        got[r.protocol, r.pair, r.run_a, r.run_b][r.check_name] = (r.violations, r.passed, r.first_failure)
    failed = set()
    for protocol, tables, judge in (("sql", ("sql_headers", "sql_details"), compare.compare_sql_runs),
                                    ("xmla", ("xmla_headers", "xmla_responses"), compare.compare_xmla_runs)):
        h, rows = (read_table(spark, root, t) for t in tables)
        began = {r.run_id: r.t for r in h.groupBy("run_id").agg(F.min("header_ts").alias("t")).collect()}
        own = {r.run_id for r in h.where("test_name = 'regression'").select("run_id").distinct().collect()}
        runs = sorted(own, key=lambda r: (began[r], r))
        assert [k[1:] for k in sorted(got) if k[0] == protocol] == [(i + 1, a, b) for i, (a, b) in enumerate(zip(runs, runs[1:]))]
        for i, (a, b) in enumerate(zip(runs, runs[1:])):
            want = {r.check_name: (r.violations, r.passed, not r.passed and (protocol, r.check_name) not in failed)
                    for r in judge(h, rows, a, b, 70).collect()}
            assert got[protocol, i + 1, a, b] == want
            failed |= {(protocol, name) for name, (_, passed, _) in want.items() if not passed}
    assert got


def test_latency_shift_equals_comparing_all_pairs_of_executions(spark, sf0001):
    got = {(r.model, r.query_hash, r.concurrent_users): r for r in jobs.latency_shift(spark, sf0001).collect()}
    sides = defaultdict(lambda: ([], []))
    seen = set()
    for r in read_table(spark, sf0001, "sql_headers").collect():
        side = {jobs.BASELINE_RUN: 0, jobs.CANDIDATE_RUN: 1}.get(r.run_id)
        if side is not None and r.status == "SUCCEEDED" and r.duration_ms is not None and (r.run_id, r.execution_id) not in seen:
            seen.add((r.run_id, r.execution_id))
            sides[r.model, r.query_hash, r.concurrent_users][side].append(r.duration_ms)
    sides = {k: v for k, v in sides.items() if v[0] and v[1]}
    assert got.keys() == sides.keys() and len(got) > 5
    for key, (a, b) in sides.items():
        u = sum((y > x) + 0.5 * (y == x) for x in a for y in b)
        n, m, all_n, r = len(a), len(b), len(a) + len(b), got[key]
        ties = sum(t ** 3 - t for t in Counter(a + b).values())
        assert (r.n_a, r.n_b, r.median_a, r.median_b) == (n, m, sorted(a)[math.ceil(n / 2) - 1], sorted(b)[math.ceil(m / 2) - 1])
        assert math.isclose(r.p_slower, u / n / m)
        if len(set(a + b)) == 1:
            assert r.z is None and r.perf_change == "SAME"
        else:
            z = (u - n * m / 2) / math.sqrt(n * m / 12 * (all_n + 1 - ties / (all_n * (all_n - 1))))
            assert math.isclose(r.z, z, abs_tol=1e-9) and r.perf_change == ("SLOWER" if z >= 1.96 else "FASTER" if z <= -1.96 else "SAME")


def _result_versions(headers: list, details: list) -> list[tuple]:
    rows = defaultdict(dict)
    for r in details:
        if r.rownumber is not None and r.rownumber >= 1:
            rows[r.run_id, r.execution_id][r.rownumber] = r.row_hash
    runs = {(r.run_id, r.execution_id): r for r in headers if r.status == "SUCCEEDED"}
    answers = defaultdict(lambda: defaultdict(list))
    for r in sorted(runs.values(), key=lambda r: (r.header_ts, r.run_id, r.execution_id)):
        answers[r.model, r.query_hash][tuple(sorted(rows[r.run_id, r.execution_id].values(), key=str))].append(r)
    return sorted((*query, i + 1, len(answer), len(own), len({r.run_id for r in own}), own[0].run_id, own[0].header_ts, own[-1].run_id, own[-1].header_ts)
                  for query, found in answers.items() for i, (answer, own) in enumerate(found.items()))
