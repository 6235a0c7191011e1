"""Archive faults against plain Python, on the given tables and on rows with every fault."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.operators import stats
from runlens.operators.audit import PROTOCOLS
from runlens.plans import jobs
from runlens.sources.tables import read_table
from tests.conftest import data_dir


def _faults(tables: dict[str, list], policy: list) -> Counter:
    rules = {p.model_key: p for p in policy}
    found = Counter()
    for headers, results, due, text, _ in PROTOCOLS.values():
        rows, seen = defaultdict(list), defaultdict(list)
        for r in tables[headers]:
            seen[r.run_id, r.execution_id].append(r)
        for r in tables[results]:
            rows[r.run_id, r.execution_id].append(r)
            rule = rules.get((r.model or "").replace(" ", "_"))
            logs = rule is None or (rule.log_result_rows if text == "row_text" else rule.log_response_body) is not False
            hides = rule is None or rule.redact_raw_data is not False
            found[results, r.run_id, "raw_values"] += r[text] not in (None, "REDACTED") and (hides or not logs)
        for key, own in seen.items():
            found[headers, key[0], "repeated_rows"] += len(own) - 1
            found[headers, key[0], "no_result"] += any(r.status == due for r in own) and key not in rows
        for key, own in rows.items():
            numbers = {r.rownumber for r in own} if text == "row_text" else {0}
            found[results, key[0], "repeated_rows"] += len(own) - len(numbers)
            found[results, key[0], "no_header"] += key not in seen
            found[results, key[0], "status_differs"] += any(r.status != h.status for r in own for h in seen[key]) if key in seen else 0
            found[results, key[0], "missing_rows"] += max((n for n in numbers if n is not None), default=0) > sum(n is not None and n > 0 for n in numbers)
    return +found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_checking_each_execution(spark, folder):
    root = str(data_dir() / folder)
    got = {(r.table_name, r.run_id, r.issue): r.found for r in jobs.audit_archive(spark, root).collect()}
    tables = {t: read_table(spark, root, t).collect() for own in PROTOCOLS.values() for t in own[:2]}
    assert got == dict(_faults(tables, read_table(spark, root, "redaction_policy").collect())) and got


def test_far_off_timestamp_leaves_concurrency_blocks_even(spark):
    # made-up headers: 5,000 executions within minutes and one decades before
    rows = spark.range(5001).select(F.lit("r").alias("run_id"), F.col("id").alias("execution_id"), F.lit(1500).alias("duration_ms"),
                                    F.timestamp_seconds(F.when(F.col("id") == 0, 0).otherwise(1_700_000_000 + F.col("id") / 7)).alias("header_ts"))
    got = stats.observed_concurrency(rows, blocks=50).orderBy("at_ts").collect()
    flight = peak = 0
    changes = Counter()
    for r in rows.collect():
        t = round(r.header_ts.timestamp() * 1e6)
        changes[t] += 1
        changes[t + 1_500_000] -= 1
    want = []
    for t, d in sorted((t, d) for t, d in changes.items() if d):
        flight += d
        peak = max(peak, flight)
        want.append((t, flight, peak))
    assert [(round(r.at_ts.timestamp() * 1e6), r.in_flight, r.peak_so_far) for r in got] == want


def test_totals_beyond_long_hundredths_stay_exact(spark):
    from runlens.functions.exprs import sum_money
    total = spark.createDataFrame([(5e16,), (5e16,), (0.125,)], "x double").agg(sum_money("x")).first()[0]
    assert str(total) == "100000000000000000.13"
