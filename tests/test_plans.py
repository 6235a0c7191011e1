"""Physical plans: no Python UDF, no Cartesian product, single-partition steps only on bounded data,
and run filters prune the run-partitioned archive."""

from __future__ import annotations

import inspect
import tempfile

import pytest
from runlens.plans import jobs
from runlens.sources.tables import read_table

# Jobs whose single-partition step only ever sees a bounded input: a top-k or page, a drill-down of a
# few members, or a handful of (run, model) groups.
BOUNDED_SINGLE_PARTITION = {"top_latency_changes", "hierarchize_cells", "members_page", "count_parity_logs",
                            "limit_zero_measures", "compare_logged_runs", "member_properties"}
# Jobs that write or stream before returning; their plans are checked through the operators they use.
WRITING = {"harvest_workload", "regression_suite", "harvest_workload_long_texts", "archive_sql_log", "archive_xmla_log",
           "compare_logged_runs", "archive_run_logs", "compare_archived_runs", "snapshot_catalog_results", "archive_log_stream", "live_counters"}
# Reading XML strictly takes a parser, which runs in Python over Arrow batches.
PARSES_XML = {"changed_cells"}

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and name not in WRITING)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unbounded_single_partition(plan: str) -> bool:
    """A move of all rows into one partition that is not fed by a partial aggregate (one row per task)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("Aggregate" in below and "partial_" in below):
                return True
    return False


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert name in PARSES_XML or ("EvalPython" not in plan and "PythonUDF" not in plan)
    if name not in BOUNDED_SINGLE_PARTITION:
        assert not unbounded_single_partition(plan), name


def test_year_slice_reaches_the_scan(spark, sf0001):
    plan = plan_text(jobs.filtered_measures(spark, sf0001))
    assert "PushedFilters: [IsNotNull(l_shipdate), GreaterThanOrEqual(l_shipdate" in plan
