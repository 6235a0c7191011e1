"""Production use of aggregates and users at once, on small made-up histories."""

from __future__ import annotations

import datetime as dt

from runlens.operators import production

ELIGIBLE = "query_id long, query_language string, cube_name string, query_text string, planning_started timestamp, finished timestamp"


def _at(day: int, seconds: float) -> dt.datetime:
    return dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_users_carry_over_from_earlier_hours_and_days(spark):
    spans = [(1, 86000, 2, 7200), (2, 3600, 2, 3601), (2, 3601, 2, 3602), (2, 3601.5, 2, 3601.75), (2, 86399, 3, 10), (3, 5, 3, 5), (3, 50, 3, 51)]
    rows = [(i, "mdx", "c", "q", _at(*s[:2]), _at(*s[2:])) for i, s in enumerate(spans)]
    got = {r.hour: (str(r.day), r.starts, r.users) for r in production.load_profile(spark.createDataFrame(rows, ELIGIBLE)).collect()}
    assert got == {h: ("2024-05-02", {1: 3, 23: 1}.get(h, 0), {0: 1, 1: 3, 23: 1}.get(h, 0)) for h in range(24)}


def test_aggregate_names_are_whole_words(spark):
    texts = ["from AS_AGG_one, as-agg-one x", "as_agg_one", "from fact_sales", None, "was_agg_no", "as_agg_two"]
    rows = [(i, "sql", "c", "q", _at(1, 0), _at(1, 10 * (i + 1))) for i in range(len(texts))]
    subqueries = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, "as_agg_one"), (5, "fact_sales")], "query_id long, subquery_text string")
    got = {r.aggregate: tuple(r)[2:] for r in production.aggregate_savings(spark.createDataFrame(rows, ELIGIBLE), subqueries).collect()}
    # texts without an aggregate took 30 and 50 seconds
    assert got == {"as_agg_one": (2, 1, 2, 30.0, 80.0), "as-agg-one": (1, 1, 1, 10.0, 40.0), "as_agg_two": (1, 1, 1, 60.0, 40.0)}
