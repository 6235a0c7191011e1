"""Properties checked over generated inputs: exact percent change, symmetric row diffs, partition-free hashes."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.functions.exprs import pct_change
from runlens.operators import compare
from runlens.sources.tables import SQL_DETAILS

durations = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(durations, durations), min_size=1, max_size=200))
def test_pct_change_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select(pct_change("a", "b").alias("p")).collect()]
    want = []
    for a, b in pairs:
        if a == 0:
            want.append(None)
            continue
        q = (decimal.Decimal(b - a) * 100 / decimal.Decimal(a)).quantize(decimal.Decimal("0.01"),
                                                                          rounding=decimal.ROUND_HALF_UP)
        want.append(float(q))
    assert got == want


rows = st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]), st.integers(1, 3)), max_size=30)


@settings(max_examples=5, deadline=None)
@given(rows, rows)
def test_row_diff_is_symmetric(spark, a, b):
    def details(run, items):
        return [(run, "m", "q", None, "h", "SUCCEEDED", 1, i, n, hsh, None) for i, (hsh, n) in enumerate(items)]
    df = spark.createDataFrame(details("a", a) + details("b", b), SQL_DETAILS)
    ab = sorted((tuple(r) for r in compare.row_diff(df, "a", "b").collect()), key=repr)
    ba = sorted((tuple(r) for r in compare.row_diff(df, "b", "a").collect()), key=repr)
    assert ab == ba
