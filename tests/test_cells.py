"""Changed cells of XMLA responses, against a plain reading of every response."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from runlens.operators import cells
from runlens.plans import jobs
from runlens.sources.tables import read_table
from tests.conftest import data_dir


def test_changed_cells_equal_reading_every_response(spark):
    root = str(data_dir() / "sf0.1")  # the smaller tables hold no changed cell
    seen = defaultdict(lambda: {jobs.BASELINE_RUN: defaultdict(set), jobs.CANDIDATE_RUN: defaultdict(set)})
    answered = defaultdict(set)
    for r in read_table(spark, root, "xmla_responses").where("response_text like '%CellOrdinal%'").collect():
        if r.run_id in (jobs.BASELINE_RUN, jobs.CANDIDATE_RUN) and (r.response_text or "").endswith("</soap:Envelope>"):
            answered[r.model, r.query_hash].add(r.run_id)
            for cell, value in re.findall(r'<Cell CellOrdinal="(\d+)"><Value>([^<]*)</Value>', r.response_text):
                seen[r.model, r.query_hash][r.run_id][int(cell)].add(unescape(value))
    want = {}
    for query, runs in seen.items():
        a, b = runs[jobs.BASELINE_RUN], runs[jobs.CANDIDATE_RUN]
        want |= {(*query, c): (sorted(a[c]), sorted(b[c])) for c in {*a, *b} if a[c] != b[c] and len(answered[query]) == 2}
    got = {(r.model, r.query_hash, r.cell): (r.values_a, r.values_b) for r in jobs.changed_cells(spark, root).collect()}
    assert got == want and got


def test_odd_responses(spark):
    # made-up responses: other namespaces, references, blanks, broken XML, cells that one run lacks
    def cell(n, value):
        return f'<x:Cell CellOrdinal="{n}">{value}</x:Cell>'

    def response(*found):
        return f'<r xmlns:x="urn:x">{"".join(found)}</r>'

    a = response(cell(0, "<x:Value>1.5</x:Value><x:Value>9</x:Value>"), cell(1, "<Value>a &amp; b</Value>"), cell(2, "<Value/>"), cell(3, "<Value> 5</Value>"),
                 cell("x", "<Value>1</Value>"), cell(4, "<Value>7</Value>"), cell(5, "<Value>same</Value>"))
    b = response(cell(5, "<Value>same</Value>"), cell(0, "<Value>2e0</Value>"), cell(1, "<Value>a</Value>"), cell(3, "<Value>5</Value>"), cell("x", "<Value>2</Value>"))
    rows = [("a", "m", "q", a), ("a", "m", "q", a), ("b", "m", "q", b), ("b", "m", "q", b[:-4]), ("b", "m", "q", None),
            ("a", "m", "only a", a), ("b", "m", "only a", "REDACTED"), ("a", "m", "no cells", a), ("b", "m", "no cells", "<r/>")]
    got = cells.changed_cells(spark.createDataFrame(rows, "run_id string, model string, query_hash string, response_text string"), "a", "b").collect()
    assert {r.cell: (r.values_a, r.values_b, r.change) for r in got if r.query_hash == "q"} == {
        0: (["1.5"], ["2e0"], 0.5), 1: (["a & b"], ["a"], None), 3: ([" 5"], ["5"], None), 4: (["7"], [], None)}
    assert {r.cell for r in got if r.query_hash == "no cells"} == {0, 1, 3, 4, 5}
    assert {r.query_hash for r in got} == {"q", "no cells"}
