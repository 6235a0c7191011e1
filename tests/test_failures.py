"""Failure causes, log files read in byte ranges, and query templates, each against plain Python."""

from __future__ import annotations

import re
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runlens.operators import failures, harvest
from runlens.plans import jobs
from runlens.sources import logs
from runlens.sources.tables import read_history, read_table
from tests.conftest import data_dir


def _causes(lines: list, headers: dict[str, list]) -> set[tuple]:
    files, found = defaultdict(list), defaultdict(set)
    for r in lines:
        files[r.log_file].append((r.line_no, r.line))
    for rows in files.values():
        open_error, message = None, None
        for _, text in sorted(rows):
            prefix = re.match(logs.PREFIX, text)
            if prefix:
                open_error, message = None, None
                if prefix[2] == "ERROR":
                    ids = re.search(r"runId='([^']*)'", text), re.search(r"execution_id='([^']*)'", text)
                    open_error = (prefix[3], ids[0][1], ids[1][1]) if all(ids) else None
            elif open_error and message is None and text and text[0] not in " \t":
                message = re.sub("[0-9]+", "#", text)
                found[open_error].add(message)
    out = defaultdict(list)
    for protocol, rows in headers.items():
        for r in rows:
            own = found.get((failures.LOGGERS[protocol], r.run_id, str(r.execution_id)))
            out[protocol, r.run_id, min(own, key=str.encode) if own else None].append(r.query_hash)
    return {(*k, len(v), len({h for h in v if h is not None})) for k, v in out.items()}


@pytest.mark.parametrize("folder, piece", [("sf0.001", 100_000), ("sf0.001", 7), ("odd", 100_000)])
def test_failure_causes_equal_reading_files_line_by_line(spark, monkeypatch, folder, piece):
    monkeypatch.setattr(failures, "PIECE_LINES", piece)
    root = str(data_dir() / folder)
    headers = {"sql": jobs.sql_log_headers(spark, root), "xmla": jobs.xmla_log_headers(spark, root)}
    got = {tuple(r) for r in jobs.failure_causes(spark, root).collect()}
    assert got == _causes(read_table(spark, root, "run_log_lines").collect(), {p: h.where("status = 'FAILED'").collect() for p, h in headers.items()})
    assert len(got) > 2


def test_large_log_files_are_numbered_across_byte_ranges(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    # made-up log files: lines of very different length, one without a final newline
    texts = {"a": [f"{i} " + "x" * (i * 37 % 900) for i in range(4000)] + ["", "é", "last"], "b": ["one", "", "three"], "c": [""] * 50}
    for name, lines in texts.items():
        Path(f"{folder}/{name}.log").write_text("\n".join(lines) + ("" if name == "a" else "\n"), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = logs.read_log_files(spark, folder)
        rows = got.select(F.regexp_extract("log_file", r"(\w)\.log$", 1), "line_no", "line", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r[:3] for r in rows) == sorted((n, i + 1, t) for n, lines in texts.items() for i, t in enumerate(lines))
    assert len({r[3] for r in rows}) > 10


def _template(text: str) -> str:
    """The same rules, a character at a time."""
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c == "'" and (end := text.find("'", i + 1)) > 0:
            out.append("?")
        elif text.startswith("&[", i) and (end := text.find("]", i)) > 0:
            out.append("&?")
        elif c in '"[' and (end := text.find('"' if c == '"' else "]", i + 1)) > 0:
            out.append(text[i:end + 1])
        elif c in " \t\n\r":
            end = i
            while end + 1 < len(text) and text[end + 1] in " \t\n\r":
                end += 1
            out.append(" ")
        elif c in "0123456789" and not (i and re.match("[A-Za-z0-9_]", text[i - 1])):
            end = i + re.match(r"[0-9]+(\.[0-9]+)?", text[i:]).end() - 1
            out.append("?")
        else:
            end = i
            out.append(c)
        i = end + 1
    joined = re.sub(r"\?[?, ]*\?", "?", "".join(out)).strip(" ")
    return re.sub("[A-Z]", lambda m: m[0].lower(), joined)


def test_query_templates_follow_the_text_from_left_to_right(spark, sf0001):
    texts = ["SELECT 'it''s', 12.50 , 3 FROM t1 WHERE a_2=5 AND É5 IN (1,2,\t3 )", "x 'open \"Q 1\" 2", "[A 1].&[B 2].&[C", "1.2.3 a1.5 _9 9a", "&&[x]]", "",
             "  '' \n", "'a' [b' 1] 'c", '"un 1', "? , ?5", " 1", "IN (" + ", ".join(map(str, range(30_000))) + ")", "'\n" * 3001]
    texts += [r.query_text for r in read_table(spark, sf0001, "queries").select("query_text").distinct().collect()]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", harvest.query_template("text")).collect()
    assert all(r[1] == _template(r[0]) for r in rows) and rows[11][1] == "in (?)"


def test_regression_suite_picks_the_most_frequent_text(spark, sf0001):
    groups = defaultdict(lambda: defaultdict(list))
    for r in harvest.eligible_history(read_history(spark, sf0001), jobs.HARVEST_AS_OF, jobs.LOOKBACK_DAYS).collect():
        groups[r.query_language, r.cube_name, _template(r.query_text)][r.query_text].append(str(r.query_id))
    want = []
    for key, texts in groups.items():
        best = min(texts, key=lambda t: (-len(texts[t]), t.encode()))
        want.append((*key, len(texts), sum(map(len, texts.values())), best, max(texts[best])))
    got = jobs.regression_suite(spark, sf0001)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 5
    folder = Path(got.inputFiles()[0].removeprefix("file://").removeprefix("file:")).parent.parent
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(folder / "files"))
    assert sorted(r.query_text for r in read.collect()) == sorted(w[5] for w in want)
