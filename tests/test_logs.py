"""Run-log parsing and splitting against a plain Python reading of the same lines."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from runlens.plans import jobs
from runlens.sources import logs
from tests.conftest import canon_rows, data_dir, spark_rows

LEVEL = r"(?:[A-Z]{5}|[A-Z]{4} |[A-Z]{3}  |[A-Z]{2}   |[A-Z]    )"
HEAD = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (" + LEVEL + r") ([A-Za-z0-9_.$]+):(\d+) - ")
PAIR = re.compile(r"([A-Za-z0-9_]+)='([^']*)' ")
LONGS = {"session_id", "execution_id", "concurrent_users", "duration_ms", "rownumber"}
TEXTS = {"row_text", "response_text"}
KEYS = ["kind", "run_id", "model", "query_name", "source_query_id", "query_hash", "status", "session_id",
        "execution_id", "test_name", "concurrent_users", "header_ts", "duration_ms", "rownumber", "row_hash",
        "row_text", "response_hash", "soap_body_hash", "response_text"]


def _convert(key, value):
    if key in LONGS:
        if not re.fullmatch(r"-?[0-9]+", value) or not -2**63 <= int(value) < 2**63:
            raise ValueError(value)
        return int(value)
    if key in TEXTS:
        try:
            return base64.b64decode(value, validate=True).decode("utf-8")
        except (binascii.Error, UnicodeDecodeError) as e:
            raise ValueError(value) from e
    if key == "header_ts":
        return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S.%f")
    return value


def plain_parse(log_file, line_no, line):
    m = HEAD.match(line)
    ts = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S") if m else None
    head = (log_file, line_no, ts, m.group(2).rstrip() if m else None, m.group(3) if m else None)
    rest = line[m.end():] if m else ""
    pairs, pos = [], 0
    while m and pos < len(rest):
        p = PAIR.match(rest, pos)
        if not p:
            break
        pairs.append((p.group(1), p.group(2)))
        pos = p.end()
    ok = bool(m) and bool(pairs) and pos == len(rest)
    values = {}
    if ok:
        seen = {}
        for k, v in pairs:
            seen.setdefault("run_id" if k == "runId" else k, v)
        try:
            for k in KEYS:
                v = seen.get(k)
                values[k] = None if v in (None, "") else _convert(k, v)
        except ValueError:
            ok = False
    cols = [values.get(k) if ok else None for k in KEYS]
    return (*head, *cols, not ok)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_plain_reader(spark, folder):
    path = f"{data_dir() / folder}/run_log_lines.parquet"
    rows = pq.read_table(path).to_pylist()
    want = canon_rows([plain_parse(r["log_file"], r["line_no"], r["line"]) for r in rows])
    got = spark_rows(logs.parse_run_log(spark.read.parquet(path)).select(*logs.PARSED_COLUMNS))
    assert got == want


def test_parse_odd_lines(spark):
    # made-up log lines for the test: good, stack trace, bad integer, bad base64, cut off, blank, padded level
    lines = [
        ("f", 1, "2024-06-01 00:00:01 INFO  SqlLogger:5 - kind='header' runId='r1' execution_id='7' duration_ms='' "),
        ("f", 2, "\tat org.example.Thing.run(Thing.java:1)"),
        ("f", 3, "2024-06-01 00:00:02 INFO  SqlLogger:5 - kind='header' runId='r1' execution_id='x7' "),
        ("f", 4, "2024-06-01 00:00:03 INFO  SqlLogger:5 - kind='detail' runId='r1' row_text='@@@' "),
        ("f", 5, "2024-06-01 00:00:04 ERROR SqlLogger:9 - kind='header' runId='r1' executi"),
        ("f", 6, ""),
        ("f", 7, "2024-06-01 00:00:05 WARN  XmlaLogger:3 - kind='detail' runId='r2' row_text='aGk=' "),
    ]
    df = spark.createDataFrame(lines, "log_file string, line_no bigint, line string")
    got = {r.line_no: r for r in logs.parse_run_log(df).collect()}
    assert not got[1].parse_error and got[1].execution_id == 7 and got[1].duration_ms is None
    assert got[2].parse_error and got[2].log_ts is None
    assert got[3].parse_error and got[3].run_id is None and got[3].level == "INFO"
    assert got[4].parse_error
    assert got[5].parse_error and got[5].level == "ERROR" and got[5].logger == "SqlLogger"
    assert got[6].parse_error
    assert not got[7].parse_error and got[7].row_text == "hi" and got[7].level == "WARN"


def _plain_split(parsed, logger, kind, keys, columns):
    best = {}
    for r in parsed:
        d = dict(zip(logs.PARSED_COLUMNS, r))
        if d["parse_error"] or d["logger"] != logger or d["kind"] != kind:
            continue
        k = tuple(d[c] for c in keys)
        if any(v is None for v in k):
            continue
        if k not in best or (d["log_file"], d["line_no"]) > (best[k]["log_file"], best[k]["line_no"]):
            best[k] = d
    return canon_rows([tuple(d[c] for c in columns) for d in best.values()])


@pytest.mark.parametrize("name,logger,kind,keys,columns", [
    ("sql_log_headers", "SqlLogger", "header", ["run_id", "execution_id"], logs.HEADER_COLUMNS),
    ("sql_log_details", "SqlLogger", "detail", ["run_id", "execution_id", "rownumber"], logs.DETAIL_COLUMNS),
    ("xmla_log_headers", "XmlaLogger", "header", ["run_id", "execution_id"], logs.HEADER_COLUMNS),
    ("xmla_log_responses", "XmlaLogger", "response", ["run_id", "execution_id"], logs.RESPONSE_COLUMNS),
])
def test_split_keeps_last_line_per_key(spark, sf001, name, logger, kind, keys, columns):
    rows = pq.read_table(f"{sf001}/run_log_lines.parquet").to_pylist()
    parsed = [plain_parse(r["log_file"], r["line_no"], r["line"]) for r in rows]
    want = _plain_split(parsed, logger, kind, keys, columns)
    got = spark_rows(getattr(jobs, name)(spark, sf001).select(*columns))
    assert got == want


def test_run_ids_in_first_seen_order(spark):
    # made-up log lines for the test: an empty id, two ids on one line, a repeat
    lines = [("f", 1, "x runId='' y"), ("f", 2, "a runId='b' then runId='a' "), ("f", 3, "runId='b'"),
             ("g", 1, "runId='a'")]
    df = spark.createDataFrame(lines, "log_file string, line_no bigint, line string")
    got = sorted(tuple(r) for r in logs.extract_run_ids(df).collect())
    assert got == [("f", 1, "b"), ("f", 2, "a"), ("g", 1, "a")]


def test_quarantine_is_the_parse_errors(spark, sf001):
    q = jobs.quarantine_log_lines(spark, sf001)
    p = jobs.parse_run_log(spark, sf001).filter("parse_error")
    assert q.count() == p.count() > 0
    assert q.join(p, ["log_file", "line_no"], "left_anti").count() == 0
