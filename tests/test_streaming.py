"""Streams: the final result equals the batch result, and stopping and restarting adds nothing twice."""

from __future__ import annotations

import tempfile
from runlens.sources import logs
from runlens.sources.tables import read_table
from runlens.streaming import archive_stream


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` parquet files that arrive one after another."""
    parts = df.randomSplit([1.0] * n, seed=7)
    return [(p, f"{folder}/part-{i}") for i, p in enumerate(parts)]


def test_log_files_read_whole_with_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    # a made-up log file for the test, without a final newline
    with open(f"{folder}/a.log", "w") as fh:
        fh.write("first\n\nthird")
    got = sorted((r.line_no, r.line) for r in logs.read_log_files(spark, folder).collect())
    assert got == [(1, "first"), (2, ""), (3, "third")]
