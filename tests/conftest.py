"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB reference runner."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

SQL_DIR = Path(__file__).resolve().parent.parent / "runlens" / "plans" / "sql"


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="runlens-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("runlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", scratch + "/shared")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_canon(x) for x in v)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _sort_key(row) -> str:
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def canon_rows(rows) -> list:
    out = [tuple(_canon(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list) -> None:
    """Equal multisets of rows; doubles compared with a relative tolerance of 1e-9."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"


def spark_rows(df) -> list:
    return canon_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return canon_rows([tuple(r[i] for i in idx) for r in data])
