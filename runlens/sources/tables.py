"""Explicit schemas of the history, archive and policy tables, and their readers.

Tables are read with a fixed schema, never inferred, so a file written by
another producer fails loudly instead of changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, B, TS, D = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUERIES = _schema(("query_id", L), ("service", S), ("query_language", S), ("query_text", S))
QUERY_RESULTS = _schema(("query_id", L), ("succeeded", B), ("finished", TS), ("result_size", L))
QUERIES_PLANNED = _schema(("query_id", L), ("cube_name", S), ("project_id", S), ("planning_started", TS))
SUBQUERIES = _schema(("query_id", L), ("subquery_text", S))

# Columns every archive table starts with; (run_id, execution_id) names one execution.
SHARED = [("run_id", S), ("model", S), ("query_name", S), ("source_query_id", S), ("query_hash", S),
          ("status", S), ("session_id", L), ("execution_id", L)]
HEADER_EXTRA = [("test_name", S), ("concurrent_users", L), ("header_ts", TS), ("duration_ms", L)]
SQL_HEADERS = _schema(*SHARED, *HEADER_EXTRA)
XMLA_HEADERS = _schema(*SHARED, *HEADER_EXTRA)
SQL_DETAILS = _schema(*SHARED, ("rownumber", L), ("row_hash", S), ("row_text", S))
XMLA_RESPONSES = _schema(*SHARED, ("response_hash", S), ("soap_body_hash", S), ("response_text", S))

REDACTION_POLICY = _schema(("model_key", S), ("redact_raw_data", B), ("log_result_rows", B),
                           ("log_response_body", B))
CATALOG_FILES = _schema(("file_name", S), ("content", S))
RUN_LOG_LINES = _schema(("log_file", S), ("line_no", L), ("line", S))

SCHEMAS: dict[str, T.StructType] = {
    "queries": QUERIES,
    "query_results": QUERY_RESULTS,
    "queries_planned": QUERIES_PLANNED,
    "subqueries": SUBQUERIES,
    "sql_headers": SQL_HEADERS,
    "sql_details": SQL_DETAILS,
    "xmla_headers": XMLA_HEADERS,
    "xmla_responses": XMLA_RESPONSES,
    "redaction_policy": REDACTION_POLICY,
    "catalog_files": CATALOG_FILES,
    "run_log_lines": RUN_LOG_LINES,
}

ARCHIVE_TABLES = ("sql_headers", "sql_details", "xmla_headers", "xmla_responses")
STAR_TABLES = ("lineitem", "orders", "customer", "supplier", "part", "nation", "region")


def table_path(root: str, name: str) -> str:
    """A table is the parquet file or folder ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """``path`` for a file stream, which takes a single file only as a pattern that names it."""
    return path if "*" in path else f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; known tables get their explicit schema, star tables keep the file's."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_history(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four query-history tables of the server's database export."""
    return {n: read_table(spark, root, n) for n in ("queries", "query_results", "queries_planned", "subqueries")}


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star-schema tables the cube and the SQL catalog queries run over."""
    return {n: read_table(spark, root, n) for n in STAR_TABLES}


HISTORY_TABLES = ("queries", "query_results", "queries_planned", "subqueries")


def read_history_jdbc(spark: SparkSession, url: str, properties: dict[str, str], schema_prefix: str = "",
                      num_partitions: int = 64) -> dict[str, DataFrame]:
    """The four history tables straight from the server's database over JDBC.

    ``schema_prefix`` (for example ``"history."``) selects the layout: server
    installations keep the same tables under different schemas. Each table is
    read in ``num_partitions`` parallel ranges of query_id; the bounds come from
    a one-row min/max query, and rows outside them still land in the edge ranges.
    Columns are cast to the explicit schemas.
    """
    tables = {}
    for name in HISTORY_TABLES:
        source = f"{schema_prefix}{name}"
        bounds = spark.read.jdbc(url, f"(SELECT MIN(query_id) AS lo, MAX(query_id) AS hi FROM {source}) b",
                                 properties=properties).first()
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, source, properties=properties)
        else:
            df = spark.read.jdbc(url, source, column="query_id", lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                                 properties=properties)
        schema = SCHEMAS[name]
        tables[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return tables
