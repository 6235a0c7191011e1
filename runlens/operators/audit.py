"""Faults of the run archive that would falsify a comparison of runs or expose raw data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.exprs import REDACTED
from runlens.operators.redact import with_policy

EXECUTION = ["run_id", "execution_id"]
# Per protocol: its tables, the status that must come with result rows, the column of raw text and the policy's switch for it.
PROTOCOLS = {"sql": ("sql_headers", "sql_details", "FAILED", "row_text", "_log_rows"),
             "xmla": ("xmla_headers", "xmla_responses", "SUCCEEDED", "response_text", "_log_body")}


def _statuses(status: Column) -> list[Column]:
    """The least and greatest status, NULL being one of its own; a group has one status if they are equal."""
    known = F.struct(status.isNull(), status)
    return [F.min(known).alias("least"), F.max(known).alias("most")]


def _results(rows: DataFrame, policy: DataFrame, text: str, logged: str) -> DataFrame:
    """One row per execution: repeated rows, row numbers, statuses and raw values of its results."""
    exposed = F.col(text).isNotNull() & (F.col(text) != REDACTED) & (F.col("_redact") | ~F.col(logged))
    number = F.col("rownumber") if "rownumber" in rows.columns else F.lit(None).cast("long")
    # row by row first: an execution with very many rows is summed by many tasks
    by_row = (with_policy(rows, policy).groupBy(*EXECUTION, number.alias("number"))
              .agg(F.count("*").alias("n"), F.count_if(exposed).alias("raw"), *_statuses(F.col("status"))))
    return by_row.groupBy(*EXECUTION).agg(
        (F.sum("n") - F.count("*")).alias("repeated"), F.sum("raw").alias("raw"), F.min("least").alias("result_least"), F.max("most").alias("result_most"),
        (F.max("number") > F.count_if(F.col("number") > 0)).alias("gaps"))


def audit_archive(tables: dict[str, DataFrame], policy: DataFrame) -> DataFrame:
    """(table_name, run_id, issue, found) for every fault found.

    Each table is reduced to one row per execution, and the two rows of an execution meet once
    for all checks. Issues: repeated_rows, no_header, no_result, status_differs, missing_rows and raw_values.
    """
    parts = []
    for headers, results, due, text, logged in PROTOCOLS.values():
        h = tables[headers].groupBy(*EXECUTION).agg((F.count("*") - 1).alias("again"), F.bool_or(F.col("status") == due).alias("due"), *_statuses(F.col("status")))
        both = h.join(_results(tables[results], policy, text, logged), EXECUTION, "full_outer")
        has_header, has_result = F.col("again").isNotNull(), F.col("repeated").isNotNull()
        same = (F.col("least").eqNullSafe(F.col("most")) & F.col("result_least").eqNullSafe(F.col("result_most"))
                & F.col("least").eqNullSafe(F.col("result_least")))
        issues = {(headers, "repeated_rows"): F.col("again"), (headers, "no_result"): F.col("due") & ~has_result,
                  (results, "repeated_rows"): F.col("repeated"), (results, "no_header"): has_result & ~has_header,
                  (results, "status_differs"): has_header & has_result & ~same, (results, "raw_values"): F.col("raw"),
                  (results, "missing_rows"): F.col("gaps")}
        found = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(i).alias("issue"), F.coalesce(n.cast("long"), F.lit(0)).alias("found"))
                          for (t, i), n in issues.items()])
        parts.append(both.select("run_id", F.inline(found)).where("found > 0"))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "run_id", "issue").agg(F.sum("found").alias("found")))
