"""Why executions failed: the stack traces that follow error lines in the run logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.sources import logs

# A log file is searched in pieces of this many line numbers, each by a task of its own.
PIECE_LINES = 100_000
LOGGERS = {"sql": "SqlLogger", "xmla": "XmlaLogger"}


def trace_messages(lines: DataFrame) -> DataFrame:
    """(log_file, line_no, message): the first message after each log line that has a trace.

    A trace is the lines after a log line up to the next one; its message is the first of them
    that is neither empty nor indented, with each number as '#'. Every piece of a file finds
    the last log line before each message by itself; where there is none in the piece, it
    comes from a summary of one row per piece.
    """
    line, number = F.col("line"), F.col("line_no")
    is_log = F.coalesce(line.rlike(logs.PREFIX), F.lit(False))
    message = F.when(~is_log & line.rlike(r"^[^ \t]") , F.regexp_replace("line", "[0-9]+", "#"))
    rows = lines.select("log_file", "line_no", F.floor(number / PIECE_LINES).alias("piece"), F.when(is_log, number).alias("mark"), message.alias("message"))
    so_far = Window.partitionBy("log_file", "piece").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("after", F.max("mark").over(so_far)).where("message is not null")
    earlier = Window.partitionBy("log_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("log_file", "piece").agg(F.max("mark").alias("mark")).select("log_file", "piece", F.max("mark").over(earlier).alias("carried"))
    tied = found.join(pieces, ["log_file", "piece"]).withColumn("after", F.coalesce("after", "carried")).where("after is not null")
    return tied.groupBy("log_file", F.col("after").alias("line_no")).agg(F.min(F.struct("line_no", "message")).alias("m")).select("log_file", "line_no", "m.message")


def failure_causes(lines: DataFrame, failed: dict[str, DataFrame]) -> DataFrame:
    """Failed executions per protocol, run and error message; those without a trace have no message.

    ``failed`` holds the headers of failed executions by protocol. An error line belongs to the
    executions whose run and execution ids it names; of several messages the least counts.
    """
    prefix = F.regexp_extract("line", logs.PREFIX, 3)
    ids = lambda key: F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(rf"\b{key}='([^']*)'"), 1)))
    errors = (lines.where(F.col("line").contains(" ERROR ") & (F.regexp_extract("line", logs.PREFIX, 2) == "ERROR"))
              .select("log_file", "line_no", "line", prefix.alias("logger"))
              .select("*", ids(logs.RUN_ID_KEY).alias("run_id")).select("*", ids("execution_id").alias("execution")))
    causes = (errors.join(trace_messages(lines), ["log_file", "line_no"])
              .groupBy("logger", "run_id", "execution").agg(F.min("message").alias("error")))
    every = reduce(DataFrame.unionByName, [
        h.select(F.lit(p).alias("protocol"), F.lit(LOGGERS[p]).alias("logger"), "run_id", F.col("execution_id").cast("string").alias("execution"), "query_hash")
        for p, h in failed.items()])
    # a row per query first, so queries are counted without spreading them out again
    return (every.join(causes, ["logger", "run_id", "execution"], "left")
            .groupBy("protocol", "run_id", "error", "query_hash").agg(F.count("*").alias("n"))
            .groupBy("protocol", "run_id", "error").agg(F.sum("n").alias("executions"), F.count("query_hash").alias("queries")))
