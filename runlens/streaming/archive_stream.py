"""Continuous archiving: run-log files are archived as they arrive, each file exactly once.

The stream reads closed log files (or a table of log lines) and processes
each micro-batch with ``foreachBatch``:

1. parsed lines are written to a staging table keyed by (batch_id, run_id),
   with overwrite of that batch's partitions, so replaying a batch after a
   failure rewrites the same rows instead of adding them;
2. every run touched by the batch is rebuilt from all staged lines of that run
   (a partition-pruned read) and written to the archive with dynamic partition
   overwrite, so a run whose lines span batches ends up exactly as a batch
   load of all its lines would leave it.

Progress lives in the checkpoint: a restart resumes after the last committed
batch, and a batch interrupted before its commit is replayed idempotently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.operators.redact import redact_responses, redact_result_rows
from runlens.plans.runtime import spread
from runlens.sources import logs
from runlens.sources.archive import read_archive, redacted_parse, replace_runs, table_dir
from runlens.sources.tables import RUN_LOG_LINES, SCHEMAS, stream_path

ARCHIVE_OUTPUTS = ("sql_headers", "sql_details", "xmla_headers", "xmla_responses")


def read_log_stream(spark: SparkSession, log_dir: str) -> DataFrame:
    """Stream closed log files from a folder as (log_file, line_no, line); each file is read whole."""
    files = spark.readStream.text(log_dir, wholetext=True).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("value"))
    return logs.lines_of_files(files)


def read_line_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a table of (log_file, line_no, line) rows: one file, or the files that land in a folder."""
    return spark.readStream.schema(RUN_LOG_LINES).parquet(stream_path(path))


def _rebuild(spark: SparkSession, root: str, policy: DataFrame, runs: DataFrame, schema: StructType) -> None:
    staged = (spark.read.schema(schema).parquet(table_dir(root, "_parsed")).join(runs, "run_id", "left_semi")
              .drop("batch_id", "bad_line"))
    new = {
        "sql_headers": logs.sql_log_headers(staged),
        "sql_details": redact_result_rows(logs.sql_log_details(staged), policy),
        "xmla_headers": logs.xmla_log_headers(staged),
        "xmla_responses": redact_responses(logs.xmla_log_responses(staged), policy),
    }
    # each protocol's tables are replaced together; a run logged by one protocol leaves the other's alone
    replace_runs(spark, root, {n: new[n] for n in ("sql_headers", "sql_details")})
    replace_runs(spark, root, {n: new[n] for n in ("xmla_headers", "xmla_responses")})


def archive_batch(spark: SparkSession, root: str, policy: DataFrame, lines: DataFrame, batch_id: int) -> None:
    """Stage one micro-batch of lines and rebuild the archive runs it touches."""
    parsed = redacted_parse(spread(lines), policy).withColumn("batch_id", F.lit(batch_id))
    (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "run_id").parquet(table_dir(root, "_parsed")))
    # the schema is given, so a run id made of digits stays a text
    staged = spark.read.schema(parsed.schema).parquet(table_dir(root, "_parsed")).filter(F.col("batch_id") == batch_id)
    # the parse is read back from the staging table, not repeated
    bad = logs.quarantine_log_lines(lines, staged).withColumn("batch_id", F.lit(batch_id))
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table_dir(root, "quarantine")))
    runs = staged.filter(F.col("run_id").isNotNull()).select("run_id").distinct()
    _rebuild(spark, root, policy, runs, parsed.schema)


def archive_stream(lines: DataFrame, policy: DataFrame, root: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    """Start the archiving stream; returns the StreamingQuery.

    ``available_now`` processes what has arrived and stops (a scheduled job);
    otherwise the query runs on ``processing_time`` triggers until stopped.
    """
    spark = lines.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        archive_batch(spark, root, policy, batch, batch_id)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def archived_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per (table_name, run_id) in a stream-fed archive."""
    parts = []
    for name in ARCHIVE_OUTPUTS:
        try:
            t = read_archive(spark, root, name)
        except Exception:  # a table the stream has not created yet holds no rows
            continue
        parts.append(t.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "run_id", "rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, run_id string, rows bigint")
    return reduce(DataFrame.unionByName, parts)
