"""Run logs: parse raw log lines into typed rows, and split them into archive tables.

A log line is ``yyyy-MM-dd HH:mm:ss``, a space, the level right-padded to five
characters, a space, ``Logger:N``, `` - ``, then ``key='value'`` pairs each
followed by one space. Values never hold a quote; free text (result rows,
response envelopes) is base64 so it cannot break the line.

Parsing is a single projection of JVM regular expressions over the lines, so
it runs in whole-stage code generation and scales with the number of lines.
Lines keep their (log_file, line_no) identity; line order only matters to pick
the last of several lines for one key, which is a partial max per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.exprs import parse_utc
from runlens.plans.runtime import broadcast_small

# The key that carries the run id in every message.
RUN_ID_KEY = "runId"

# timestamp, level right-padded to exactly five characters, logger:line, " - "
LEVEL = r"(?:[A-Z]{5}|[A-Z]{4} |[A-Z]{3}  |[A-Z]{2}   |[A-Z]    )"
PREFIX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (" + LEVEL + r") ([A-Za-z0-9_.$]+):(\d+) - "
INTEGER = r"^-?[0-9]+\z"
BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"  # with a length that is a multiple of 4
# possessive: a line's pairs are matched without going back, however many there are
WELL_FORMED = PREFIX + r"(?:[A-Za-z0-9_]++='[^']*+' )++\z"
PAIR = r"([A-Za-z0-9_]+)='([^']*)' "

STRING_KEYS = ["kind", "model", "query_name", "source_query_id", "query_hash", "status", "test_name",
               "row_hash", "response_hash", "soap_body_hash"]
LONG_KEYS = ["session_id", "execution_id", "concurrent_users", "duration_ms", "rownumber"]
TEXT_KEYS = ["row_text", "response_text"]  # base64 of UTF-8

PARSED_COLUMNS = ["log_file", "line_no", "log_ts", "level", "logger", "kind", "run_id", "model", "query_name",
                  "source_query_id", "query_hash", "status", "session_id", "execution_id", "test_name",
                  "concurrent_users", "header_ts", "duration_ms", "rownumber", "row_hash", "row_text",
                  "response_hash", "soap_body_hash", "response_text", "parse_error"]

HEADER_COLUMNS = ["run_id", "model", "query_name", "source_query_id", "query_hash", "status", "session_id",
                  "execution_id", "test_name", "concurrent_users", "header_ts", "duration_ms"]
DETAIL_COLUMNS = ["run_id", "model", "query_name", "source_query_id", "query_hash", "status", "session_id",
                  "execution_id", "rownumber", "row_hash", "row_text"]
RESPONSE_COLUMNS = ["run_id", "model", "query_name", "source_query_id", "query_hash", "status", "session_id",
                    "execution_id", "response_hash", "soap_body_hash", "response_text"]


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read log files into (log_file, line_no, line), one row per physical line.

    Large files are read in byte ranges by many tasks. A line's number is its place in its
    range plus the lines of the file's earlier ranges, which a first pass over the files
    counts. Should Spark cut the files differently in the two passes, the job fails rather
    than misnumber lines.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    earlier = Window.partitionBy("log_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("log_file", "_start").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    place = F.col("_id") - F.col("_first")
    number = F.when((place >= 0) & (place < F.col("_n")), F.col("_before") + place + 1).otherwise(
        F.raise_error(F.lit("log files were cut differently while their lines were counted")).cast("long"))
    # a row per range: broadcast while few, and joined by sorting beyond
    return rows.join(broadcast_small(ranges), ["log_file", "_start"], "left").select("log_file", number.alias("line_no"), "line")


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole-file texts (log_file, value) into numbered lines; a final newline adds no line."""
    body = F.regexp_replace("value", r"\n$", "")
    return files.select("log_file", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "log_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _pairs_as_json(msg: Column) -> Column:
    """Rewrite a well-formed message ``k='v' k2='v2' `` as the JSON object text {"k":"v","k2":"v2"}.

    Values hold no single quote; backslashes and double quotes are escaped first
    so every value stays a literal JSON string.
    """
    escaped = F.regexp_replace(msg, r'(["\\])', r"\\$1")
    body = F.regexp_replace(escaped, PAIR, '"$1":"$2",')
    return F.concat(F.lit("{"), F.regexp_replace(body, ",$", ""), F.lit("}"))


def _evaluate_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``columns``, each evaluated once per row.

    The columns pass through a one-element generator: the optimizer neither
    inlines them into later projections nor pushes later filters below them,
    so the parse is not repeated for every column or predicate that uses it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def parse_run_log(lines: DataFrame, keep_bad_lines: bool = False) -> DataFrame:
    """One typed row per physical line, flagging lines that do not follow the grammar.

    log_ts, level and logger come from a matching prefix even when the rest is
    malformed. Key columns are filled only for well-formed lines whose values
    all convert; otherwise ``parse_error`` is true and they are NULL.

    The pairs of a well-formed line are read with one JSON parse into a struct
    of strings, then typed; each step is evaluated once per line. With
    ``keep_bad_lines`` a ``bad_line`` column carries the raw text of lines with
    a parse error, so they can be quarantined without joining back to the log.
    """
    raw_keys = STRING_KEYS + LONG_KEYS + TEXT_KEYS + ["header_ts", RUN_ID_KEY]
    schema = T.StructType([T.StructField(k, T.StringType()) for k in [*raw_keys, "_unread"]])
    options = {"allowUnquotedControlChars": "true", "columnNameOfCorruptRecord": "_unread"}
    line = F.col("line")
    well_formed = line.rlike(WELL_FORMED)
    prefix = F.regexp_extract(line, PREFIX, 0)
    msg = F.substring(line, F.length(prefix) + 1, F.length(line))
    carry = ["line"] if keep_bad_lines else []
    matched = _evaluate_once(lines, ["log_file", "line_no", *carry], [
        F.when(prefix != "", F.regexp_extract(line, PREFIX, 1)).alias("_ts"),
        F.when(prefix != "", F.regexp_extract(line, PREFIX, 2)).alias("_lvl"),
        F.when(prefix != "", F.regexp_extract(line, PREFIX, 3)).alias("_logger"),
        well_formed.alias("_ok"),
        F.when(well_formed, F.from_json(_pairs_as_json(msg), schema, options))
        .alias("_kv")])
    head = ["log_file", "line_no", *carry, "_ts", "_lvl", "_logger", "_ok"]
    understood = F.col("_ok") & F.col("_kv._unread").isNull()
    raw_cols = _evaluate_once(matched.withColumn("_ok", understood), head, [F.nullif(F.col(f"_kv.{k}"), F.lit("")).alias(f"_r_{k}")
                                              for k in raw_keys])  # an empty value is NULL

    raw = {k: F.col(f"_r_{k}") for k in raw_keys}
    typed: dict[str, Column] = {k: raw[k] for k in STRING_KEYS}
    typed["run_id"] = raw[RUN_ID_KEY]
    for k in LONG_KEYS:
        typed[k] = F.when(raw[k].rlike(INTEGER), raw[k].try_cast("bigint"))
    typed["header_ts"] = parse_utc(raw["header_ts"], "yyyy-MM-dd HH:mm:ss.SSSSSS")
    for k in TEXT_KEYS:
        decoded = F.try_validate_utf8(F.try_to_binary(raw[k], F.lit("base64")).cast("string"))
        typed[k] = F.when(raw[k].rlike(BASE64) & (F.length(raw[k]) % 4 == 0), decoded)
    value_cols = PARSED_COLUMNS[5:-1]
    converted = _evaluate_once(raw_cols, head + [f"_r_{k}" for k in LONG_KEYS + TEXT_KEYS + ["header_ts"]],
                               [typed[c].alias(c) for c in value_cols])
    bad_value = F.lit(False)
    for k in LONG_KEYS + TEXT_KEYS + ["header_ts"]:
        bad_value = bad_value | (F.col(f"_r_{k}").isNotNull() & F.col(k).isNull())
    flagged = _evaluate_once(converted, head + value_cols,
                             [(~F.col("_ok") | F.coalesce(bad_value, F.lit(True))).alias("_error")])
    out = [parse_utc(F.col("_ts"), "yyyy-MM-dd HH:mm:ss").alias("log_ts"),
           F.rtrim(F.col("_lvl")).alias("level"), F.col("_logger").alias("logger")]
    out += [F.when(~F.col("_error"), F.col(c)).alias(c) for c in value_cols]
    out.append(F.col("_error").alias("parse_error"))
    if keep_bad_lines:
        out.append(F.when(F.col("_error"), F.col("line")).alias("bad_line"))
    return _evaluate_once(flagged, ["log_file", "line_no"], out)


def candidate_lines(lines: DataFrame, logger: str, kinds: list[str]) -> DataFrame:
    """Lines that can only be well-formed lines of ``logger`` with one of ``kinds``: a cheap text filter.

    Every such line holds " <logger>:" and "kind='<kind>'", so the filter keeps
    all of them and lets the parse skip the rest of the log.
    """
    kind_match = F.lit(False)
    for k in kinds:
        kind_match = kind_match | F.col("line").contains(f"kind='{k}' ")
    return lines.filter(F.col("line").contains(f" {logger}:") & kind_match)


def quarantine_log_lines(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Lines that cannot be parsed, with file and line number, raw text unchanged."""
    parsed = parse_run_log(lines, keep_bad_lines=True) if parsed is None else parsed
    if "bad_line" in parsed.columns:
        return parsed.filter("parse_error").select("log_file", "line_no", F.col("bad_line").alias("line"))
    bad = parsed.filter("parse_error").select("log_file", "line_no")
    return lines.join(bad, ["log_file", "line_no"], "left_semi").select("log_file", "line_no", "line")


def extract_run_ids(lines: DataFrame) -> DataFrame:
    """Distinct run ids each file mentions, ranked by first occurrence (line, then position)."""
    found = lines.select("log_file", "line_no",
                         F.posexplode(F.regexp_extract_all("line", F.lit(RUN_ID_KEY + r"='([^']+)'"), 1))
                         .alias("pos", "run_id"))
    first = found.groupBy("log_file", "run_id").agg(F.min(F.struct("line_no", "pos")).alias("first"))
    # a file mentions a handful of runs, so ranking them per file is a small window
    w = Window.partitionBy("log_file").orderBy("first")
    return first.select("log_file", F.row_number().over(w).cast("long").alias("ordinal"), "run_id")


def _last_per_key(parsed: DataFrame, logger: str, kind: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows of one logger and kind, one per key: the line last in (log_file, line_no) wins.

    Identical lines carry identical values, so taking the last line per key
    also counts repeated lines once. A partial max per key, no window.
    """
    rows = parsed.filter(~F.col("parse_error") & (F.col("logger") == logger) & (F.col("kind") == kind))
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rest = [c for c in columns if c not in keys]
    g = rows.groupBy(*keys).agg(F.max(F.struct("log_file", "line_no", *rest)).alias("_last"))
    return g.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in columns])


def sql_log_headers(parsed: DataFrame) -> DataFrame:
    """One SQL header row per (run_id, execution_id)."""
    return _last_per_key(parsed, "SqlLogger", "header", ["run_id", "execution_id"], HEADER_COLUMNS)


def sql_log_details(parsed: DataFrame) -> DataFrame:
    """One SQL result row per (run_id, execution_id, rownumber), raw text decoded, not yet redacted."""
    return _last_per_key(parsed, "SqlLogger", "detail", ["run_id", "execution_id", "rownumber"], DETAIL_COLUMNS)


def xmla_log_headers(parsed: DataFrame) -> DataFrame:
    """One XMLA header row per (run_id, execution_id)."""
    return _last_per_key(parsed, "XmlaLogger", "header", ["run_id", "execution_id"], HEADER_COLUMNS)


def xmla_log_responses(parsed: DataFrame) -> DataFrame:
    """One XMLA response row per (run_id, execution_id), envelope decoded, not yet redacted."""
    return _last_per_key(parsed, "XmlaLogger", "response", ["run_id", "execution_id"], RESPONSE_COLUMNS)


def count_parity_logs(parsed: DataFrame, a: str, b: str) -> DataFrame:
    """Query names per run and model among parsed SQL header and detail lines of two runs."""
    rows = parsed.filter(~F.col("parse_error") & (F.col("logger") == "SqlLogger")
                         & F.col("kind").isin("header", "detail") & F.col("run_id").isin(a, b))
    c = rows.groupBy("run_id", "model").agg(F.count("query_name").alias("num_queries"))
    w = Window.partitionBy(F.lit(1))  # a handful of (run, model) groups
    passed = (F.count(F.lit(1)).over(w) == 2) & (F.min("num_queries").over(w) == F.max("num_queries").over(w))
    return c.select("run_id", "model", "num_queries", passed.alias("table_passed"))
