"""Harvest: mine the server's query history for the distinct user workload.

The history holds one row per query received (``queries``), its plan
(``queries_planned``), its outcome (``query_results``) and the subqueries
the server sent on (``subqueries``). The harvest keeps successful user
queries of the lookback window and groups them by exact text, cube and
project, giving a sample id, a sample outbound text and run statistics.

Scale notes. The subquery table fans each query out to 0..n rows; the
grouping counts those rows (a query with three subqueries weighs three
times). Instead of joining raw subquery rows, subqueries are first reduced
to (count, greatest text) per query_id, so the big join stays one row per
query and the weighted means are computed from that count. Hot texts (one
text may hold a large share of the history) are absorbed by partial
aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import micros, utc_literal
from runlens.plans.runtime import fresh_folder

# Texts with these prefixes are server-internal: member lookups and statements without rows.
MEMBER_LOOKUP_PREFIX = "/* Virtual query to get the members of a level */"
NO_ROWS_PREFIX = "-- statement does not return rows"

GROUP_KEYS = ["service", "query_language", "query_text", "cube_name", "project_id"]

HARVEST_COLUMNS = ["service", "query_language", "inbound_text", "source_query_id", "outbound_text",
                   "cube_name", "project_id", "used_agg", "num_times", "elapsed_time_in_seconds",
                   "avg_result_size"]


def lookback_cutoff(as_of: str, days: int) -> Column:
    """as_of (UTC text 'yyyy-MM-dd HH:mm:ss') minus ``days`` days, as a timestamp literal."""
    return utc_literal(as_of) - F.make_dt_interval(F.lit(days))


def eligible_history(history: dict[str, DataFrame], as_of: str, days: int = 60, min_length: int = 1,
                     language: str | None = None, cube: str | None = None) -> DataFrame:
    """Successful user queries of the window, joined (inner) to their plan and result.

    One row per eligible query_id. ``language`` and ``cube`` restrict the harvest;
    None keeps every value, which lets one pass cover all models and languages.
    """
    q = history["queries"]
    q = q.filter((F.col("service") == "user-query")
                 & (F.length("query_text") > min_length)
                 & ~F.col("query_text").startswith(MEMBER_LOOKUP_PREFIX)
                 & ~F.col("query_text").startswith(NO_ROWS_PREFIX))
    if language is not None:
        q = q.filter(F.col("query_language") == language)
    p = history["queries_planned"].filter(F.col("planning_started") > lookback_cutoff(as_of, days))
    if cube is not None:
        p = p.filter(F.col("cube_name") == cube)
    r = history["query_results"].filter(F.col("succeeded"))
    return (q.join(p, "query_id").join(r, "query_id")
            .select("query_id", "service", "query_language", "query_text", "cube_name", "project_id",
                    "planning_started", "succeeded", "finished", "result_size"))


def subquery_summary(subqueries: DataFrame) -> DataFrame:
    """Per query_id: number of subquery rows and the greatest non-NULL subquery text."""
    return subqueries.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_sub"),
                                              F.max("subquery_text").alias("max_sub"))


def _used_agg(outbound: Column) -> Column:
    # '_' is a LIKE wildcard, so 'as-agg-1' matches too; NULL text gives false.
    return F.coalesce(outbound.like("%as_agg_%"), F.lit(False))


def harvest_queries(history: dict[str, DataFrame], as_of: str, days: int = 60, min_length: int = 1,
                    min_count: int = 1, language: str | None = None, cube: str | None = None,
                    weight: str = "subquery") -> DataFrame:
    """Distinct workload queries with sample id, outbound text, usage and run statistics.

    ``weight="subquery"`` counts joined subquery rows (a query without subqueries
    drops out); ``weight="execution"`` counts each eligible query once and uses
    subqueries only for the outbound text.
    """
    base = eligible_history(history, as_of, days, min_length, language, cube)
    subs = subquery_summary(history["subqueries"])
    if weight == "subquery":
        joined = base.join(subs, "query_id")
        w = F.col("n_sub")
    elif weight == "execution":
        joined = base.join(subs, "query_id", "left")
        w = F.lit(1).cast("long")
    else:
        raise ValueError(f"unknown weight {weight!r}")
    elapsed = (micros("finished") - micros("planning_started")) / F.lit(1e6)
    agg = joined.groupBy(*GROUP_KEYS).agg(
        F.max(F.col("query_id").cast("string")).alias("source_query_id"),
        F.max("max_sub").alias("outbound_text"),
        F.sum(w).alias("num_times"),
        F.sum(F.when(F.col("finished").isNotNull(), w * elapsed)).alias("_elapsed_sum"),
        F.sum(F.when(F.col("finished").isNotNull(), w)).alias("_elapsed_n"),
        F.sum(F.when(F.col("result_size").isNotNull(), w * F.col("result_size"))).alias("_size_sum"),
        F.sum(F.when(F.col("result_size").isNotNull(), w)).alias("_size_n"),
    )
    return (agg.filter(F.col("num_times") >= min_count)
            .select(F.col("service"), F.col("query_language"), F.col("query_text").alias("inbound_text"),
                    "source_query_id", "outbound_text", "cube_name", "project_id",
                    _used_agg(F.col("outbound_text")).alias("used_agg"),
                    F.col("num_times").cast("long").alias("num_times"),
                    F.try_divide("_elapsed_sum", "_elapsed_n").cast("double").alias("elapsed_time_in_seconds"),
                    F.try_divide(F.col("_size_sum").cast("double"), "_size_n").alias("avg_result_size")))


def write_query_extracts(harvest: DataFrame, path: str, by: tuple[str, ...] = ("cube_name", "query_language")) -> None:
    """Write one query extract per cube and language, records ordered by text.

    Records are (query_name, source_query_id, query_text) CSV with a header,
    doubled quotes and multi-line texts, ready to be read back as a catalog with
    ``escape="double"``. A large extract is several files, each a range of texts,
    so no task holds a whole one; records are numbered range by range.
    """
    keys = list(by)
    ranges = fresh_folder(harvest.sparkSession, "extract-rows")
    (harvest.select(*keys, "inbound_text", "source_query_id").repartitionByRange(*keys, "inbound_text")
     .withColumn("_range", F.spark_partition_id()).write.parquet(ranges))
    rows = harvest.sparkSession.read.parquet(ranges)
    within = Window.partitionBy(*keys, "_range").orderBy("inbound_text", "source_query_id")
    before = Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_r")
    sizes = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_r")).agg(F.count("*").alias("_n"))
    starts = sizes.withColumn("_start", F.sum("_n").over(before) - F.col("_n"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_range") == F.col("_r"))
    number = (F.col("_start") + F.col("_local")).cast("string")
    padded = F.lpad(number, F.greatest(F.lit(6), F.length(number)), F.lit("0"))
    name = F.concat_ws("_", *[F.regexp_replace(F.col(k), " ", "_") for k in keys], padded)
    (rows.withColumn("_local", F.row_number().over(within)).join(starts, same)
     .select(*keys, name.alias("query_name"), "source_query_id", F.col("inbound_text").alias("query_text"))
     .repartitionByRange(*keys, "query_text").sortWithinPartitions(*keys, "query_text", "source_query_id")
     .write.mode("overwrite").partitionBy(*keys)
     .option("header", True).option("quote", '"').option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# Parts of a query text, left to right: quoted and bracketed ones, words, numbers, white space, and what lies between.
TEXT_PARTS = (r"""'[^']*'|&\[[^\]]*\]|"[^"]*"|\[[^\]]*\]|[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:\.[0-9]+)?|[ \t\n\r]+|"""
              r"""[^'"&\[A-Za-z0-9_ \t\n\r]+|(?s:.)""")


def query_template(text: str | Column) -> Column:
    """The text with ? for strings and numbers and &? for member keys, lists of them as one, in lower case and single-spaced.

    Quotes and brackets close at the next closing sign; one that never closes is plain text.
    """
    def plain(part: Column) -> Column:
        first = F.substring(part, 1, 1)
        return (F.when((first == "'") & (F.length(part) > 1), "?").when(part.startswith("&["), "&?")
                .when(first.between("0", "9"), "?").when(first.isin(" ", "\t", "\n", "\r"), " ").otherwise(part))

    parts = F.regexp_extract_all(text, F.lit(TEXT_PARTS), 0)
    joined = F.array_join(F.transform(parts, plain), "")
    one = F.regexp_replace(joined, r"\?(?:[, ]*+\?)*+", "?")
    return F.translate(F.trim(one), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def regression_suite(history: dict[str, DataFrame], as_of: str, days: int = 60, min_length: int = 1) -> DataFrame:
    """One query for each template of the workload: the text that ran most often, of equal ones the least.

    Templates are made from distinct texts, so a text that ran a million times is taken apart once.
    """
    group = ["query_language", "cube_name"]
    texts = (eligible_history(history, as_of, days, min_length).groupBy(*group, "query_text")
             .agg(F.count("*").alias("n"), F.max(F.col("query_id").cast("string")).alias("source_query_id")))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "query_text", "source_query_id"))
    return (texts.groupBy(*group, query_template("query_text").alias("template"))
            .agg(F.count("*").alias("texts"), F.sum("n").alias("executions"), best.alias("b"))
            .select(*group, "template", "texts", "executions", "b.query_text", "b.source_query_id"))
