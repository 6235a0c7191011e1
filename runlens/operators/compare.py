"""Run comparison: the checks that give two runs of a workload a pass or fail verdict.

Every check first restricts its tables to the two runs (a partition filter on
a run-partitioned archive), then joins or groups. Checks whose natural form
pairs rows many-to-many (status differences) are computed on counted groups,
so the join never multiplies raw rows; only the rows a check reports are
produced, and the verdict needs only their counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import REDACTED, pct_change, perf_change

MISSING_FROM_A = "Failed in B only (Query missing from A)"
MISSING_FROM_B = "Failed in A only (Query missing from B)"
FAILED_IN_A = "Failed in A only"
FAILED_IN_B = "Failed in B only"
MISMATCH = "Status Mismatch"

# Pairs of rows that one task writes out, and those it makes from one row.
PAIRS_PER_TASK, PORTION = 1 << 20, 1 << 14


def select_runs(df: DataFrame, *run_ids: str) -> DataFrame:
    """Rows of the given runs only (exact ids); on a run-partitioned table this prunes partitions."""
    return df.filter(F.col("run_id").isin(list(run_ids)))


def parse_run_list(text: str) -> list[str]:
    """Run ids given as a comma list, each trimmed, empty entries dropped."""
    return [t.strip() for t in text.split(",") if t.strip()]


# --- failures --------------------------------------------------------------------------------

def failed_queries(headers: DataFrame, a: str, b: str) -> DataFrame:
    """Every header row of either run whose status is exactly FAILED (repeats kept)."""
    return select_runs(headers, a, b).filter(F.col("status") == "FAILED")


# --- status differences ------------------------------------------------------------------------

def _failure_type(a_missing: Column, b_missing: Column, sa: Column, sb: Column) -> Column:
    return (F.when(a_missing, MISSING_FROM_A)
            .when(b_missing, MISSING_FROM_B)
            .when((sa == "FAILED") & sb.isNotNull() & (sb != "FAILED"), FAILED_IN_A)
            .when((sb == "FAILED") & sa.isNotNull() & (sa != "FAILED"), FAILED_IN_B)
            .otherwise(MISMATCH))


def status_diff_collapsed(table: DataFrame, a: str, b: str) -> DataFrame:
    """Status differences between two runs, one row per distinct pair with its pair count.

    Semantically a full outer join of the two runs' rows on query_hash (NULL
    matches nothing), keeping pairs whose statuses differ (NULL-safe) or that
    one run lacks. Each side is first counted per (hash, name, status), so a
    hash repeated n times in A and m times in B costs one joined row, not n x m.
    """
    side = lambda run, s: (table.filter(F.col("run_id") == run)
                           .groupBy("query_hash", "query_name", "status").agg(F.count(F.lit(1)).alias("n"))
                           .select(F.col("query_hash").alias(f"h_{s}"), F.col("query_name").alias(f"query_name_{s}"),
                                   F.col("status").alias(f"status_{s}"), F.col("n").alias(f"n_{s}")))
    ga, gb = side(a, "a"), side(b, "b")
    j = ga.join(gb, ga["h_a"] == gb["h_b"], "full_outer")
    a_missing, b_missing = F.col("n_a").isNull(), F.col("n_b").isNull()
    kept = j.filter(a_missing | b_missing | ~F.col("status_a").eqNullSafe(F.col("status_b")))
    out = kept.select(
        F.coalesce("h_a", "h_b").alias("query_hash"), "query_name_a", "status_a", "query_name_b", "status_b",
        _failure_type(a_missing, b_missing, F.col("status_a"), F.col("status_b")).alias("failure_type"),
        (F.coalesce("n_a", F.lit(1)) * F.coalesce("n_b", F.lit(1))).alias("pair_count"))
    keys = ["query_hash", "query_name_a", "status_a", "query_name_b", "status_b", "failure_type"]
    return out.groupBy(*keys).agg(F.sum("pair_count").cast("long").alias("pair_count"))


def status_diff(table: DataFrame, a: str, b: str) -> DataFrame:
    """Status differences with one output row per differing pair of rows (many-to-many).

    The row count is the sum of pair counts and can grow as the product of a
    hash's repeats; prefer ``status_diff_collapsed`` for reports at scale. Rows
    are joined as counted groups. Their pairs are counted here, then written out
    in equal portions by as many tasks as that number needs, so a hash that
    holds most pairs keeps no task longer than others.
    """
    groups = status_diff_collapsed(table, a, b)
    pairs = groups.agg(F.sum("pair_count")).first()[0] or 0
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, 1 + pairs // PAIRS_PER_TASK)
    begun = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pair_count") - 1, F.lit(PORTION).cast("long")))
    portions = groups.withColumn("_begun", begun).repartition(tasks)
    size = F.least(F.lit(PORTION), F.col("pair_count") - F.col("_begun")).cast("int")
    return portions.withColumn("_pair", F.explode(F.sequence(F.lit(1), size))).drop("pair_count", "_begun", "_pair")


# --- count parity --------------------------------------------------------------------------------

def query_counts(table: DataFrame, a: str, b: str) -> DataFrame:
    """Non-NULL query names per (run_id, model) for the two runs, repeats included."""
    return (select_runs(table, a, b).groupBy("run_id", "model")
            .agg(F.count("query_name").alias("num_queries")))


def count_parity(tables: dict[str, DataFrame], a: str, b: str) -> DataFrame:
    """Query counts per table, run and model; a table passes with exactly two equal groups."""
    parts = [query_counts(df, a, b).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    counts = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("table_name")
    passed = ((F.count(F.lit(1)).over(w) == 2)
              & (F.min("num_queries").over(w) == F.max("num_queries").over(w)))
    return counts.select("table_name", "run_id", "model", "num_queries", passed.alias("table_passed"))


def count_parity_per_model(tables: dict[str, DataFrame], a: str, b: str) -> DataFrame:
    """Per table and model, the query counts of both runs (0 when absent) and whether they agree."""
    parts = []
    for name, df in tables.items():
        c = query_counts(df, a, b)
        parts.append(c.groupBy("model").agg(
            F.sum(F.when(F.col("run_id") == a, F.col("num_queries")).otherwise(0)).cast("long").alias("count_a"),
            F.sum(F.when(F.col("run_id") == b, F.col("num_queries")).otherwise(0)).cast("long").alias("count_b"))
            .withColumn("table_name", F.lit(name)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "model", "count_a", "count_b", (F.col("count_a") == F.col("count_b")).alias("passed"))


def parity_violations(parity: DataFrame, table_name: str) -> DataFrame:
    """One row: 0 when the table has exactly two groups with equal counts, else its number of groups."""
    t = parity.filter(F.col("table_name") == table_name)
    return t.agg(F.when((F.count(F.lit(1)) == 2) & (F.min("num_queries") == F.max("num_queries")), F.lit(0))
                 .otherwise(F.count(F.lit(1))).cast("long").alias("violations"))


# --- result differences ------------------------------------------------------------------------------

def _anti_by_hash(rows_a: DataFrame, hashes_b: DataFrame, hash_col: str) -> DataFrame:
    return rows_a.join(hashes_b, rows_a[hash_col] == hashes_b["_h"], "left_anti")


def symmetric_hash_diff(a_rows: DataFrame, b_rows: DataFrame, hash_col: str) -> DataFrame:
    """Distinct rows of each side whose hash occurs nowhere on the other side (NULL never matches).

    The other side is reduced to its distinct hashes (partially aggregated, so
    a hot hash costs one row per task); each side's rows then pass one anti
    join, and only the few rows that differ are deduplicated.
    """
    ha = a_rows.select(F.col(hash_col).alias("_h")).filter(F.col("_h").isNotNull()).distinct()
    hb = b_rows.select(F.col(hash_col).alias("_h")).filter(F.col("_h").isNotNull()).distinct()
    return _anti_by_hash(a_rows, hb, hash_col).unionByName(_anti_by_hash(b_rows, ha, hash_col)).dropDuplicates()


def _row_diff_columns() -> list:
    return [F.col("model").alias("model_name"), "query_name", "query_hash", "status", "session_id",
            "rownumber", "row_hash"]


def row_diff(details: DataFrame, a: str, b: str) -> DataFrame:
    """Result rows of either run whose row hash never occurs in the other run."""
    side = lambda run: details.filter(F.col("run_id") == run).select(*_row_diff_columns())
    return symmetric_hash_diff(side(a), side(b), "row_hash")


def row_diff_strict(details: DataFrame, a: str, b: str) -> DataFrame:
    """Per (query_hash, row_hash), NULLs equal, how often each run holds it, where the counts differ."""
    c = (select_runs(details, a, b).groupBy("query_hash", "row_hash")
         .agg(F.count_if(F.col("run_id") == a).alias("count_a"), F.count_if(F.col("run_id") == b).alias("count_b")))
    return (c.filter(F.col("count_a") != F.col("count_b"))
            .select("query_hash", "row_hash", "count_a", "count_b",
                    F.when(F.col("count_b") == 0, "a_only").when(F.col("count_a") == 0, "b_only")
                    .otherwise("both").alias("side")))


def is_redacted(responses: DataFrame, run: str) -> DataFrame:
    """One row: whether no response of ``run`` has a body hash other than NULL or REDACTED."""
    r = responses.filter(F.col("run_id") == run)
    return r.agg(F.lit(run).alias("run_id"),
                 (F.count_if(F.col("soap_body_hash").isNotNull() & (F.col("soap_body_hash") != REDACTED)) == 0)
                 .alias("redacted"))


def response_diff(responses: DataFrame, a: str, b: str) -> DataFrame:
    """Responses of either run whose fingerprint never occurs in the other run.

    The fingerprint is response_hash when run a is redacted, else soap_body_hash;
    the choice is a scalar subquery, so no value travels through the driver.
    """
    redacted = is_redacted(responses, a).select("redacted").scalar()
    compare = F.when(redacted, F.col("response_hash")).otherwise(F.col("soap_body_hash"))
    side = lambda run: responses.filter(F.col("run_id") == run).select(
        F.col("model").alias("model_name"), "query_name", "source_query_id", "query_hash", "status",
        compare.alias("compare_hash"))
    return symmetric_hash_diff(side(a), side(b), "compare_hash")


# --- joined view and latency -----------------------------------------------------------------------------

def join_headers_details(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Each execution header with each of its result rows; executions without rows are kept.

    Written as an inner join plus the headers that have no detail rows, which
    is the left join's result: one execution may return a large share of all
    result rows, and adaptive execution can split such a skewed key on either
    side of an inner join, while a left join can only split its left side.
    """
    d = details.select(F.col("run_id").alias("_r"), F.col("execution_id").alias("_e"), "rownumber", "row_hash")
    keys = (headers["run_id"] == d["_r"]) & (headers["execution_id"] == d["_e"])
    matched = headers.join(d, keys, "inner").drop("_r", "_e")
    detail_keys = d.select("_r", "_e").distinct()
    lonely = (headers.join(detail_keys, (headers["run_id"] == detail_keys["_r"])
                           & (headers["execution_id"] == detail_keys["_e"]), "left_anti")
              .withColumn("rownumber", F.lit(None).cast("long")).withColumn("row_hash", F.lit(None).cast("string")))
    j = matched.unionByName(lonely)
    return j.select(
        F.concat(F.col("run_id"), F.lit(":"), F.col("execution_id").cast("string")).alias("run_key"),
        "run_id", "model", "query_name", "source_query_id", "query_hash", "status", "session_id", "execution_id",
        "test_name", "concurrent_users", "header_ts", F.col("duration_ms").alias("header_duration_ms"),
        "rownumber", "row_hash")


LATEST_KEYS = ["test_name", "model", "query_hash", "concurrent_users"]


def latest_execution(headers: DataFrame, run: str) -> DataFrame:
    """Newest execution per (test, model, query hash, load level) of one run.

    Newest is greatest header_ts, then session_id, then execution_id. The
    joined header/detail view yields the same candidates as the headers alone
    (every header survives the left join and detail columns are not used), so
    the choice is made on headers, with a partial max per group, not a window.
    """
    r = headers.filter(F.col("run_id") == run)
    best = F.max(F.struct("header_ts", "session_id", "execution_id", "query_name", "source_query_id", "status",
                          "duration_ms")).alias("b")
    g = r.groupBy(*LATEST_KEYS).agg(best)
    return g.select("test_name", F.col("model").alias("model_name"), "query_hash", "concurrent_users",
                    F.col("b.query_name").alias("query_name"), F.col("b.source_query_id").alias("query_id"),
                    F.col("b.status").alias("status"), F.col("b.execution_id").alias("execution_id"),
                    F.col("b.header_ts").alias("header_ts"), F.col("b.duration_ms").alias("duration_ms"))


def _latency_rows(pairs: DataFrame, user_col: str, threshold: float) -> DataFrame:
    pct = pct_change("duration_a", "duration_b")
    return (pairs.withColumn("pct_diff", pct)
            .filter(F.abs(F.col("pct_diff")) >= F.lit(threshold))
            .select("model_name", "query_name", "query_id", "query_hash", "status", user_col,
                    "duration_a", "duration_b", "pct_diff", perf_change("pct_diff").alias("perf_change")))


def latency_diff_latest(headers: DataFrame, a: str, b: str, threshold: float = 70,
                        match_load: bool = False) -> DataFrame:
    """Latest durations of each query in both runs, joined on model and hash, where the change reaches the threshold.

    With ``match_load`` the pair must also share its load level (concurrent_users).
    """
    la, lb = latest_execution(headers, a), latest_execution(headers, b)
    lb = lb.select(F.col("model_name").alias("_m"), F.col("query_hash").alias("_h"),
                   F.col("concurrent_users").alias("_u"), F.col("duration_ms").alias("duration_b"))
    cond = (la["model_name"] == lb["_m"]) & (la["query_hash"] == lb["_h"])
    if match_load:
        cond = cond & (la["concurrent_users"] == lb["_u"])
    pairs = la.join(lb, cond).withColumnRenamed("duration_ms", "duration_a")
    return _latency_rows(pairs, "concurrent_users", threshold)


def latency_diff_by_session(headers: DataFrame, a: str, b: str, threshold: float = 70) -> DataFrame:
    """Every execution pair of the same model, query hash and simulated user whose change reaches the threshold."""
    ha = headers.filter(F.col("run_id") == a).select(
        F.col("model").alias("model_name"), "query_name", F.col("source_query_id").alias("query_id"), "query_hash",
        "status", F.col("session_id").alias("simulation_user"), F.col("duration_ms").alias("duration_a"))
    hb = headers.filter(F.col("run_id") == b).select(
        F.col("model").alias("_m"), F.col("query_hash").alias("_h"), F.col("session_id").alias("_s"),
        F.col("duration_ms").alias("duration_b"))
    pairs = ha.join(hb, (ha["model_name"] == hb["_m"]) & (ha["query_hash"] == hb["_h"])
                    & (ha["simulation_user"] == hb["_s"]))
    return _latency_rows(pairs, "simulation_user", threshold)


def top_latency_changes(diff: DataFrame, k: int = 10) -> DataFrame:
    """The k largest absolute changes, ranked from 1, ties broken by the identifying columns."""
    order = [F.abs(F.col("pct_diff")).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in
                                                            ("query_hash", "model_name", "query_name",
                                                             "concurrent_users", "duration_a", "duration_b")]
    top = diff.orderBy(*order).limit(k)
    # the window sees at most k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *diff.columns)


# --- verdict --------------------------------------------------------------------------------------------

def check(name: str, violations: DataFrame) -> DataFrame:
    """A one-row check from a one-row frame with a ``violations`` column."""
    return violations.select(F.lit(name).alias("check_name"), F.col("violations").cast("long").alias("violations"))


def count_check(name: str, rows: DataFrame) -> DataFrame:
    return check(name, rows.agg(F.count(F.lit(1)).alias("violations")))


def verdict(checks: list[DataFrame]) -> DataFrame:
    """One row per check (passed when it has no violations) and an 'overall' row.

    'overall' counts the failed checks and passes only when all pass. The
    checks are evaluated once: a rollup over the check rows gives both.
    """
    u = reduce(DataFrame.unionByName, checks).withColumn("_failed", (F.col("violations") > 0).cast("long"))
    r = u.rollup("check_name").agg(F.sum("violations").alias("_v"), F.sum("_failed").alias("_f"),
                                   F.grouping("check_name").alias("_g"))
    v = F.when(F.col("_g") == 1, F.col("_f")).otherwise(F.col("_v")).cast("long")
    return r.select(F.coalesce("check_name", F.lit("overall")).alias("check_name"), v.alias("violations"),
                    (v == 0).alias("passed"))


def _parity_checks(tables: dict[str, DataFrame], a: str, b: str, names: dict[str, str], per_model: bool) -> list:
    if per_model:
        per = count_parity_per_model(tables, a, b)
        return [count_check(check_name, per.filter((F.col("table_name") == t) & ~F.col("passed")))
                for t, check_name in names.items()]
    parity = count_parity(tables, a, b)
    return [check(check_name, parity_violations(parity, t)) for t, check_name in names.items()]


def compare_sql_runs(headers: DataFrame, details: DataFrame, a: str, b: str, threshold: float = 70,
                     extra_checks: list[DataFrame] = (), per_model: bool = False, strict: bool = False,
                     match_load: bool = False) -> DataFrame:
    """The SQL regression verdict: failures, status, count parity, result and latency checks.

    Options: ``per_model`` checks count parity model by model (violations are
    the models whose counts differ); ``strict`` counts (query, row hash)
    groups whose occurrences differ instead of hashes missing from the other
    run; ``match_load`` compares latencies only at equal load levels.
    """
    headers, details = select_runs(headers, a, b), select_runs(details, a, b)
    parity = _parity_checks({"sql_headers": headers, "sql_details": details}, a, b,
                            {"sql_headers": "count_parity_headers", "sql_details": "count_parity_details"},
                            per_model)
    rows = row_diff_strict(details, a, b) if strict else row_diff(details, a, b)
    checks = [
        count_check("failed_queries", failed_queries(headers, a, b)),
        check("status_diff", status_diff_collapsed(details, a, b).agg(F.sum("pair_count").alias("violations"))
              .fillna(0)),
        *parity,
        count_check("row_diff", rows),
        count_check("latency_diff", latency_diff_latest(headers, a, b, threshold, match_load)),
        *extra_checks,
    ]
    return verdict(checks)


def compare_xmla_runs(headers: DataFrame, responses: DataFrame, a: str, b: str, threshold: float = 70,
                      per_model: bool = False) -> DataFrame:
    """The XMLA regression verdict: failures, status, count parity, response and per-session latency checks."""
    headers, responses = select_runs(headers, a, b), select_runs(responses, a, b)
    parity = _parity_checks({"xmla_headers": headers, "xmla_responses": responses}, a, b,
                            {"xmla_headers": "count_parity_headers", "xmla_responses": "count_parity_responses"},
                            per_model)
    checks = [
        count_check("failed_queries", failed_queries(headers, a, b)),
        check("status_diff", status_diff_collapsed(headers, a, b).agg(F.sum("pair_count").alias("violations"))
              .fillna(0)),
        *parity,
        count_check("response_diff", response_diff(responses, a, b)),
        count_check("latency_diff", latency_diff_by_session(headers, a, b, threshold)),
    ]
    return verdict(checks)


def latency_changes_by_model(diff: DataFrame) -> DataFrame:
    """Per model: how many latency changes passed the threshold each way, and the largest of each."""
    return diff.groupBy("model_name").agg(
        F.count_if(F.col("perf_change") == "SLOWER").alias("slower"),
        F.count_if(F.col("perf_change") == "FASTER").alias("faster"),
        F.max(F.when(F.col("pct_diff") > 0, F.col("pct_diff"))).alias("max_slowdown_pct"),
        F.min(F.when(F.col("pct_diff") < 0, F.col("pct_diff"))).alias("max_speedup_pct"))
