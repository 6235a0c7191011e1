"""Named jobs: each reads its tables below ``root`` and returns one DataFrame.

Every job is a function of (spark, root), where ``root`` is the folder holding
``<table>.parquet`` for each input table. Parameters (run ids, as-of time,
threshold) are the defaults a data team runs daily; the operators they call
take them as arguments for any other choice.

Jobs that must write (archives, extracts, stream checkpoints) write below the
shared folder named by ``spark.checkpoint.dir`` (see ``runtime.shared_root``),
each run in a fresh folder, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import compare as cmp
from runlens.operators import cube
from runlens.operators import fingerprint as fp
from runlens.operators import harvest as hv
from runlens.operators import audit, cells, failures, history, production, redact, snapshot, stats
from runlens.plans.runtime import fresh_folder, spread
from runlens.sources import archive, catalog, logs
from runlens.sources.run_archive import RunArchive
from runlens.sources.tables import ARCHIVE_TABLES, read_history, read_star, read_table, table_path
from runlens.streaming import archive_stream
from runlens.streaming import live_counters as live

# Harvest defaults: a 60-day lookback ending at the export time of the history.
HARVEST_AS_OF = "2024-06-01 00:00:00"
LOOKBACK_DAYS = 60

# The archived runs compared by default: a baseline and its candidate.
BASELINE_RUN = "2024-06-03-Vt4QmZ81Lc"
CANDIDATE_RUN = "2024-06-10-Jw9XbE27Ns"
# The two runs whose raw logs are archived and compared end to end.
LOGGED_RUN_A = "2024-06-17-Gd2HyU68Mo"
LOGGED_RUN_B = "2024-06-24-Xs7NeA40Wq"
# A change in latency of this many percent or more, either way, fails a comparison.
LATENCY_THRESHOLD = 70


# --- harvest -----------------------------------------------------------------------------------

def _harvest_and_extract(spark: SparkSession, result: DataFrame, name: str, by: tuple[str, ...]) -> DataFrame:
    """Store the harvest once, write its extracts from the stored rows, and return them.

    The history is scanned and aggregated once; the stored table also cuts the
    lineage, so a lost executor recomputes from it, not from the history.
    """
    folder = fresh_folder(spark, name)
    result.write.parquet(folder + "/harvest")
    stored = spark.read.parquet(folder + "/harvest")
    hv.write_query_extracts(stored, folder + "/files", by=by)
    return stored


def harvest_workload(spark: SparkSession, root: str) -> DataFrame:
    """Distinct successful user queries of all languages and cubes; writes one extract per cube and language."""
    result = hv.harvest_queries(read_history(spark, root), HARVEST_AS_OF, LOOKBACK_DAYS, min_length=1)
    return _harvest_and_extract(spark, result, "extracts", ("cube_name", "query_language"))


def harvest_workload_long_texts(spark: SparkSession, root: str) -> DataFrame:
    """MDX queries longer than 100 characters for every cube; writes one extract per cube."""
    result = hv.harvest_queries(read_history(spark, root), HARVEST_AS_OF, LOOKBACK_DAYS, min_length=100,
                                language="mdx")
    return _harvest_and_extract(spark, result, "extracts-mdx", ("cube_name",))


def harvest_by_execution(spark: SparkSession, root: str) -> DataFrame:
    """Harvest where each eligible execution counts once, whatever its number of subqueries."""
    return hv.harvest_queries(read_history(spark, root), HARVEST_AS_OF, LOOKBACK_DAYS, min_length=1,
                              weight="execution")


def regression_suite(spark: SparkSession, root: str) -> DataFrame:
    """One representative query per query template of the workload; writes one extract per cube and language."""
    folder = fresh_folder(spark, "regression-suite")
    hv.regression_suite(read_history(spark, root), HARVEST_AS_OF, LOOKBACK_DAYS).write.parquet(folder + "/suite")
    suite = spark.read.parquet(folder + "/suite")
    hv.write_query_extracts(suite.withColumnRenamed("query_text", "inbound_text"), folder + "/files")
    return suite


def eligible_history(spark: SparkSession, root: str) -> DataFrame:
    """Eligible SQL history of cube 'Store Sales', one row per query with plan and result."""
    return hv.eligible_history(read_history(spark, root), HARVEST_AS_OF, LOOKBACK_DAYS, min_length=1,
                               language="sql", cube="Store Sales")


def _eligible(spark: SparkSession, root: str) -> DataFrame:
    return hv.eligible_history(read_history(spark, root), HARVEST_AS_OF, LOOKBACK_DAYS, min_length=1)


def aggregate_savings(spark: SparkSession, root: str) -> DataFrame:
    """Production queries that each aggregate table serves, and their time with and without it."""
    return production.aggregate_savings(_eligible(spark, root), read_table(spark, root, "subqueries"))


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Users a load test should simulate in each hour of the busiest day, per cube and protocol."""
    return production.load_profile(_eligible(spark, root))


def replay_coverage(spark: SparkSession, root: str, run_a: str = BASELINE_RUN) -> DataFrame:
    """Production queries that the baseline run replayed or missed, with both speeds."""
    return production.replay_coverage(_eligible(spark, root), _archive(spark, root, "sql_headers", "xmla_headers"), run_a)


# --- run comparison ----------------------------------------------------------------------------

def _archive(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def failed_queries(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Failed SQL executions of the baseline and candidate runs."""
    (h,) = _archive(spark, root, "sql_headers")
    return cmp.failed_queries(h, run_a, run_b)


def status_diff(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Result-row pairs of the two SQL runs whose status differs or that one run lacks."""
    (d,) = _archive(spark, root, "sql_details")
    return cmp.status_diff(cmp.select_runs(d, run_a, run_b), run_a, run_b)


def status_diff_collapsed(spark: SparkSession, root: str,
                          run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """SQL status differences folded into distinct pairs with a pair count."""
    (d,) = _archive(spark, root, "sql_details")
    return cmp.status_diff_collapsed(cmp.select_runs(d, run_a, run_b), run_a, run_b)


def status_diff_xmla(spark: SparkSession, root: str,
                     run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """XMLA execution pairs of the two runs whose status differs or that one run lacks."""
    (h,) = _archive(spark, root, "xmla_headers")
    return cmp.status_diff(cmp.select_runs(h, run_a, run_b), run_a, run_b)


def count_parity(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Logged query counts per run and model in each of the four archive tables."""
    tables = dict(zip(ARCHIVE_TABLES, _archive(spark, root, *ARCHIVE_TABLES)))
    return cmp.count_parity(tables, run_a, run_b)


def count_parity_per_model(spark: SparkSession, root: str,
                           run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Logged query counts of the two runs side by side, model by model, in each archive table."""
    tables = dict(zip(ARCHIVE_TABLES, _archive(spark, root, *ARCHIVE_TABLES)))
    return cmp.count_parity_per_model(tables, run_a, run_b)


def row_diff(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """SQL result rows of either run whose row hash the other run never produced."""
    (d,) = _archive(spark, root, "sql_details")
    return cmp.row_diff(d, run_a, run_b)


def row_diff_strict(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Per query and row hash, the two runs' occurrence counts where they differ."""
    (d,) = _archive(spark, root, "sql_details")
    return cmp.row_diff_strict(d, run_a, run_b)


def is_redacted(spark: SparkSession, root: str, run_a: str = BASELINE_RUN) -> DataFrame:
    """Whether the baseline run's XMLA responses are redacted."""
    (r,) = _archive(spark, root, "xmla_responses")
    return cmp.is_redacted(r, run_a)


def response_diff(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """XMLA responses of either run whose fingerprint the other run never produced."""
    (r,) = _archive(spark, root, "xmla_responses")
    return cmp.response_diff(r, run_a, run_b)


def changed_cells(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Cells of the XMLA responses whose values changed between the two runs, and by how much."""
    return cells.changed_cells(read_table(spark, root, "xmla_responses"), run_a, run_b)


def join_headers_details(spark: SparkSession, root: str) -> DataFrame:
    """The joined SQL archive view: headers with their result rows, executions without rows kept."""
    h, d = _archive(spark, root, "sql_headers", "sql_details")
    return cmp.join_headers_details(h, d)


def latest_execution(spark: SparkSession, root: str, run_a: str = BASELINE_RUN) -> DataFrame:
    """Newest execution of each query per test, model and load level in the baseline run."""
    (h,) = _archive(spark, root, "sql_headers")
    return cmp.latest_execution(h, run_a)


def latency_diff_latest(spark: SparkSession, root: str,
                        run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """SQL latency changes of at least the threshold between the latest executions of the two runs."""
    (h,) = _archive(spark, root, "sql_headers")
    return cmp.latency_diff_latest(h, run_a, run_b, threshold)


def latency_diff_latest_match_load(spark: SparkSession, root: str,
                                   run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """As latency_diff_latest, pairing each query only at the same load level."""
    (h,) = _archive(spark, root, "sql_headers")
    return cmp.latency_diff_latest(h, run_a, run_b, threshold, match_load=True)


def latency_diff_by_session(spark: SparkSession, root: str,
                            run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """XMLA latency changes of at least the threshold per query and simulated user."""
    (h,) = _archive(spark, root, "xmla_headers")
    return cmp.latency_diff_by_session(h, run_a, run_b, threshold)


def top_latency_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest SQL latency changes between the two runs."""
    return cmp.top_latency_changes(latency_diff_latest(spark, root), 10)


def latency_changes_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the SQL latency changes of at least the threshold each way and the largest of each."""
    return cmp.latency_changes_by_model(latency_diff_latest(spark, root))


def compare_sql_runs(spark: SparkSession, root: str,
                     run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """Seven-row SQL regression verdict for the baseline and candidate runs."""
    h, d = _archive(spark, root, "sql_headers", "sql_details")
    return cmp.compare_sql_runs(h, d, run_a, run_b, threshold)


def compare_sql_runs_per_model(spark: SparkSession, root: str,
                               run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """The SQL verdict with count parity checked model by model, for runs that cover several models."""
    h, d = _archive(spark, root, "sql_headers", "sql_details")
    return cmp.compare_sql_runs(h, d, run_a, run_b, threshold, per_model=True)


def compare_xmla_runs(spark: SparkSession, root: str,
                      run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """Seven-row XMLA regression verdict for the baseline and candidate runs."""
    h, r = _archive(spark, root, "xmla_headers", "xmla_responses")
    return cmp.compare_xmla_runs(h, r, run_a, run_b, threshold)


# --- run logs --------------------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log_lines")


def _parsed(spark: SparkSession, root: str, logger: str | None = None, kinds: tuple[str, ...] = ()) -> DataFrame:
    lines = _lines(spark, root)
    if logger is not None:
        lines = logs.candidate_lines(lines, logger, list(kinds))
    # parsing is CPU-heavy per byte: a few large log files still use every core
    return logs.parse_run_log(spread(lines))


def parse_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every run-log line, with a parse_error flag."""
    return _parsed(spark, root)


def extract_run_ids(spark: SparkSession, root: str) -> DataFrame:
    """Run ids each log file mentions, in first-seen order."""
    return logs.extract_run_ids(spread(_lines(spark, root)))


def quarantine_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that cannot be parsed, with file and line number."""
    return logs.quarantine_log_lines(spread(_lines(spark, root)))


def sql_log_headers(spark: SparkSession, root: str) -> DataFrame:
    """One SQL header per logged execution."""
    return logs.sql_log_headers(_parsed(spark, root, "SqlLogger", ("header",)))


def sql_log_details(spark: SparkSession, root: str) -> DataFrame:
    """One SQL result row per logged (execution, row number), raw text decoded."""
    return logs.sql_log_details(_parsed(spark, root, "SqlLogger", ("detail",)))


def xmla_log_headers(spark: SparkSession, root: str) -> DataFrame:
    """One XMLA header per logged execution."""
    return logs.xmla_log_headers(_parsed(spark, root, "XmlaLogger", ("header",)))


def xmla_log_responses(spark: SparkSession, root: str) -> DataFrame:
    """One XMLA response per logged execution, envelope decoded."""
    return logs.xmla_log_responses(_parsed(spark, root, "XmlaLogger", ("response",)))


def count_parity_logs(spark: SparkSession, root: str) -> DataFrame:
    """Query names per run and model among the logged SQL lines of the two logged runs."""
    return logs.count_parity_logs(_parsed(spark, root, "SqlLogger", ("header", "detail")), LOGGED_RUN_A,
                                  LOGGED_RUN_B)


def redact_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Logged SQL result rows after the per-model redaction policy."""
    d = logs.sql_log_details(_parsed(spark, root, "SqlLogger", ("detail",)))
    return redact.redact_result_rows(d, read_table(spark, root, "redaction_policy")).select(
        "run_id", "execution_id", "rownumber", "model", "row_hash", "row_text")


def redact_responses(spark: SparkSession, root: str) -> DataFrame:
    """Logged XMLA responses after the per-model redaction policy."""
    r = logs.xmla_log_responses(_parsed(spark, root, "XmlaLogger", ("response",)))
    return redact.redact_responses(r, read_table(spark, root, "redaction_policy")).select(
        "run_id", "execution_id", "model", "response_hash", "soap_body_hash", "response_text")


def failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Failed executions of the logged runs by the error in their stack trace."""
    failed = {"sql": sql_log_headers(spark, root).where("status = 'FAILED'"), "xmla": xmla_log_headers(spark, root).where("status = 'FAILED'")}
    return failures.failure_causes(spread(_lines(spark, root)), failed)


def fingerprint_responses(spark: SparkSession, root: str) -> DataFrame:
    """Response hashes recomputed from the logged envelopes and checked against the logged values."""
    return fp.fingerprint_responses(logs.xmla_log_responses(_parsed(spark, root, "XmlaLogger", ("response",))))


def fingerprint_rows(spark: SparkSession, root: str) -> DataFrame:
    """A SHA-256 fingerprint of every customer row, equal exactly when the values are."""
    c = read_table(spark, root, "customer")
    cols = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
    return fp.fingerprint_rows(c, cols).select("c_custkey", "row_hash")


def merge_archive_runs(spark: SparkSession, root: str) -> DataFrame:
    """Archived SQL headers with every run found in the logs replaced by its logged headers."""
    fresh = logs.sql_log_headers(_parsed(spark, root, "SqlLogger", ("header",)))
    return archive.merge_runs(read_table(spark, root, "sql_headers"), fresh)


def _archive_logs(spark: SparkSession, root: str, protocols: tuple[str, ...], path: str | None) -> tuple[RunArchive, DataFrame]:
    """Load the run logs below ``root`` into the archive at ``path``, or into a new one; a new one starts from the archived tables."""
    kept = RunArchive(spark, path or fresh_folder(spark, "archive"))
    if not kept.exists():
        kept.import_tables({n: read_table(spark, root, n) for p in (protocols if path is None else archive.PROTOCOL_TABLES)
                            for n in archive.PROTOCOL_TABLES[p]})
    return kept, kept.load_logs(spread(_lines(spark, root)), read_table(spark, root, "redaction_policy"), protocols)


def archive_sql_log(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Load the SQL run logs into the run archive, by default a new one; rows stored per run."""
    return _archive_logs(spark, root, ("sql",), archive_path)[1]


def archive_xmla_log(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Load the XMLA run logs into the run archive, by default a new one; rows stored per run."""
    return _archive_logs(spark, root, ("xmla",), archive_path)[1]


def archive_run_logs(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Load the run logs of both protocols into the run archive, by default a new one; rows stored per run."""
    return _archive_logs(spark, root, ("sql", "xmla"), archive_path)[1]


def compare_archive(spark: SparkSession, archive_path: str, runs: str, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """The SQL and XMLA verdicts for two runs of an archive, given as 'run a, run b'; reads nothing but the archive."""
    a, b = cmp.parse_run_list(runs)
    kept = RunArchive(spark, archive_path)
    sql = cmp.compare_sql_runs(kept.read("sql_headers"), kept.read("sql_details"), a, b, threshold)
    xmla = cmp.compare_xmla_runs(kept.read("xmla_headers"), kept.read("xmla_responses"), a, b, threshold)
    return sql.select(F.lit("sql").alias("protocol"), "*").unionByName(xmla.select(F.lit("xmla").alias("protocol"), "*"))


def compare_archived_runs(spark: SparkSession, root: str, runs: str = f" {CANDIDATE_RUN} , {LOGGED_RUN_B} ", threshold: float = 50,
                          archive_path: str | None = None) -> DataFrame:
    """Archive the run logs for good, then compare two runs of that archive, logged or earlier ones."""
    kept, _ = _archive_logs(spark, root, ("sql", "xmla"), archive_path)
    return compare_archive(spark, kept.path, runs, threshold)


def compare_logged_runs(spark: SparkSession, root: str) -> DataFrame:
    """Archive the SQL logs, then the seven-check verdict for the two logged runs."""
    kept, _ = _archive_logs(spark, root, ("sql",), None)
    parity_logs = count_parity_logs(spark, root)
    extra = cmp.check("count_parity_logs", parity_logs.agg(
        F.when(F.bool_and("table_passed"), F.lit(0)).otherwise(F.count(F.lit(1))).alias("violations")))
    return cmp.compare_sql_runs(kept.read("sql_headers"), kept.read("sql_details"), LOGGED_RUN_A, LOGGED_RUN_B, LATENCY_THRESHOLD,
                                extra_checks=[extra])


# --- histories over all runs ----------------------------------------------------------------------

def verdict_history(spark: SparkSession, root: str, threshold: float = LATENCY_THRESHOLD) -> DataFrame:
    """The verdict of every regression run and the next one, SQL and XMLA, and where each check first failed."""
    return history.verdict_history(*_archive(spark, root, *ARCHIVE_TABLES), threshold)


def audit_archive(spark: SparkSession, root: str) -> DataFrame:
    """Faults of the archive that would falsify a comparison or expose raw data, per table and run."""
    return audit.audit_archive(dict(zip(ARCHIVE_TABLES, _archive(spark, root, *ARCHIVE_TABLES))), read_table(spark, root, "redaction_policy"))


def result_history(spark: SparkSession, root: str) -> DataFrame:
    """The different answers each SQL query has given over all runs, and where each began and ended."""
    return history.result_history(*_archive(spark, root, "sql_headers", "sql_details"))


def latency_shift(spark: SparkSession, root: str, run_a: str = BASELINE_RUN, run_b: str = CANDIDATE_RUN) -> DataFrame:
    """Per query and load level, whether latency really changed between two SQL runs, from all their executions."""
    return history.latency_shift(read_table(spark, root, "sql_headers"), run_a, run_b)


# --- run statistics ------------------------------------------------------------------------------

def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank response-time statistics per query and per run."""
    return stats.latency_percentiles(read_table(spark, root, "sql_headers"))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Response-time statistics with approximate percentiles, for very large archives."""
    return stats.latency_percentiles(read_table(spark, root, "sql_headers"), exact=False)


def latency_by_load_level(spark: SparkSession, root: str) -> DataFrame:
    """Response-time statistics per run and load level."""
    return stats.latency_by_load_level(read_table(spark, root, "sql_headers"))


def latency_bands(spark: SparkSession, root: str) -> DataFrame:
    """Executions per run in the response-time bands of the report."""
    return stats.latency_bands(read_table(spark, root, "sql_headers"))


def run_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Request rate and latency over each run in at most 1000 buckets."""
    return stats.run_timeline(read_table(spark, root, "sql_headers"))


def observed_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Queries in flight over time in each run, with the running peak."""
    return stats.observed_concurrency(read_table(spark, root, "sql_headers"))


def archived_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs held in the archive per protocol, with executions, failures, models, tests and time span."""
    return stats.archived_runs({"sql": read_table(spark, root, "sql_headers"),
                                "xmla": read_table(spark, root, "xmla_headers")})


# --- cube ---------------------------------------------------------------------------------------------

STAR_COLUMNS = ["l_orderkey", "l_linenumber", "year", "quarter", "month", "region", "nation", "segment", "p_type",
                "p_brand", "p_partkey", "tier", "tier_label", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]
# Years whose quarters the workload's drill-down expands.
DRILL_YEARS = [1998, 2001, 2003]


def star_view(spark: SparkSession, root: str) -> DataFrame:
    """Line-item facts with date, geography, segment, product and price-tier attributes."""
    return cube.star_view(read_star(spark, root)).select(*STAR_COLUMNS)


def bucket_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Facts and revenue per price tier."""
    return cube.bucket_tiers(read_table(spark, root, "lineitem"))


def filtered_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measures of the workload's filtered slice of 2001 facts."""
    return cube.filtered_measures(read_star(spark, root), 2001)


def limit_zero_measures(spark: SparkSession, root: str) -> DataFrame:
    """The filtered-measure query with a limit of zero: its schema and no rows."""
    return cube.subset(cube.filtered_measures(read_star(spark, root), 2001), [], 0, 0)


def grand_total_measures(spark: SparkSession, root: str) -> DataFrame:
    """Grand totals of the cube's measures in one row."""
    return cube.grand_total(read_table(spark, root, "lineitem"))


def drilldown_year(spark: SparkSession, root: str) -> DataFrame:
    """The All member and every ship year with the cube's measures."""
    facts = cube.star_view(read_star(spark, root), ["year"])
    return cube.drilldown_level(facts, "year")


def crossjoin_tier_region_segment(spark: SparkSession, root: str) -> DataFrame:
    """Price tier x region x segment, each as All plus its members, non-empty cells only."""
    facts = cube.star_view(read_star(spark, root), ["tier_label", "region", "segment"])
    c = cube.crossjoin_levels(facts, ["tier_label", "region", "segment"])
    return c.withColumnsRenamed({"tier_label_all": "tier_all"})


def drilldown_members(spark: SparkSession, root: str) -> DataFrame:
    """All, every ship year, and the quarters of 1998, 2001 and 2003, with quantity and revenue."""
    facts = cube.star_view(read_star(spark, root), ["year", "quarter"])
    return cube.drilldown_members(facts, "year", "quarter", DRILL_YEARS, ["quantity", "revenue"])


def hierarchize_cells(spark: SparkSession, root: str) -> DataFrame:
    """The drilled-down cells with each parent just before its children."""
    return cube.hierarchize(drilldown_members(spark, root), "year", "quarter")


def level_members_with_all(spark: SparkSession, root: str) -> DataFrame:
    """Every part plus All, measures sliced to ship year 2001 and price tier 1."""
    return cube.level_members_with_all(read_star(spark, root), 2001, 1)


def members_page(spark: SparkSession, root: str) -> DataFrame:
    """The first page of up to 50,000 part members with their quantity."""
    return cube.members_page(read_star(spark, root), 0, 50000)


def member_properties(spark: SparkSession, root: str) -> DataFrame:
    """Unique names of the geography members and their parents."""
    return cube.member_properties(read_table(spark, root, "nation"), read_table(spark, root, "region")).select(
        "level", "member_unique_name", "parent_unique_name", "hierarchy_unique_name")


def cell_properties(spark: SparkSession, root: str) -> DataFrame:
    """Values of the tier x region x segment cells with their format and display properties."""
    cells = crossjoin_tier_region_segment(spark, root)
    keys = ["tier_all", "tier_label", "region_all", "region", "segment_all", "segment"]
    return cube.cell_properties(cells, keys, cube.MEASURES, cube.measure_display(spark))


def calculated_members(spark: SparkSession, root: str) -> DataFrame:
    """Segment drill-down with the calculated members 'Industrial' and 'Consumer' beside the segments."""
    facts = cube.star_view(read_star(spark, root), ["segment"])
    groups = spark.createDataFrame(cube.SEGMENT_GROUPS, "member_name string, member string")
    return cube.calculated_members(facts, "segment", groups)


# --- query catalog ------------------------------------------------------------------------------------

# Run id under which a catalog snapshot is archived.
SNAPSHOT_RUN = "snapshot-0001"


def load_query_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every catalog file, in file order, with its text hash."""
    return catalog.load_query_catalog(read_table(spark, root, "catalog_files"))


def validate_query_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records with blank texts, repeated names or one text under several names."""
    return catalog.validate_query_catalog(load_query_catalog(spark, root))


def snapshot_catalog_results(spark: SparkSession, root: str) -> DataFrame:
    """Run every SQL catalog query once on Spark over the star tables and archive the run."""
    records = load_query_catalog(spark, root).filter(F.col("file_name").contains("_sql_"))
    return snapshot.snapshot_results(spark, records, read_star(spark, root), SNAPSHOT_RUN,
                                     fresh_folder(spark, "archive"), read_table(spark, root, "redaction_policy"))


# --- streaming --------------------------------------------------------------------------------------

def archive_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive the run-log lines as a stream into its own archive root; rows stored per table and run."""
    out = fresh_folder(spark, "stream-archive")
    lines = archive_stream.read_line_table_stream(spark, table_path(root, "run_log_lines"))
    q = archive_stream.archive_stream(lines, read_table(spark, root, "redaction_policy"), out, out + "/_checkpoint")
    q.awaitTermination()
    return archive_stream.archived_row_counts(spark, out)


def live_counters(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded and failed SQL executions per run in 5-second periods, counted from the header stream."""
    out = fresh_folder(spark, "live-counters")
    stream = live.read_header_stream(spark, table_path(root, "sql_headers"))
    q = live.run_live_counters(stream, out + "/counters", out + "/_checkpoint", "5 seconds")
    q.awaitTermination()
    return live.read_counters(spark, out + "/counters")
