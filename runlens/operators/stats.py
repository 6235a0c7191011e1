"""Run statistics: latency percentiles, response-time bands, timelines and observed concurrency.

An execution loaded twice is one execution: rows are first reduced to one per
(run_id, execution_id). The latency population of a group is its executions
with status SUCCEEDED and a duration.

Nothing here orders a whole run in one task. Percentiles use Spark's
aggregate percentile functions (partial aggregation); the timeline joins each
execution to its run's tiny (start, end) summary; concurrency is a prefix sum
computed block by block: each run is cut into time blocks, sums run inside a
block, and each block adds the offset of the blocks before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PERCENTILES = (50, 75, 95, 99)
BAND_LIMITS = (1000, 6000)


def executions(headers: DataFrame) -> DataFrame:
    """One row per (run_id, execution_id); repeated archive rows are copies."""
    return headers.dropDuplicates(["run_id", "execution_id"])


def _population(c: str = "duration_ms") -> Column:
    return F.when((F.col("status") == "SUCCEEDED") & F.col(c).isNotNull(), F.col(c))


def _nearest_rank(p: int) -> Column:
    # percentile_disc is the nearest-rank percentile: the value at position ceil(p/100 x n)
    return F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY _pop)").cast("long")


def _approx(p_list: tuple[int, ...], accuracy: int) -> Column:
    return F.percentile_approx("_pop", [p / 100 for p in p_list], accuracy)


def _stat_columns(exact: bool, percentiles: tuple[int, ...], accuracy: int, with_min_max: bool = True) -> list:
    cols = [F.count(F.lit(1)).alias("executions"), F.count_if(F.col("status") == "FAILED").alias("failures")]
    if with_min_max:
        cols += [F.min("_pop").alias("min_ms")]
    cols += [F.avg("_pop").alias("mean_ms")]
    if with_min_max:
        cols += [F.max("_pop").alias("max_ms")]
    if exact:
        cols += [_nearest_rank(p).alias(f"p{p}_ms") for p in percentiles]
    else:
        cols += [_approx(percentiles, accuracy).alias("_pct")]
    return cols


def _unpack(df: DataFrame, exact: bool, percentiles: tuple[int, ...]) -> DataFrame:
    if exact:
        return df
    extra = [F.col("_pct")[i].cast("long").alias(f"p{p}_ms") for i, p in enumerate(percentiles)]
    return df.select(*[c for c in df.columns if c != "_pct"], *extra)


def latency_percentiles(headers: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per (run_id, query_hash) 'query' rows and per run_id 'run' rows of response-time statistics.

    ``exact`` uses nearest-rank percentiles; otherwise ``percentile_approx``
    with the given accuracy (rank error about n / accuracy), for archives too
    large for exact ranks.
    """
    e = executions(headers).select("run_id", "query_hash", "status", _population().alias("_pop"))
    g = e.groupingSets([["run_id", "query_hash"], ["run_id"]], "run_id", "query_hash").agg(
        F.grouping("query_hash").alias("_gq"), *_stat_columns(exact, PERCENTILES, accuracy))
    g = _unpack(g, exact, PERCENTILES)
    return g.select("run_id", F.when(F.col("_gq") == 1, "run").otherwise("query").alias("level"), "query_hash",
                    "executions", "failures", "min_ms", "mean_ms", "max_ms",
                    *[f"p{p}_ms" for p in PERCENTILES])


def latency_by_load_level(headers: DataFrame) -> DataFrame:
    """Response-time statistics per run and number of concurrent users."""
    pcts = (50, 95, 99)
    e = executions(headers).select("run_id", "concurrent_users", "status", _population().alias("_pop"))
    g = e.groupBy("run_id", "concurrent_users").agg(*_stat_columns(True, pcts, 0, with_min_max=False))
    return g.select("run_id", "concurrent_users", "executions", "failures", "mean_ms", *[f"p{p}_ms" for p in pcts])


def latency_bands(headers: DataFrame, lower: int = BAND_LIMITS[0], upper: int = BAND_LIMITS[1]) -> DataFrame:
    """Executions per run in the report's bands: failed, low (< lower), middle, high (>= upper), unknown."""
    d, s = F.col("duration_ms"), F.col("status")
    band = (F.when(s == "FAILED", "failed")
            .when((s == "SUCCEEDED") & (d < lower), "low")
            .when((s == "SUCCEEDED") & (d < upper), "middle")
            .when((s == "SUCCEEDED") & (d >= upper), "high")
            .otherwise("unknown"))
    return (executions(headers).groupBy("run_id", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("executions")))


def _run_span(e: DataFrame, ts_us: Column) -> DataFrame:
    """Per run: first and last instant in microseconds; one row per run, so broadcast-sized."""
    return e.groupBy("run_id").agg(F.min(ts_us).alias("_t0"), F.max(ts_us).alias("_t1"))


def run_timeline(headers: DataFrame, max_points: int = 1000) -> DataFrame:
    """Executions, failures and mean latency per run in at most ``max_points`` equal time buckets."""
    e = executions(headers).withColumn("_us", F.unix_micros("header_ts"))
    # one row per run: adaptive execution broadcasts it from its measured size
    span = _run_span(e, F.col("_us"))
    width = F.ceil((F.col("_t1") - F.col("_t0") + 1) / F.lit(max_points)).cast("long")
    j = e.join(span, "run_id").withColumn("_w", width)
    j = j.withColumn("bucket", F.floor((F.col("_us") - F.col("_t0")) / F.col("_w")).cast("long"))
    g = j.groupBy("run_id", "bucket").agg(
        F.first("_t0").alias("_t0"), F.first("_w").alias("_w"),
        F.count(F.lit(1)).alias("executions"), F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.avg(_population()).alias("mean_ms"))
    return g.select("run_id", "bucket", F.timestamp_micros(F.col("_t0") + F.col("bucket") * F.col("_w"))
                    .alias("bucket_start"), "executions", "failures", "mean_ms")


def observed_concurrency(headers: DataFrame, blocks: int = 1024, rows_per_block: int = 1_000_000) -> DataFrame:
    """Executions in flight per run at every instant the number changes, with the running peak.

    An execution is in flight during [header_ts, header_ts + duration_ms); zero
    and NULL durations never count. Starts and ends at one instant net out.
    The running sum over time is computed per block of instants and offset by the
    totals of earlier blocks, so no task holds a whole run. Blocks hold about as many
    instants each, wherever in time those lie: they are cut from counts per second, at
    least ``blocks`` of them in a run, more where ``rows_per_block`` would be exceeded.
    """
    e = executions(headers).filter(F.col("duration_ms") > 0).select(
        "run_id", F.unix_micros("header_ts").alias("_s"), (F.col("duration_ms") * 1000).alias("_d"))
    deltas = e.select("run_id", F.explode(F.array(
        F.struct(F.col("_s").alias("t"), F.lit(1).alias("d")),
        F.struct((F.col("_s") + F.col("_d")).alias("t"), F.lit(-1).alias("d")))).alias("ev"))
    net = (deltas.groupBy("run_id", F.col("ev.t").alias("t")).agg(F.sum("ev.d").alias("net"))
           .filter(F.col("net") != 0).withColumn("second", F.floor(F.col("t") / F.lit(1_000_000))))
    run = Window.partitionBy("run_id")
    before = run.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    per_block = F.least(F.lit(rows_per_block), F.ceil(F.sum("n").over(run) / F.lit(blocks)))
    seconds = net.groupBy("run_id", "second").agg(F.count("*").alias("n")).select(
        "run_id", "second", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / per_block).alias("block"))
    blocked = net.join(seconds, ["run_id", "second"])
    w_in = Window.partitionBy("run_id", "block").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    local = (blocked.withColumn("_sum", F.sum("net").over(w_in))
             .withColumn("_peak", F.max("_sum").over(w_in)))
    summary = local.groupBy("run_id", "block").agg(F.sum("net").alias("_total"), F.max("_sum").alias("_bmax"))
    w_runs = Window.partitionBy("run_id").orderBy("block")
    before = w_runs.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
               .withColumn("_peak_before", F.max(F.col("_offset") + F.col("_bmax")).over(before)))
    j = local.join(summary.select("run_id", "block", "_offset", "_peak_before"), ["run_id", "block"])
    in_flight = (F.col("_offset") + F.col("_sum")).cast("long")
    peak = F.greatest(F.coalesce("_peak_before", F.lit(None).cast("long")), F.col("_offset") + F.col("_peak"))
    return j.select("run_id", F.timestamp_micros("t").alias("at_ts"), in_flight.alias("in_flight"),
                    peak.cast("long").alias("peak_so_far"))


def archived_runs(headers_by_protocol: dict[str, DataFrame]) -> DataFrame:
    """One row per (protocol, run_id): executions, failures, sorted models and tests, first and last start."""
    parts = []
    for protocol, h in headers_by_protocol.items():
        parts.append(executions(h).groupBy("run_id").agg(
            F.count(F.lit(1)).alias("executions"), F.count_if(F.col("status") == "FAILED").alias("failures"),
            F.array_sort(F.collect_set("model")).alias("models"),
            F.array_sort(F.collect_set("test_name")).alias("test_names"),
            F.min("header_ts").alias("first_ts"), F.max("header_ts").alias("last_ts"))
            .withColumn("protocol", F.lit(protocol)))
    u = reduce(DataFrame.unionByName, parts)
    return u.select("protocol", "run_id", "executions", "failures", "models", "test_names", "first_ts", "last_ts")
