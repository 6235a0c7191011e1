"""What production does with its queries: use of aggregate tables, users at once, and coverage by replays.

All three start from the eligible queries of the history, one row per query
received, and reduce them before anything is compared or joined by text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import micros
from runlens.operators.stats import executions

# An aggregate table's name: a whole word that starts with as_agg_, '-' standing for '_' at will.
AGGREGATE_NAME = r"(?<![A-Za-z0-9_-])[Aa][Ss][_-][Aa][Gg][Gg][_-][A-Za-z0-9_-]*"

SECOND, HOUR, DAY = 1_000_000, 3_600_000_000, 86_400_000_000


def aggregate_savings(eligible: DataFrame, subqueries: DataFrame) -> DataFrame:
    """Per cube and aggregate table, the queries it serves and their time with and without it.

    The time without an aggregate is the mean of the same text's executions whose
    subqueries name none. Executions are counted per text first, so a text that makes up much
    of the history is one row per aggregate when it meets that mean.
    """
    names = (subqueries.where("subquery_text is not null")
             .select("query_id", F.explode_outer(F.regexp_extract_all("subquery_text", F.lit(AGGREGATE_NAME), 0)).alias("name"))
             .groupBy("query_id").agg(F.collect_set(F.lower("name")).alias("names")))  # no more than there are aggregates
    text = ["query_language", "cube_name", "query_text"]
    counted = (eligible.join(names, "query_id").withColumn("us", micros("finished") - micros("planning_started"))
               .select(*text, "us", F.explode_outer("names").alias("aggregate"))
               .groupBy(*text, "aggregate").agg(F.count("*").alias("n"), F.count("us").alias("timed"), F.sum("us").alias("us")))
    plain = counted.where("aggregate is null and timed > 0").select(*text, (F.col("us") / F.col("timed")).alias("mean_us"))
    timed = F.when(F.col("mean_us").isNotNull() & (F.col("timed") > 0), F.col("timed"))
    return (counted.where("aggregate is not null").join(plain, text, "left").groupBy("cube_name", "aggregate").agg(
        F.sum("n").alias("executions"), F.count_distinct("query_text").alias("texts"),
        F.coalesce(F.sum(timed), F.lit(0)).alias("compared"),
        (F.sum(F.when(timed.isNotNull(), F.col("us"))) / SECOND).alias("seconds_with"),
        (F.sum(timed * F.col("mean_us")) / SECOND).alias("seconds_without")))


def load_profile(eligible: DataFrame) -> DataFrame:
    """Per cube and protocol, the users to simulate in each hour of its busiest day (UTC).

    A query is in flight from its start up to its end, and a user sends one at a time, so
    the users of an hour are the most queries in flight at any instant of it. Instants are
    summed up within each second, then over the day's 86,400 seconds, so no task
    holds a cube's whole day, however many queries it has.
    """
    group = ["cube_name", "protocol"]
    e = eligible.select("cube_name", F.when(F.col("query_language") == "sql", "sql").otherwise("xmla").alias("protocol"),
                        micros("planning_started").alias("start"), micros("finished").alias("end")).where("end > start")
    days = e.groupBy(*group, F.floor(F.col("start") / DAY).alias("day")).agg(F.count("*").alias("n"))
    busiest = days.groupBy(*group).agg((-F.max(F.struct("n", (-F.col("day")).alias("day")))["day"]).alias("day"))
    first, last = F.col("day") * DAY, (F.col("day") + 1) * DAY
    event = lambda at, change, starts: F.struct(at.alias("at"), F.lit(change).alias("change"), starts.cast("long").alias("starts"))
    events = e.join(busiest, group).where((F.col("start") < last) & (F.col("end") > first)).select(*group, "day", F.explode(F.array(
        event(F.greatest("start", first), 1, F.col("start") >= first), event(F.col("end"), -1, F.lit(0)))).alias("e")).where(F.col("e.at") < last)
    # every hour has an instant of its own, so hours without starts or ends keep what is in flight
    hours = busiest.select(*group, "day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: event(first + h * HOUR, 0, F.lit(0)))).alias("e"))
    instants = events.unionByName(hours).groupBy(*group, "day", "e.at").agg(F.sum("e.change").alias("change"), F.sum("e.starts").alias("starts"))
    second = F.floor(F.col("at") / SECOND)
    within = Window.partitionBy(*group, "day", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    seconds = (instants.withColumn("second", second).withColumn("level", F.sum("change").over(within))
               .groupBy(*group, "day", "second").agg(F.sum("change").alias("change"), F.max("level").alias("level"), F.sum("starts").alias("starts")))
    before = Window.partitionBy(*group).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    return (seconds.withColumn("users", F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("level"))
            .groupBy(*group, F.floor(F.col("second") % 86400 / 3600).alias("hour"), F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
            .agg(F.sum("starts").alias("starts"), F.max("users").alias("users")))


def replay_coverage(eligible: DataFrame, headers: list[DataFrame], run_id: str) -> DataFrame:
    """Per production query, how often it ran, how often the run replayed it, and both speeds.

    A replayed execution leads back to production by the id of the query it was harvested
    from. Those that lead nowhere form one row without a query, so the replays add
    up to all executions of the run. Replays are counted per source id before the join.
    """
    timed = (F.col("status") == "SUCCEEDED") & F.col("duration_ms").isNotNull()
    runs = reduce(DataFrame.unionByName, [executions(h.where(F.col("run_id") == run_id)).select("source_query_id", "status", "duration_ms") for h in headers])
    replays = runs.groupBy("source_query_id").agg(
        F.count("*").alias("replays"), F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.count_if(timed).alias("timed"), F.sum(F.when(timed, F.col("duration_ms"))).alias("ms"))
    us = micros("finished") - micros("planning_started")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (eligible.join(replays, F.col("query_id").cast("string") == F.col("source_query_id"), "full")
            .groupBy("query_language", "cube_name", "query_text").agg(
                F.count("query_id").alias("production_runs"), (F.avg(us) / SECOND).alias("production_seconds"),
                total("replays").alias("replays"), total("failures").alias("failures"),
                (F.try_divide(F.sum("ms"), F.sum("timed")) / 1000).alias("replay_seconds")))
