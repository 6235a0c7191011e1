"""A run archive that outlives the jobs that fill it.

Each load writes its runs into folders of its own, then adds one small file to the
archive's list of loads. Only then do readers see the load, all its tables at once. For
every run they read the rows of its newest load and no others, so a reloaded run replaces
all its earlier rows, other runs are never copied or touched, and a load that fails on the
way changes nothing. Loading the same logs again gives the same rows.

Quarantined lines and run ids per file follow the same rule by log file: a corrected file
leaves nothing of its earlier version.

Folders of replaced loads stay until someone deletes them; ``replaced_loads`` lists the
loads that no reader needs any more.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.redact import redact_bad_lines
from runlens.plans.runtime import fresh_folder
from runlens.sources import logs
from runlens.sources.archive import PROTOCOL_TABLES, path_exists, redacted_parse
from runlens.sources.tables import SCHEMAS

# One row for each run (kind 'sql' or 'xmla') and log file (kind 'file') of a load.
LOADS = "seq bigint, load string, kind string, name string"
QUARANTINE = "log_file string, line_no bigint, line string"
RUN_IDS = "log_file string, ordinal bigint, run_id string"


class RunArchive:
    """The archive at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/loads")

    def _loads(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], LOADS)
        return self.spark.read.schema(LOADS).parquet(f"{self.path}/loads")

    def _newest(self, kind: str) -> DataFrame:
        """(name, load) of the load that counts for each run or file."""
        return self._loads().where(F.col("kind") == kind).groupBy("name").agg(F.max(F.struct("seq", "load")).alias("l")).select("name", "l.load")

    def read(self, table: str) -> DataFrame:
        """An archive table. The run ids and their loads, a row per run, are read first and prune the folders."""
        schema = SCHEMAS[table]
        protocol = next(p for p, names in PROTOCOL_TABLES.items() if table in names)
        kept = [f"{r.load}/{r.name}" for r in self._newest(protocol).collect()]
        if not kept:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{_ddl(table)}, load string").parquet(f"{self.path}/{table}")
        return rows.where(F.concat_ws("/", "load", "run_id").isin(kept)).select(*schema.fieldNames())

    def _by_file(self, table: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/{table}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, load string").parquet(f"{self.path}/{table}")
        newest = self._newest("file").withColumnRenamed("name", "log_file")
        return rows.join(newest, ["load", "log_file"], "left_semi").select(*[c.split()[0] for c in schema.split(", ")])

    def quarantine(self) -> DataFrame:
        """The lines of the loaded files that could not be parsed, without raw values of redacted models."""
        return self._by_file("quarantine", QUARANTINE)

    def run_ids(self) -> DataFrame:
        """The run ids that each loaded file mentions, in first-seen order."""
        return self._by_file("run_ids", RUN_IDS)

    def replaced_loads(self) -> DataFrame:
        """(load) of loads whose runs and files have all been loaded again since."""
        needed = reduce(DataFrame.unionByName, [self._newest(kind).select("load") for kind in (*PROTOCOL_TABLES, "file")])
        return self._loads().select("load").distinct().join(needed, "load", "left_anti")

    def _store(self, tables: dict[str, DataFrame], files: dict[str, DataFrame], names: list[DataFrame] = ()) -> str:
        """Write a load and publish it; returns its name."""
        load = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            # not shuffled by run: every task writes its part of a run that holds most rows
            (df.select(*SCHEMAS[name].fieldNames()).where("run_id is not null").sortWithinPartitions("run_id")
             .write.partitionBy("run_id").parquet(f"{self.path}/{name}/load={load}"))
        for name, df in files.items():
            df.write.parquet(f"{self.path}/{name}/load={load}")
        names = list(names)
        for protocol, own in PROTOCOL_TABLES.items():
            stored = [self.spark.read.schema(_ddl(n)).parquet(f"{self.path}/{n}/load={load}").select("run_id") for n in own if n in tables]
            if stored:
                names.append(reduce(DataFrame.unionByName, stored).distinct().select(F.lit(protocol).alias("kind"), F.col("run_id").alias("name")))
        seq = (self._loads().agg(F.max("seq")).first()[0] or 0) + 1
        # one file, which appears whole or not at all
        (reduce(DataFrame.unionByName, names).select(F.lit(seq).cast("long").alias("seq"), F.lit(load).alias("load"), "kind", "name")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/loads"))
        return load

    def import_tables(self, tables: dict[str, DataFrame]) -> None:
        """Start the archive from existing tables, repeated rows included. Rows without a run id are left out."""
        self._store(tables, {})

    def load_logs(self, lines: DataFrame, policy: DataFrame, protocols: tuple[str, ...] = ("sql", "xmla")) -> DataFrame:
        """Archive every run that ``lines`` hold for the given protocols; returns rows stored per (table_name, run_id).

        Texts are redacted as they are parsed, before anything is written. A run replaces its
        earlier rows in both tables of its protocol, also in one that now gets no rows.
        """
        staged = fresh_folder(self.spark, "parsed-log")
        redacted_parse(lines, policy, redact_bad=True).write.parquet(staged)
        parsed = self.spark.read.parquet(staged)
        split = {"sql_headers": logs.sql_log_headers, "sql_details": logs.sql_log_details,
                 "xmla_headers": logs.xmla_log_headers, "xmla_responses": logs.xmla_log_responses}
        tables = {name: split[name](parsed) for protocol in protocols for name in PROTOCOL_TABLES[protocol]}
        files = parsed.select(F.lit("file").alias("kind"), F.col("log_file").alias("name")).distinct()
        load = self._store(tables, {"quarantine": logs.quarantine_log_lines(lines, parsed), "run_ids": logs.extract_run_ids(lines)}, [files])
        runs = self._loads().where((F.col("load") == load) & (F.col("kind") != "file"))
        counts = []
        for name in tables:
            protocol = next(p for p, names in PROTOCOL_TABLES.items() if name in names)
            rows = self.spark.read.schema(_ddl(name)).parquet(f"{self.path}/{name}/load={load}").groupBy("run_id").agg(F.count("*").alias("rows"))
            counts.append(runs.where(F.col("kind") == protocol).select(F.lit(name).alias("table_name"), F.col("name").alias("run_id"))
                          .join(rows, "run_id", "left").select("table_name", "run_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
        return reduce(DataFrame.unionByName, counts)


def _ddl(table: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
