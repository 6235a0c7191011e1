"""Where jobs keep their output, and how they size a join side before broadcasting it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension and policy tables up to this many rows may be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write archives, checkpoints or lineage cuts put them below it.
    A local session without the setting gets a fresh folder of its own, so
    tests and laptops work; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="runlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def has_at_most(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it within ``max_rows``.

    For dimension-like inputs (nations, regions, a policy, member groups): the
    count reads at most ``max_rows + 1`` rows. A larger side is left to the
    planner, which shuffles it like any other join input; sides that are
    small only after an aggregation are left to adaptive execution, which
    broadcasts them from their measured size.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before CPU-heavy work.

    A few large input files give a few scan splits; parsing them would use a
    few cores. Inputs that already have enough partitions are left alone, so
    large inputs are never shuffled for this.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
