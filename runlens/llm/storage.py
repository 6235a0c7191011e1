"""Intermediate tables that later steps read several times, and the batches in which texts reach Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from runlens.plans.runtime import fresh_folder

BATCH_TEXTS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the cluster's shared folder and read back.

    Later steps start from the table: nothing before it runs again, and a lost
    executor costs its own tasks only.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark hands texts to Python in small batches: it holds each several times, on both sides.

    Only queries that run inside the block are affected, not those that are merely built there.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= BATCH_TEXTS:
        spark.conf.set(name, BATCH_TEXTS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``BATCH_TEXTS``, so that results go back to Spark in small batches too."""
    for batch in batches:
        for low in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(low, BATCH_TEXTS)
