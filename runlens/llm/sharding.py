"""Deal documents to shards of equal length that all show the same mixture of sources.

Each source's documents are shuffled by a seeded hash and ranked. Sorted by rank over
the source's size, the sources interleave in proportion, so every stretch of that
order holds the mixture; cutting it into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored

# Ranks are counted within cells of about this many documents and put together from the cells' sizes.
CELL_ROWS = 10_000
HASH_RANGE = 1 << 40


def plan_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """(doc_id, shard, slot) of every document; shard lengths differ by one at most.

    ``slot`` counts from 0 within the shard. Rows that repeat a doc_id are one document and
    share its place; a null id or source is a value like any other. No task ranks a
    whole source: cells are cut by hash, then by fractional rank, both evenly filled.
    """
    rows = stored(docs.groupBy("doc_id").agg(F.min("source").alias("source"))
                  .withColumn("shuffled", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(HASH_RANGE))), "shard-rows")
    total = rows.count()
    cells = total // CELL_ROWS + 1
    rows = rows.withColumn("cell", F.floor(F.col("shuffled") * F.lit(cells) / HASH_RANGE))
    sizes = rows.groupBy("source", "cell").agg(F.count("*").alias("n"))
    by_source = Window.partitionBy("source")
    starts = sizes.select(F.col("source").alias("s"), F.col("cell").alias("c"), F.sum("n").over(by_source).alias("documents"),
                          (F.sum("n").over(by_source.orderBy("cell")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("source", "cell").orderBy("shuffled", "doc_id")
    # Each source starts at its own offset in [0, 1), or all sources of one document would meet in one cell.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(HASH_RANGE)) / F.lit(float(HASH_RANGE))
    share = (F.col("before") + F.col("rank") - 1 + offset) / F.col("documents")
    ranked = (rows.withColumn("rank", F.row_number().over(inside))
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
              .select("doc_id", "source", share.alias("share"), F.floor(share * cells).alias("cell")))
    ranked = stored(ranked, "shard-ranks")
    # one row per cell
    order = ranked.groupBy("cell").agg(F.count("*").alias("n")).select(
        F.col("cell").alias("c"), (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("cell").orderBy("share", "source", "doc_id")) - 1
    return (ranked.join(order, F.col("cell") == F.col("c")).withColumn("place", place)
            .withColumn("shard", F.expr(f"place * {shards} div {max(total, 1)}"))
            .select("doc_id", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot")))


def shard_documents(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """``docs`` with each row's ``shard`` and ``slot``; columns of these names are replaced."""
    docs = docs.drop("shard", "slot")
    places = plan_shards(docs, shards, seed).withColumnRenamed("doc_id", "_id")
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder ``shard=N`` per shard, its files in the order of the slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
