"""From raw documents to token files: score, deduplicate, decontaminate, mix, encode.

Each stage is a function of (spark, docs, table_root). All but the last return
documents; every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontaminate, jobs, mixing, quality, simhash
from runlens.llm.storage import small_batches, stored
from runlens.sources.tables import read_table

# Documents at least this likely to be good stay; the bar for calling one good is higher.
KEEP_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(jobs.training_rows(spark, root, docs, "quality"))
    return quality.score_quality(docs, model, "_quality").where(F.col("_quality") >= KEEP_QUALITY).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of the words."""
    return mixing.mix_documents(docs, mixing.repeating_weights(docs, jobs.MIX_WEIGHTS), jobs.MIX_SHARE, jobs.MIX_REPEAT)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and list every document's place in them."""
    return jobs.write_tokens(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("source mixing", mix_sources),
    ("token output", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, root, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
