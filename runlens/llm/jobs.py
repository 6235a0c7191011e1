"""Named jobs over the document tables: functions of (spark, table_root) with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (chat, collocations, decontaminate, lexical_search, main_text, mixing,
                         pii, quality, sharding, simhash, token_codes, toxicity, training)
from runlens.plans.runtime import fresh_folder
from runlens.sources.tables import read_table

MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE, MIX_REPEAT = 1.5, 2.0
GOOD_QUALITY, TOXIC = 0.7, 0.3
# Labelled documents that each model is fitted on; more labels are left unread.
TRAINING_DOCUMENTS = {"quality": 4000, "toxic": 20_000}
SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Surrogates can be traced by whoever has the key: set SURROGATE_KEY to a secret before sharing texts.
DEFAULT_SURROGATE_KEY = "not secret"


def held_out() -> Column:
    """A quarter of the documents, by checksum of the id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_rows(spark: SparkSession, root: str, docs: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label) of the labelled documents that models learn from; held-out labels are not read."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return training.labelled_texts(docs, labels, label, TRAINING_DOCUMENTS[label])


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality for every document, and whether its label was held out."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(training_rows(spark, root, docs, "quality"))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.find_contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target."""
    docs = read_table(spark, root, "documents")
    plan = mixing.plan_mix(mixing.document_sizes(docs), mixing.repeating_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_REPEAT)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def write_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` and describe each document as read back from them."""
    out = fresh_folder(spark, "tokens")
    token_codes.write_token_files(docs, tokenizer_path(), out, END_ID)
    return token_codes.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document's token ids in the written files."""
    return write_tokens(spark, read_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with its size and text checksum as placed there."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_documents(read_table(spark, root, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of being toxic for every document, and whether its label was held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(training_rows(spark, root, docs, "toxic"))
    return model.score(docs, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples and describe each as read back from them."""
    back = chat.restore_conversations(chat.expand_replies(turns))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("replies", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and how many values were replaced."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, os.environ.get("SURROGATE_KEY", DEFAULT_SURROGATE_KEY))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=20)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language among those that occur 100 times."""
    return collocations.collocations(read_table(spark, root, "documents"), least=100, top=2000)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.fit_main_text(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
