"""Prepares a document corpus for training: toxic documents and copies go, repeated text is cut, the rest is packed.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm import fingerprint_trie, queries, repeated_text, toxicity_grammar, window_packing
from shelterstar.llm.batches import bound_batches
from shelterstar.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    bound_batches(spark)
    model = queries.toxicity_model(docs, queries.read(spark, base_dir, "labels"))
    return toxicity_grammar.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return fingerprint_trie.one_per_group(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds."""
    bound_batches(spark)
    return repeated_text.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    bound_batches(spark)
    return queries.piece_digests(window_packing.pack_documents(docs, queries.vocabulary_path(queries.BYTE_VOCABULARY)))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated text", cut_repeated_text),
    ("pack sequences", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed pieces of the documents under ``base_dir``; every stage's result is stored in the shared folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = queries.read(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
