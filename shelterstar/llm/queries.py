"""Each corpus operator applied to its whole table, with its results in digest columns.

Every function takes ``(spark, base_dir)``; ``base_dir`` holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``labels.parquet``. Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm import (
    embedding_groups as eg,
    fingerprint_trie as ft,
    forced_boundary_bpe as bpe,
    license_join as lj,
    orchard_clustering as oc,
    page_differencing as pd,
    prefix_hashes as ph,
    repeated_text as rt,
    text_index as ti,
    token_alignment as ta,
    toxicity_grammar as tg,
    url_language_model as ul,
    window_packing as wp,
)
from shelterstar.workspace import shared_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = lj.scan_licenses(read(spark, base_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, method = F.col("places.label"), F.col("matches.label")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, method)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"),
        "matches",
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    found = ul.judge_urls(read(spark, base_dir, "pages").select("page_id", "url"))
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "ratio")


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one kept."""
    found = eg.link_vectors(read(spark, base_dir, "embeddings"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", kept.alias("kept"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    found = pd.extract_main_text(read(spark, base_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tg.ToxicityModel:
    """The grammar's lexicon and weights, learned from labelled documents that are not held out."""
    shared_dir(docs.sparkSession)
    return tg.fit(tg.labelled_sample(docs, labels.where(~tg.held_out(F.col("doc_id")))).checkpoint())


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, base_dir, "documents")
    found = tg.score_texts(docs, toxicity_model(docs, read(spark, base_dir, "labels")))
    toxic = (F.col("score") >= tg.THRESHOLD).cast("int")
    return found.select(F.col("id").alias("doc_id"), tg.held_out(F.col("id")).alias("held_out"), "score", toxic.alias("predicted"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without text that an earlier one holds."""
    found = rt.remove_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    shared_dir(spark)
    found = ft.near_duplicate_groups(ft.fingerprints(read(spark, base_dir, "documents")).checkpoint())
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    found = bpe.encode_documents(read(spark, base_dir, "documents"), vocabulary_path(WORD_VOCABULARY))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of the packed training sequences."""
    return piece_digests(wp.pack_documents(read(spark, base_dir, "documents"), vocabulary_path(BYTE_VOCABULARY)))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edit with the next one."""
    found = ph.compare_with_next(read(spark, base_dir, "documents"))
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_prefix"
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with the clusters' inertia."""
    found = oc.with_inertia(*oc.cluster_vectors(read(spark, base_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = read(spark, base_dir, "documents")
    found = ta.align_documents(docs, vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY), carry={"groups_sha256": groups})
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document kept of every group of equal texts."""
    found = ti.equal_texts(read(spark, base_dir, "documents"), carry={"text_sha256": F.sha2("text", 256)})
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), "text_sha256")
