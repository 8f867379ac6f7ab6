"""Corpus jobs over a folder of Parquet tables: one function per operator, returning a row per document or vector.

Models learn from the documents that are not held out: a fifth of them,
chosen by a checksum of the id, is kept for judging the predictions.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import (byte_bpe, filter_audit, language, merkle_manifest, near_duplicates, packing, quality,
                             repeated_passages, token_files, vector_duplicates, vector_search, web_archive)
from tenderlake.sources.tables import read_table

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with its probability."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.filter(~_held_out()))
    return language.predict_languages(docs.select("doc_id", "text", _held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once strings of 400 bytes that occur elsewhere are removed."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    lengths = F.transform("removed", lambda run: (run["end"] - run["start"]).cast("long"))
    return cleaned.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                          F.col("kept_text").alias("text"))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Probability that a document is of good quality, and whether it reaches the threshold."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.document_scores(docs, read_table(spark, tables_dir, "labels").filter(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= threshold).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096 tokens."""
    path = tokenizer or os.path.join(TOKENIZERS, "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), packing.read_tokenizer(path))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document stands for its class."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def document_token_ids(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level token ids, and of the bytes they decode to."""
    table = byte_bpe.read_ranks(ranks or os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), table)
    return byte_bpe.decode_ids(encoded, table).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_by_inner_product(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and report each record as read back through the index."""
    pages = read_table(spark, tables_dir, "pages")
    return web_archive.read_captures(pages, *web_archive.archive_pages(pages)).drop("payload")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and class of every embedding among those with its label; one of each class is kept."""
    classes = vector_duplicates.vector_classes(read_table(spark, tables_dir, "embeddings"))
    return classes.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes per language, at every step of all their orders."""
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.document_failures(read_table(spark, tables_dir, "documents"))
    return filter_audit.audit_filters(failures.join(labels, "doc_id", "left"), list("ABCDE"), ["good", "toxic"])


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' byte-level token ids to files by id; place, number and checksum of each document's, as read back."""
    path = tokenizer or os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    written = token_files.write_token_files(read_table(spark, tables_dir, "documents"), packing.read_tokenizer(path), end_id)
    return token_files.read_token_files(*written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def verified_documents(spark: SparkSession, tables_dir: str, height: int = 4) -> DataFrame:
    """Every document's place in the manifest, and whether its text as found now still belongs to it.

    A third of the texts, chosen by a checksum of the id, are found with their
    capitals A to Z in lower case, so those that have any must fail.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(changed, lowered).otherwise(F.col("text"))
    fields = ("doc_id", "source", "lang", "n_chars")
    return merkle_manifest.prove_documents(read_table(spark, tables_dir, "documents").select(
        "lang", "doc_id", merkle_manifest.record_digest(*fields, "text").alias("leaf"),
        merkle_manifest.record_digest(*fields, found).alias("claimed")), height=height)
