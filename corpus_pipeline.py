"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before left, written as a table
and read again, and returns documents; the last returns their places in
training sequences.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import language, near_duplicates, packing, quality, repeated_passages
from tenderlake.session import WorkTables
from tenderlake.sources.tables import read_table

LEAST_QUALITY, LEAST_LANGUAGE_SCORE = 0.3, 0.5
#: Bytes of the shortest passage to cut; 50 words are seldom shorter.
LEAST_PASSAGE = 256
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that most likely would be labelled as bad."""
    scores = quality.document_scores(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.filter(F.col("quality_score") < LEAST_QUALITY).select("doc_id"), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language is anybody's guess."""
    whole = docs.select("text", F.struct("*").alias("given"))
    predicted = language.predict_languages(whole, language.fit_language_model(docs))
    kept = predicted.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("given.*")


def _numbered(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """(row, text, given): a number, the text and all other columns of every document.

    Ids may be null or repeated, so rows go by their numbers, written once to stay the same.
    """
    others = F.struct(*[F.col(f"`{column}`") for column in docs.columns if column != "text"])
    return WorkTables(spark, name).save(docs.select(F.monotonically_increasing_id().alias("row"), "text", others.alias("given")), "rows")


def _restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents' own columns again, some of them changed."""
    values = {"text": F.col("text")} | changed
    return rows.select(*[values.get(name, F.col(f"given.`{name}`")).alias(name) for name in columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows with one id and text are one document; other rows stand for
    themselves, even if their id is null or repeated.
    """
    rows = _numbered(spark, docs.dropDuplicates(["doc_id", "text"]), "distinct-documents")
    classes = near_duplicates.near_duplicate_classes(rows, key="row")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (rows.select("row", "given.doc_id").join(classes, "row").groupBy("class_id").agg(smallest.alias("first"))
            .select("first.row"))
    return _restored(rows.join(kept, "row", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that other documents have too; a document left without text stays, empty."""
    rows = _numbered(spark, docs, "numbered-documents")
    cleaned = repeated_passages.remove_repeated_passages(rows, LEAST_PASSAGE, key="row").select(
        "row", F.col("kept_text").alias("text"))
    return _restored(rows.drop("text").join(cleaned, "row"), docs.columns, n_chars=F.length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.read_tokenizer(TOKENIZER))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    work, docs = WorkTables(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
