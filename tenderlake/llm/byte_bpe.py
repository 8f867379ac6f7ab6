"""Byte-level BPE encoding and decoding of whole texts of any length.

A text up to ``chunk_chars`` long is encoded as it is.  A longer one is cut
into chunks that overlap their successor, and the chunks are split into
pre-tokens in parallel.  The split pattern never looks back, so as soon as
two overlapping chunks put a boundary at the same place, they agree from
there on: that place becomes the seam.  Text between seams is encoded on its
own, also in parallel.  Chunks without a common boundary (one endless
pre-token) are joined and encoded as one piece, so the ids always equal those
of encoding the whole text at once.  Decoding concatenates the bytes of the ids.

A null text counts as empty; equal rows and repeated keys are kept as they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.session import WorkTables

#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """The rank file's bytes: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, since ids take much more memory as Python numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _encode_column(df: DataFrame, ranks: bytes) -> DataFrame:
    """Replace the last column, ``text``, by the token ids of each text."""
    keys = df.columns[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in _few_rows(batches):
            ids = pa.array([encoding.encode_ordinary(text) for text in batch.column("text").to_pylist()],
                           pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in keys] + [ids], [*keys, "ids"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes[:-1])
    return df.mapInArrow(encode, f"{fields}, ids array<int>")


def _boundaries(text: str) -> list[int]:
    """Starts of the pre-tokens; the last ones may change once more text follows."""
    return [m.start() for m in regex.finditer(SPLIT_PATTERN, text)]


def _pieces_of_long_texts(long: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """(key, part, text): consecutive parts of each text that can be encoded apart."""
    count = F.ceil(F.length("text") / chunk_chars).cast("int")
    chunks = long.select("key", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("n")).select(
        "key", "n", F.substring("text", F.col("n") * chunk_chars + 1, F.lit(chunk_chars + overlap)).alias("text"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = [_boundaries(text) for text in batch["text"]]
            batch["head"] = [[p for p in s if p < overlap] for s in starts]
            # The pattern looks one character ahead, so a start within the text's last pre-token is not final.
            batch["tail"] = [[p - chunk_chars for p in s[:-1] if p >= chunk_chars] for s in starts]
            yield batch

    key_type, in_text = dict(chunks.dtypes)["key"], Window.partitionBy("key").orderBy("n")
    found = (chunks.repartition("key", "n")
             .mapInPandas(split, f"key {key_type}, n int, text string, head array<int>, tail array<int>")
             .withColumn("seam", F.array_min(F.array_intersect("tail", F.lead("head").over(in_text))))
             .withColumn("entered", F.lag("seam").over(in_text)))
    start = F.coalesce("entered", F.lit(0))
    end = F.lit(chunk_chars) + F.coalesce("seam", F.lit(0))
    return (found.withColumn("part", F.count("entered").over(in_text))
            .select("key", "part", "n", F.substring("text", start + 1, end - start).alias("text"))
            .groupBy("key", "part").agg(F.array_sort(F.collect_list(F.struct("n", "text"))).alias("cut"))
            .select("key", "part", F.array_join(F.col("cut.text"), "").alias("text")))


def encode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                 chunk_chars: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """(key, ids) of every row of ``docs``, also of rows whose ``key`` is null or repeated.

    ``ids`` equals what encoding the whole text at once gives, without special tokens.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    short = _encode_column(texts.filter(F.length("text") <= chunk_chars), ranks)
    # Written once, so that a row keeps its number however often it is read.
    rows = WorkTables(docs.sparkSession, "long-texts").save(
        texts.filter(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id()), "rows")
    pieces = _pieces_of_long_texts(rows.select(F.col("row").alias("key"), "text"), chunk_chars, overlap)
    joined = _encode_column(pieces, ranks).groupBy(F.col("key").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    long = rows.select("row", "key").join(joined, "row").select("key", F.flatten("parts.ids").alias("ids"))
    return short.unionByName(long).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``ids`` and the bytes that the ids stand for, as ``decoded``."""
    rows = encoded.select(*keep, "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in _few_rows(batches):
            texts = pa.array([encoding.decode_bytes(ids) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(decode, f"{fields}, decoded binary")
