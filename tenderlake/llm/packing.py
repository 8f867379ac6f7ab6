"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are planned by length, not one by one.  A histogram of piece
lengths, whose size is bounded by the sequence length, is enough for best-fit
decreasing: the planner always fills the fullest sequences that still have
room, whole groups of equal sequences at a time.  The plan says which ranks
within a length go to which sequences and at what offset.  Each piece then
finds its place by a join on its length and its rank within that length.

Texts are tokenized word by word: the tokenizer drops white space and never
merges across it, so the ids of a text are those of its words in a row, and
each task remembers the ids of the words it has seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.session import WorkTables

#: Words of these characters have one composed form and are lowered letter by letter.
PLAIN_WORD = re.compile(r"[\x21-\x7e\xa1-\xac\xae-\xffŒœ]*")
_LETTERS, _NUMBERS = "a-zªµºß-öø-ÿœ", "0-9²³¹¼-¾"
#: The tokenizer's own split of plain words in lower case into units whose ids don't depend on what stands beside them; line ends stand between words.
UNITS = re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\n{_LETTERS}{_NUMBERS}]+")
#: Stands for a line end among ids, which are far smaller.
BORDER = b"\xff" * 4
#: Words a task remembers before it lets go of those it has not met lately.
WORDS_KEPT = 300_000


def visible_bytes() -> dict[int, str]:
    """The printable character by which the vocabulary writes each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer, read once by each worker."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


class _WordIds:
    """Ids of texts as little-endian 32-bit numbers, from those of their words, which are remembered."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = _tokenizer(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self._bytes = visible_bytes()
        self._words: dict[str, bytes] = {}
        self._units = {"\n": BORDER}
        self._older: tuple[dict, dict] = ({}, {})

    def _merged(self, unit: str) -> bytes:
        seen = unit if unit.isascii() else unit.encode().decode("latin-1").translate(self._bytes)
        return b"".join([token.id.to_bytes(4, "little") for token in self._merge(seen)])

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words, those of plain ones from their units."""
        words, units, (older_words, older_units) = self._words, self._units, self._older
        again = list(filter(older_words.__contains__, new))
        words.update(zip(again, map(older_words.__getitem__, again)))
        new = new.difference(again)
        plain = list(filter(PLAIN_WORD.fullmatch, new))
        for word in new.difference(plain):
            words[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if plain:
            found = UNITS.findall("\n".join(plain).lower())
            for unit in set(found).difference(units):
                units[unit] = older_units.get(unit) or self._merged(unit)
            words.update(zip(plain, b"".join(map(units.__getitem__, found)).split(BORDER)))

    def of_text(self, text: str) -> bytes:
        if len(self._words) > WORDS_KEPT:
            self._older = (self._words, self._units)
            self._words, self._units = {}, {"\n": BORDER}
        words = text.replace("\n", " ").split(" ")
        new = set(filterfalse(self._words.__contains__, words))
        if new:
            self._learn(new)
        return b"".join(map(self._words.__getitem__, words))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int, end_id: int,
                    with_ids: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32, ids): every document's ids, closed by ``end_id``.

    Documents of more than ``max_tokens`` ids are cut into pieces of that
    length; the last may be shorter.  A null text counts as empty.  ``ids``
    are little-endian unsigned 32-bit numbers, or null if not asked for.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _WordIds(tokenizer_json)  # of this task alone, so that a worker used again doesn't keep them
        for batch in batches:
            out = []
            for row, value in zip(batch["key"], batch["text"]):
                ids = words.of_text(value) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    out.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            yield pd.DataFrame(out, columns=["key", "piece", "start", "length", "ids_crc32", "ids"])

    return rows.mapInPandas(cut, f"key {rows.dtypes[0][1]}, piece int, start long, length long, "
                                 "ids_crc32 long, ids binary").withColumnRenamed("key", key)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first_rank, n, first_sequence, per_sequence, offset):
    pieces of ``length`` with ranks ``first_rank`` and the next ``n - 1`` fill
    sequences from ``first_sequence`` on, ``per_sequence`` each, from ``offset``.
    There are at most four new groups of sequences for each length, so the
    plan's size depends on ``capacity`` alone.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, number of sequences)
    runs, opened = [], 0

    def put(length: int, rank: int, n: int, first: int, each: int, free: int) -> None:
        runs.append((length, rank, n, first, each, capacity - free))
        whole, rest = divmod(n, each)
        for start, count, used in ((first, whole, each), (first + whole, int(rest > 0), rest)):
            if count and free - used * length > 0:
                room.setdefault(free - used * length, []).append((start, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for free in sorted(f for f in room if f >= length):
            each, groups = free // length, room.pop(free)
            while groups and left:
                first, count = groups.pop()
                n = min(left, each * count)
                put(length, rank, n, first, each, free)
                rank, left = rank + n, left - n
                touched = -(-n // each)
                if touched < count:
                    groups.append((first + touched, count - touched))
            if groups:
                room.setdefault(free, []).extend(groups)
            if not left:
                break
        if left:
            each = capacity // length
            put(length, rank, left, opened, each, capacity)
            opened += -(-left // each)
    return runs


def _rank_within_length(pieces: DataFrame, order: list[Column], rows_a_share: int = 100_000) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a frequent length in one task.

    Pieces are dealt into shares by hash; a piece's rank is its place in its
    share plus the sizes of the length's earlier shares.
    """
    shares = max(1, -(-pieces.count() // rows_a_share))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "share", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1
    return (dealt.withColumn("own", own).join(before, ["length", "share"])
            .withColumn("rank", F.col("own") + F.col("before")).drop("share", "own", "before"))


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places in sequences of ``capacity`` tokens.

    ``pieces`` has ``length`` (1 to ``capacity``); the columns ``order``
    identify a piece.  Sequences are filled from 0 without gaps.  An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "length long, first_rank long, n long, first_sequence long, each long, at long")
    ranked = _rank_within_length(pieces, [F.col(c) for c in order])
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(runs.withColumnRenamed("length", "run_length")),
                        (F.col("length") == F.col("run_length")) & (nth >= 0) & (nth < F.col("n")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
            .withColumn("offset", F.col("at") + F.pmod(nth, F.col("each")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text); one row per piece.

    The pieces are tokenized once and written, without their ids unless asked
    for, before the plan is made from their lengths.
    """
    pieces = tokenize_pieces(docs, tokenizer_json, capacity, end_id, with_ids)
    kept = WorkTables(docs.sparkSession, "packing").save(pieces if with_ids else pieces.drop("ids"), "pieces")
    return pack(kept, capacity, ("doc_id", "piece"))
