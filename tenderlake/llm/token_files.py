"""Files of token ids in 64-bit words, in the order of the documents' ids.

A word holds as many ids as fit: its top four bits say how many there are and
how wide each is, from 60 ids of one bit to one of 60.  An id that is wider
still leaves an escape word and stands whole behind the block's words.  A
block has a fixed number of ids and is coded on its own, so blocks can be
read from their offsets, and all words of a block are decoded at once.

A file ends with a table of its documents (id, number of token ids), one of its blocks
(offset, number of words, number of escaped ids) and the sizes of both tables.

Files are written by tasks under a shared folder, one for each range of
document ids.  A task that is run again writes a new file, and only files
that finished tasks report are ever read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.llm.packing import visible_bytes
from tenderlake.session import WorkTables

#: Token ids in a block.
BLOCK_IDS = 1 << 16
#: How many ids a word holds, by its top four bits; the first kind stands for an escaped id.
IDS_A_WORD = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, *(60 // IDS_A_WORD[1:])])
#: Characters of different units and words that a worker remembers before it begins anew.
CHARS_KEPT = 8_000_000
#: Bytes of text that are split into words together, about.
TEXT_TOGETHER = 8 << 20

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space before more white space or the end, where a text can't be split.
WIDE_SPACE = re.compile(f" (?![^{_SPACE}])")
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾"
#: A character whose kind ``UNITS`` doesn't know; written for Arrow.
ODD = r"[^\x00\x01\n -~\x{a1}-\x{17f}\x{2010}-\x{2027}]"
#: The tokenizer's own split of text, in which \0 opens a word.
UNITS = re.compile(rf"\0?(?:'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\0\n {_LETTERS}{_NUMBERS}]+|[\n ]+(?![^\0\n ])|[\n ]+)|\0")
#: Stands for the beginning of a word among ids, which are far smaller.
BORDER = b"\xff" * 4


class ByteLevelIds:
    r"""Ids of texts, from those of their different words.

    The tokenizer always splits text at a space before a character that is
    not white, so a text's ids are those of its words in a row.  The different
    words of many texts are split into units as the tokenizer does it, and the
    ids of units are remembered.  Words with characters of other scripts go
    through the whole tokenizer.

    Within words, \1 stands for a space and \2 begins what stands for the
    characters \0 to \2; the first word of a text, before which there is no
    space, begins with \0.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._visible = np.array([ord(char) for _, char in sorted(visible_bytes().items())], "<u2")
        self._marks = [chr(self._visible[mark]) for mark in (0, 1)]
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def _encode(self, word: str) -> bytes:
        """The ids of a whole word."""
        text = word[1:] if word[0] == "\0" else " " + word
        for mark, char in (("\1", " "), ("\2a", "\0"), ("\2b", "\1"), ("\2c", "\2")):
            text = text.replace(mark, char)
        return BORDER + np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, units: list[str], odd: list[str]) -> None:
        """Remember the ids of units and of whole odd words."""
        if self._chars > CHARS_KEPT:
            self._known, self._chars = {}, 0
        known, merge = self._known, self._tokenizer.model.tokenize
        new, new_odd = list(set(units).difference(known)), set(odd).difference(known)
        self._chars += sum(map(len, new)) + sum(map(len, new_odd))
        known.update((word, self._encode(word)) for word in new_odd)
        seen = self._visible[np.frombuffer("\1".join(new).encode(), np.uint8)].tobytes().decode("utf-16-le")
        opens, between = self._marks
        for unit, spelled in zip(new, seen.split(between)):
            ids = b"".join([token.id.to_bytes(4, "little") for token in merge(spelled.removeprefix(opens))])
            known[unit] = BORDER + ids if unit[0] == "\0" else ids

    def _of_words(self, words: pa.Array, odd: list[str]) -> pa.ListArray:
        """The ids of every word, the odd ones last."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\0 ")[0].as_py()
        units = UNITS.findall(f"\0 {joined}".replace("\0 \0", "\0").replace("\1", " ")) if len(words) else []
        self._learn(units, odd)
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, units + odd)), "<u4")
        border = ids == 0xFFFFFFFF
        starts = np.flatnonzero(border) - np.arange(len(words) + len(odd))
        ids = ids[~border]
        return pa.ListArray.from_arrays(np.append(starts, len(ids)).astype(np.int32), ids)

    def of_texts(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text."""
        marked = ["\0" + WIDE_SPACE.sub("\1", text.replace("\2", "\2c").replace("\1", "\2b").replace("\0", "\2a")) for text in texts]
        split = pc.split_pattern(pa.array(marked, pa.string()), " ")
        words = split.values.dictionary_encode()
        odd = pc.match_substring_regex(words.dictionary, ODD).to_numpy(zero_copy_only=False)
        order = np.argsort(odd, kind="stable")
        places = np.empty(len(order), np.int32)
        places[order] = np.arange(len(order))
        ids = self._of_words(words.dictionary.filter(pa.array(~odd)), words.dictionary.filter(pa.array(odd)).to_pylist())
        ids = ids.take(pa.array(places[words.indices.to_numpy()]))
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)

    def of_text(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return self.of_texts([text]).flatten().to_numpy().tobytes()


@lru_cache(maxsize=1)
def _byte_level_ids(tokenizer_json: str) -> ByteLevelIds:
    return ByteLevelIds(tokenizer_json)


_SMALL_WIDTHS = np.array([n.bit_length() for n in range(1 << 16)], np.uint8)


def _widths(ids: np.ndarray) -> np.ndarray:
    """The number of bits of each id."""
    if ids.max() < len(_SMALL_WIDTHS):
        return _SMALL_WIDTHS[ids.astype(np.int64)]
    edges = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
    return np.searchsorted(edges, ids, side="right").astype(np.uint8)


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Where words start, the first at 0, if one from each place on holds so many ids."""
    n = len(counts)
    jumps = [np.append(np.minimum(np.arange(n) + counts, n), n)]  # over 1, 2, 4 ... 32 words
    for _ in range(5):
        jumps.append(jumps[-1][jumps[-1]])
    far, starts, at = jumps.pop(), [], 0
    while at < n:
        starts.append(at)
        at = far.item(at)
    found = np.array(starts, np.int64)
    for jump in reversed(jumps):
        found = np.column_stack([found, jump[found]]).ravel()
    return found[found < n]


def pack_block(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block of unsigned 64-bit ids, and its escaped ids."""
    n = len(ids)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    widest = {1: _widths(padded)}  # of so many ids from each place on
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[:-(size // 2)], half[size // 2:])
    fitting = np.zeros(n, np.uint8)  # kinds of words: where one fits, so do all with fewer ids
    for size, bits in zip(IDS_A_WORD[1:].tolist(), BITS[1:].tolist()):
        half = 1 << (size.bit_length() - 1)
        fitting += np.maximum(widest[half][:n], widest[half][size - half:size - half + n]) <= bits
    kinds = (len(BITS) - fitting) % len(BITS)
    starts = _word_starts(IDS_A_WORD[kinds])
    kinds = kinds[starts].astype(np.int64)
    counts = np.diff(starts, append=n)
    shifts = (np.arange(n) - np.repeat(starts, counts)) * np.repeat(BITS[kinds], counts)
    held, escaped = ids << shifts.astype(np.uint64), starts[kinds == 0]
    held[escaped] = 0
    return kinds.astype(np.uint64) << np.uint64(60) | np.bitwise_or.reduceat(held, starts), ids[escaped]


def unpack_block(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    kinds = (words >> np.uint64(60)).astype(np.int64)
    counts = IDS_A_WORD[kinds]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    ids[starts[kinds == 0]] = escaped
    for kind in np.unique(kinds[kinds > 0]):
        chosen, places = kinds == kind, np.arange(IDS_A_WORD[kind])
        shifted = words[chosen][:, None] >> (places * BITS[kind]).astype(np.uint64)
        ids[starts[chosen][:, None] + places] = shifted & np.uint64((1 << int(BITS[kind])) - 1)
    return ids[:n]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, whichever way its scheme's slashes are written."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri) if ":" in uri else f"file://{uri}")


class TokenFileWriter:
    """Writes the ids of documents, given one after the other, to a file."""

    def __init__(self, out):
        self._out, self._ids, self._held = out, [], 0
        self._docs: list[tuple[int, int]] = []
        self._blocks: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._docs.append((doc_id, len(ids)))
        self._ids.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            self._write_blocks(self._held - self._held % BLOCK_IDS)

    def _write_blocks(self, n: int) -> None:
        held = np.concatenate([np.zeros(0, np.uint64), *self._ids])
        for at in range(0, n, BLOCK_IDS):
            words, escaped = pack_block(held[at:min(at + BLOCK_IDS, n)].astype(np.uint64))
            self._blocks.append((self._out.tell(), len(words), len(escaped)))
            self._out.write(words.astype("<u8").tobytes() + escaped.astype("<u8").tobytes())
        self._ids, self._held = [held[n:]], len(held) - n

    def close(self) -> tuple[int, int]:
        """Write what is left and the tables; the number of documents and of ids."""
        self._write_blocks(self._held)
        for table in (self._docs, self._blocks, [(len(self._docs), len(self._blocks))]):
            self._out.write(np.array(table, "<i8").tobytes())
        self._out.close()
        return len(self._docs), sum(n for _, n in self._docs)


def read_documents(file) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document id, ids before it in the file, its ids) for every document of a file, block by block."""
    end = file.size() - 16
    docs, blocks = np.frombuffer(file.read_at(16, end), "<i8").tolist()
    tables = np.frombuffer(file.read_at(16 * docs + 24 * blocks, end - 16 * docs - 24 * blocks), "<i8")
    lengths, places = tables[1:2 * docs:2].tolist(), tables[2 * docs:].reshape(-1, 3).tolist()
    left, held, first = sum(lengths), np.zeros(0, np.uint64), 0
    for doc_id, start, length in zip(tables[:2 * docs:2].tolist(), accumulate(lengths, initial=0), lengths):
        parts = []
        while start + length > first + len(held):
            parts.append(held[max(0, start - first):])
            first += len(held)
            offset, words, escaped = places.pop(0)
            block = np.frombuffer(file.read_at(8 * (words + escaped), offset), "<u8")
            held = unpack_block(block[:words], block[words:], min(BLOCK_IDS, left - first))
        parts.append(held[max(0, start - first):start + length - first])
        yield doc_id, start, np.concatenate(parts) if len(parts) > 1 else parts[0]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows, about ``TEXT_TOGETHER`` bytes of text at a time."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    before = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(before // TEXT_TOGETHER, prepend=-1)).tolist()
    for start, end in zip(cuts, [*cuts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int) -> tuple[str, DataFrame]:
    """Write the ids of ``docs`` (doc_id, text), each closed by ``end_id``; the folder and a row per file.

    A null text is empty.  Rows without an id are left out; rows that repeat
    one are documents of their own, next to each other.  The rows name the
    ``file``, its ``first`` document, and the number of ``documents`` and ``ids``.
    """
    work = WorkTables(docs.sparkSession, "token-files")
    folder = f"{work.folder}/ids"
    files, where = _open(folder)
    files.create_dir(where)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if writer is None and len(batch):
                words, first, name = _byte_level_ids(tokenizer_json), batch["doc_id"][0].as_py(), f"{uuid.uuid4().hex}.ids"
                shared, path = _open(folder)
                writer = TokenFileWriter(shared.open_output_stream(f"{path}/{name}"))
            for part in _parts(batch):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), words.of_texts(part["text"].to_pylist())):
                    writer.add(doc_id, np.append(ids.values.to_numpy(), np.uint32(end_id)))
        if writer is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "first", "documents", "ids"), (name, first, *writer.close())))])

    rows = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    written = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "file string, first long, documents long, ids long"))
    return folder, work.save(written, "files")


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document of the files; ``start`` counts the ids before it in all files.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.select("file", "first", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, path = _open(folder)
        for batch in batches:
            for name, base in zip(batch["file"], batch["base"]):
                rows, held = [], 0
                with shared.open_input_file(f"{path}/{name}") as file:
                    for doc_id, start, ids in read_documents(file):
                        rows.append((doc_id, base + start, len(ids), ids.astype("<u4").tobytes()))
                        held += len(ids)
                        if held > 16 * BLOCK_IDS:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])

    return (placed.repartitionByRange(max(1, files.count()), "first").select("file", "base")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary"))
