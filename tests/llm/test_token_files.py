"""Token files hold what the tokenizer gives; all texts and ids are made up."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlake.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = token_files.ByteLevelIds(open(TOKENIZER, encoding="utf-8").read())


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(TOKENIZER)
    found.encode_special_tokens = True
    return found


@given(st.lists(st.integers(0, 63).flatmap(lambda bits: st.integers(0, (1 << bits + 1) - 1)), max_size=300))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint64)
    words, escaped = token_files.pack_block(ids)
    assert (token_files.unpack_block(words, escaped, len(ids)) == ids).all()


def test_words_hold_as_many_ids_as_fit():
    for kind, (n, bits) in enumerate(zip(token_files.IDS_A_WORD[1:], token_files.BITS[1:]), 1):
        words, escaped = token_files.pack_block(np.full(2 * n, (1 << int(bits)) - 1, np.uint64))
        assert len(words) == 2 and not len(escaped) and set((words >> np.uint64(60)).tolist()) == {kind}


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\r\x0b\x1c\x1f\x85\xa0 　᠎​'sdlve.,!1²½éÉñßa"), st.characters(codec="utf-8"))))
def test_words_in_a_row_equal_the_whole_text(tokenizer, text):
    assert np.frombuffer(WORDS.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_letters_that_also_spell_bytes(tokenizer):
    """The vocabulary writes a space as the letter Ġ, a line end as Ċ and é as Ã©; texts may hold all of them."""
    text = "rīgā bērni ā Ġa éÃ Ãé ĀĊ c\nĊd a\nb āā"
    words = token_files.ByteLevelIds(tokenizer.to_str())
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_many_texts_together(tokenizer):
    """Some hold the characters that mark words and spaces while texts are split."""
    texts = ["", " ", "\0", "a\0 \1b \2a  \2", "it's 's  'll\n\n x ", "\n b", "año ½ — “x”  ж語 ж語", "a\0 \1b \2a  \2", "it's"]
    words = token_files.ByteLevelIds(tokenizer.to_str())
    assert words.of_texts(texts).to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert words.of_texts([]).to_pylist() == []


def test_what_words_have_in_common_is_merged_once(tokenizer):
    stems, ends = [f"stem{chr(97 + n)}" for n in range(20)], [f"{sign}{n}" for sign in ",.;" for n in range(10)]
    words = token_files.ByteLevelIds(tokenizer.to_str())
    for stem in stems:
        words.of_text("".join(f" {stem}{end}" for end in ends))
    assert len(words._known) <= len(stems) + len(ends) + 1


def test_a_file_of_documents_longer_and_shorter_than_a_block(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 8)
    rng = np.random.default_rng(3)
    docs = [(n - 5, rng.integers(0, 1 << 62, size).astype(np.uint64)) for n, size in enumerate((0, 3, 0, 40, 8, 1, 0, 7, 16, 0))]
    sink = io.BytesIO()
    sink.close = lambda: None
    writer = token_files.TokenFileWriter(sink)
    for doc in docs:
        writer.add(*doc)
    assert writer.close() == (10, 75)
    start = 0
    for (doc_id, ids), got in zip(docs, token_files.read_documents(pa.BufferReader(sink.getvalue())), strict=True):
        assert got[:2] == (doc_id, start) and (got[2] == ids).all()
        start += len(ids)


def test_documents_are_read_back_in_order(spark, tokenizer, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", "  ", "<|endoftext|> x", "ñandú " * 30_000, *(" ".join(rng.choices(["uno", "dos.", "3\n", ""], k=50)) for _ in range(60))]
    docs = [(7 * n - 100, text, "extra") for n, text in enumerate(texts)]
    rng.shuffle(docs)
    frame = spark.createDataFrame([*docs, (None, "lost", "x")], "doc_id long, text string, ids string")
    folder, files = token_files.write_token_files(frame, tokenizer.to_str(), 2)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist())
           for r in token_files.read_token_files(folder, files).collect()}
    start = 0
    for doc_id, text, _ in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got.pop(doc_id) == (start, len(ids), ids)
        start += len(ids)
    assert not got
    assert token_files.read_token_files(*token_files.write_token_files(frame.limit(0), tokenizer.to_str(), 2)).count() == 0
