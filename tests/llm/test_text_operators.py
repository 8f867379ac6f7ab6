"""Text operators against brute force, exact round trips and held-out accuracy; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tenderlake.llm import byte_bpe, language, near_duplicates, packing, quality, repeated_passages
from tenderlake.llm.queries import document_token_ids

SCHEMA = "doc_id long, text string, key string, ids string"  # the last two clash with names used inside
ODD_TEXTS = [None, "", " ", "\n\n", "a", "İstanbul ΑΣ ﬁn 'sx don't", "éa 　b\tc\x1cd", "<|endoftext|> x",
             "same text", "same text", "🙂" * 50, "x" * 3000, " " * 3000, "!!??" * 800]


def frame(spark, texts):
    return spark.createDataFrame([(n, t, "k", None) for n, t in enumerate(texts)], SCHEMA)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_encoding_whole_texts(spark, tokenizers_dir):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, n) + "\n\n  It's 12345 ok" for n in (3, 90, 700)]
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(frame(spark, texts), ranks, chunk_chars=200, overlap=40)
    got = {r["doc_id"]: (list(r["ids"]), bytes(r["decoded"])) for r in byte_bpe.decode_ids(encoded, ranks).collect()}
    whole = byte_bpe._encoding(ranks)
    assert got == {n: (whole.encode_ordinary(t or ""), (t or "").encode()) for n, t in enumerate(texts)}
    assert byte_bpe.encode_texts(frame(spark, []), ranks).count() == 0


def test_long_texts_with_equal_or_no_keys_keep_their_own_ids(spark, tokenizers_dir):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    rng = random.Random(8)
    rows = [(key, prose(rng, 150), "k", None) for key in (1, 1, None, None, 2)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), ranks, chunk_chars=200, overlap=40)
    got = Counter((r["doc_id"], bytes(r["decoded"]).decode()) for r in byte_bpe.decode_ids(encoded, ranks).collect())
    assert got == Counter(row[:2] for row in rows)


def test_packing_places_every_token_once(spark, tokenizers_dir):
    rng = random.Random(2)
    texts = ODD_TEXTS + [prose(rng, n) for n in (5, 5, 5, 40, 41, 300)]
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(frame(spark, texts), packing.read_tokenizer(path), capacity=64, with_ids=True).collect()
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for n, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == n), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r["length"] == 64 for r in pieces[:-1]) and [r["start"] for r in pieces] == [64 * k for k in range(len(pieces))]
        assert all(r["ids_crc32"] == zlib.crc32(bytes(r["ids"])) for r in pieces)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= -(-sum(filled.values()) // 64) + 1
    assert packing.pack_documents(frame(spark, []), packing.read_tokenizer(path)).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 300)
    rng = random.Random(9)
    source = packing.read_tokenizer(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    whole = Tokenizer.from_str(source)
    whole.encode_special_tokens = True
    letters = [*map(chr, range(1, 0x180)), *"  \n'stdlmrve", "\u0301", "Σ", "İ", "ﬁ", "字", "🙂"]
    common = [*"aeiounrst", "'s", "'ll", "é", "ñ", ",", ".", "7", "½", " ", " "]
    words = packing._WordIds(source)
    for _ in range(600):
        text = "".join(rng.choices(rng.choice([letters, common]), k=rng.randrange(120)))
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert packing._WordIds(source)._tokenizer is words._tokenizer  # read once, not by every task


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([5, 12, 40])
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 5))}
        placed = {}
        for length, _, n, first, each, at in packing.plan_sequences(counts, capacity):
            for i in range(n):
                placed.setdefault(first + i // each, []).append((at + i % each * length, length))
        for pieces in placed.values():
            assert [p[0] for p in sorted(pieces)] == [sum(p[1] for p in sorted(pieces)[:k]) for k in range(len(pieces))]
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                room = min((f for f in free if f >= length), default=None)
                if room is not None:
                    free.remove(room)
                free.append((capacity if room is None else room) - length)
        assert len(placed) == len(free)
        assert Counter(p[1] for pieces in placed.values() for p in pieces) == Counter(counts)


def brute_force_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        out.append((len(d), bytes(np.frombuffer(d, np.uint8)[~gone]), [tuple(e) for e in edges.reshape(-1, 2).tolist()]))
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_repeated_passages_match_brute_force(spark, seed):
    rng = random.Random(seed)
    passages = [prose(rng, n) for n in (30, 45, 60, 130)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6))]
        text = " ".join(parts)
        at = rng.randrange(len(text))
        texts += [text] if rng.random() < 0.6 else [text, text[:at] + "é" + text[at + 1:]]
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), [tuple(s) for s in r["removed"]])
           for r in repeated_passages.remove_repeated_passages(frame(spark, texts), length=200).collect()}
    assert got == dict(enumerate(brute_force_removal(texts, 200)))


def test_no_task_merges_all_places_of_a_frequent_passage(spark, monkeypatch):
    merge = repeated_passages._repeated_windows

    def merge_few(group, length):
        assert len(group) <= 15
        return merge(group, length)

    monkeypatch.setattr(repeated_passages, "TILES_A_TASK", 15)
    monkeypatch.setattr(repeated_passages, "_repeated_windows", merge_few)
    rng = random.Random(6)
    passage, edge = prose(rng, 60), prose(rng, 12)
    texts = [f"{prose(rng, 40)} {edge * (n % 3 == 0)}{passage}{edge * (n % 2)} {prose(rng, 40)}" for n in range(60)]
    cloudpickle.register_pickle_by_value(repeated_passages)  # so that tasks use what is set here
    try:
        got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), [tuple(s) for s in r["removed"]])
               for r in repeated_passages.remove_repeated_passages(frame(spark, texts), length=200).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(repeated_passages)
    assert got == dict(enumerate(brute_force_removal(texts, 200)))


def test_repeated_passages_leave_bytes_and_text_in_one_python_pass(spark, capsys):
    passage = "".join(random.Random(7).choices("abcdefgh ", k=200))  # made up
    texts = [f"é{passage}1", f"©{passage}2", None]  # é and © end with the same byte, so a cut splits them
    cleaned = repeated_passages.remove_repeated_passages(frame(spark, texts), length=100)
    assert {r["doc_id"]: (bytes(r["kept"]), r["kept_text"]) for r in cleaned.collect()} == {
        0: (b"\xc31", "1"), 1: (b"\xc22", "2"), 2: (b"", "")}
    cleaned.select("doc_id", "kept_text").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "MapInPandas" not in plan


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(frame(spark, [])).count() == 0


def test_equal_windows_share_their_suffixes_beginning():
    for length in (64, 65, 101, 400):
        common = repeated_passages.GRAM + (length - repeated_passages.GRAM) // 2
        anchor, reach = 1000, length - repeated_passages.GRAM
        for first, last in ((anchor - reach, anchor), (anchor - reach // 2, anchor - reach // 3), (anchor, anchor)):
            stood_for = []
            for start, low, high in repeated_passages.suffixes_of_tile(anchor, first, last, length):
                stood_for += range(low, high + 1)
                assert all(at <= start and start + common <= at + length for at in range(low, high + 1))
            assert stood_for == list(range(first, last + 1))


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rng = random.Random(6)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 8)))
                for _ in range(rng.randint(0, 7))]
        merged = list(repeated_passages.merge_runs([zip(*repeated_passages.front_code(run), run) for run in runs]))
        want = sorted(s for run in runs for s in run)
        assert [m[1] for m in merged] == [m[2] for m in merged] == want
        assert [m[0] for m in merged[1:]] == [len(os.path.commonprefix([a, b])) for a, b in zip(want, want[1:])]


def similarity(a, b):
    def runs(text):
        words = text.lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    one, two = runs(a), runs(b)
    return (one & two).total() / max(1, (one | two).total())


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(7)
    texts = ["", None, "  ", "short text", "Short  text", "other one"]
    for _ in range(25):
        base = prose(rng, rng.randint(20, 300), 5000).split()
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if similarity(a or "", texts[j] or "") >= 0.8 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if c == high else c for c in label]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert got == dict(enumerate(label))
    assert near_duplicates.near_duplicate_classes(frame(spark, [])).count() == 0


def test_dart_signatures_estimate_similarity():
    rng = np.random.default_rng(8)
    for n in (10, 400, 20_000):
        pool = rng.integers(0, 2 ** 63, n + n // 10).astype(np.uint64)
        agree = np.mean([np.mean(near_duplicates.dart_signature(pool[:n] + np.uint64(k)) ==
                                 near_duplicates.dart_signature(pool[n // 10:] + np.uint64(k))) for k in range(20)])
        assert abs(agree - (n - n // 10) / (n + n // 10)) < 0.03


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    words = {"aa": "abc bcd abd cab dab".split(), "zz": "xyz yzw wxy zyx ñzy".split()}
    rows = [(n, " ".join(rng.choices(words[lang], k=rng.randint(3, 40))), lang) for n in range(300) for lang in [rng.choice(["aa", "zz"])]]
    rows += [(900, None, "aa"), (901, "", "zz"), (902, "12 !!", None), (903, "abc " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.filter("doc_id < 200 or doc_id >= 900"))
    got = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in language.predict_languages(docs, model).collect()}
    assert all(got[n][0] == lang for n, _, lang in rows[200:300]) and got[903][0] == "aa"
    assert [got[n] for n in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in got.values())
    empty = language.fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict_languages(docs, empty).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(10)
    rows = [(n, f"{prose(rng, 60)}." if n % 3 else "BUY!! NOW!! " * rng.randint(1, 30), int(n % 3 > 0)) for n in range(400)]
    rows += [(900, None, 0), (901, "", None), (902, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.filter("doc_id < 300").select("doc_id", "quality")
    got = {r["doc_id"]: r["quality_score"] for r in quality.document_scores(docs, labels.unionByName(labels)).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[n] >= 0.5) == bool(q) for n, _, q in rows[300:400])
    unlabelled = quality.document_scores(docs, labels.limit(0)).collect()
    assert {r["quality_score"] for r in unlabelled} == {0.5}


def test_pair_tables_learn_an_interaction():
    rng = np.random.default_rng(11)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no single feature tells anything
    model = quality.fit_additive_model(x[:3000], y[:3000])
    assert (0, 1) in model.pairs and ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_digest_of_ids_is_what_the_library_gives(spark, sf001, tokenizers_dir):
    row = document_token_ids(spark, sf001).first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").filter(f"doc_id = {row['doc_id']}").first()["text"]
    ids = byte_bpe._encoding(byte_bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))).encode_ordinary(text)
    assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest() and row["n_tokens"] == len(ids)


def test_language_model_does_not_depend_on_the_order_of_rows(spark):
    # Made-up words of two languages that share letters.
    rows = [(n, f"{a} {b} {n % 7}", lang) for n, (a, b, lang) in enumerate(
        [("casa", "perro", "es"), ("house", "dog", "en"), ("cosa", "pero", "es"), ("horse", "does", "en")] * 10)]
    models = [language.fit_language_model(spark.createDataFrame(order, "doc_id long, text string, lang string").repartition(n))
              for order, n in ((rows, 1), (rows[::-1], 3))]
    assert models[0].languages == models[1].languages == ["en", "es"]
    assert (models[0].weights == models[1].weights).all() and models[0].temperature == models[1].temperature
