"""Byte-level encoding against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallyloom.llm import bytepairs, jobs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(5)
    parts = ["the", "ing", "Tion", "é", "ß", "日本", " ", "  ", "\n", "\t", "\r\n", "'s", "'LL", "12", "٣", "!!", "\U0001f600", "\x00", "\xa0", "　", "́", "<|endoftext|>", "aba", "ab", "ba", "\x85", "​"]
    return [None, "", " ", "   lead", "tail  ", "x" * 5000, "aa" * 700 + " b"] + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]


def test_same_ids_as_the_library_and_exact_round_trip(spark, library):
    rows = [(i, t, "old") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = {r.doc_id: r for r in bytepairs.decode_bytes(bytepairs.encode_bytes(docs, RANKS), RANKS).collect()}
    assert len(out) == len(rows)
    for i, text, _ in rows:
        if text is None:
            assert out[i].token_ids is None and out[i].token_starts is None and out[i].decoded is None
            continue
        assert out[i].token_ids == library.encode_ordinary(text), text
        assert out[i].decoded.decode() == text
        assert out[i].token_starts == library.decode_with_offsets(out[i].token_ids)[1], text
    assert bytepairs.encode_bytes(docs.limit(0), RANKS).count() == 0


def test_a_worker_forgets_words_without_changing_ids(library, monkeypatch):
    monkeypatch.setattr(bytepairs, "KNOWN_WORDS", 20)
    monkeypatch.setattr(bytepairs, "LONG_WORD", 3)
    coder = bytepairs._Coder(bytepairs.tokenizer_of_ranks(RANKS))
    for text in texts():
        if text:
            assert np.frombuffer(coder.encode(text)[0], np.int32).tolist() == library.encode_ordinary(text)
            assert len(coder.known) <= 20


def test_same_ids_as_another_library():
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    coder = bytepairs._Coder(bytepairs.tokenizer_of_ranks(RANKS))
    for text in texts():
        if text:
            assert np.frombuffer(coder.encode(text)[0], np.int32).tolist() == other.encode(text, add_special_tokens=False).ids


def test_very_long_runs_of_white_space():
    coder = bytepairs._Coder(bytepairs.tokenizer_of_ranks(RANKS))
    for text in (" " * 1_500_000 + "end", "start" + "\n" * 1_500_000):
        ids, starts = (np.frombuffer(x, np.int32) for x in coder.encode(text))
        surface, begins = bytepairs._bytes_of_ids(bytepairs._ranks(bytepairs.tokenizer_of_ranks(RANKS)))
        assert b"".join(surface[begins[i] : begins[i + 1]].tobytes() for i in ids).decode() == text
        assert starts.tolist() == np.cumsum([0, *(begins[ids + 1] - begins[ids])])[:-1].tolist()


def test_new_words_take_little_longer_than_the_library(library):
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("etaoinshr", k=9)) for _ in range(50_000))

    def seconds(encode):
        start = time.process_time()
        encode(text)
        return time.process_time() - start

    saved = bytepairs.tokenizer_of_ranks(RANKS)
    own = min(seconds(bytepairs._Coder(saved).encode) for _ in range(3))
    assert own < 10 * min(seconds(library.encode_ordinary) for _ in range(3))


def test_digests_of_a_table(spark, library, tmp_path):
    rows = [(1, "Some words, é"), (1, "Some words, é"), (None, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))

    def sha(data):
        return hashlib.sha256(data).hexdigest()

    expected = []
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)), sha((text or "").encode())))
    out = jobs.byte_encoded_documents(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)
