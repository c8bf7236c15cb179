"""Repeated passages against a plain search of all word windows."""

import random
import re

import numpy as np
import pytest

from tallyloom.llm import passages


def brute_force(rows, window=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize(("block_bytes", "batch_runs", "stride"), [(16 << 20, 2_000_000, 1), (3000, 10, 1), (3000, 10, 1000), (3000, 10, -(1 << 50))])
def test_same_words_removed_as_by_a_plain_search(spark, monkeypatch, block_bytes, batch_runs, stride):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(passages, "BATCH_RUNS", batch_runs)
    rng = random.Random(3)
    vocabulary = [f"v{i}é" for i in range(60)]
    shared = [rng.choices(vocabulary, k=k) for k in (12, 13, 14, 30, 60)]
    rows = [(i, None) for i in (1, 90)] + [(2, ""), (3, " \n "), (4, "x " * 20_000), (5, "x " * 40)]
    for i in range(10, 80):
        parts = [rng.choice([rng.choice(shared), rng.choices(vocabulary, k=rng.randint(0, 20))]) for _ in range(rng.randint(0, 6))]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    rows += [(100 + i, t) for i, t in rows[-20:]]
    rows = [(i * stride, t) for i, t in rows]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, at string").repartition(3)
    out = passages.remove_repeated_passages(docs).collect()
    expected = brute_force(rows)
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in out} == expected
    for r in out:
        covered = {f.start + k for f in r.factors for k in range(f.length)}
        assert len(covered) == r.n_removed and all(f.source < r.doc_id for f in r.factors)


def test_ids_with_a_stride_are_spread(spark):
    ids = np.arange(20_000) * 1000
    groups = passages._group(ids, 300)
    sizes = np.bincount(groups, minlength=300)
    assert sizes.min() > 30 and sizes.max() < 140
    ids = np.array([0, 1, -1, 5000, 1 << 62, -(1 << 63), (1 << 63) - 1])
    df = spark.createDataFrame([(int(i),) for i in ids], "doc_id long")
    assert [r[0] for r in df.select(passages._group_column("doc_id", 300)).collect()] == passages._group(ids, 300).tolist()


def test_longest_factors():
    at, source, text = np.array([0, 1, 2, 3, 9, 10, 11]), np.array([5, 5, 6, 6, 6, 6, 6]), np.array([0, 0, 0, 0, 0, 0, 1])
    begin, end, reference = passages._factors(at, source, text, 4)
    assert (begin.tolist(), end.tolist(), reference.tolist()) == ([0, 2, 9, 11], [5, 7, 14, 15], [5, 6, 6, 6])


def test_no_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
