"""Source targets, permutations and the words a mix takes."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import mixing


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, cut at the limit and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        give = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s, g in give.items():
            out[s] += g
            if out[s] >= most * sizes[s]:
                left += out[s] - most * sizes[s]
                out[s] = most * sizes[s]
                open_.discard(s)
    return out


def corpus(seed, n=400):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 7, 300, 900])), rng.choice(["hot"] * 6 + ["a", "b", "é", None]), 0) for i in range(n)]
    return rows + [(n, None, "a", 0), (n + 1, "\n \t", "empty", 0), (n + 2, "x\ny  z", "tiny", 0), (n + 3, "long " * 60_000, "b", 0)]


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_SLICE", 50)
    rows = corpus(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    out = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert len(out) == len(rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    of = {i: s for i, _, s, _ in rows}
    sizes = {s: sum(size[i] for i in of if of[i] == s) for s in set(of.values())}
    expected = targets(sizes)
    for i, r in out.items():
        assert (r.size, r.source_size) == (size[i], sizes[of[i]])
        assert r.target == pytest.approx(expected[of[i]])
        assert 0 <= r.taken <= 2 * r.size
    for s, target in expected.items():
        got = sum(r.taken for i, r in out.items() if of[i] == s)
        assert abs(got - target) <= 2 * mixing.BLOCK_WORDS, (s, got, target)
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "taken").collect()
    assert dict(again) == {i: r.taken for i, r in out.items()}


def test_a_large_source_is_numbered_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_SLICE", 50)
    sized = spark.range(4000).selectExpr("id as doc_id", "id as mark", "3L as size", "if(id < 0, 2, 1) as source_no")
    numbered = mixing._numbered(sized)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[source_no#\d+, slice#\d+L?\]", plan)
    assert sorted(r.offset for r in numbered.collect()) == list(range(0, 12000, 3))


def test_mixed_texts_hold_the_taken_words(spark):
    rows = [(i, " ".join(f"{i}.{k}" for k in range(n)), s, 1) for i, (n, s) in enumerate([(700, "a"), (3000, "b"), (10, "a"), (900, "c"), (0, "c")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    taken = dict(mixing.mix_sources(docs).select("doc_id", "taken").collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    got, words = dict.fromkeys(taken, 0), {}
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        got[r.doc_id] += len(r.text.split())
        for w in r.text.split():
            assert w.startswith(f"{r.doc_id}.")
            words[w] = words.get(w, 0) + 1
    assert got == taken and max(words.values()) <= 2


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_permutation(spark, n):
    for seed in (1, 2):
        got = [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(seed))).collect()]
        assert sorted(got) == list(range(n))
        assert n < 97 or got != list(range(n))


def test_nothing_to_mix(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert mixing.mix_sources(spark.createDataFrame([(1, None, None), (2, "", "a")], schema)).select("taken").collect() == [(0,), (0,)]
