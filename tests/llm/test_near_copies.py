"""Near-duplicate groups against all pairwise comparisons."""

import random
import re

import pytest

from tallyloom.llm import nearcopies
from tallyloom.operators.components import connected_components


def brute_force(rows, percent, n=5):
    def shingles(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def near_copies(seed, bases=12, copies=25):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    out = []
    for _ in range(bases):
        base = rng.choices(vocabulary, k=rng.randint(3, 160))
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary).upper()
            out.append(rng.choice([" ", "\n", " \t"]).join(text))
    out += [None, None, "", "", "  ", "one", "ONE", "one two", "é É", "é é", "x " * 30_000, "x " * 29_000]
    rng.shuffle(out)
    return list(enumerate(out, 3))


@pytest.mark.parametrize("block", [2048, 4])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nearcopies, "BLOCK", block)
    rows = near_copies(block)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int").repartition(3)
    out = nearcopies.near_duplicates(docs, percent=85).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == brute_force(rows, 85)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nearcopies.near_duplicates(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)] + [(7, 539), (8, 8), (None, 3)]
    out = connected_components(spark.createDataFrame(chain + star + star, "a long, b long")).collect()
    assert dict(out) == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 540)]}
    assert len(out) == 102


def test_groups_of_long_texts_are_cut_into_more_blocks(spark):
    groups = spark.createDataFrame([(i, i // 100 * 100) for i in range(200)], "node long, component long")
    texts = spark.createDataFrame([(i, 500_000 if i < 100 else 50) for i in range(200)], "first long, n_shingles int")
    assert {r.component: r.n_blocks for r in nearcopies.block_counts(groups, texts).collect()} == {0: 6, 100: 1}
