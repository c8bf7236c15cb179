"""Vector codes against plain Python over all entries."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallyloom.llm import codes, jobs


def plain(rows, parts=8, entries=16, rounds=6):
    """What ``coded_vectors`` should return, entry by entry."""
    kept = [(i, [math.floor(4096 * x) for x in v], l) for i, v, l in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [(nearest(c[p], book)[1], c[p]) for c in cut]
            for e in range(len(book)):
                mine = [v for n, v in own if n == e]
                if mine:
                    book[e] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    per_label = {l: sum(e for e, r in zip(errors, kept) if r[2] == l) for _, _, l in kept}
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(r[0], "".join(f"{n:02x}" for _, n in f), e, per_label[r[2]], sha) for r, f, e in zip(kept, found, errors)}


def rows(n):
    rng = random.Random(n)
    out = [(i, [rng.choice([-0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(16)], rng.choice([None, 1, 2])) for i in range(n)]
    return out + [(n, out[0][1], 1), (n + 1, None, 1), (n + 2, [0.1] * 15 + [None], 1), (n + 3, [0.1] * 15 + [math.nan], 1), (n + 4, [math.inf] * 16, 1), (n + 5, [], 2)]


@pytest.mark.parametrize("n", [3, 300])
def test_codes_equal_plain_python(spark, tmp_path, n):
    spark.createDataFrame(rows(n), "vec_id long, embedding array<double>, label int").repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert {tuple(r) for r in jobs.coded_vectors(spark, str(tmp_path)).collect()} == plain(rows(n))


def test_trie_finds_the_nearest_entry_across_blocks(monkeypatch):
    monkeypatch.setattr(codes, "LEAVES", 3)
    rng = np.random.default_rng(1)
    parts, copies, place = codes._distinct(rng.integers(-2, 3, (400, 4)))
    entries = rng.integers(-3, 4, (7, 4))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    chosen, distance = codes.nearest_entries(parts, entries)
    assert (chosen == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    assert copies.sum() == 400 == len(place)


def test_odd_vectors(spark):
    odd = [(None, [0.5] * 8, 1), (2, [1e30] * 8, 1), (2, [1.0] * 8, None), (3, [1.0] * 9, 1), (4, [1.0] * 16, 1)]
    df = spark.createDataFrame([(*r, "x") for r in odd], "vec_id long, embedding array<double>, label int, numbers string")
    whole = codes.whole_vectors(df)
    books = codes.fit_codebooks(whole)
    out = codes.decode_vectors(codes.with_label_error(codes.encode_vectors(whole, books)), books).collect()
    assert {(r.vec_id, r.restored[0], r.error, r.label_error) for r in out} == {(None, 0.5, 0, 0), (2, 32768.0, 0, 0), (2, 1.0, 0, 0)}
    none = codes.whole_vectors(df.limit(0))
    assert codes.fit_codebooks(none) == [] and codes.encode_vectors(none, []).count() == 0
