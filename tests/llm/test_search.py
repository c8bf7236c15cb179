"""Top inner products against all products."""

import math

import numpy as np
import pytest

from tallyloom.llm import search


@pytest.mark.parametrize(("block", "queries"), [(16_384, 2_048), (40, 7)])
def test_same_rows_as_all_products(spark, monkeypatch, block, queries):
    monkeypatch.setattr(search, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", queries)
    rng = np.random.default_rng(8)
    x = rng.normal(scale=0.12, size=(400, 16)).astype(np.float32)
    x[100:140] = x[100]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [], [0.1] * 15 + [None], [0.1] * 15 + [math.nan], [0.1] * 15 + [math.inf], [0.5, 0.5], [5000.0] * 16]
    rows += [(400 + 10 * i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    out = search.top_inner_products(df, df.where("vec_id % 10 = 0"), k=5).collect()
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(np.float64) * 256).astype(np.int64) for i, v, _ in rows
             if v and all(c is not None and math.isfinite(c) for c in v) and len(v) == 16}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in out} == expected and len(out) == len(expected)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search.top_inner_products(none, none).count() == 0
