"""Text statistics against a plain Python count, the trees and the verdict."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.quality import fit_quality_trees, score_quality, statistics
from tallyloom.llm.trees import train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "a b c d e f a b c d e f g\nx\nx\n\nx ", "é#|<>& ü ü\r\nline\r\nline",
    "same line\nsame line\nsame  line\nother", "word", "word", "\nlead\nlead", "a " * 400, "日本語 テキスト $5\x0b%6\x0c*7", "x" * 5000 + " y",
]


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    copies = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if copies[r] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_match_a_plain_count():
    counts, features = statistics(pa.array(TEXTS * 30, pa.string()))
    assert counts.tolist() == [counted(t) for t in TEXTS] * 30
    assert np.isfinite(features).all()


def test_statistics_of_texts_longer_than_a_slice():
    long = ("alpha beta gamma delta\n" * 30_000) + "#"
    counts, _ = statistics(pa.array(["x y", long, None, long]))
    assert counts.tolist() == [counted(t) for t in ["x y", long, None, long]]


@pytest.mark.parametrize("direction", [1, -1])
def test_constrained_feature_only_moves_the_score_one_way(direction):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3))
    y = ((np.sin(3 * x[:, 0]) + x[:, 1] + rng.normal(scale=0.3, size=3000)) > 0).astype(float)
    trees = train(x, y, [direction, 0, 0])
    grid = np.repeat(x[:50], 40, axis=0)
    grid[:, 0] = np.tile(np.linspace(-3, 3, 40), 50)
    steps = np.diff(trees.probability(grid).reshape(50, 40), axis=1)
    assert (direction * steps >= -1e-12).all()
    assert ((train(x, y, [0, 0, 0]).probability(x) > 0.5) == (y > 0.5)).mean() > 0.9


def test_verdict_and_clashing_columns(spark):
    good = "plain words that tell a calm and readable story about many different things number {} here"
    bad = "buy ### now $$$ cheap %%% deal &&& click *** here ||| more <<< win >>> cash ### item {} $$$"
    rows = [(i, (good if i % 2 else bad).format(i), 7) for i in range(200)] + [(200, None, 7), (201, "too short", 7), (202, "go " * 50, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, KEPT int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    trees = fit_quality_trees(docs, labels)
    out = {r.doc_id: r for r in score_quality(docs, trees).collect()}
    assert len(out) == 203
    assert all(out[i].kept == bool(i % 2) for i in range(200))
    assert [out[i].base_failed for i in (200, 201, 202)] == [True] * 3 and not any(out[i].kept for i in (200, 201, 202))
    assert fit_quality_trees(docs, labels.where("quality = 1")) is None
    assert score_quality(docs, None).where("kept").count() == 200
    assert score_quality(docs.limit(0), trees).count() == 0
