"""Vocabulary jobs on event logs built here, against plain Python over all pairs,
all sequences of states and all runs of words."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import vocabulary


@pytest.fixture
def log(spark, tmp_path):
    """Writes (event_id, day, text) rows as an event log and returns its folder."""

    def write(rows):
        start = dt.datetime(2026, 3, 1, 12)
        data = [(i, start + dt.timedelta(day), None if text is None else bytearray(text.encode())) for i, day, text in rows]
        spark.createDataFrame(data, "event_id long, ts timestamp, body binary").repartition(3).write.parquet(f"{tmp_path}/stream_events.parquet")
        return str(tmp_path)

    return write


def one_edit(a, b):
    letters = set(a + b)
    forms = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    forms |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in forms


def test_misspellings_match_a_comparison_of_all_pairs(spark, log):
    rng = random.Random(4)
    long = ["x" * 20 + "abcdefgh" * n for n in (3, 4)] + ["é" * 49, "ab" * 300]
    common = ["with", "data", "naïve", "straße", *long]
    words = Counter({w: rng.randint(30, 60) for w in common})
    for word in common * 12:
        i, c = rng.randrange(len(word)), rng.choice("abxé")
        swap = word[:i] + word[i + 1 : i + 2] + word[i] + word[i + 2 :]
        words[rng.choice([word[:i] + word[i + 1 :], word[:i] + c + word[i:], word[:i] + c + word[i + 1 :], swap, word[1:] + word[0]])] += rng.randint(1, 6)
    rows = [(i, 0, rng.choice(["{}", "({})", "{}!"]).format(w)) for i, w in enumerate(words.elements())]
    out = {r.word: (r.cnt, r.suggestion, r.suggestion_cnt) for r in vocabulary.word_misspellings(spark, log([*rows, (0, 0, None), (1, 0, "12345 to ta")]), times=10).collect()}
    known = {w: n for w, n in words.items() if len(w) >= 4}
    wanted = {}
    for word, n in known.items():
        near = [(-m, s) for s, m in known.items() if m >= 10 * n and one_edit(word, s)]
        if near:
            wanted[word] = (n, min(near)[1], -min(near)[0])
    assert out == wanted and len(wanted) > 20


def test_bursts_match_the_best_of_all_sequences(spark):
    rng = random.Random(8)
    events = [rng.randint(20, 60) for _ in range(9)]
    series = [[min(d, rng.choice([0, 1, 2, 3, 15])) for d in events] for _ in range(150)]
    df = spark.createDataFrame([(i, s, sum(s) / sum(events)) for i, s in enumerate(series)], "id int, held array<long>, share double").where("share < 0.5 and share > 0")
    out = {r.id: r.runs for r in df.select("id", vocabulary.burst_runs(F.col("held"), events, F.col("share")).alias("runs")).collect()}

    def cost(states, held, p):
        total, last = 0.0, 0
        for s, r, d in zip(states, held, events):
            q = 2 * p if s else p
            total += -r * math.log(q) - (d - r) * math.log(1 - q) + (math.log(len(events)) if s > last else 0)
            last = s
        return round(total, 9), sum(states)

    assert len(out) > 100 and any(out.values())
    for i, runs in out.items():
        p = sum(series[i]) / sum(events)
        best = min(itertools.product((0, 1), repeat=len(events)), key=lambda s: cost(s, series[i], p))
        assert runs == [n for n, (a, b) in enumerate(zip((0, *best), (*best, 0))) if a != b]


def test_a_burst_counts_every_event_once(spark, log):
    rows = [(100 * day + i, day, "outage outage now" if day in (7, 8) and i < 9 else "all well") for day in range(20) if day != 12 for i in range(30)]
    out = vocabulary.word_bursts(spark, log(rows + rows[:300])).collect()
    assert [tuple(r) for r in out if r.word == "outage"] == [("outage", dt.date(2026, 3, 8), dt.date(2026, 3, 9), 18)]
    assert {r.word for r in out} == {"outage", "now"}


def test_phrases_match_counts_of_all_runs_of_words(spark, log):
    rng = random.Random(6)
    stock = ["the disk of host a is full again", "please call the desk", "a a a a b", "is full", "one two three four five six seven eight nine ten eleven"]
    rows = [(i, 0, " \n".join(rng.choice([*stock, rng.choice("abcdef"), "the disk", "of host"]) for _ in range(rng.randint(0, 4)))) for i in range(120)]
    rows += rows[:40] + [(500, 0, None), (501, 0, "only here and only once")] * 3
    events = {i: (text or "").split() for i, _, text in rows}
    held = Counter(p for w in events.values() for p in {tuple(w[a:b]) for a in range(len(w)) for b in range(a + 2, len(w) + 1)})
    for percent in (5, 1):
        frequent = {p: n for p, n in held.items() if n >= 2 and 100 * n >= percent * len(events)}
        inside = {q for p in frequent for q in (p[1:], p[:-1])}
        wanted = {(" ".join(p), len(p), n) for p, n in frequent.items() if p not in inside}
        folder = log(rows) if percent == 5 else folder
        out = [tuple(r) for r in vocabulary.frequent_phrases(spark, folder, percent).collect()]
        assert len(out) == len(wanted) and set(out) == wanted


def test_rare_pairs_of_common_words_are_not_written(spark, log):
    rng = random.Random(3)
    rows = [(i, 0, " ".join(f"w{rng.randrange(200)}" for _ in range(100))) for i in range(400)]
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def written():
        return sum(f.stat().st_size for f in kept.rglob("*") if f.is_file())

    folder, before = log(rows), written()
    vocabulary.frequent_phrases(spark, folder).collect()
    assert 0 < written() - before < 4 * sum(len(text) for _, _, text in rows)


def test_no_events(spark, log):
    folder = log([(1, 0, None)])
    for job in (vocabulary.word_misspellings, vocabulary.word_bursts, vocabulary.frequent_phrases):
        assert job(spark, folder).count() == 0
