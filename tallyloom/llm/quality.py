"""Quality rules: fixed limits first, then boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from tallyloom.llm.arrow import add_columns
from tallyloom.llm.trees import Trees, train
from tallyloom.llm.wordhash import Words, mix, run_hashes, run_starts, slices

SYMBOLS = "#*$%&|<>"
REPEAT_RUN = 5  # words in a run whose repetition marks its words as repeated
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees see, and the direction in which each may move the score:
# more symbols, repeated lines or repeated words never make a text look better.
FEATURES = {
    "log_words": 0, "mean_word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1,
    "upper_share": 0, "mark_share": 0, "words_per_line": 0, "distinct_word_share": 0,
}


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOL = _flags(SYMBOLS)
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _flags("!?.,;:\"'()[]{}-_/\\=+~^`@")


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each owner has."""
    _, first = np.unique(mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(owner[first], minlength=n)


def _slice_statistics(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(counts, features) of each text of a slice, one row per text."""
    n, data = len(words), words.data

    def total(flags: np.ndarray, at: np.ndarray = words.text_start) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])

    n_words = np.diff(words.word_from)
    owner = words.text_of_word()
    starts_character = (data & 0xC0) != 0x80
    characters = np.concatenate([[0], np.cumsum(starts_character, dtype=np.int64)])
    word_chars = np.bincount(owner, characters[words.end] - characters[words.start], n).astype(np.int64)

    breaks = np.flatnonzero(data == 0x0A)
    begin = np.sort(np.concatenate([words.text_start[:-1], breaks + 1]))
    # A line ends at its line feed or where its text ends.
    end = np.sort(np.concatenate([breaks, words.text_start[1:]]))
    filled = np.searchsorted(words.start, begin) < np.searchsorted(words.start, end)
    begin, end = begin[filled], end[filled]
    line_owner = np.searchsorted(words.text_start, begin, side="right") - 1
    n_lines = np.bincount(line_owner, minlength=n)
    n_dup_lines = n_lines - _distinct(words.span_hashes(begin, end), line_owner, n)

    runs = run_hashes(words.hashes, REPEAT_RUN)
    at = np.flatnonzero(run_starts(words, REPEAT_RUN))
    keys = mix(runs[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, inverse, copies = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = at[copies[inverse] > 1] if len(at) else at
    cover = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_RUN, -1)
    n_repeat = total(np.cumsum(cover[:-1]) > 0, words.word_from)

    n_symbols = total(_SYMBOL[data])
    counts = np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat], axis=1)
    some, letters = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.stack([
        np.log1p(n_words), word_chars / some, n_symbols / some, n_dup_lines / np.maximum(n_lines, 1), n_repeat / some,
        total(_UPPER[data]) / letters, total(_MARK[data]) / letters, n_words / np.maximum(n_lines, 1),
        _distinct(words.hashes, owner, n) / some,
    ], axis=1)
    return counts, features


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(counts, features) of each text, over the whole text."""
    parts = [_slice_statistics(w) for w in slices(texts)]
    if not parts:
        return np.zeros((0, len(COUNTS)), dtype=np.int64), np.zeros((0, len(FEATURES)))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def fit_quality_trees(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Trees | None:
    """Trees that tell quality 1 from quality 0, or None when the labels do not
    hold both.

    Learns from at most ``max_labelled`` labelled documents, those with the
    smallest hash of their id. Labels that are null or disagree are left out.
    Rows that repeat an id count as one document.
    """
    one = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("_label"), F.max("quality").alias("_other"))
    sample = one.where("_label = _other").select("doc_id", "_label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled rows of two numbers.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "_label")

    def features(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(c) for c in statistics(batch)[1].T]

    fields = [StructField(name, DoubleType()) for name in FEATURES]
    one_each = add_columns(texts, "text", fields, features).groupBy("doc_id", "_label").agg(F.min(F.struct(*FEATURES)).alias("x"))
    rows = one_each.select("_label", "x.*").orderBy("_label", *FEATURES).toPandas()
    y = rows["_label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return None
    return train(rows[list(FEATURES)].to_numpy(dtype=float), y, list(FEATURES.values()))


def score_quality(documents: DataFrame, trees: Trees | None, text: str = "text", least: float = 0.5) -> DataFrame:
    """``documents`` with the counts of ``COUNTS`` (long), ``base_failed``,
    ``quality_score`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over 20% of words in repeated
    runs of five. Others are kept if the trees give them at least ``least``;
    without trees they all are, with a null score. A null text has no words.
    """
    fields = [StructField(c, LongType()) for c in COUNTS]
    fields += [StructField("base_failed", BooleanType()), StructField("quality_score", DoubleType()), StructField("kept", BooleanType())]

    def score(batch: pa.Array) -> list[pa.Array]:
        counts, features = statistics(batch)
        failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
        if trees is None:
            chance, good = pa.nulls(len(counts), pa.float64()), np.ones(len(counts), dtype=bool)
        else:
            p = trees.probability(features)
            chance, good = pa.array(p), p >= least
        return [pa.array(c) for c in counts.T] + [pa.array(failed), chance, pa.array(good & ~failed)]

    return add_columns(documents, text, fields, score)
