"""Lines that a document shares with earlier ones, found by pairwise alignment.

Documents are compared as lists of line hashes. Lines with enough words for a block
are rare, and so are the shortest runs of lines that have as many together. Each of
them pairs the documents that hold it with the first one of them, never with one
another, so a line in a third of all documents adds one pair per document. Shorter
lines pair nothing, however common. Of the first document only the lines that the
later one holds are aligned.
Each pair is aligned by patience diff: lines that occur once in both texts and
keep their order are anchors, and the stretches between them are aligned in
the same way; a stretch with repeated lines only is anchored on their first,
second and further occurrences. Common blocks that are long enough are cut from
the later text, and so is every repeat or moved copy of a run of lines that the
earlier text holds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from tallyloom.llm.arrow import add_columns, arrays_of
from tallyloom.llm.wordhash import slices, stretch_hashes
from tallyloom.session import checkpointed


def _occurrences(lines: list[int]) -> Iterator[tuple[int, int]]:
    """Every line with the number of times it came before."""
    seen: Counter = Counter()
    for h in lines:
        yield h, seen[h]
        seen[h] += 1


def patience_match(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` that a patience diff aligns with equal lines of ``b``."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append(a0)
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append(a1)
        if a0 == a1 or b0 == b1:
            continue
        times_a, times_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {h: j for j, h in enumerate(b[b0:b1], b0) if times_b[h] == 1}
        pairs = [(i, place[a[i]]) for i in range(a0, a1) if times_a[a[i]] == 1 and a[i] in place]
        if not pairs:
            place = {key: j for j, key in enumerate(_occurrences(b[b0:b1]), b0)}
            pairs = [(i, place[key]) for i, key in enumerate(_occurrences(a[a0:a1]), a0) if key in place]
        # Longest run of pairs that keeps the order of both texts.
        ends, tops, back = [], [], {}
        for i, j in pairs:
            k = bisect_left(ends, j)
            back[i, j] = tops[k - 1] if k else None
            ends[k : k + 1], tops[k : k + 1] = [j], [(i, j)]
        anchor, anchors = (tops[-1] if tops else None), []
        while anchor:
            anchors.append(anchor)
            anchor = back[anchor]
        if not anchors:
            continue
        last = (a1, b1)
        for i, j in anchors:
            found.append(i)
            todo.append((i + 1, last[0], j + 1, last[1]))
            last = (i, j)
        todo.append((a0, last[0], b0, last[1]))
    return sorted(found)


def least_runs(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest runs of lines with at least ``least_words``
    words, from every line on and up to every line. Those inside a longer run
    cover all of it."""
    total, at = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + max(least_words, 1))
    start = np.searchsorted(total, total[1:] - max(least_words, 1), side="right") - 1
    from_each, to_each = end <= len(words), start >= 0
    both = np.stack([np.concatenate([at[from_each], start[to_each]]), np.concatenate([end[from_each], at[to_each] + 1])])
    start, end = np.unique(both, axis=1)
    return start, end


def held_runs(a: list[int], words: list[int], b: list[int], least_words: int) -> list[int]:
    """Positions of ``a`` in runs of at least ``least_words`` words that ``b`` holds anywhere."""
    size = dict(zip(a, words, strict=True))
    keys, spans = [], []
    # A line that only b has ends a run there; no run of a equals one with it.
    for lines, counts in ((a, words), (b, [size.get(h, max(least_words, 1)) for h in b])):
        start, end = least_runs(np.array(counts, dtype=np.int64), least_words)
        keys.append(stretch_hashes(np.array(lines, dtype=np.int64).view(np.uint64), start, end))
        spans.append((start, end))
    start, end = (side[np.isin(keys[0], keys[1])] for side in spans[0])
    depth = np.bincount(start, minlength=len(a) + 1) - np.bincount(end, minlength=len(a) + 1)
    return np.flatnonzero(np.cumsum(depth)).tolist()


def common_blocks(a: list[int], words: list[int], b: list[int], least_words: int) -> list[int]:
    """Positions of ``a`` in runs of at least ``least_words`` words that are
    aligned with ``b``, or that ``b`` holds elsewhere."""
    out, run = [], []
    for i in [*patience_match(a, b), len(a) + 1]:
        if run and i != run[-1] + 1:
            if sum(words[k] for k in run) >= least_words:
                out += run
            run = []
        run.append(i)
    return out if len(out) == len(a) else sorted({*out, *held_runs(a, words, b, least_words)})


def _lists(values: list[np.ndarray], sizes: list[np.ndarray], kind: type) -> pa.Array:
    """One list per text from the values of all slices and their number per text."""
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array((np.concatenate(values) if values else np.zeros(0)).astype(kind)))


def _line_hashes(least_words: int):
    """Hash, number of words and line number of every line that has a word, and
    the hashes of the shortest runs of several lines with ``least_words`` words."""

    def compute(batch: pa.Array) -> list[pa.Array]:
        columns: tuple[list, list, list] = ([], [], [])
        sizes, runs, run_sizes = [], [], []
        for words in slices(batch):
            breaks = np.flatnonzero(words.data == 0x0A)
            begin = np.sort(np.concatenate([words.text_start[:-1], breaks + 1]))
            end = np.sort(np.concatenate([breaks, words.text_start[1:]]))
            text = np.repeat(np.arange(len(words)), 1 + np.diff(np.searchsorted(breaks, words.text_start)))
            number = np.arange(len(text)) - np.searchsorted(text, text)
            n_words = np.searchsorted(words.start, end) - np.searchsorted(words.start, begin)
            some = n_words > 0
            text, hashes, n_words = text[some], words.span_hashes(begin, end)[some], n_words[some]
            for out, values in zip(columns, (hashes.view(np.int64), n_words, number[some]), strict=True):
                out.append(values)
            sizes.append(np.bincount(text, minlength=len(words)))
            start, end = least_runs(n_words, least_words)
            several = (end - start > 1) & (text[start] == text[end - 1])
            start, end = start[several], end[several]
            runs.append(stretch_hashes(hashes, start, end).view(np.int64))
            run_sizes.append(np.bincount(text[start], minlength=len(words)))
        kinds = (np.int64, np.int32, np.int32)
        return [*(_lists(c, sizes, kind) for c, kind in zip(columns, kinds, strict=True)), _lists(runs, run_sizes, np.int64)]

    return compute


def _lines_in(other: np.ndarray, lines: list[int]) -> list[int]:
    """The lines of ``other`` that are in ``lines``, and one line wherever others were left out."""
    held = np.isin(other, lines)
    held[1:] |= held[:-1] & ~held[1:]
    return other[held].tolist()


def _align(least_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, removed = [], []
            *own, others = batch.columns
            for doc, mark, lines, words, numbers, other in zip(*(c.to_pylist() for c in own), arrays_of(others), strict=True):
                other = _lines_in(other, lines)
                if found := common_blocks(lines, words, other, least_words):
                    ids.append((doc, mark))
                    removed.append([numbers[i] for i in found])
            docs, marks = zip(*ids, strict=True) if ids else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(marks, pa.int64()), pa.array(removed, pa.list_(pa.int32()))], names=["doc_id", "mark", "removed"])

    return run


def remove_shared_lines(documents: DataFrame, text: str = "text", least_words: int = 10) -> DataFrame:
    """``documents`` without the line blocks that earlier documents (smaller
    ``doc_id``) hold, and with ``removed_lines``, their numbers from 0.

    A block is a run of aligned lines, blank ones aside, with at least
    ``least_words`` words in all, or such a run that an earlier document holds
    elsewhere; a text that repeats a block loses every copy. Lines are compared as they are. The first
    document that holds a line always keeps it. A document that loses all its
    lines keeps an empty text; a null text stays null. A row with a null id
    stays as it is and takes nothing from others. Rows with the same id take
    nothing from one another.
    """
    fields = [StructField("lines", ArrayType(LongType())), StructField("line_words", ArrayType(IntegerType())), StructField("numbers", ArrayType(IntegerType())),
              StructField("runs", ArrayType(LongType()))]
    mark = F.xxhash64(text)  # tells apart the texts of rows with the same id
    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), mark.alias("mark"), F.col(text).alias("_text"))
    prints = checkpointed(add_columns(named, "_text", fields, _line_hashes(least_words)).drop("_text"))
    long_lines = F.filter("lines", lambda _, i: F.col("line_words")[i] >= least_words)
    each = prints.select("doc_id", F.explode(F.array_union(long_lines, "runs")).alias("line"))
    shared = each.groupBy("line").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = each.join(shared, "line").where("doc_id <> first").select("doc_id", "first").distinct()
    earlier = prints.select(F.col("doc_id").alias("first"), F.col("lines").alias("other"))
    aligned = pairs.join(earlier, "first").join(prints, "doc_id").select("doc_id", "mark", "lines", "line_words", "numbers", "other").mapInArrow(
        _align(least_words), "doc_id long, mark long, removed array<int>")
    removed = aligned.groupBy("doc_id", "mark").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("lines"))
    own = [c for c in documents.columns if c.lower() != "removed_lines"]
    given, cut = documents.select(*own).alias("given"), removed.alias("cut")
    joined = given.join(cut, (F.col("given.doc_id") == F.col("cut.doc_id")) & (F.xxhash64(f"given.{text}") == F.col("cut.mark")), "left")
    gone, body = F.col("cut.lines"), F.col(f"given.{text}")
    left = F.array_join(F.filter(F.split(body, "\n", -1), lambda line, i: ~F.array_contains(gone, i)), "\n")
    return joined.select(
        *[F.when(gone.isNull(), body).otherwise(left).alias(c) if c.lower() == text.lower() else F.col(f"given.`{c}`") for c in own],
        F.coalesce(gone, F.array().cast("array<int>")).alias("removed_lines"))
