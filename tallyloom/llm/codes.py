"""Vectors as short codes: each part of a vector is the nearest entry of a codebook.

Distances are summed dimension by dimension along a trie. The distinct parts of
a batch are its leaves in lexicographic order, and a node stands for all parts
with the same first components. It adds one squared difference per codebook entry
to the distances of the node above, once for all leaves below it. The walk is depth
first, so only the distances along the current path are carried on. At each leaf
the nearest entry is chosen, weighted by how often the part occurs.

The vectors are never shuffled. A task returns sums per codebook entry, and the
driver gets one row per entry and component in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpointed

STEP = 4096  # a component x counts as the whole number below STEP * x
LARGEST = 1 << 27  # components are held within this bound, so that no distance overflows
LEAVES = 4096  # leaves of the trie that are visited together


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each of the distinct ``parts``, which
    are in lexicographic order. Ties go to the first entry."""
    chosen, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    path = np.zeros((parts.shape[1] + 1, len(entries)), np.int64)  # distances at each node above the last leaf
    for first in range(0, len(parts), LEAVES):
        leaves = parts[first : first + LEAVES]
        last = parts[first - 1 : first] if first else leaves[:1] - 1
        # From which component on a leaf leaves the path to the leaf before it.
        leaving = np.logical_or.accumulate(leaves != np.vstack([last, leaves[:-1]]), axis=1)
        node, reached = np.zeros(len(leaves), np.int64), path[:1]
        for depth, own in enumerate(leaving.T):
            new = np.flatnonzero(own)
            grown = reached[node[new]] + (leaves[new, depth, None] - entries[:, depth]) ** 2
            reached = np.vstack([path[depth + 1], grown])  # node 0 is the one on the path
            path[depth + 1] = reached[-1]
            node = np.cumsum(own)
        here = slice(first, first + len(leaves))
        chosen[here] = reached.argmin(axis=1)[node]
        distance[here] = reached.min(axis=1)[node]
    return chosen, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows in lexicographic order, number of copies, position of each row among them)."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(place), place


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index("numbers")).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(batch), -1)


def whole_vectors(vectors: DataFrame, parts: int = 8, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``numbers``, the components as whole numbers, written once.

    Vectors that are null or empty, or hold a null or a value that is not finite, are
    left out, as are those whose length ``parts`` does not divide or is not that of the
    smallest id's vector. Components beyond 32768 count as 32768, with their sign.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(numbers, lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x, F.lit(1e9)), F.lit(-1e9)) * STEP), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = checkpointed(vectors.where(fine & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).withColumn("numbers", scaled))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").select(F.size("numbers")).first()
    return kept.where(F.size("numbers") == (first[0] if first else 0))


def fit_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> list[np.ndarray]:
    """One codebook per part of the vectors of ``whole_vectors``: an array of
    entries by components. The first entries are the parts of the smallest ids'
    vectors. In every round each entry becomes the mean, rounded down, of the
    parts nearest to it; entries without any stay.
    """
    start = whole.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").select("numbers").limit(entries).collect()
    if not start:
        return []
    books = np.split(np.array([r.numbers for r in start], np.int64), parts, axis=1)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for book, own, out in zip(books, np.split(_matrix(batch), parts, axis=1), total, strict=True):
                leaves, copies, _ = _distinct(own)
                chosen, _ = nearest_entries(leaves, book)
                np.add.at(out, chosen, np.c_[leaves, np.ones(len(leaves), np.int64)] * copies[:, None])
        places = np.array([(p, e, c) for p, out in enumerate(total) for e in range(len(out)) for c in range(out.shape[1])], np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, places.T), pa.array(np.concatenate([o.ravel() for o in total]))], names=["part", "entry", "component", "total"])

    for _ in range(rounds):
        found = whole.select("numbers").mapInArrow(sums, "part int, entry int, component int, total long")
        total = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for part, entry, component, value in found.groupBy("part", "entry", "component").agg(F.sum("total")).collect():
            total[part][entry, component] = value
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), book) for t, book in zip(total, books, strict=True)]
    return books


def encode_vectors(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(``vec_id``, ``label``, ``code``, ``error``) for the vectors of ``whole_vectors``:
    two hexadecimal digits per part, and the squared distance to what the code
    stands for. Rows that repeat an id each have their own code."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = [], np.zeros(len(batch), np.int64)
            for book, own in zip(books, np.split(_matrix(batch), len(books), axis=1), strict=True) if len(batch) else ():
                leaves, _, place = _distinct(own)
                chosen, distance = nearest_entries(leaves, book)
                codes.append(chosen[place])
                error += distance[place]
            text = [bytes(row).hex() for row in np.array(codes, np.uint8).T.tolist()]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(text, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    types = whole.select("vec_id", "label").schema
    return whole.select("vec_id", "label", "numbers").mapInArrow(encode, types.add("code", "string").add("error", "long"))


def decode_vectors(coded: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``coded`` with ``restored``, the vector that each code stands for."""
    table = F.array(*[F.array(*[F.array(*[F.lit(x / STEP) for x in entry]) for entry in book.tolist()]) for book in books])

    def part(i: Column) -> Column:
        return table[i][F.conv(F.substring(F.col("code"), i * 2 + 1, F.lit(2)), 16, 10).cast("int")]

    return coded.withColumn("restored", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(books) - 1)), part)))


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: ``error`` summed over the rows with the same
    label, nulls being one label; null if the sum passes 64 bits."""
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components, in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
