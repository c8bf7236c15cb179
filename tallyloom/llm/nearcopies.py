"""Near-duplicate documents: b-bit MinHash candidates, confirmed on full shingle sets.

1. Each document becomes its set of distinct word shingles (64-bit hashes).
   Documents with equal sets form a class; only its first document goes on, so
   thousands of exact copies cost one row each and no comparisons.
2. MinHash minima are hashed in bands. Documents that share a band are chained
   through the band's first document, never paired with one another, and the
   chains are joined into candidate groups.
3. Within a group, the low bits of the minima, packed into words, give each
   pair's similarity by counting equal bits. Pairs that may reach the threshold
   are settled by exact intersection sizes, and one link per merge is kept.
4. The links' connected components are the near-duplicate groups.

A document may sit in a very large group. Such a group is cut into blocks, and
every pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from tallyloom.llm.arrow import add_columns
from tallyloom.operators.components import connected_components
from tallyloom.llm.wordhash import Words, mix, run_hashes, run_starts, slices
from tallyloom.session import checkpointed

BAND_ROWS = 8
MISSED_AT_THRESHOLD = 1e-6  # chance that a pair right at the threshold shares no band
SIGNATURE_MINIMA = 256
SIGNATURE_BITS = 2  # low bits kept of each of these minima
BLOCK = 2048  # most members of a group that one task compares with one another
BLOCK_SHINGLES = 1 << 23  # 64 MB of hashes

_rng = np.random.Generator(np.random.PCG64(7))
_FLIP = _rng.integers(0, 1 << 32, 4096, dtype=np.uint32)
_TIMES = _rng.integers(0, 1 << 31, 4096, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISSED_AT_THRESHOLD) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: (hashes, index of each text's
    first hash, with one more entry for the end). A text with fewer words has
    its whole sequence as one shingle; a text without words has none."""
    owner = words.text_of_word()
    at = np.flatnonzero(run_starts(words, n))
    hashes, owners = [run_hashes(words.hashes, n)[at]], [owner[at]]
    counts = np.diff(words.word_from)
    for few in range(1, n):
        short = np.flatnonzero(counts == few)
        if len(short):
            hashes.append(run_hashes(words.hashes, few)[words.word_from[short]])
            owners.append(short)
    h, o = np.concatenate(hashes), np.concatenate(owners)
    _, first = np.unique(mix(h + o.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    h, o = h[first], o[first]
    order = np.argsort(o, kind="stable")
    return h[order], np.searchsorted(o[order], np.arange(len(words) + 1))


def _minima(hashes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """k minima for each non-empty set that begins at ``starts``."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), k), dtype=np.uint32)
    for i in range(k):
        out[:, i] = np.minimum.reduceat((low ^ _FLIP[i]) * _TIMES[i], starts)
    return out


def _pack(minima: np.ndarray) -> np.ndarray:
    """Low bits of the first minima, packed into 64-bit words."""
    per_word = 64 // SIGNATURE_BITS
    # The lowest bits of an odd multiple follow the lowest bits of the value; bits higher up are mixed.
    bits = ((minima[:, :SIGNATURE_MINIMA] >> np.uint32(16)) & np.uint32(2**SIGNATURE_BITS - 1)).astype(np.uint64)
    shifts = np.arange(per_word, dtype=np.uint64) * np.uint64(SIGNATURE_BITS)
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, per_word) << shifts, axis=2)


def similarity_from_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures (last axis: words),
    corrected for minima that differ but agree in their low bits by chance."""
    different = a ^ b
    for shift in range(1, SIGNATURE_BITS):
        different = different | ((a ^ b) >> np.uint64(shift))
    one_per_minimum = np.uint64(sum(1 << i for i in range(0, 64, SIGNATURE_BITS)))
    equal = 1 - np.bitwise_count(different & one_per_minimum).sum(axis=-1) / SIGNATURE_MINIMA
    chance = 2.0**-SIGNATURE_BITS
    return (equal - chance) / (1 - chance)


def _fingerprints(documents: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (two longs that stand for the set), bands."""
    bands = band_count(percent)
    k = max(bands * BAND_ROWS, SIGNATURE_MINIMA)

    def compute(batch: pa.Array) -> list[pa.Array]:
        sizes, sets, keys = [], [], []
        for words in slices(batch, lower=True):
            hashes, begin = shingle_sets(words, n)
            size = np.diff(begin)
            some = np.flatnonzero(size)
            pair, band = np.zeros((len(size), 2), dtype=np.uint64), np.zeros((len(size), bands), dtype=np.uint64)
            if len(some):
                starts = begin[:-1][some]
                pair[some, 0] = np.add.reduceat(mix(hashes), starts)
                pair[some, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                minima = _minima(hashes, starts, k)[:, : bands * BAND_ROWS].reshape(len(some), bands, BAND_ROWS)
                acc = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(some), 1), dtype=np.uint64)
                for r in range(BAND_ROWS):
                    acc = mix(acc + minima[:, :, r])
                band[some] = acc
            sizes.append(size)
            sets.append(pair)
            keys.append(band)
        if not sizes:
            return [pa.array([], f.type) for f in (pa.field("", pa.int64()), pa.field("", pa.list_(pa.int64())), pa.field("", pa.list_(pa.int64())))]

        def lists(rows: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.reshape(-1).view(np.int64))

        return [pa.array(np.concatenate(sizes), pa.int64()), lists(np.concatenate(sets)), lists(np.concatenate(keys))]

    fields = [StructField("n_shingles", LongType()), StructField("set_hash", ArrayType(LongType())), StructField("bands", ArrayType(LongType()))]
    return add_columns(documents.select("doc_id", F.col(text).alias("_text")), "_text", fields, compute).drop("_text")


def _with_sets(documents: DataFrame, text: str, n: int) -> DataFrame:
    """Add ``shingles`` (the hashes, 8 bytes each) and ``signature``; drops the text."""

    def compute(batch: pa.Array) -> list[pa.Array]:
        sets, signatures = [], []
        for words in slices(batch, lower=True):
            hashes, begin = shingle_sets(words, n)
            packed = [b""] * len(words)
            some = np.flatnonzero(np.diff(begin))
            if len(some):
                for i, row in zip(some, _pack(_minima(hashes, begin[:-1][some], SIGNATURE_MINIMA)), strict=True):
                    packed[i] = row.tobytes()
            sets += [hashes[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
            signatures += packed
        return [pa.array(sets, pa.binary()), pa.array(signatures, pa.binary())]

    return add_columns(documents, text, [StructField("shingles", BinaryType()), StructField("signature", BinaryType())], compute).drop(text)


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, exact, through a 0/1 matrix of the
    shingles that at least two sets hold, some columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = copies > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    column, owner = number[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        out += part @ part.T
    return out


def _links(ids: list[int], sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all links of the group would."""
    error = math.sqrt(0.25 / SIGNATURE_MINIMA) / (1 - 2.0**-SIGNATURE_BITS)
    possible = np.zeros(len(ids), dtype=bool)
    for i in range(len(ids) - 1):
        near = similarity_from_bits(signatures[i], signatures[i + 1 :]) >= percent / 100 - 5 * error
        possible[i] |= near.any()
        possible[i + 1 :] |= near
    use = np.flatnonzero(possible)
    if len(use) < 2:
        return []
    sizes = np.array([len(sets[i]) for i in use], dtype=np.float64)
    both = _intersections([sets[i] for i in use]).astype(np.float64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    links, left = [], np.ones(len(use), dtype=bool)
    while left.any():  # walk each component breadth first
        front = [int(np.argmax(left))]
        left[front[0]] = False
        while front:
            i = front.pop()
            for j in np.flatnonzero(linked[i] & left):
                left[j] = False
                links.append((ids[use[i]], ids[use[j]]))
                front.append(int(j))
    return links


def block_counts(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """(``component``, ``n_blocks``): blocks hold about ``BLOCK`` texts and
    ``BLOCK_SHINGLES`` shingles at most, so that long texts do not fill a task's memory.

    ``groups`` has ``node`` and ``component``, ``texts`` the ``n_shingles`` of each ``first``, a node."""
    sizes = texts.groupBy(F.col("first").alias("node")).agg(F.sum("n_shingles").alias("n_shingles"))
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    return groups.join(sizes, "node").groupBy("component").agg(F.ceil(needed).cast("int").alias("n_blocks"))


def near_duplicates(documents: DataFrame, text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for every document.

    Two documents are linked if their sets of distinct ``shingle``-word
    shingles (A-Z lower-cased) have a Jaccard similarity of at least
    ``percent``/100. ``component_id`` is the smallest id that a chain of links
    reaches; that document is kept. A document with fewer words has one
    shingle, its whole text. A null text, or one without words, has none and is
    linked with nothing. A row with a null id joins the group of a document with
    the same shingles; without one it has a null ``component_id`` and is kept.
    Repeated rows get the same result. Rows that repeat an id with other texts
    are compared each, and a link of one counts for the id.
    """
    prints = checkpointed(_fingerprints(documents, text, shingle, percent))
    classes = prints.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("first"), F.min("bands").alias("bands"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies"))
    bands = classes.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("members")).where("members > 1")
    chained = bands.join(heads, "band").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = connected_components(chained)

    blocks = block_counts(groups, classes)
    members = groups.join(blocks, "component").withColumnRenamed("node", "doc_id")
    sets = _with_sets(documents.select("doc_id", F.col(text).alias("_text")).join(members, "doc_id"), "_text", shingle)
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    tasks = sets.withColumn("own", own).select("*", other).select(
        "doc_id", "shingles", "signature", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(group: list[tuple[int, bytes, bytes]]) -> list[tuple[int, int]]:
            if len(group) < 2:
                return []
            ids, sets, signatures = zip(*group, strict=True)
            packed = np.frombuffer(b"".join(signatures), dtype=np.uint64).reshape(len(ids), -1)
            return _links(list(ids), [np.frombuffer(s, dtype=np.uint64) for s in sets], packed, percent)

        key, group, links = None, [], []
        for batch in batches:
            names = ("component", "x", "y", "doc_id", "shingles", "signature")
            for c, x, y, *row in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
                if (c, x, y) != key:
                    links += solve(group)
                    key, group = (c, x, y), []
                if not group or group[-1] != tuple(row):  # repeated rows follow one another
                    group.append(tuple(row))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*links, strict=True)], names=["a", "b"])
                links = []
        if links := solve(group):
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*links, strict=True)], names=["a", "b"])

    keys = ["component", "x", "y"]
    links = tasks.repartition(*keys).sortWithinPartitions(*keys, "doc_id", "signature").mapInArrow(compare, "a long, b long")
    found = connected_components(links)

    copied = classes.where("copies > 1").select("set_hash", "first")
    one = prints.select("doc_id", "n_shingles", "set_hash").join(copied, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).alias("first"))
    one = one.withColumn("node", F.coalesce("first", "doc_id"))
    joined = one.join(found, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return joined.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
