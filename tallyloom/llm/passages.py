"""Repeated passages, found by factoring every document against earlier ones.

Relative Lempel-Ziv parsing writes a text as factors, each a copy of a stretch
of some reference. Here the reference is every document with a smaller id,
indexed by the hashes of all its runs of ``window`` words. The index is cut
into blocks by hash, and each document is held against every block:

1. Each batch of documents packs its runs by index block and sends one row per
   block. A run that an earlier document of the same batch also has is settled
   on the spot, so a passage found in a third of all documents reaches its
   block once per batch, not once per document.
2. A block finds the first document of each run and answers which later
   documents repeat it, and from where.
3. Each document is parsed greedily into the longest factors: from the first
   run that a reference has, a factor takes every next run that this reference
   has too. Runs that cross the end of a factor are then checked, and the first
   that is a copy itself starts the next factor.

Factors are therefore at least ``window`` words long, and the words that they
cover are the repeated ones. Rows carry packed arrays, so no row is made per run.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.wordhash import Words, mix, run_hashes, run_starts, slices

BLOCK_BYTES = 8 << 20  # text whose runs make up one index block
BATCH_RUNS = 1_000_000  # runs that are settled with one another before they are sent
KEY_BYTES = 7  # of a run's hash; the index block it belongs to tells more of it
_KEY = np.uint64((1 << 8 * KEY_BYTES) - 1)
_RESULT = "doc_id long, n_words long, n_removed long, factors array<struct<start: long, length: long, source: long>>, kept_text string"
_PACKED = "at int, docs binary, counts binary, keys binary, sources binary"


def _squeeze(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unsqueeze(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // KEY_BYTES, 8), dtype=np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, KEY_BYTES)
    return wide.view(np.uint64).reshape(-1)


def _packed(at: np.ndarray, docs: np.ndarray, keys: np.ndarray, sources: np.ndarray | None) -> list[tuple]:
    """One row per value of ``at``: its documents, how many keys each has, and the keys."""
    order = np.lexsort((docs, at))
    at, docs, keys = at[order], docs[order], keys[order]
    sources = sources[order] if sources is not None else None
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (docs[1:] != docs[:-1])])) if len(at) else at
    sizes = np.diff(np.concatenate([new, [len(at)]])).astype(np.int32)
    rows = []
    edges = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]])) if len(at) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        i, j = np.searchsorted(new, [a, b])
        rows.append((int(at[a]), docs[new[i:j]].tobytes(), sizes[i:j].tobytes(), _squeeze(keys[a:b]),
                     sources[a:b].tobytes() if sources is not None else None))
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["at", "docs", "counts", "keys", "sources"])


def _unpack(docs: bytes, counts: bytes, keys: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.frombuffer(docs, dtype=np.int64), np.frombuffer(counts, dtype=np.int32)), _unsqueeze(keys)


SPREAD = 0x9E3779B1  # 2**32 divided by the golden ratio
_LOW = (1 << 32) - 1


def _group(docs: np.ndarray, blocks: int) -> np.ndarray:
    """The group of texts that each id belongs to; ids with a common stride are spread as well."""
    folded = (docs ^ (docs >> 31)) & 0x7FFFFFFF
    return (folded * SPREAD & _LOW) * blocks >> 32


def _group_column(doc_id: str, blocks: int) -> F.Column:
    """The same as ``_group``, in Spark."""
    folded = F.col(doc_id).bitwiseXOR(F.shiftright(doc_id, 31)).bitwiseAND(F.lit(0x7FFFFFFF))
    return F.shiftright((folded * F.lit(SPREAD)).bitwiseAND(F.lit(_LOW)) * F.lit(blocks), 32).cast("int")


def _factors(at: np.ndarray, source: np.ndarray, text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end, reference) of the longest factors, from left to right.

    ``at`` holds the words where copied runs start, with the ``source`` and the
    ``text`` of each. A factor ends before the first run that its reference
    lacks; the next copied run, which may cross that end, opens another.
    """
    goes_on = np.zeros(len(at), dtype=bool)
    goes_on[1:] = (at[1:] == at[:-1] + 1) & (source[1:] == source[:-1]) & (text[1:] == text[:-1])
    opens = np.flatnonzero(~goes_on)
    closes = np.append(opens[1:], len(at))[: len(opens)] - 1
    return at[opens], at[closes] + window, source[opens]


def _settle(keys: list[np.ndarray], docs: list[np.ndarray], blocks: int) -> Iterator[pa.RecordBatch]:
    """Pack the runs of some documents: each run's first document among them
    goes to the run's index block, the other documents get their answer."""
    h, d = np.concatenate(keys), np.concatenate(docs)
    if not len(h):
        return
    first = _first_of_each(h, d)
    own = first == d
    block = ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    yield _batch(_packed(block[own], d[own], h[own] & _KEY, None))
    if not own.all():  # filled sources mark these rows as answers
        yield _batch(_packed(_group(d[~own], blocks), d[~own], h[~own] & _KEY, first[~own]))


def _first_of_each(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document that has each entry's key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    first = np.minimum.reduceat(docs[order], starts)
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.repeat(first, np.diff(np.concatenate([starts, [len(keys)]])))
    return out


def _runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(word index, hash) of every run of ``window`` words within one text."""
    at = np.flatnonzero(run_starts(words, window))
    return at, run_hashes(words.hashes, window)[at]


def _kept_texts(words: Words, removed: np.ndarray) -> pa.Array:
    """Each text's words that are left, joined by one space."""
    keep = np.flatnonzero(~removed)
    size = words.end[keep] - words.start[keep] + 1  # with a space
    at = np.concatenate([[0], np.cumsum(size)])
    take = np.arange(at[-1]) + np.repeat(words.start[keep] - at[:-1], size)
    out = words.data[np.minimum(take, max(len(words.data) - 1, 0))] if len(take) else np.zeros(0, dtype=np.uint8)
    out[at[1:] - 1] = 0x20
    edges = at[np.searchsorted(keep, words.word_from)]
    return pa.array([out[a : max(b - 1, a)].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, text: str = "text", window: int = 13) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``factors``, ``kept_text``) for every document.

    A word is removed if it lies in ``window`` consecutive words that also
    follow one another in a document with a smaller id. All documents are
    judged as given, not by what is left of the earlier ones. ``factors`` lists
    the copied stretches: first word (from 0), length and the document they
    come from; they may overlap. ``kept_text`` is the rest, joined by single
    spaces. A null text has no words. A row with a null id keeps all its words
    and takes none from others. Rows with the same id take none from one another.
    """
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            keys, docs = [], []
            for words in slices(batch.column(1)):
                at, runs = _runs(words, window)
                keys.append(runs)
                docs.append(ids[words.first + words.text_of_word()[at]])
                if sum(map(len, keys)) > BATCH_RUNS:
                    yield from _settle(keys, docs, blocks)
                    keys, docs = [], []
            if keys:
                yield from _settle(keys, docs, blocks)

    def answer(rows: pa.Table) -> pa.Table:
        out, docs, keys = [], [], []
        for at, d, c, k, s in zip(*(rows.column(n).to_pylist() for n in ("at", "docs", "counts", "keys", "sources")), strict=True):
            if s is None:
                unpacked = _unpack(d, c, k)
                docs.append(unpacked[0])
                keys.append(unpacked[1])
            else:
                out.append((at, d, c, k, s))
        if docs:
            d, k = np.concatenate(docs), np.concatenate(keys)
            del docs, keys
            first = _first_of_each(k, d)
            late = first < d
            if late.any():
                out += _packed(_group(d[late], blocks), d[late], k[late], first[late])
        return pa.Table.from_batches([_batch(out)])

    def parse(texts: pa.Table, found: pa.Table) -> pa.Table:
        marks, sources = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for d, c, k, s in zip(*(found.column(n).to_pylist() for n in ("docs", "counts", "keys", "sources")), strict=True):
            docs, keys = _unpack(d, c, k)
            marks.append(mix(keys ^ mix(docs.astype(np.uint64))))
            sources.append(np.frombuffer(s, dtype=np.int64))
        mark, source = np.concatenate(marks), np.concatenate(sources)
        # Of several references for a run, the first document comes first.
        order = np.lexsort((source, mark))
        mark, source = mark[order], source[order]
        ids = texts.column("doc_id").to_numpy()
        n_words, n_removed, factors, kept = [], [], [], []
        for words in slices(texts.column("text")):
            at, runs = _runs(words, window)
            owner = words.text_of_word()
            wanted = mix((runs & _KEY) ^ mix(ids[words.first + owner[at]].astype(np.uint64)))
            place = np.searchsorted(mark, wanted)
            hit = (place < len(mark)) & (mark[np.minimum(place, max(len(mark) - 1, 0))] == wanted) if len(mark) else np.zeros(len(at), dtype=bool)
            at, come = at[hit], source[place[hit]]
            begin, end, reference = _factors(at, come, owner[at], window)
            # Factors overlap where a copied run crosses the end of one.
            cover = np.bincount(begin, minlength=len(owner) + 1) - np.bincount(end, minlength=len(owner) + 1)
            removed = np.cumsum(cover[:-1]) > 0
            n_words.append(np.diff(words.word_from))
            n_removed.append(np.bincount(owner[removed], minlength=len(words)))
            spans = pa.StructArray.from_arrays(
                [pa.array(begin - words.word_from[owner[begin]], pa.int64()), pa.array(end - begin, pa.int64()), pa.array(reference, pa.int64())],
                names=["start", "length", "source"])
            factors.append(pa.ListArray.from_arrays(np.searchsorted(owner[begin], np.arange(len(words) + 1)).astype(np.int32), spans))
            kept.append(_kept_texts(words, removed))
        return pa.table({
            "doc_id": ids, "n_words": pa.array(np.concatenate(n_words), pa.int64()), "n_removed": pa.array(np.concatenate(n_removed), pa.int64()),
            "factors": pa.chunked_array(factors), "kept_text": pa.chunked_array(kept)}) if n_words else _NOTHING

    def parse_alone(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = pa.Table.from_batches([_batch([])])
        for batch in batches:
            yield from parse(pa.Table.from_batches([batch]), nothing).to_batches()

    # The Parquet reader skips row groups without null ids.
    unnamed = given.where("doc_id is null").select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(parse_alone, _RESULT)
    given = given.where("doc_id is not null")
    answers = given.mapInArrow(index, _PACKED).groupBy("at").applyInArrow(answer, _PACKED)
    placed = given.withColumn("at", _group_column("doc_id", blocks))
    return placed.groupBy("at").cogroup(answers.groupBy("at")).applyInArrow(
        parse, _RESULT).union(unnamed.withColumn("doc_id", F.lit(None).cast("long")))


_NOTHING = pa.table({
    "doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
    "factors": pa.array([], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())]))),
    "kept_text": pa.array([], pa.string())})
