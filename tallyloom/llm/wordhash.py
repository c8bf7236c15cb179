"""Word boundaries and 64-bit hashes of words, lines and word runs, in numpy.

A word is a run of characters other than space, tab, LF, VT, FF and CR. All
of these are single bytes in UTF-8, so words are found on the encoded text
without decoding it. Hashes of many texts are computed at once: a running sum
of ``code(byte) * BASE**position`` modulo 2**64 gives the hash of any span
from two of its entries, and the inverse power makes it independent of where
the span starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, so that the arrays
# made for a slice (some 60 bytes per byte of text) stay small. A longer text
# is a slice of its own.
SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """The words of a slice of texts.

    ``first``: row of the first text in the batch; ``data``: the slice's bytes;
    ``text_start``: where each text begins (one more entry ends the last);
    ``start``/``end``: span of each word; ``word_from``: index of each text's
    first word (one more entry ends the last); ``hashes``: a hash per word.
    """

    first: int
    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_from: np.ndarray
    hashes: np.ndarray
    _sums: np.ndarray

    def __len__(self) -> int:
        return len(self.text_start) - 1

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes have equal hashes."""
        raw = (self._sums[end] - self._sums[start]) * _power_table(INVERSE, len(self.data) + 1)[start]
        return mix(raw + (end - start).astype(np.uint64))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_from))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive entries."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(BASE)
        out += hashes[k : k + len(out)]
    return mix(out)


def stretch_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for every given stretch of entries; that of a single entry is the entry itself."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(BASE, len(hashes)), out=sums[1:])
    raw = (sums[end] - sums[start]) * _power_table(INVERSE, len(hashes) + 1)[start]
    return np.where(end - start == 1, raw, mix(raw + (end - start).astype(np.uint64)))


def run_starts(words: Words, n: int) -> np.ndarray:
    """True for each word at which a run of ``n`` words of one text starts;
    one entry per run of ``run_hashes(words.hashes, n)``."""
    if len(words.start) < n:
        return np.zeros(0, dtype=bool)
    text = words.text_of_word()
    return text[: len(text) - n + 1] == text[n - 1 :]


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a batch of texts into slices of bounded size: row of the first text,
    the slice's bytes, and where each text begins (one more entry ends the last).

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def slices(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a batch of texts, a slice of bounded size at a time.

    Null texts count as empty. ``lower``: fold A-Z to a-z first.
    """
    for first, data, text_start in byte_slices(texts):
        yield _words(first, _LOWER[data] if lower else data, text_start)


def _words(first: int, data: np.ndarray, text_start: np.ndarray) -> Words:
    inside = ~SEPARATOR[data]
    # A text's first byte starts a word even when the text before ends in one.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = text_start[:-1][text_start[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    ends[before] = inside[before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _power_table(BASE, len(data)), out=sums[1:])
    words = Words(first, data, text_start, start, end, np.searchsorted(start, text_start), start, sums)
    words.hashes = words.span_hashes(start, end)
    return words
