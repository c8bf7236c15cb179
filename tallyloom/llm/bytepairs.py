"""Byte-level byte-pair encoding with the tiktoken library, and the way back.

A text is cut at white space first, so that each distinct word is encoded once
and then looked up. What an id stands for comes from tables over all ids: its
bytes, and how many characters begin in it. Decoding joins the bytes before it
reads UTF-8, since a character may be split over several tokens.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from tallyloom.llm.arrow import add_columns, arrays_of

# The pattern that goes with the rank file: contractions, letters, digits, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words are cut as the pattern cuts white space: before the last white space in front of
# another character. Inside a word, the pattern therefore needs no look ahead, for which
# the library would run out of stack on very long runs of white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")
INSIDE_WORDS = PATTERN.replace(r"|\s+(?!\S)", "")
KNOWN_WORDS = 200_000  # words with their ids that a worker remembers before it starts afresh
LONG_WORD = 64  # characters of the longest word that it remembers


def tokenizer_of_ranks(rank_file: str) -> bytes:
    """A tokenizer as tasks get it: lines of base64 bytes and rank.

    Two neighbours merge whenever their joined bytes have a rank, lowest rank first.
    """
    with open(rank_file, "rb") as lines:
        return lines.read()


def _ranks(saved: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, saved.splitlines())}


def _bytes_of_ids(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """(all tokens' bytes in the order of their ids, where each id's bytes begin
    and the last ones end)."""
    surface = {i: token for token, i in ranks.items()}
    table = [surface.get(i, b"") for i in range(max(surface) + 1)]
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum([0] + [len(t) for t in table])


class _Coder:
    """A tokenizer loaded in a worker, and the words it met."""

    def __init__(self, saved: bytes):
        ranks = _ranks(saved)
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=INSIDE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        surface, begins = _bytes_of_ids(ranks)
        first = np.concatenate([[0], np.cumsum(surface & 0xC0 != 0x80)])  # characters that begin before each byte
        self.characters = np.diff(first[begins])
        # A token that starts inside a character has the start of that character.
        self.back = (np.append(surface, 0)[begins[:-1]] & 0xC0 == 0x80).astype(np.int64)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids, and the position of the first character of each token, both as 32-bit integers."""
        words = WORD.findall(text)
        new = set(words).difference(self.known)
        for word in new:
            self.known[word] = array("i", self.tokenizer.encode_ordinary(word)).tobytes()
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        else:
            for word in new:
                if len(word) > LONG_WORD:
                    del self.known[word]
        tokens = np.frombuffer(ids, np.int32)
        characters = self.characters[tokens]
        return ids, (np.cumsum(characters) - characters - self.back[tokens]).astype(np.int32).tobytes()


# Workers outlive their tasks, and so does the tokenizer that they loaded.
_coders: dict[bytes, _Coder] = {}


def _coder(saved: bytes) -> _Coder:
    if saved not in _coders:
        _coders.clear()
        _coders[saved] = _Coder(saved)
    return _coders[saved]


def _saved(rank_file: str | None) -> bytes:
    return tokenizer_of_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_bytes(documents: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and ``token_starts``, both arrays of int:
    each token and the position of its first character in the text. ``packed_ids``
    has the ids as little-endian 32-bit integers, as files for training hold them.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names; only the driver reads it. Strings
    that look like special tokens are ordinary text. Every row stands for itself,
    whatever its id, and columns with the names of the new ones are replaced. A
    null text has nulls, an empty one no tokens. Tokens that share a
    split character have the same start.
    """
    saved = _saved(rank_file)

    def encode(batch: pa.Array) -> list[pa.Array]:
        coder = _coder(saved)
        found = [None if value is None else coder.encode(value) for value in batch.to_pylist()]
        ends = np.cumsum([0] + [0 if f is None else len(f[0]) // 4 for f in found])
        offsets = pa.array(ends.astype(np.int32), mask=np.array([f is None for f in found] + [False]))
        ids, starts = (np.frombuffer(b"".join([f[i] for f in found if f is not None]), np.int32) for i in (0, 1))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, starts)]
        return [*lists, pa.array([f and f[0] for f in found], pa.binary())]

    numbers = ArrayType(IntegerType())
    return add_columns(documents, text, [StructField("token_ids", numbers), StructField("token_starts", numbers), StructField("packed_ids", BinaryType())], encode)


def decode_bytes(encoded: DataFrame, rank_file: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its token ids.

    Cast to string, they are the text; ids cut inside a character leave bytes
    that are not UTF-8. Null ids give null, ids outside the vocabulary an error.
    """
    surface, begins = _bytes_of_ids(_ranks(_saved(rank_file)))

    def decode_one(ids: np.ndarray) -> bytes:
        length = begins[ids + 1] - begins[ids]
        ends = np.cumsum(length)
        return surface[np.arange(length.sum()) + np.repeat(begins[ids] - (ends - length), length)].tobytes()

    def decode(batch: pa.Array) -> list[pa.Array]:
        return [pa.array([None if v is None else decode_one(v) for v in arrays_of(batch)], pa.binary())]

    return add_columns(encoded, ids, [StructField("decoded", BinaryType())], decode)
