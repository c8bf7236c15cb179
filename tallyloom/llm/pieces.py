"""SentencePiece encoding as a shortest path, and the way back.

A byte-pair model is compiled into one weighted transducer, held as lists of
arcs by state:

- The normaliser writes a space as the model's own mark and puts one in front of
  a text. Composed with the pieces, this is a second arc wherever they read the mark.
- The pieces share their beginnings: a state stands for the characters read so
  far, and a state where a piece ends writes its id.
- A character that is no piece is written as its UTF-8 bytes.

After a piece the next one starts. In the tropical semiring, where weights along
a path add up and the smallest sum wins, this step weighs 0 if merging the text of
both pieces by the model's scores would leave just these two, and infinity
otherwise. Composing the transducer with a text gives a graph over its positions,
whose shortest path is the model's own encoding: no merge in it ever crosses the
border of two neighbours.

No piece spans two words, so a word is encoded once and then looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField

from tallyloom.llm.arrow import add_columns

SPACE = "▁"  # stands for a space in pieces
KNOWN_PAIRS = 1_000_000  # weights that a worker remembers before it starts afresh
KNOWN_BYTES = 32 << 20  # the same for encoded words, with about 150 bytes of overhead each


class PieceTransducer:
    """The compiled model; small enough to be sent to every task."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as model_format

        model = model_format.ModelProto()
        with open(model_file, "rb") as f:
            data = f.read()
        model.ParseFromString(data)
        self.name = hashlib.sha256(data).hexdigest()
        kinds, rules = model_format.ModelProto.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != model_format.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must be a byte-pair model with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
            raise ValueError("the model's normaliser must only put a space in front of a text")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = [0] * 256
        self.surface = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                value = int(p.piece[3:5], 16)
                self.bytes[value], self.surface[i] = i, bytes([value])
            elif p.type == kinds.NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
        self._compile()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece of the model spans two words")
        # Control characters that no longer piece holds end a word as well.
        inside = {c for p in self.ids if len(p) > 1 for c in p}
        breaks = "".join(re.escape(c) for c in "\n\t\r\x0b\x0c" if c not in inside)
        self.word = f"[ {SPACE}]*[^ {SPACE}{breaks}]+|[ {SPACE}]+" + (f"|[{breaks}]" if breaks else "")
        self._fits: dict[tuple[str, str], bool] = {}
        self._grown: dict[str, list[tuple[float, str, str]] | None] = {}

    def _compile(self) -> None:
        """``arcs``: for each state, the next one by character; ``writes``: the
        piece that ends in a state, if any."""
        self.arcs: list[dict[str, int]] = [{}]
        self.writes: list[str | None] = [None]
        for piece in self.ids:
            state = 0
            for c in piece:
                if c not in self.arcs[state]:
                    self.arcs[state][c] = len(self.arcs)
                    if c == SPACE:
                        self.arcs[state][" "] = len(self.arcs)
                    self.arcs.append({})
                    self.writes.append(None)
                state = self.arcs[state][c]
            self.writes[state] = piece

    def _growth(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece from its characters, best score first
        and leftmost among equals: (score, first part, last part) after each.
        None if they end in more than one part, so that no text has this piece."""
        if piece not in self._grown:
            parts, steps = list(piece), []
            while len(parts) > 1:
                score, i = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)))
                if score == -np.inf:
                    break
                parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
                steps.append((score, parts[0], parts[-1]))
            self._grown[piece] = steps if len(parts) < 2 else None
        return self._grown[piece]

    def _weight_is_finite(self, left: str, right: str) -> bool:
        """Whether merging both texts side by side never joins them. The start
        of a word, an empty text, fits every piece that a text can have."""
        if len(self._fits) > KNOWN_PAIRS:
            self._fits.clear()
        known = self._fits[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        a, b = self._growth(left), self._growth(right)
        if a is None or b is None:
            return False
        if not left:
            return True
        end, begin, i, j = left[-1], right[0], 0, 0
        while True:
            next_a = a[i][0] if i < len(a) else -np.inf
            next_b = b[j][0] if j < len(b) else -np.inf
            across = self.scores.get(end + begin)
            if across is not None and across > next_a and across >= next_b:
                return False
            if i == len(a) and j == len(b):
                return True
            if next_a >= next_b:
                end, i = a[i][2], i + 1
            else:
                begin, j = b[j][1], j + 1

    def _steps(self, word: str, at: int) -> list[str]:
        """The pieces that the transducer can read from a position on, shortest first."""
        arcs, writes, state, found = self.arcs, self.writes, 0, []
        for c in word[at:] if at else word:
            state = arcs[state].get(c)
            if state is None:
                break
            if writes[state] is not None:
                found.append(writes[state])
        if not found or len(found[0]) > 1:
            found.insert(0, word[at].replace(" ", SPACE))  # to be written as bytes
        return found

    def encode_word(self, word: str) -> list[int]:
        """The shortest path through the transducer composed with ``word``.

        A path of weight 0 can't be beaten, so the search goes ahead with the longest
        piece and returns to a shorter one where only infinite weights follow. As one
        path of finite weight leads to each position, none is entered twice.
        """
        fits, size = self._fits, len(word)
        path: list[tuple[int, str, list[str]]] = []
        dead: set[int] = set()
        at, before, steps = 0, "", self._steps(word, 0)
        while True:
            while steps:
                piece = steps.pop()
                end = at + len(piece)
                if end not in dead:
                    fit = fits.get((before, piece))
                    if fit or fit is None and self._weight_is_finite(before, piece):
                        break
            else:
                dead.add(at)
                at, before, steps = path.pop()
                continue
            path.append((at, before, steps))
            at, before = end, piece
            if end == size:
                break
            steps = self._steps(word, end)
        ids = self.ids
        pieces = [p for _, p, _ in path[1:]] + [before]
        return [i for p in pieces for i in ([ids[p]] if p in ids else [self.bytes[b] for b in p.encode()])]


class _Coder:
    """Encodes and decodes many texts; lives in one task."""

    def __init__(self, transducer: PieceTransducer):
        self.transducer = transducer
        self.words = re.compile(transducer.word)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0
        self.length = np.array([len(s) for s in transducer.surface])
        self.begin = np.cumsum(self.length) - self.length
        self.surface = np.frombuffer(b"".join(transducer.surface), dtype=np.uint8)

    def encode(self, text: str) -> bytes:
        """Piece ids, 4 bytes each."""
        if not text:
            return b""
        words = self.words.findall(" " + text)
        for word in [w for w in set(words) if w not in self.known]:
            ids = self.earlier.get(word)
            if ids is None:
                ids = array("i", self.transducer.encode_word(word)).tobytes()
            self.known[word] = ids
            self.held += 150 + len(word) + len(ids)
        out = b"".join(map(self.known.__getitem__, words))
        if self.held > KNOWN_BYTES:  # frequent words come back from the earlier ones
            self.known, self.earlier, self.held = {}, self.known, 0
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of piece ids, without the space put in front."""
        length = self.length[ids]
        at = np.cumsum(length)
        total = int(at[-1]) if len(at) else 0
        data = self.surface[np.arange(total) + np.repeat(self.begin[ids] - (at - length), length)].tobytes()
        return data[1:] if data[:1] == b" " else data


# Workers outlive their tasks, and so do the words they know.
_coders: dict[str, _Coder] = {}


def _coder(transducer: PieceTransducer) -> _Coder:
    if transducer.name not in _coders:
        _coders.clear()
        _coders[transducer.name] = _Coder(transducer)
    return _coders[transducer.name]


def encode_texts(documents: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids`` (array of int) and ``exact``: whether
    decoding these ids gives the text back.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names; only the driver reads it. A null
    text has null ids and a null ``exact``, an empty one has no ids. Only a text
    that holds U+2581 itself, which the model reads as a space, is not exact.
    """
    transducer = PieceTransducer(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def encode(batch: pa.Array) -> list[pa.Array]:
        coder = _coder(transducer)
        found, exact = [], []
        for value in batch.to_pylist():
            found.append(None if value is None else coder.encode(value))
            exact.append(None if value is None else coder.decode(np.frombuffer(found[-1], dtype=np.int32)) == value.encode())
        ends = np.cumsum([0] + [len(f or b"") // 4 for f in found])
        ids = pa.array(np.frombuffer(b"".join(f or b"" for f in found), dtype=np.int32))
        offsets = pa.array(ends.astype(np.int32), mask=np.array([f is None for f in found] + [False]))
        return [pa.ListArray.from_arrays(offsets, ids), pa.array(exact, pa.bool_())]

    return add_columns(documents, text, [StructField("piece_ids", ArrayType(IntegerType())), StructField("exact", BooleanType())], encode)


def decode_pieces(encoded: DataFrame, model_file: str | None = None, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its piece ids; null ids give null."""
    transducer = PieceTransducer(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def decode(batch: pa.Array) -> list[pa.Array]:
        coder = _coder(transducer)
        return [pa.array([None if v is None else coder.decode(np.array(v, dtype=np.int32)).decode(errors="replace")
                          for v in batch.to_pylist()], pa.string())]

    return add_columns(encoded, ids, [StructField("decoded", StringType())], decode)
