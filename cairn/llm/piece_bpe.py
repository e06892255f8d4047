"""SentencePiece BPE models: text to pieces that know which bytes they came from.

A text passes through three steps:

1. **Normalise.**  The model's compiled character map is a double-array trie.
   All positions of a text walk it together, and at each position the longest
   key found is replaced.  Every replacement is kept as an edit, so a place in
   the normalised text leads back to the original one.
2. **Encode.**  No piece holds a space after another character, so no merge
   crosses the start of a word.  The words of a text that were not seen before
   are encoded in one go, all others are looked up.
3. **Project.**  Piece lengths add up to places in the normalised text, and the
   edits take them back to bytes of the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
WORDS = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
#: Bytes of encoded words that a worker keeps, eight for each piece.
BYTES_KEPT = 1 << 23
#: Field numbers in the model file, and those of its normaliser and trainer settings.
PIECE, TRAINER, NORMALISER = 1, 2, 3
CHARACTER_MAP, ADD_PREFIX, REMOVE_EXTRA, ESCAPE = 2, 3, 4, 5
MODEL_TYPE, SUFFIX_SPACE, BYTE_FALLBACK = 3, 24, 35
BPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and raw bytes of every field of a protocol-buffer message."""
    at = 0
    while at < len(data):
        begin = at
        key, at = _number(data, at)
        kind = key & 7
        if kind == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value, data[begin:at]


class CharacterMap:
    """Longest-prefix replacement by a compiled character map."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], dtype="<u4").astype(np.int64)
        self.targets = blob[4 + size :]

    def _longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest key at every byte (0: none), and where its target stands."""
        length, target = np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=np.int64)
        live = np.flatnonzero((data & 0xC0) != 0x80)
        node = np.full(len(live), self._children(self.units[:1])[0])
        depth = 0
        while len(live):
            inside = live + depth < len(data)
            live, node = live[inside], node[inside]
            byte = data[live + depth].astype(np.int64)
            node = node ^ byte
            unit = self.units[node]
            found = (unit & 0x800000FF) == byte
            live, unit = live[found], unit[found]
            node = node[found] ^ self._children(unit)
            depth += 1
            is_key = (unit >> 8 & 1) == 1
            length[live[is_key]] = depth
            target[live[is_key]] = self.units[node[is_key]] & 0x7FFFFFFF
        return length, target

    @staticmethod
    def _children(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    def apply(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """The normalised text, and its edits: byte range there and byte range in ``text``."""
        if not len(self.units):
            return text, []
        data = text.encode()
        length, target = self._longest(np.frombuffer(data, dtype=np.uint8))
        out, edits, done, size = [], [], 0, 0
        for at in np.flatnonzero(length).tolist():
            if at < done:
                continue
            end = at + int(length[at])
            new = self.targets[target[at] : self.targets.index(b"\0", target[at])]
            size += at - done
            out += [data[done:at], new]
            edits.append((size, size + len(new), at, end))
            size, done = size + len(new), end
        return b"".join([*out, data[done:]]).decode(), edits


def project(places: np.ndarray, edits: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Where bytes of the normalised text stand in the original one.

    A place inside a replacement belongs to the start of what was replaced.
    """
    if not edits:
        return places
    begin, end, old_begin, old_end = np.array([(0, 0, 0, 0), *edits], dtype=np.int64).T
    edit = np.searchsorted(begin, places, "right") - 1
    return np.where(places < end[edit], old_begin[edit], old_end[edit] + places - end[edit])


class _Engine:
    """What a worker needs of a model."""

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        trainer, normaliser = (
            {k: v for number, value, _ in fields if number == part for k, v, _ in _fields(value)}
            for part in (TRAINER, NORMALISER)
        )
        pieces = [{k: v for k, v, _ in _fields(value)} for number, value, _ in fields if number == PIECE]
        names, kinds = [p[1].decode() for p in pieces], [p.get(3, NORMAL) for p in pieces]
        if (
            trainer.get(MODEL_TYPE) != BPE
            or not trainer.get(BYTE_FALLBACK)
            or trainer.get(SUFFIX_SPACE)
            or normaliser.get(REMOVE_EXTRA, 1)
            or not normaliser.get(ESCAPE, 1)
            or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or any(SPACE in n.lstrip(SPACE) for n, kind in zip(names, kinds) if kind == NORMAL)
        ):
            raise ValueError("only BPE models with byte fallback that keep all white space are supported")
        self.map = CharacterMap(normaliser.get(CHARACTER_MAP, b""))
        self.prefix = bool(normaliser.get(ADD_PREFIX, 1))
        # The same pieces for text that is normalised already.
        settings = bytes([ADD_PREFIX << 3, 0, REMOVE_EXTRA << 3, 0, ESCAPE << 3, 0])
        plain = b"".join(raw for number, _, raw in fields if number != NORMALISER)
        plain += bytes([NORMALISER << 3 | 2, len(settings)]) + settings
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=plain)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words: dict[str, bytes] = {}
        self.kept = 0
        self.lengths = np.array([1 if kind == BYTE else len(n.encode()) for n, kind in zip(names, kinds)])
        self.bytes = [
            bytes([int(n[3:5], 16)]) if kind == BYTE else n.replace(SPACE, " ").encode()
            for n, kind in zip(names, kinds)
        ]
        self.sizes = np.array([len(b) for b in self.bytes])


    def encode(self, plain: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a normalised text, and where each begins, with its length at the end."""
        marked = plain.replace(" ", SPACE)
        ids = np.array(self.encoder.encode(marked), dtype=np.int64)
        places = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        # A piece that is one byte of a character belongs to the whole character.
        data = np.frombuffer(marked.encode() + b"\0", dtype=np.uint8)
        for _ in range(3):
            places -= (data[places] & 0xC0) == 0x80
        # A space has one byte, its symbol three.
        spaces = np.flatnonzero(np.frombuffer(plain.encode(), dtype=np.uint8) == ord(" "))
        return ids, places - 2 * np.searchsorted(spaces + 2 * np.arange(len(spaces)), places)

    def pieces(self, plain: str) -> np.ndarray:
        """Pieces of a normalised text: each its id, above 32 bits for the bytes it takes up."""
        words = WORDS.findall(plain)
        found = list(map(self.words.get, words))
        if None in found:
            new = list(dict.fromkeys([w for w, known in zip(words, found) if known is None]))
            ids, places = self.encode("".join(new))
            ends = 8 * np.searchsorted(places[:-1], np.cumsum([len(w.encode()) for w in new]))
            packed = (ids << 32 | np.diff(places)).tobytes()
            fresh = {w: packed[a:b] for w, a, b in zip(new, [0, *ends.tolist()], ends.tolist())}
            found = [known or fresh[w] for w, known in zip(words, found)]
            if self.kept > BYTES_KEPT:
                self.words.clear()
                self.kept = 0
            self.words.update(fresh)
            self.kept += len(packed)
        return np.frombuffer(b"".join(found), dtype=np.int64)


_engine = lru_cache(maxsize=2)(_Engine)


class PieceBpe:
    """A model that travels to the workers with the functions that use it."""

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def from_folder(cls, folder: str | None = None, name: str = MODEL) -> PieceBpe:
        """Read ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return cls(file.read())

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and the byte of ``text`` where each begins, with its length at the end."""
        engine = _engine(self.model)
        if not text:
            return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int32)
        plain, edits = engine.map.apply(text)
        if engine.prefix:
            plain = " " + plain
            edits = [(0, 1, 0, 0), *((a + 1, b + 1, c, d) for a, b, c, d in edits)]
        pieces = engine.pieces(plain)
        places = np.concatenate([[0], np.cumsum(pieces & 0xFFFFFFFF)])
        return (pieces >> 32).astype(np.int32), project(places, edits).astype(np.int32)

    def ids(self, text: str) -> np.ndarray:
        """Token ids alone."""
        return np.array(_engine(self.model).whole.encode(text), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return _engine(self.model).whole.decode(ids.tolist())

    def keeps(self, text: str, ids: np.ndarray) -> bool:
        """Whether the tokens of ``text`` stand for a space and exactly its bytes."""
        if not len(_engine(self.model).map.units):
            return _engine(self.model).prefix and SPACE not in text
        return self.joined(ids) == (" " + text).encode()

    def joined(self, ids: np.ndarray) -> bytes:
        """What the tokens stand for, in bytes, with the space put before the text."""
        return b"".join(map(_engine(self.model).bytes.__getitem__, ids.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """How many bytes each token stands for."""
        return _engine(self.model).sizes
