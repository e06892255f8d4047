"""Byte-level BPE vocabularies in the JSON form of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _engine(spec: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a vocabulary, and the length in bytes of each of its tokens."""
    parts = json.loads(spec)
    split, added = parts["pre_tokenizer"], parts["added_tokens"]
    plain = (
        parts["model"]["type"] == "BPE"
        and parts["normalizer"] is None
        and split["type"] == "ByteLevel"
        and not split["add_prefix_space"]
        and split.get("use_regex", True)
        and not any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added)
        and not any(c.isspace() for a in added for c in a["content"])
    )
    if not plain:
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    special = {a["content"]: a["id"] for a in added}
    symbols = _byte_symbols()
    ranks = {
        bytes(symbols[c] for c in token): rank
        for token, rank in parts["model"]["vocab"].items()
        if token not in special
    }
    engine = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    lengths = np.zeros(engine.n_vocab, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    for token, rank in special.items():
        lengths[rank] = len(token.encode())
    return engine, lengths


class ByteBpe:
    """A vocabulary that travels to the workers with the functions that use it.

    Special tokens that occur in a text are encoded as such, as the
    ``tokenizers`` library does by default.
    """

    def __init__(self, spec: str):
        self.spec = spec

    def __getstate__(self) -> dict:
        return {"spec": self.spec}

    @cached_property
    def _parts(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        return _engine(self.spec)

    @classmethod
    def from_folder(cls, folder: str | None = None, name: str = VOCABULARY) -> ByteBpe:
        """Read ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return cls(file.read())

    def encode(self, text: str | None) -> np.ndarray:
        return self._parts[0].encode_to_numpy(text or "", allowed_special="all").astype(np.int32)

    def encode_plain(self, text: str) -> np.ndarray:
        """Token ids of a text in which special tokens are ordinary text."""
        return self._parts[0].encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self._parts[0].decode_bytes(ids.tolist()).decode("utf-8", "replace")

    @property
    def sizes(self) -> np.ndarray:
        """How many bytes each token stands for."""
        return self._parts[1]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes."""
        return np.cumsum(self._parts[1][ids])
