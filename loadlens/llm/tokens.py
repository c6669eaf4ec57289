"""Encodes whole texts with a `tokenizers` vocabulary file, quickly and exactly.

Byte-level BPE splits a text before it merges: a token never crosses from a visible
character into white space, nor from an ASCII letter into ASCII punctuation. Texts are cut
at those places, each distinct piece of a batch is encoded once by the library, and the ids
are put together again. A worker remembers the pieces it has encoded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadlens.llm.words import SPACE_BYTES, blocks, hash_spans, ragged_take, text_bytes

# A worker forgets its pieces when it remembers more than this many.
MAX_REMEMBERED = 1_500_000


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in the given folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _classes() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    kind[[*range(65, 91), *range(97, 123)]] = 1
    kind[[i for i in range(33, 127) if not chr(i).isalnum()]] = 2
    kind[list(SPACE_BYTES)] = 3
    return kind


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of pieces that the split pattern of byte-level BPE always separates."""
    kind = _classes()[data]
    start = np.zeros(len(data), bool)
    start[1:] = (kind[1:] == 3) & (kind[:-1] != 3) | (kind[1:] == 2) & (kind[:-1] == 1)
    at = np.flatnonzero(start & (kind == 3))
    at = at[at >= 3]
    # No cut after a wider Unicode space: its last bytes may be those of a visible character too, so this errs
    # on the side of longer pieces.
    wide = (data[at - 2] == 0xC2) | (data[at - 3] >= 0xE1) & (data[at - 3] <= 0xE3) & np.isin(data[at - 2], (0x80, 0x81, 0x9A))
    start[at[wide & (data[at - 1] >= 0x80)]] = False
    head = np.flatnonzero(start[:3])
    start[head[kind[head] == 3]] = False
    start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(start)


class Encoder:
    """One vocabulary, with the ids of the pieces encoded so far, sorted by their hash."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        split = parts.get("pre_tokenizer") or {}
        self.cuttable = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self.plain(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = np.cumsum(lengths) - lengths + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum()))])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offsets of each text's ids in them."""
        if not self.cuttable or any(pc.any(pc.match_substring(texts, t)).as_py() for t in self.added):
            found = self.plain([t or "" for t in texts.to_pylist()])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum())), np.append(0, np.cumsum(lengths))
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        codes, keys = pd.factorize(hash_spans(data, starts, ends))
        if len(self.keys) > MAX_REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            example = np.empty(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            at = np.searchsorted(self.keys, keys)
        lengths = self.lengths[at][codes]
        ids = self.ids[ragged_take(self.starts[at][codes], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_texts(texts: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray]]:
    """The index of each text and its ids; null texts have none."""
    known = encoder(path)
    for first, block in blocks(texts):
        ids, bounds = known.encode(block)
        for k in range(len(block)):
            yield first + k, ids[bounds[k] : bounds[k + 1]]
