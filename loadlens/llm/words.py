"""Hashes the words of many texts at once with numpy, inside Spark tasks.

Words are maximal runs of bytes other than ASCII white space. All functions work on the
UTF-8 bytes of a whole Arrow batch, so their cost per word does not depend on Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about this many bytes, to bound a task's memory.
BLOCK_BYTES = 1 << 20
SPACE_BYTES = b" \t\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@lru_cache(maxsize=4)
def _byte_values(lower: bool, seed: int) -> np.ndarray:
    """A random 64-bit value per byte; with `lower`, A-Z share the values of a-z."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offsets in them; null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, ends - ends[0] if len(texts) else np.zeros(1, np.int64)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about `size` bytes each, with the index of their first text."""
    _, ends = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def _sums_before(data: np.ndarray, places: np.ndarray, lower: bool, seed: int) -> np.ndarray:
    """The polynomial sum of all bytes before each of the ascending places, block by block."""
    out = np.zeros(len(places), np.uint64)
    cuts = np.append(np.searchsorted(places, np.arange(0, len(data), BLOCK_BYTES)), len(places))
    before, factor, step = 0, 1, pow(_MULTIPLIER, BLOCK_BYTES, 1 << 64)
    for k, start in enumerate(range(0, len(data), BLOCK_BYTES)):
        part = data[start : start + BLOCK_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values(lower, seed)[part] * _powers(_MULTIPLIER, BLOCK_BYTES)[: len(part)], out=sums[1:])
        own = slice(cuts[k], cuts[k + 1])
        out[own] = sums[places[own] - start] * np.uint64(factor) + np.uint64(before)
        before, factor = (before + factor * int(sums[-1])) % (1 << 64), factor * step % (1 << 64)
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial sum over the bytes.

    Spans come in order and don't overlap. Hashes of different seeds are independent.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = _sums_before(data, np.stack([starts, ends], axis=1).ravel(), lower, seed)
    found = sums[1::2] - sums[::2]
    if len(data) <= BLOCK_BYTES:
        return mix(found * _powers(_INVERSE, BLOCK_BYTES + 1)[starts])
    blocks_before = _powers(pow(_INVERSE, BLOCK_BYTES, 1 << 64), len(data) // BLOCK_BYTES + 1)
    return mix(found * _powers(_INVERSE, BLOCK_BYTES + 1)[starts % BLOCK_BYTES] * blocks_before[starts // BLOCK_BYTES])


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words up to each text offset."""
    is_space = np.zeros(256, bool)
    is_space[list(separators)] = True
    space = is_space[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = True, True
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and the offsets of each text's words in them."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return hash_spans(data, starts, ends, lower), bounds


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every n-word shingle inside a text, and the text's index, in order.

    A text with one to n - 1 words gives one shingle of all its words; one without words
    gives none.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    length = np.minimum(n, counts)
    first = left >= length[text]
    at = np.flatnonzero(first)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    out = np.full(len(at), 0x51ED270B, np.uint64)
    for k in range(n):
        step = mix(out * np.uint64(_MULTIPLIER) + padded[at + k])
        out = np.where(k < length[text[at]], step, out)
    return out, text[at]


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each place on, from one running polynomial sum over the words.
    The last n - 1 places have none. Windows may reach from one text into the next."""
    size = max(BLOCK_BYTES, 1 << int(len(words)).bit_length())
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_MULTIPLIER, size)[: len(words)], out=sums[1:])
    found = sums[n:] - sums[:-n]
    return mix(found * _powers(_INVERSE, size)[: len(found)])


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for every (start, length), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
