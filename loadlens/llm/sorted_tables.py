"""Counts and values by 64-bit hash, in sharded sorted arrays that workers map into memory.

A shard is a range of hashes. Partial counts travel as whole arrays, one per task and shard,
and not as rows, so that counting hundreds of millions of keys costs Spark a few rows.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.shared import open_array, release_memory, write_array
from loadlens.llm.words import mix

# A task passes its counts on when it holds this many keys.
HELD_KEYS = 1_000_000


def count_sorted(keys: np.ndarray, counts: np.ndarray, combine: np.ufunc = np.add) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts (one or more columns), or what else `combine` makes of them."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], combine.reduceat(counts, first, axis=0) if len(keys) else counts


def pack(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def unpack(value: bytes) -> np.ndarray:
    return np.load(io.BytesIO(value))


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte plane by byte plane: the upper planes are mostly
    zero and vanish when Spark compresses the shuffle."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(value: bytes) -> np.ndarray:
    planes = np.frombuffer(value, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").reshape(-1), dtype=np.uint64)


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest unsigned type; values below zero keep their type."""
    if counts.dtype.kind == "i" and counts.min(initial=0) < 0:
        return counts
    return counts.astype(np.min_scalar_type(int(counts.max()) if counts.size else 0))


def split_by_shard(keys: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[dict]:
    """Sorted counts cut into one row per shard; a shard is a range of hashes."""
    width = -(-(1 << 64) // shards)
    cuts = np.searchsorted(keys, np.array([k * width for k in range(shards)], np.uint64))
    for shard, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)])):
        if b > a:
            yield {"shard": shard, "keys": pack_sorted(keys[a:b]), "counts": pack(narrow(counts[a:b]))}


PARTS = "shard long, keys binary, counts binary"
PART_SCHEMA = pa.schema([("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def merge_shards(parts: DataFrame, shards: int, use: Callable[[int, np.ndarray, np.ndarray], dict], schema: str,
                 combine: np.ufunc = np.add) -> DataFrame:
    """Calls use(shard, keys, counts) with each shard's summed (or combined) counts; returns its rows."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for shard, keys, counts in zip(*batch.columns):
                held.setdefault(shard.as_py(), []).append((unpack_sorted(keys.as_buffer()), unpack(counts.as_py())))
        for shard in sorted(held):
            parts = held.pop(shard)
            keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c.astype(np.int64) for _, c in parts])
            parts.clear()
            keys, counts = count_sorted(keys, counts, combine)
            yield pa.RecordBatch.from_pylist([use(shard, keys, counts)])
            del keys, counts
            release_memory()

    return parts.repartitionById(shards, F.col("shard").cast("int")).mapInArrow(merge, schema)


class Table:
    """A sharded sorted array of hashes with counts (one or more columns), memory-mapped. A key's id is its place."""

    def __init__(self, folder: str, name: str, shards: int):
        self.width = -(-(1 << 64) // shards)
        self.keys, self.counts, self.first = {}, {}, np.zeros(shards + 1, np.int64)
        for k in range(shards):
            try:
                self.keys[k], self.counts[k] = open_array(folder, f"{name}-{k}-keys.npy"), open_array(folder, f"{name}-{k}-counts.npy")
            except FileNotFoundError:  # no key falls in this range
                continue
            self.first[k + 1] = len(self.keys[k])
        self.first = np.cumsum(self.first)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of sorted keys, -1 where missing, and their counts, 0 where missing."""
        columns = next((c.shape[1:] for c in self.counts.values()), ())
        ids, counts = np.full(len(keys), -1), np.zeros((len(keys), *columns), np.int64)
        cuts = np.append(np.searchsorted(keys, np.array([k * self.width for k in range(len(self.first) - 1)], np.uint64)), len(keys))
        for k, own in self.keys.items():
            if not len(own):
                continue
            part = slice(cuts[k], cuts[k + 1])
            at = np.searchsorted(own, keys[part])
            hit = own[np.minimum(at, len(own) - 1)] == keys[part]
            ids[part] = np.where(hit, at + self.first[k], -1)
            counts[part] = np.where(hit, self.counts[k][np.minimum(at, len(own) - 1)].T, 0).T
        return ids, counts


@lru_cache(maxsize=3)
def open_table(folder: str, name: str, shards: int) -> Table:
    return Table(folder, name, shards)


def gather_keys(rows: DataFrame, shards: int, found_in: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
                combine: np.ufunc = np.add) -> DataFrame:
    """Partial counts of the keys and counts that found_in finds in the batches of `rows`, cut by shard."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts = np.concatenate([k for k, _ in waiting]), np.concatenate([c for _, c in waiting])
            waiting.clear()
            keys, counts = count_sorted(keys, counts, combine)
            for row in split_by_shard(keys, counts, shards):
                yield pa.RecordBatch.from_pylist([row], schema=PART_SCHEMA)
            release_memory()

        for batch in batches:
            for found in found_in(batch):
                waiting.append(found)
                held += len(found[0])
                if held > HELD_KEYS:
                    yield from flush()
                    held = 0
        if held:
            yield from flush()
        release_memory()

    return rows.mapInArrow(gather, PARTS)


def count_keys(rows: DataFrame, shards: int, keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> DataFrame:
    """Partial counts of all keys that keys_of finds in the batches of `rows`, cut by shard."""

    def counted(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keys in keys_of(batch):
            found = np.sort(keys)
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.empty(0, np.int64)
            yield found[first], np.diff(np.append(first, len(found)))

    return gather_keys(rows, shards, counted)


def store_repeated(parts: DataFrame, shards: int, folder: str, name: str) -> int:
    """Keeps the keys that were counted more than once, as the named table; returns the largest count."""

    def store(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        again = counts > 1
        write_array(folder, f"{name}-{shard}-keys.npy", keys[again])
        write_array(folder, f"{name}-{shard}-counts.npy", narrow(counts[again]))
        return {"most": int(counts.max(initial=0))}

    return merge_shards(parts, shards, store, "most long").agg(F.coalesce(F.max("most"), F.lit(0))).first()[0]


def store_values(rows: DataFrame, shards: int, folder: str, name: str) -> None:
    """Stores rows (key long, value long) as the named table, under the hash of the key. Keys
    are distinct and values are not negative."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mix(batch.column(0).to_numpy().view(np.uint64))
            order = np.argsort(keys)
            for row in split_by_shard(keys[order], batch.column(1).to_numpy()[order], shards):
                yield pa.RecordBatch.from_pylist([row], schema=PART_SCHEMA)

    def store(shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
        write_array(folder, f"{name}-{shard}-keys.npy", keys)
        write_array(folder, f"{name}-{shard}-counts.npy", values)
        return {"n": len(keys)}

    merge_shards(rows.mapInArrow(cut, PARTS), shards, store, "n long").count()


def look_up(folder: str, name: str, shards: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts (or values) of keys in any order; -1 and 0 where missing."""
    order = np.argsort(keys)
    found = open_table(folder, name, shards).find(keys[order])
    ids, counts = np.empty_like(found[0]), np.empty_like(found[1])
    ids[order], counts[order] = found
    return ids, counts
