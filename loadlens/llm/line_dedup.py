"""Removes lines that many documents repeat, such as banners and licence notes.

Line keys are counted once over all documents. The keys that occur in enough documents go
into a sharded minimal perfect hash over their hashes, which addresses compact arrays of
fingerprints, counts and the document that keeps the line. Documents then look their lines
up in the memory-mapped arrays; lines are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.shared import new_folder, open_array, stage, write_array
from loadlens.llm.words import SPACE_BYTES, blocks, hash_spans, mix, text_bytes
from loadlens.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Keys per shard of the index.
SHARD_KEYS = 1 << 20
_ENTRY = np.dtype([("fingerprint", "<u8"), ("documents", "<u4"), ("keeper", "<i8")])


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every line of every text: its text, two hashes of its key and the key's characters.

    A key is the line without white space at its ends, A-Z in lower case. A null or empty
    text has one empty line.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, offsets)) + 1)
    ends = np.append(starts[1:], len(data) + 1) - 1
    last = np.flatnonzero(np.append(np.diff(text), 1))
    ends[last] = offsets[1:]
    starts = ends - np.maximum(ends - starts, 0)
    space = np.isin(data, list(SPACE_BYTES))
    at = np.arange(len(data))
    following = np.append(np.minimum.accumulate(np.where(space, len(data), at)[::-1])[::-1], len(data))
    previous = np.append(-1, np.maximum.accumulate(np.where(space, -1, at)))
    starts = np.minimum(following[starts], ends)
    ends = np.maximum(previous[ends] + 1, starts)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return text, hash_spans(data, starts, ends, True, 1), hash_spans(data, starts, ends, True, 2), chars[ends] - chars[starts]


class PerfectHash:
    """Maps n distinct keys to 0..n-1. A key lands on the first level where no other key
    shares its bit; its index is the number of bits set before it."""

    def __init__(self, bits: np.ndarray, before: np.ndarray, levels: np.ndarray):
        self.bits, self.before, self.levels = bits, before, levels

    @staticmethod
    def _place(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first + mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        parts, levels = [], [0]
        while len(first):
            size = -(-2 * len(first) // 64) * 64
            at = cls._place(first, second, len(parts), size)
            alone = np.bincount(at, minlength=size) == 1
            parts.append(alone)
            levels.append(levels[-1] + size)
            first, second = first[~alone[at]], second[~alone[at]]
        flags = np.concatenate(parts) if parts else np.zeros(0, bool)
        before = np.append(0, np.cumsum(flags.reshape(-1, 64).sum(axis=1)))
        return cls(np.packbits(flags, bitorder="little"), before, np.array(levels))

    def index(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The index of each key; a key that was not built in gives any index, or -1."""
        out = np.full(len(first), -1)
        left = np.arange(len(first))
        for level in range(len(self.levels) - 1):
            start, size = int(self.levels[level]), int(self.levels[level + 1] - self.levels[level])
            at = start + self._place(first[left], second[left], level, size)
            hit = (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            found, word = at[hit], at[hit] >> 6
            bytes_ = np.asarray(self.bits)[(word[:, None] << 3) + np.arange(8)]
            ones = np.unpackbits(bytes_, axis=1, bitorder="little") & (np.arange(64) < (found & 63)[:, None])
            out[left[hit]] = self.before[word] + ones.sum(axis=1)
            left = left[~hit]
        return out


def count_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Hashes of the line keys found in at least `min_documents` documents, with their number
    and the largest doc_id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, block in blocks(batch.column("text")):
                text, first, second, chars = line_keys(block)
                long = chars >= min_chars
                found = pd.DataFrame({"text": text[long], "first": first[long], "second": second[long]}).drop_duplicates()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["first"].to_numpy().view(np.int64)), pa.array(found["second"].to_numpy().view(np.int64)),
                     pa.array(names[start + found["text"].to_numpy()], pa.int64())], names=["first", "second", "doc_id"])

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (known.mapInArrow(keys, "first long, second long, doc_id long").groupBy("first", "second")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= min_documents))


def build_index(lines: DataFrame, folder: str) -> int:
    """Writes the shards of the index to a shared folder and returns their number."""
    shards = -(-lines.count() // SHARD_KEYS)
    if not shards:
        return 0

    def build(group: pd.DataFrame) -> pd.DataFrame:
        first, second = (group[c].to_numpy().view(np.uint64) for c in ("first", "second"))
        table = PerfectHash.build(first, second)
        entries = np.empty(len(group), _ENTRY)
        at = table.index(first, second)
        entries["fingerprint"][at], entries["documents"][at], entries["keeper"][at] = second, group["documents"], group["keeper"]
        shard = int(group["shard"].iloc[0])
        for name, values in (("bits", table.bits), ("before", table.before), ("levels", table.levels), ("entries", entries)):
            write_array(folder, f"{shard}-{name}.npy", values)
        return pd.DataFrame({"shard": [shard]})

    lines.withColumn("shard", F.pmod("first", F.lit(shards))).groupBy("shard").applyInPandas(build, "shard long").count()
    return shards


class LineIndex:
    """The memory-mapped shards; looks up the document that keeps each line."""

    def __init__(self, folder: str, shards: int):
        self.shards = []
        for k in range(shards):
            bits, before, levels, entries = (open_array(folder, f"{k}-{n}.npy") for n in ("bits", "before", "levels", "entries"))
            self.shards.append((PerfectHash(bits, before, levels), entries))

    def keepers(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is in the index, and its keeper."""
        found, keeper = np.zeros(len(first), bool), np.zeros(len(first), np.int64)
        shard = first.view(np.int64) % len(self.shards)
        for k, (table, entries) in enumerate(self.shards):
            own = np.flatnonzero(shard == k)
            at = table.index(first[own], second[own])
            own, at = own[at >= 0], at[at >= 0]
            hit = entries["fingerprint"][at] == second[own]
            found[own[hit]], keeper[own[hit]] = True, entries["keeper"][at[hit]]
        return found, keeper


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All rows and columns of `docs`, their text without lines that many documents repeat.

    A line goes if its key has at least `min_chars` characters and occurs in at least
    `min_documents` documents, unless the document has the largest doc_id of them. Adds
    `n_lines`, the lines before, and `n_dropped`, replacing columns of these names. A null or
    empty text counts as one empty line and is returned as it is. Rows without a doc_id are
    returned as they are and count for no line; repeated rows count once each.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "line-index")
    shards = build_index(stage(count_lines(docs, min_chars, min_documents), "repeated-lines"), folder)
    source = docs.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))
    schema = source.selectExpr("*", "0L AS n_lines", "0L AS n_dropped").schema

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(folder, shards) if shards else None
        for batch in batches:
            at_text = batch.schema.get_field_index("text")
            names = batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for start, block in blocks(batch.column("text")):
                text, first, second, chars = line_keys(block)
                n_lines = np.bincount(text, minlength=len(block))
                gone = np.zeros(len(text), bool)
                if index:
                    long = np.flatnonzero((chars >= min_chars) & known[start + text])
                    found, keeper = index.keepers(first[long], second[long])
                    gone[long] = found & (keeper != names[start + text[long]])
                n_dropped = np.bincount(text[gone], minlength=len(block))
                changed = np.flatnonzero(n_dropped)
                if len(changed):
                    values, bounds = block.to_pylist(), np.append(0, np.cumsum(n_lines))
                    for i in changed:
                        kept = ~gone[bounds[i] : bounds[i + 1]]
                        values[i] = "\n".join(line for line, keep in zip(values[i].split("\n"), kept) if keep)
                    block = pa.array(values, batch.schema.field(at_text).type)
                rows = batch.slice(start, len(block)).set_column(at_text, batch.schema.field(at_text), block)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(n_lines), pa.array(n_dropped)],
                                                 names=[*rows.schema.names, "n_lines", "n_dropped"])

    return source.mapInArrow(drop, schema)


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a data folder: its lines, those dropped, and a digest of what is left."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
