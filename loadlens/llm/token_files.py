"""Writes token ids to compact binary files and reads them back.

Ids are replaced by their frequency rank within the file, so that common ids are small, and
ranks are stored in one to four bytes. The lengths stand apart from the data, four to a
control byte, so that numpy decodes a whole file with one table lookup.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.shared import new_folder, read_bytes, stage, write_bytes
from loadlens.llm.tokens import encode_texts, tokenizer_path
from loadlens.sources.tables import read_table

END_ID = 0
# A file is closed at the first document that brings it to this many ids.
FILE_TOKENS = 1 << 22
# Files are read back in at most this many tasks.
MAX_READ_TASKS = 10_000

MAGIC = b"TOKRANK1"
_HEADER = struct.Struct("<8s3Q")
# Byte lengths of the four values that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1).astype(np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control, ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    lengths = _LENGTHS[control].reshape(-1)[:count]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    out = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(lengths > k)
        out[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def to_bytes(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One file: header, document ids and lengths, ids by rank, control bytes, data bytes."""
    ids = np.concatenate(documents).astype(np.uint32)
    values, codes, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(values), np.uint32)
    rank[order] = np.arange(len(values))
    control, data = encode_ranks(rank[codes])
    return b"".join([
        _HEADER.pack(MAGIC, len(doc_ids), len(ids), len(values)),
        np.array([i is None for i in doc_ids], np.uint8).tobytes(),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        np.array([len(d) for d in documents], "<i8").tobytes(),
        values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes(),
    ])


def from_bytes(raw: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document id of a file with its token ids, in the order written."""
    magic, n_docs, n_ids, n_values = _HEADER.unpack_from(raw)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = _HEADER.size

    def take(dtype: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(raw, dtype, count, at)
        at += out.nbytes
        return out

    missing, names, lengths, by_rank = take("u1", n_docs), take("<i8", n_docs), take("<i8", n_docs), take("<u4", n_values)
    control = take("u1", -(-n_ids // 4))
    ids = by_rank[decode_ranks(control, np.frombuffer(raw, np.uint8, offset=at), n_ids)]
    ends = np.cumsum(lengths)
    for i in range(n_docs):
        yield None if missing[i] else int(names[i]), ids[ends[i] - lengths[i] : ends[i]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of all documents to files in `folder`, in ascending doc_id order.

    Each document is the ids of its whole text and then `end_id`; null and empty texts are the
    end id alone. A null doc_id comes first and stays null; repeated rows are written once
    each. Returns one row per file: its name, its place in the order (`part`, `number`) and
    its ids (`n_tokens`). An empty table writes no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        names, documents, tokens = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:04d}.tokens"
            write_bytes(folder, name, to_bytes(names, documents))
            return pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()),
                                               "number": pa.array([number], pa.int32()), "n_tokens": [tokens]})

        for batch in batches:
            ids_of = batch.column("doc_id").to_pylist()
            for i, ids in encode_texts(batch.column("text"), tokenizer):
                names.append(ids_of[i])
                documents.append(np.append(ids, end_id))
                tokens += len(ids) + 1
                if tokens >= FILE_TOKENS:
                    yield close()
                    names, documents, tokens, number = [], [], 0, number + 1
        if names:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(write, "file string, part int, number int, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files: `start` counts the ids of all documents
    before it, `ids_crc32` is the CRC of its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc, ids in from_bytes(read_bytes(folder, name)):
                    rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    tasks = min(max(files.count(), 1), MAX_READ_TASKS)
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents of a data folder as token files and lists what the files hold."""
    folder = new_folder(spark, "token-files")
    files = stage(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path()), "token-file-list")
    return read_token_files(files, folder)
