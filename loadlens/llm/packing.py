"""Packs tokenized documents into fixed-length training sequences.

Documents are cut into full windows; what remains of them is packed by minimum bin slack: a
subset-sum search over the remaining lengths finds the multiset that fills each window
closest to its capacity. Every task packs its own documents in blocks and carries what is
left from one block to the next, so nothing is shuffled and memory does not grow.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.shared import release_memory
from loadlens.llm.tokens import encode_texts, tokenizer_path
from loadlens.sources.tables import read_table

WINDOW = 2048
END_ID = 1
# Documents are packed together in blocks of at least this many tokens.
BLOCK_TOKENS = 1 << 21
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in SCHEMA.split(", ")])


def fullest_multiset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is the largest up to capacity.

    Bit s of `reached` says that some multiset sums to s. Each length's count is split into
    powers of two, so that one shift adds a whole group; walking the steps backwards
    recovers the counts.
    """
    reached, steps, limit = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left > 0:
            take = min(group, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & limit
            left, group = left - take, group * 2
            if reached >> capacity & 1:
                break
        if reached >> capacity & 1:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Packer:
    """Fills sequences from pieces (document, start, length) that it is given."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.rest: dict[int, list] = defaultdict(list)

    def place(self, pieces: list) -> Iterator[tuple]:
        """One sequence: the pieces in order, gapless from offset 0."""
        at = 0
        for key, start, length in pieces:
            yield key, start, length, self.next_id, at
            at += length
        self.next_id += 1

    def add(self, key: int, length: int) -> Iterator[tuple]:
        """Places a document's full windows and keeps its remainder."""
        full = length - length % self.window
        for start in range(0, full, self.window):
            yield from self.place([(key, start, self.window)])
        if length > full:
            self.rest[length - full].append((key, full, length - full))

    def pack(self, last: bool) -> Iterator[tuple]:
        """Packs remainders while they can fill windows; with `last`, all of them."""
        tokens = sum(k * len(v) for k, v in self.rest.items())
        while tokens >= self.window * (1 if last else 8):
            counts = {k: len(v) for k, v in self.rest.items() if v}
            chosen = fullest_multiset(counts, self.window)
            slack = self.window - sum(k * n for k, n in chosen.items())
            # Cutting a piece changes the lengths left, so that a choice with slack is good for one window only.
            for _ in range(1 if slack else min(counts[k] // n for k, n in chosen.items())):
                if tokens < self.window:
                    break
                pieces = [self.rest[k].pop() for k, n in chosen.items() for _ in range(n)]
                if slack:  # no multiset fits exactly: the shortest piece left that is long enough is cut
                    pieces += self._cut(slack)
                tokens -= sum(p[2] for p in pieces)
                yield from self.place(pieces)
        if last and tokens:
            yield from self._finish([p for v in self.rest.values() for p in v], tokens)
            self.rest.clear()

    def _cut(self, length: int) -> list:
        longer = [k for k, v in self.rest.items() if v and k > length]
        if not longer:
            return []
        key, start, whole = self.rest[min(longer)].pop()
        self.rest[whole - length].append((key, start + length, whole - length))
        return [(key, start, length)]

    def _finish(self, pieces: list, tokens: int) -> Iterator[tuple]:
        """Less than a window is left: sequences of a power of two tokens need no padding."""
        while tokens:
            size, sequence = 1 << (tokens.bit_length() - 1), []
            tokens -= size
            while size:
                key, start, length = pieces.pop()
                if length > size:
                    pieces.append((key, start + size, length - size))
                sequence.append((key, start, min(length, size)))
                size -= sequence[-1][2]
            yield from self.place(sequence)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset it is placed at.

    `docs` needs doc_id and text; other columns are ignored. A document is the ids of its
    whole text and then `end_id`; a null or empty text is the end id alone. Every id lies in
    exactly one piece. Repeated rows are packed once each. Sequences hold `window` tokens,
    except the last few of each task, which hold a power of two. `ids_crc32` is the CRC of the
    piece's ids as little-endian 32-bit integers, `doc_tokens` the document's length. An
    empty table gives no rows; a null doc_id stays null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(window, TaskContext.get().partitionId() << 40)
        held: dict[int, tuple] = {}
        key = tokens = 0

        def rows(placed: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            out = []
            for k, start, length, sequence, offset in placed:
                doc, ids = held[k]
                out.append((doc, start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence, offset))
            for k in set(held) - {p[0] for v in packer.rest.values() for p in v}:
                del held[k]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema=_ARROW)

        full: list = []
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for i, ids in encode_texts(batch.column("text"), tokenizer):
                held[key] = names[i], np.append(ids, end_id).astype("<u4")
                full += packer.add(key, len(ids) + 1)
                key, tokens = key + 1, tokens + len(ids) + 1
                if tokens >= BLOCK_TOKENS:
                    yield from rows(iter(full + list(packer.pack(False))))
                    full, tokens = [], 0
        yield from rows(iter(full + list(packer.pack(True))))
        held.clear()
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
