"""Finds passages that several documents share, with a sparse suffix array.

Only suffixes that start at a minimiser are kept: the run of words with the smallest hash of its
stretch. Copies of a stretch have the same one, so documents that share a passage keep a suffix at
the same place in it. The suffixes are sorted, neighbours that begin with the same run are
compared, and their match is extended to the left and to the right.

Neighbours say all about a run that stands in two places. Among many suffixes with the same run,
two may share more to the left without being neighbours. Windows of words that hold nothing but
such common runs are counted instead, and are shared if two documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.shared import new_folder, write_array
from loadlens.llm.sorted_tables import count_keys, count_sorted, gather_keys, look_up, merge_shards, store_repeated
from loadlens.llm.words import blocks, hash_words, window_hashes
from loadlens.sources.tables import read_table

MIN_WORDS = 50
# A stretch is WINDOW runs of RUN words, each one word after the other. It fits into MIN_WORDS words.
RUN = 16
WINDOW = 32
STRETCH = RUN + WINDOW - 1
# One shard of the run counts, and one of the windows' documents, per this many bytes of text.
SHARD_BYTES = 256 << 20
WINDOW_SHARD_BYTES = 64 << 20
# Every minimiser is compared up to this many words to its left, and MIN_WORDS words from its start on. The next
# ones are close enough to take over from there.
LEFT_WORDS = MIN_WORDS - RUN
SUFFIX = "run long, right binary, left binary, doc_id long, place int"
_FOUND = ["doc_id", "start_word", "end_word", "match_doc_id"]


def smallest_runs(words: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places where a stretch starts, the place of each stretch's smallest run, and the hash
    of the run at every place. `left` is the number of words from each place to its text's end."""
    hashes = window_hashes(words, RUN)
    low, at = hashes.copy(), np.arange(len(hashes))
    step = 1
    while step < WINDOW:
        near, far = slice(0, max(len(low) - step, 0)), slice(step, None)
        less = low[far] < low[near]
        low[near], at[near] = np.where(less, low[far], low[near]), np.where(less, at[far], at[near])
        step *= 2
    stretches = np.flatnonzero(left >= STRETCH)
    return stretches, at[stretches], hashes


def _words_left(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def contexts(words: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before each place, nearest first, and those from it on, as 32-bit hashes; 0 stands
    beyond the ends of the text."""
    small = np.append((words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
    text = np.searchsorted(bounds, at, side="right") - 1
    before, after = at[:, None] - 1 - np.arange(LEFT_WORDS), at[:, None] + np.arange(MIN_WORDS)
    before[before < bounds[text][:, None]] = len(words)
    after[after >= bounds[text + 1][:, None]] = len(words)
    return small[before], small[after]


def _agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two contexts share, row by row."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * 4), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def matches(suffixes: pa.Table, min_words: int) -> pa.RecordBatch:
    """What neighbours in the sorted order share, once for either of their documents."""
    run, doc, place = (suffixes[c].to_numpy() for c in ("run", "doc_id", "place"))
    own = np.flatnonzero((run[1:] == run[:-1]) & (doc[1:] != doc[:-1]))
    left, right = (np.frombuffer(b"".join(suffixes[c].to_pylist()), np.uint32).reshape(len(run), -1) for c in ("left", "right"))
    back, on = _agree(left[own], left[own + 1]), _agree(right[own], right[own + 1])
    long = back + on >= min_words
    own, back, on = own[long], back[long], on[long]
    at, other, back, on = np.append(own, own + 1), np.append(own + 1, own), np.tile(back, 2), np.tile(on, 2)
    return pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array((place[at] - back).astype(np.int32)),
                                       pa.array((place[at] + on).astype(np.int32)), pa.array(doc[other])], names=_FOUND)


def shared_passages(docs: DataFrame, text_bytes: int, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least `min_words` words (50 or more) that also stand in another document.

    Returns doc_id, start_word, end_word (exclusive) and match_doc_id, another document that
    shares words of the passage. Overlapping matches of one document are joined. Words are
    compared without the case of A-Z. Documents without doc_id take no part, null texts have
    no words, rows that repeat a doc_id count as the same document. Other columns are ignored;
    an empty table gives no rows.
    """
    folder = new_folder(docs.sparkSession, "passages")
    shards, window_shards = (max(1, -(-text_bytes // size)) for size in (SHARD_BYTES, WINDOW_SHARD_BYTES))
    known = docs.where("doc_id IS NOT NULL").select(F.col("text").cast("string"), F.col("doc_id").cast("long"))

    def runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, block in blocks(batch.column(0)):
            words, bounds = hash_words(block, lower=True)
            _, at, hashes = smallest_runs(words, _words_left(bounds))
            yield hashes[np.unique(at)]

    store_repeated(count_keys(known.select("text"), shards, runs), shards, folder, "runs")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes whose run stands in exactly one other place."""
        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            for start, block in blocks(batch.column("text")):
                words, bounds = hash_words(block, lower=True)
                _, at, hashes = smallest_runs(words, _words_left(bounds))
                at = np.unique(at)
                at = at[look_up(folder, "runs", shards, hashes[at])[1] == 2]
                text = np.searchsorted(bounds, at, side="right") - 1
                left, right = contexts(words, bounds, at)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), _binary(right), _binary(left), pa.array(names[start + text]),
                                                  pa.array((at - bounds[text]).astype(np.int32))], names=["run", "right", "left", "doc_id", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                yield matches(pa.Table.from_batches([batch] if last is None else [last, batch]), min_words)
                last = batch.slice(batch.num_rows - 1)

    in_order = known.mapInArrow(suffixes, SUFFIX).repartition("run").sortWithinPartitions("run", "right", "doc_id", "place")
    neighbours = in_order.mapInArrow(compare, "doc_id long, start_word int, end_word int, match_doc_id long")

    def windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Hash, row, doc_id and first word of the windows that hold only runs from more than two places."""
        names = batch.column("doc_id").to_numpy()
        for start, block in blocks(batch.column("text")):
            words, bounds = hash_words(block, lower=True)
            left = _words_left(bounds)
            stretches, at, hashes = smallest_runs(words, left)
            places, which = np.unique(at, return_inverse=True)
            rare = np.zeros(len(words) + 1, np.int64)
            rare[stretches + 1] = (look_up(folder, "runs", shards, hashes[places])[1] <= 2)[which]
            rare = np.cumsum(rare)
            first = np.flatnonzero(left >= min_words)
            first = first[rare[first + min_words - STRETCH + 1] == rare[first]]
            text = np.searchsorted(bounds, first, side="right") - 1
            yield window_hashes(words, min_words)[first], start + text, names[start + text], first - bounds[text]

    def holders(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The largest doc_id and, as its complement, the smallest one of each window."""
        for hashes, _, doc, _ in windows(batch):
            yield count_sorted(hashes, np.stack([doc, ~doc], axis=1), np.maximum)

    def store(shard: int, hashes: np.ndarray, docs_: np.ndarray) -> dict:
        docs_[:, 1] = ~docs_[:, 1]
        shared = docs_[:, 0] != docs_[:, 1]
        write_array(folder, f"windows-{shard}-keys.npy", hashes[shared])
        write_array(folder, f"windows-{shard}-counts.npy", docs_[shared])
        return {"n": int(shared.sum())}

    merge_shards(gather_keys(known, window_shards, holders, np.maximum), window_shards, store, "n long", np.maximum).count()

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, row, doc, place in windows(batch):
                ids, docs_ = look_up(folder, "windows", window_shards, hashes)
                shared = ids >= 0
                if not shared.any():
                    continue
                row, doc, place, docs_ = row[shared], doc[shared], place[shared], docs_[shared]
                other = np.where(docs_[:, 0] == doc, docs_[:, 1], docs_[:, 0])
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (place[1:] > place[:-1] + min_words)))
                last = np.append(first[1:], len(row)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[first]), pa.array(place[first].astype(np.int32)),
                     pa.array((place[last] + min_words).astype(np.int32)), pa.array(np.minimum.reduceat(other, first))],
                    names=_FOUND)

    found = neighbours.union(known.mapInArrow(passages, "doc_id long, start_word int, end_word int, match_doc_id long"))
    by_start = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = found.withColumn("new", F.when(F.col("start_word") <= reached, 0).otherwise(1)).withColumn(
        "island", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc_id", "island").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("match_doc_id").alias("match_doc_id")).drop("island")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that documents of a data folder share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return shared_passages(docs, size)
