"""Ranks documents for a set of search items by the terms that they share.

A score depends only on a document's counts of the items' terms and on its length level.
Documents are therefore reduced to bags over the items' vocabulary, documents with the same
bag and level form one class, each class is scored once, and only classes that reach an
item's best ones are opened again, members in order of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.shared import new_folder, open_array, release_memory, stage, write_array
from loadlens.llm.sorted_tables import count_keys, gather_keys, merge_shards, narrow
from loadlens.llm.words import blocks, hash_spans, ragged_take, text_bytes, word_spans
from loadlens.sources.tables import read_table

TOP = 10
# A document's level grows from LEVEL_BASE by LEVEL_SLOPE for every average length that it has.
LEVEL_BASE, LEVEL_SLOPE = 10, 90
# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
# Classes are scored together until they hold this many term counts.
BLOCK_COUNTS = 4_000_000
_BAG = np.dtype([("term", "<u4"), ("times", "<u4")])


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of all texts, A-Z in lower case, and each text's offset in them."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets, SEPARATORS)
    return hash_spans(data, starts, ends, lower=True), bounds


@lru_cache(maxsize=4)
def _vocabulary(folder: str) -> np.ndarray:
    try:
        return np.asarray(open_array(folder, "vocabulary.npy"))
    except FileNotFoundError:  # no item has a term
        return np.empty(0, np.uint64)


def known_terms(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and their places in it."""
    if not len(vocabulary):
        return np.zeros(len(hashes), bool), np.empty(0, np.int64)
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    known = vocabulary[at] == hashes
    return known, at[known]


def bags(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The number of terms of every text, and its bag: how often it holds each known term."""
    for _, block in blocks(texts):
        hashes, bounds = term_hashes(block)
        known, terms = known_terms(hashes, vocabulary)
        text = np.repeat(np.arange(len(block)), np.diff(bounds))[known]
        cells, times = np.unique(text * (len(vocabulary) + 1) + terms, return_counts=True)
        found = np.empty(len(cells), _BAG)
        found["term"], found["times"] = cells % (len(vocabulary) + 1), times
        cuts = np.searchsorted(cells, np.arange(len(block) + 1) * (len(vocabulary) + 1))
        for k, n in enumerate(np.diff(bounds)):
            yield int(n), found[cuts[k] : cuts[k + 1]]


class ClassBlock:
    """Classes with their postings by term, ready to be scored for one item after the other."""

    def __init__(self, keys: list, levels: np.ndarray, members: list[np.ndarray], weights: np.ndarray):
        self.keys, self.levels = np.array(keys, np.int64), levels
        counts = np.concatenate(members)
        owner = np.repeat(np.arange(len(members)), [len(b) for b in members])
        times = counts["times"].astype(np.int64)
        order = np.argsort(counts["term"], kind="stable")
        self.gain = (weights[counts["term"]] * ((1_000_000_000 * times) // (1000 * times + 8 * levels[owner])))[order]
        self.owner = owner[order]
        self.starts = np.searchsorted(counts["term"][order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best classes for an item, ties to the smallest first member."""
        at = ragged_take(self.starts[terms], self.starts[terms + 1] - self.starts[terms])
        scores = np.zeros(len(self.keys), np.int64)
        np.add.at(scores, self.owner[at], self.gain[at])
        found = np.flatnonzero(scores)
        if len(found) > top:
            found = found[scores[found] >= np.partition(scores[found], len(found) - top)[len(found) - top]]
        found = found[np.lexsort((self.keys[found], -scores[found]))][:top]
        return found, scores[found]


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best documents for every item: item_id, rank (from 1), doc_id and score.

    `docs` needs doc_id and text, `items` item_id and text; other columns are ignored. A term's
    weight falls with the number of documents that hold it; its score grows with its count in
    the document and falls with the document's length. Scores are whole numbers above 0; equal
    ones rank by doc_id. Null and empty texts have no terms: such items find nothing and such
    documents count for nothing, as do rows without an id. Repeated documents are ranked once
    each; item rows that repeat an id are one item with the terms of all. Empty tables give no
    rows. The items' terms must fit in a task's memory, the documents need not.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "lexical-search")
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))

    def store_vocabulary(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        write_array(folder, "vocabulary.npy", keys)
        return {"n": len(keys)}

    item_terms = count_keys(asked.select("text"), 1, lambda b: (term_hashes(t)[0] for _, t in blocks(b.column(0))))
    n_terms = merge_shards(item_terms, 1, store_vocabulary, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(bags(batch.column("text"), _vocabulary(folder)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([b.tobytes() for _, b in found], pa.binary())], names=["doc_id", "n_terms", "bag"])
        release_memory()

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = stage(known.mapInArrow(count, "doc_id long, n_terms long, bag binary"), "term-bags").where("n_terms > 0")
    total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("terms")).first()
    n_docs, all_terms = total["documents"], total["terms"]
    level = F.expr(f"{LEVEL_BASE} + ({LEVEL_SLOPE} * n_terms * {n_docs}L) div {all_terms}L")
    levelled = counted.where("octet_length(bag) > 0").select("doc_id", "bag", level.alias("level"), F.xxhash64("bag", level).alias("hash"))
    # Rows meet by hash; equal bags and levels confirm that they are one class.
    classes = stage(levelled.groupBy("hash", "level", "bag").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")), "bag-classes")

    def holders(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        members = [np.frombuffer(b, _BAG)["term"] for b in batch.column("bag").to_pylist()]
        if members:
            yield np.concatenate(members).astype(np.uint64), np.repeat(batch.column("members").to_numpy(), [len(m) for m in members])

    def store_weights(shard: int, terms: np.ndarray, documents: np.ndarray) -> dict:
        weights = np.zeros(n_terms, np.int64)
        weights[terms.astype(np.int64)] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in documents.tolist()]
        write_array(folder, "weights.npy", narrow(weights))
        return {"n": len(terms)}

    if not merge_shards(gather_keys(classes.select("bag", "members"), 1, holders), 1, store_weights, "n long").count():
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    def store_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty((0, 2), np.int64)]
        for batch in batches:
            for start, block in blocks(batch.column("text")):
                hashes, bounds = term_hashes(block)
                ids = batch.column("item_id").to_numpy()[start : start + len(block)]
                pairs = np.stack([np.repeat(ids, np.diff(bounds)), known_terms(hashes, _vocabulary(folder))[1]], axis=1)
                found.append(np.unique(pairs, axis=0))
        write_array(folder, "items.npy", np.unique(np.concatenate(found), axis=0))
        yield pa.RecordBatch.from_pydict({"n": pa.array([len(found)], pa.int64())})

    asked.coalesce(1).mapInArrow(store_items, "n long").count()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = np.asarray(open_array(folder, "weights.npy")).astype(np.int64), open_array(folder, "items.npy")
        ids, first = np.unique(pairs[:, 0], return_index=True)
        terms = np.split(np.asarray(pairs[:, 1]), first[1:])
        columns: list[list] = [[], [], [], []]
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, hashes, levels, members = (list(c) for c in columns)
            for c in columns:
                c.clear()
            block = ClassBlock(keys, np.array(levels, np.int64), members, weights)
            for item, own in zip(ids.tolist(), terms):
                at, scores = block.best(own, top)
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), item)), pa.array(np.array(hashes)[at]), pa.array(block.levels[at]),
                                                      pa.array(block.keys[at]), pa.array(scores)], names=["item_id", "hash", "level", "first_id", "score"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("first_id", "hash", "level"))):
                for column, value in zip(columns, row):
                    column.append(value)
            columns[3] += [np.frombuffer(b, _BAG) for b in batch.column("bag").to_pylist()]
            held += sum(map(len, columns[3][-batch.num_rows :])) if batch.num_rows else 0
            if held >= BLOCK_COUNTS:
                yield from flush()
                held = 0
        if held:
            yield from flush()
        release_memory()

    scored = classes.mapInArrow(score, "item_id long, hash long, level long, first_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_id")
    # A document among the best belongs to a class among the best: each class before its own has a member before it.
    winners = stage(scored.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= top).drop("place"), "best-classes")
    one = ["hash", "level", "first_id"]
    opened = winners.select(*one).distinct().join(classes.select(*one, "bag"), one)
    members = levelled.join(opened, ["hash", "level", "bag"]).withColumn(
        "place", F.row_number().over(Window.partitionBy(*one).orderBy("doc_id"))).where(F.col("place") <= top)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (winners.join(members.select(*one, "doc_id"), one).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of a data folder for every item of its benchmark."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
