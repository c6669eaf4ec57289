"""An interpolated modified Kneser-Ney bigram model that scores whole texts.

Spark counts the words and then the word pairs of all training texts. Both are kept as
sorted arrays of 64-bit hashes in shared files, which workers map into memory: a word's place
in the sorted vocabulary is its id, and two ids make one reversible 64-bit pair hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.shared import new_folder, open_array, stage, write_array
from loadlens.llm.sorted_tables import (PART_SCHEMA, PARTS, count_keys, count_sorted, look_up, merge_shards, narrow, pack,
                                        pack_sorted, unpack)
from loadlens.llm.words import blocks, hash_words
from loadlens.sources.tables import read_table

HELD_OUT_FOLDS = 7
HELD_OUT_FOLD = 2
# One shard of counts per this many bytes of text, so that a shard's arrays fit in a task.
SHARD_BYTES = 32 << 20
# The hash that stands for the boundary between texts.
BOUNDARY = np.uint64(0)
_PAIR, _UNPAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(HELD_OUT_FOLDS)) == HELD_OUT_FOLD


def words_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All lower-cased word hashes with a boundary after each text, and the offsets of texts."""
    words, bounds = hash_words(texts, lower=True)
    words[words == BOUNDARY] = np.uint64(1)
    return np.insert(words, bounds[1:], BOUNDARY), bounds + np.arange(len(bounds))


def pair_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hash of (previous word, word) for every word; before a text's first word stands the boundary's id 0."""
    previous = np.append(0, ids[:-1])
    previous[bounds[:-1]] = 0
    return ((previous.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)) * _PAIR


class Model:
    """Where the trained tables lie, and the few numbers that scoring needs.

    `words` counts words (the boundary's count is the number of texts), `pairs` counts word
    pairs, `followers` holds for each word how many words it follows, and how many follow it
    once, twice and more often. `spared` is what the word discounts take off in all.
    """

    def __init__(self, folder: str, shards: int, tokens: int, vocabulary: int, pair_types: int,
                 pair_discounts: np.ndarray, word_discounts: np.ndarray, spared: float):
        self.folder, self.shards, self.tokens, self.vocabulary, self.pair_types = folder, shards, tokens, vocabulary, pair_types
        self.pair_discounts, self.word_discounts, self.spared = pair_discounts, word_discounts, spared


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from the number of
    types with each count. Where a number is missing, half of the smallest count is taken."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 0.5, 0.5])
    y = ones / (ones + 2 * twos)
    found = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def _types_with(counts: np.ndarray) -> dict[str, int]:
    return {f"n{k}": int((counts == k).sum()) for k in (1, 2, 3, 4)}


_STATS = "keys long, total long, n1 long, n2 long, n3 long, n4 long"


def _totals(stats: DataFrame) -> dict[str, int]:
    row = stats.groupBy().sum().first()
    return {name[4:-1]: value or 0 for name, value in row.asDict().items()}


def train(texts: DataFrame, text_bytes: int) -> Model:
    """Counts all rows of `texts` (one string column) and stores the model's tables.

    Null texts are empty. A vocabulary of 2^32 words or more does not fit the pair hash and
    is refused.
    """
    spark = texts.sparkSession
    folder = new_folder(spark, "language-model")
    shards = max(1, -(-text_bytes // SHARD_BYTES))

    def store(name: str) -> Callable[[int, np.ndarray, np.ndarray], dict]:
        def write(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
            write_array(folder, f"{name}-{shard}-keys.npy", keys)
            write_array(folder, f"{name}-{shard}-counts.npy", narrow(counts))
            return {"keys": len(keys), "total": int(counts.sum()), **_types_with(counts)}

        return write

    words = _totals(merge_shards(count_keys(texts, shards, lambda b: (words_and_ends(t)[0] for _, t in blocks(b.column(0)))), shards, store("words"), _STATS))
    if words["keys"] >= 1 << 32:
        raise ValueError(f"a vocabulary of {words['keys']} words is too large")

    def pairs_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, block in blocks(batch.column(0)):
            hashes, bounds = words_and_ends(block)
            yield pair_keys(_lookup(folder, shards, hashes)[0], bounds)

    def store_pairs(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        stats = store("pairs")(shard, keys, counts)
        ids = keys * _UNPAIR
        before, after = (ids >> np.uint64(32)).astype(np.int64), (ids & np.uint64(0xFFFFFFFF)).astype(np.int64)
        columns = np.zeros((2 * len(keys), 4), np.int8)
        columns[np.arange(len(keys)), np.minimum(counts, 3)] = 1
        columns[len(keys):, 0] = 1
        own, sums = count_sorted(np.concatenate([before, after]).astype(np.uint64), columns.astype(np.int64))
        return {**stats, "own": pack(own.astype(np.uint32)), "sums": pack(narrow(sums))}

    counted = stage(merge_shards(count_keys(texts, shards, pairs_of), shards, store_pairs, f"{_STATS}, own binary, sums binary"), "pair-counts")
    pairs = _totals(counted.drop("own", "sums"))
    width = -(-max(words["keys"], 1) // shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, sums in zip(*(c.to_pylist() for c in batch.columns)):
                own, sums = unpack(own), unpack(sums)
                cuts = np.searchsorted(own, np.arange(shards + 1) * width)
                for k in range(shards):
                    if cuts[k + 1] > cuts[k]:
                        part = slice(cuts[k], cuts[k + 1])
                        yield pa.RecordBatch.from_pylist([{"shard": k, "keys": pack_sorted(own[part].astype(np.uint64)), "counts": pack(sums[part])}], schema=PART_SCHEMA)

    def store_followers(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        table = np.zeros((width, 4), np.uint32)
        table[keys.astype(np.int64) - shard * width] = counts
        write_array(folder, f"followers-{shard}.npy", table)
        return {"keys": len(keys), "total": int(counts[:, 0].sum()), **_types_with(counts[:, 0])}

    followers = _totals(merge_shards(counted.select("own", "sums").mapInArrow(cut, PARTS), shards, store_followers, _STATS))
    pair_discounts, word_discounts = (discounts(*(x[f"n{k}"] for k in (1, 2, 3, 4))) for x in (pairs, followers))
    types = np.array([0, followers["n1"], followers["n2"], followers["keys"] - followers["n1"] - followers["n2"]])
    return Model(folder, shards, words["total"], words["keys"], pairs["keys"], pair_discounts, word_discounts,
                 float(types @ word_discounts))


def _lookup(folder: str, shards: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of words in any order; the boundary, whose hash is the smallest, has id 0."""
    codes, distinct = pd.factorize(hashes)
    ids, counts = look_up(folder, "words", shards, distinct)
    return ids[codes], counts[codes]


@lru_cache(maxsize=3)
def _followers(folder: str, shards: int) -> list:
    out = []
    for k in range(shards):
        try:
            out.append(open_array(folder, f"followers-{k}.npy"))
        except FileNotFoundError:  # no word has an id in this range
            out.append(np.zeros((1, 4), np.uint32))
    return out


def follower_counts(model: Model, ids: np.ndarray) -> np.ndarray:
    """The row of `followers` for every word id; zeros for unknown words (-1)."""
    codes, distinct = pd.factorize(ids)
    found, width = np.zeros((len(distinct), 4)), -(-max(model.vocabulary, 1) // model.shards)
    shard = np.where(distinct >= 0, distinct // width, -1)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(model.shards + 1))
    for k, table in enumerate(_followers(model.folder, model.shards)):
        own = order[cuts[k] : cuts[k + 1]]
        if len(own):
            found[own] = table[distinct[own] - k * width]
    return found[codes]


def token_scores(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word and text end: its count in training, its log10 probability after the word
    before it, and the offsets of texts.

    The pair's discounted relative frequency is interpolated with the share of all pair types
    that end in the word, and that with an even share for every word, one unknown included.
    """
    hashes, bounds = words_and_ends(texts)
    ids, counts = _lookup(model.folder, model.shards, hashes)
    own = follower_counts(model, ids)
    previous = np.append(0, ids[:-1])
    previous[bounds[:-1]] = 0
    keys = pair_keys(np.maximum(ids, 0), bounds)
    codes, distinct = pd.factorize(keys)
    pair_counts = look_up(model.folder, "pairs", model.shards, distinct)[1]
    pair_counts = np.where((ids >= 0) & (previous >= 0), pair_counts[codes], 0)
    boundary_counts = _lookup(model.folder, model.shards, np.array([BOUNDARY]))[1][0]
    # A word's own count is how often something follows it; the boundary opens one text for each that it ends.
    context = np.append(boundary_counts, counts[:-1])
    context[bounds[:-1]] = boundary_counts
    before = np.concatenate([follower_counts(model, np.array([0])), own[:-1]])
    before[bounds[:-1]] = before[0]

    types = max(model.pair_types, 1)
    taken = model.word_discounts[np.minimum(own[:, 0], 3).astype(int)]
    spared = model.spared / types if model.pair_types else 1.0
    word = np.maximum(own[:, 0] - taken, 0) / types + spared / (model.vocabulary + 1)
    discounted = np.maximum(pair_counts - model.pair_discounts[np.minimum(pair_counts, 3)], 0)
    freed = before[:, 1:] @ model.pair_discounts[1:]
    known = context > 0
    context = np.maximum(context, 1)
    probability = np.where(known, discounted / context + freed / context * word, word)
    return counts, np.log10(probability), bounds


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of `docs` with the scores of their whole texts.

    Adds `n_tokens` (words and the text's end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (log10 probability of the words one by one, with one added to
    each count) and `score` (log10 probability under the model), replacing columns of these
    names. The perplexity is 10 ^ (-score / n_tokens). A null or empty text is its end alone.
    """
    added = {"n_tokens": "0L", "n_known": "0L", "train_tokens": "0L", "base_score": "0D", "score": "0D"}
    source = docs.drop(*added).withColumn("text", F.col("text").cast("string"))
    schema = source.selectExpr("*", *(f"{v} AS {k}" for k, v in added.items())).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column("text")):
                counts, scores, bounds = token_scores(model, block)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (counts > 0, base, scores)]
                new = [np.diff(bounds), sums[0].astype(np.int64), np.full(len(block), model.tokens), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(block)).columns, *map(pa.array, new)],
                                                 names=[*batch.schema.names, *added])

    return source.mapInArrow(score, schema)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document of a data folder with a model of the documents not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    texts = docs.where("NOT coalesce(held_out, false)").select(F.col("text").cast("string"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return score_texts(docs, train(texts, size)).drop("text")
