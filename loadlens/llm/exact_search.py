"""Exact inner-product search with an impact-ordered index, processed score at a time.

Vectors are dealt into blocks, and every block's index is built once and stored in a shared file:
for each component, the vectors are grouped into posting segments by quantised value. A query
processes segments by descending contribution, which rules vectors out. It stops when scoring the
vectors that can still be among the best reads less than going on would, and scores those exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.shared import new_folder, read_bytes, write_bytes
from loadlens.sources.tables import read_table

SCALE = 256
TOP = 5
QUERY_EVERY = 50
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 256
# A task takes at most this many pairs of a block and a group of queries, one after another.
TASK_PAIRS = 64
# Values that share all but this many low bits share a posting segment.
SEGMENT_BITS = 4
# Shares of the largest gain down to which each round processes segments.
ROUNDS = (0.6, 0.4, 0.25, 0.1, 0.0)
# So many leading vectors are scored after each round, to learn what the best ones reach at least.
LEADERS = 32
# Bounds are sums of doubles, which are exact below this; vectors with larger scores are all scored.
EXACT = 2**52


class ImpactIndex:
    """Posting segments of one block of integer vectors; short vectors are filled with 0."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        members, components, starts, levels = [], [], [], []
        for d in range(vectors.shape[1]):
            level = vectors[:, d] >> SEGMENT_BITS
            order = np.argsort(level, kind="stable").astype(np.min_scalar_type(len(ids)))
            first = np.flatnonzero(np.append(True, np.diff(level[order]) != 0))
            members.append(order)
            components += [d] * len(first)
            starts.append(first + d * len(ids))
            levels.append(level[order][first])
        self.members, self.component, self.low = np.concatenate(members), np.array(components), np.concatenate(levels) << SEGMENT_BITS
        self.high = self.low + (1 << SEGMENT_BITS) - 1
        self.first = np.flatnonzero(np.append(True, np.diff(self.component) != 0))
        self.starts = np.append(np.concatenate(starts), len(self.members))
        self.sizes = np.diff(self.starts)
        self.largest = np.abs(np.array([self.low.min(), self.high.max()], float)).max()

    def possible(self, query: np.ndarray, own: np.ndarray, top: int) -> np.ndarray:
        """Vectors that can be among the best `top`, without those in the mask `own`.

        A segment's gain is what it can add over the component's worst segment. After a round, a
        component not yet seen for a vector adds no more than its best segment still to come. That
        bounds every score from above, and a vector whose bound is below what `top` others reach is out.
        A round that couldn't even rule out a vector in none of its segments is skipped.
        """
        left = np.flatnonzero(~own)
        if len(left) <= top or np.abs(query.astype(float)).sum() * self.largest >= EXACT:
            return left
        weight = query[self.component]
        most = np.maximum(weight * self.low, weight * self.high)
        segments = np.diff(np.append(self.first, len(most)))
        gain = most - np.repeat(np.minimum.reduceat(most, self.first), segments)
        reached = -np.inf
        for share in ROUNDS:
            now = gain > share * gain.max()
            to_come = np.maximum.reduceat(np.where(now, np.iinfo(most.dtype).min, most), self.first)
            if to_come.sum() >= reached > -np.inf:
                continue
            if len(left) * len(self.first) <= self.sizes[now].sum():
                break  # scoring what is left reads fewer values than this round
            bound = np.full(len(own), float(to_come.sum()))
            if now.any():
                ends = self.starts[np.flatnonzero(np.diff(now, prepend=False, append=False))]
                at = np.concatenate([self.members[a:b] for a, b in zip(ends[::2], ends[1::2])])
                more = (most - np.repeat(to_come, segments))[now].astype(float)
                bound += np.bincount(at, np.repeat(more, self.sizes[now]), len(bound))
            bound = bound[left]
            n = min(len(left), max(top, LEADERS))
            leaders = left[np.argpartition(bound, -n)[-n:]]
            reached = max(reached, np.partition(self.vectors[leaders] @ query, -top)[-top])
            left = left[bound >= reached]
        return left

    def search(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the best vectors, ties to the smaller id."""
        left = self.possible(query, self.ids == query_id, top)
        scores = self.vectors[left] @ query
        if len(left) > top:
            enough = scores >= np.partition(scores, len(left) - top)[len(left) - top]
            left, scores = left[enough], scores[enough]
        order = np.lexsort((self.ids[left], -scores))[:top]
        return self.ids[left[order]], scores[order]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector, short ones filled with 0, in the smallest type that holds all values."""
    rows = vectors.to_numpy()
    out = np.zeros((len(rows), max(1, max(map(len, rows)))), np.int64)
    for row, values in enumerate(rows):
        out[row, : len(values)] = values
    for smaller in (np.int16, np.int32):
        if (out.astype(smaller) == out).all():
            return out.astype(smaller)
    return out


@lru_cache(maxsize=2)
def _stored(folder: str, name: str):
    """What a task stored under the name; None if no row was dealt there."""
    try:
        return pickle.loads(read_bytes(folder, name))
    except FileNotFoundError:
        return None


def search(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The best vectors for every query row of `vectors` (vec_id, embedding), itself left out.

    Components are scaled to floor(256 * x); the score is the integer inner product. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. Vectors that are
    null or hold null or non-finite components take no part, nor do rows without an id; a
    repeated row is searched once each and never finds its own id. Where lengths differ,
    missing components are 0. An empty table gives no rows.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("v"), is_query.alias("q"))
    counts = whole.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    n_blocks, n_groups = -(-counts["n"] // BLOCK_VECTORS) or 1, -(-counts["q"] // BLOCK_QUERIES) or 1

    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "vector-index")

    def store(rows: DataFrame, n: int, kind: str, make) -> None:
        """Deals the rows into n parts and stores what `make` builds of each, in one file that a repeated task replaces."""

        def build(part: pa.Table) -> pa.Table:
            write_bytes(folder, f"{kind}-{part['part'][0]}", pickle.dumps(make(part["vec_id"].to_numpy(), _matrix(part["v"]))))
            return pa.table({"n": [len(part)]})

        dealt = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("part")
        rows.select("vec_id", "v", dealt).groupBy("part").applyInArrow(build, "n long").count()

    store(whole, n_blocks, "block", ImpactIndex)
    store(whole.where("q"), n_groups, "queries", lambda ids, queries: (ids, queries))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (p for batch in batches for p in batch.column(0).to_pylist()):
            index, asked = _stored(folder, f"block-{pair // n_groups}"), _stored(folder, f"queries-{pair % n_groups}")
            if index is None or asked is None:
                continue
            queries = np.zeros((len(asked[0]), index.vectors.shape[1]), np.int64)
            shared = min(queries.shape[1], asked[1].shape[1])
            queries[:, :shared] = asked[1][:, :shared]
            found = [index.search(query_id, query, top) for query_id, query in zip(asked[0], queries)]
            ids, scores = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            query_ids = np.repeat(asked[0], [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query_ids, ids, scores)], names=["query_id", "vec_id", "score"])

    pairs = n_blocks * n_groups
    tasks = min(pairs, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pairs // TASK_PAIRS)))
    found = spark.range(0, pairs, 1, tasks).mapInArrow(find, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of a data folder among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, F.pmod(F.col("vec_id"), F.lit(QUERY_EVERY)) == 0)
