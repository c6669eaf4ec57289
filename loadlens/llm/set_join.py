"""Joins documents whose word shingles overlap, exactly, and groups them by their links.

The universe of shingles is hashed into segments, whose number depends on the size band of a
set. Two similar sets differ in so few shingles that many segments must agree. A segment's
signature is the sum of its shingles' hashes; some segments also store the signatures of all
one-deletion neighbours, where the cost model finds that this saves more false matches than
it adds signatures. Only documents with enough repeated signatures can have a partner. These
few are linked by their rarest signatures and meet in clusters, where a prefix index finds the
pairs that are then verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.components import connected_components
from loadlens.llm.shared import new_folder, passing_folders, stage, write_array
from loadlens.llm.sorted_tables import count_keys, gather_keys, look_up, merge_shards, narrow, pack_sorted, store_repeated, store_values, unpack_sorted
from loadlens.llm.words import blocks, hash_words, mix, ngram_hashes, ragged_take
from loadlens.sources.tables import read_table

WORDS = 3
PERCENT = 90
BAND_GROWTH = 1.25
# One shard of the document tables per this many documents, and several of the signature counts.
SHARD_DOCUMENTS = 1 << 14
SIGNATURE_SHARDS = 4
# Signatures keep this many bits more than it takes to number the documents: some for a document's many
# signatures, the others so that few differing ones are equal.
SPARE_BITS = 20
# Documents are compared by the upper 48 bits of their shingles' hashes.
SHINGLE_MASK = ~np.uint64(0xFFFF)
# Clusters with more documents are compared part by part.
CLUSTER_PART = 8000


def band_starts(largest: int) -> np.ndarray:
    """The smallest set size of each band, up to one above the largest size."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return np.array(starts)


def significant(keys: np.ndarray, documents: int) -> np.ndarray:
    """Keys without the low bytes that are not needed to tell the signatures of this many documents apart."""
    needed = 8 * -(-(max(documents, 1).bit_length() + SPARE_BITS) // 8)
    return keys >> np.uint64(64 - needed) << np.uint64(64 - needed) if needed < 64 else keys


@lru_cache(maxsize=4096)
def allocate(smallest: int, largest: int, percent: int, documents: int) -> tuple[int, int, int]:
    """(segments, segments with deletions, least number of agreeing segments) of a size band.

    Two sets that are similar enough differ in at most `differ` shingles. Each difference
    spoils one plain segment; a segment with deletions takes two. The cost of a choice is its
    signatures per document plus the documents that agree by chance.
    """
    differ = 2 * largest * (100 - percent) // (100 + percent)
    if not differ:
        return 1, 0, 1
    best = None
    for agree in {2, 2 + differ // 4, 2 + differ // 2}:
        for with_deletions in {0, (differ + agree) // 4, (differ + agree) // 2}:
            # Spoiling the plain segments first is the worst case.
            plain = differ + agree - 2 * with_deletions
            plain = max(plain, 0)
            segments = plain + with_deletions
            agreeing = plain - differ + with_deletions if differ <= plain else with_deletions - (differ - plain) // 2
            if agreeing < 1:
                continue
            fill = smallest / segments
            # Each further segment that must agree halves the documents that do by chance; empty ones do not
            # count, and those with deletions agree when both have next to nothing in them.
            chance = 0.5 ** (agreeing - plain * math.exp(-fill)) + with_deletions * ((1 + fill) * math.exp(-fill)) ** 2
            cost = plain + with_deletions * (1 + fill) + documents * chance
            if best is None or cost < best[0]:
                best = cost, segments, with_deletions, agreeing
    return best[1:]


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order of their hashes, and the offsets of texts."""
    hashes, text = ngram_hashes(*hash_words(texts, lower=True), n)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[first], np.searchsorted(text[first], np.arange(len(texts) + 1))


def signatures(sets: np.ndarray, bounds: np.ndarray, percent: int, documents: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(set, least repeated signatures, signatures) for every set and band it can match in.

    A set belongs to the band of its size and also signs for the bands of larger sets that can
    be similar to it. Plain segments without shingles say nothing and are left out, if enough
    others remain that must agree.
    """
    sizes = np.diff(bounds)
    starts = band_starts(int(sizes.max(initial=0)) * 100 // percent + 1)
    for band in range(len(starts) - 1):
        low, high = int(starts[band]), int(starts[band + 1]) - 1
        own = np.flatnonzero((sizes > 0) & (sizes <= high) & (sizes * 100 // percent >= low))
        if not len(own):
            continue
        segments, with_deletions, agreeing = allocate(low, high, percent, documents)
        at = ragged_take(bounds[own], sizes[own])
        values = mix(sets[at] + np.uint64(band + 1))
        segment = (sets[at] % np.uint64(segments)).astype(np.int64)
        cell = np.repeat(np.arange(len(own)) * segments, sizes[own]) + segment
        sums = np.zeros(len(own) * segments, np.uint64)
        np.add.at(sums, cell, values)
        filled = np.bincount(cell, minlength=len(sums)).reshape(-1, segments)
        salts = mix(np.arange(segments, dtype=np.uint64) + np.uint64((band + 1) << 32))
        keys = mix(sums.reshape(-1, segments) + salts)
        poor = filled < 1
        poor[:, :with_deletions] = False
        left = agreeing - poor.sum(axis=1)
        poor[left < 1] = False
        deleted = np.flatnonzero(segment < with_deletions)
        shorter = mix(sums[cell[deleted]] - values[deleted] + salts[segment[deleted]])
        cuts = np.searchsorted(cell[np.sort(deleted)] // segments if len(deleted) else deleted, np.arange(len(own) + 1))
        for k, index in enumerate(own):
            yield int(index), max(1, int(left[k])), np.append(keys[k][~poor[k]], shorter[cuts[k] : cuts[k + 1]])


def link_sets(sets: list[np.ndarray], ids: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that each set is linked to, directly or through others.

    Shingles are ranked from rare to common. Similar sets share one of their first shingles,
    so each set is compared only with those that do and are not yet linked to it.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    codes, distinct = pd.factorize(np.concatenate(sets))
    counts = np.bincount(codes)
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((distinct, counts))] = np.arange(len(distinct))
    shared = counts[np.argsort(rank)] > 1
    ranked = rank[codes]
    group = np.arange(len(sets))
    postings: dict[int, list[int]] = {}
    marked = np.zeros(len(distinct), bool)
    for a in np.argsort(sizes, kind="stable"):
        own = np.sort(ranked[ends[a] - sizes[a] : ends[a]])
        first = own[: len(own) - -(-len(own) * percent // 100) + 1]
        first = first[shared[first]]
        near = [b for r in first.tolist() for b in postings.setdefault(r, [])]
        if near:
            near = np.unique(near)
            near = near[(group[near] != group[a]) & (sizes[near] * 100 >= sizes[a] * percent)]
        if len(near):
            marked[own] = True
            both = np.add.reduceat(marked[ranked[ragged_take(ends[near] - sizes[near], sizes[near])]],
                                   np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            marked[own] = False
            linked = near[100 * both >= percent * (sizes[near] + sizes[a] - both)]
            if len(linked):
                group[np.isin(group, group[linked])] = group[a]
        for r in first.tolist():
            postings[r].append(int(a))
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    A document's set holds its distinct shingles of `words` words, A-Z in lower case; a shorter
    text is one shingle, and one without words (or null) has none and no link. Documents are
    linked when 100 * intersection >= `percent` * union; component_id is the smallest doc_id
    that links lead to, the document's own included. A row without doc_id takes no part and
    has a null component; rows that repeat a doc_id are compared by their own texts.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "set-join")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column("text")):
                sets, bounds = shingle_sets(block, words)
                sums = [np.append(0, np.cumsum(mix(sets + np.uint64(seed)), dtype=np.uint64)).astype(np.uint64) for seed in (1, 2)]
                prints = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(block)), pa.array(np.diff(bounds)), *prints],
                                                 names=["doc_id", "n_shingles", "first", "second"])

    described = stage(texts.mapInArrow(describe, "doc_id long, n_shingles long, first long, second long"), "shingle-sets")
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = filled.groupBy("first", "second").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"))
    same = stage(same, "set-copies")
    documents = same.count()
    shards = max(1, -(-documents // SHARD_DOCUMENTS))
    key_shards = shards * SIGNATURE_SHARDS
    store_values(same.select(F.col("copy_of"), F.lit(1).cast("long")).distinct(), shards, folder, "originals")

    known = texts.where("doc_id IS NOT NULL")

    def sign(batch: pa.RecordBatch) -> Iterator[list[tuple[int, int, np.ndarray]]]:
        """(doc_id, least repeated signatures, signatures) of the originals in a batch, block by block."""
        names = batch.column("doc_id").to_numpy()
        original = look_up(folder, "originals", shards, mix(names.view(np.uint64)))[1] > 0
        for start, block in blocks(batch.column("text")):
            own = np.flatnonzero(original[start : start + len(block)])
            signed = [(int(names[start + own[row]]), least, significant(keys, documents))
                      for row, least, keys in signatures(*shingle_sets(block.take(pa.array(own)), words), percent, documents)]
            if signed:
                yield signed

    def all_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for signed in sign(batch):
            yield np.concatenate([keys for _, _, keys in signed])

    # Texts are signed twice, which costs less than keeping all signatures.
    store_repeated(count_keys(known, key_shards, all_keys), key_shards, folder, "signatures")

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signed in chain.from_iterable(map(sign, batches)):
            sizes = np.array([len(keys) for _, _, keys in signed])
            keys = np.concatenate([keys for _, _, keys in signed])
            times = look_up(folder, "signatures", key_shards, keys)[1]
            again = np.flatnonzero(times)
            row = np.repeat(np.arange(len(signed)), sizes)[again]
            order = np.lexsort((keys[again], times[again], row))
            again, row = again[order], row[order]
            # Two documents that share at least `least` signatures still share one when each leaves out its `least` - 1 commonest.
            own = np.bincount(row, minlength=len(signed))
            place = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
            kept = place <= (own - np.array([least for _, least, _ in signed]))[row]
            again, row = again[kept], row[kept]
            yield pa.RecordBatch.from_arrays([pa.array(keys[again].view(np.int64)), pa.array(np.array([r[0] for r in signed])[row])],
                                             names=["key", "doc_id"])

    shared = stage(known.mapInArrow(repeated, "key long, doc_id long"), "shared-signatures")

    def holders(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield batch.column("key").to_numpy().view(np.uint64), batch.column("doc_id").to_numpy()

    def store_centres(shard: int, keys: np.ndarray, least: np.ndarray) -> dict:
        write_array(folder, f"centres-{shard}-keys.npy", keys)
        write_array(folder, f"centres-{shard}-counts.npy", narrow(least))
        return {"n": len(keys)}

    merge_shards(gather_keys(shared, key_shards, holders, np.minimum), key_shards, store_centres, "n long", np.minimum).count()

    def to_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            pairs = np.stack([look_up(folder, "centres", key_shards, batch.column("key").to_numpy().view(np.uint64))[1], names], axis=1)
            pairs = np.unique(pairs[pairs[:, 0] != names], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    clusters = stage(connected_components(shared.mapInArrow(to_centres, "a long, b long")), "clusters")
    store_values(clusters.select("node", "component"), shards, folder, "clusters")
    sizes = clusters.groupBy("component").count().where(F.col("count") > CLUSTER_PART)
    parts = {r["component"]: -(-r["count"] // CLUSTER_PART) for r in sizes.collect()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            found, cluster = look_up(folder, "clusters", shards, mix(names.view(np.uint64)))
            batch, names, cluster = batch.filter(pa.array(found >= 0)), names[found >= 0], cluster[found >= 0]
            for start, block in blocks(batch.column("text")):
                sets, bounds = shingle_sets(block, words)
                rows = []
                for k in range(len(block)):
                    name, home = int(names[start + k]), int(cluster[start + k])
                    n, value = parts.get(home, 1), pack_sorted(sets[bounds[k] : bounds[k + 1]] & SHINGLE_MASK)
                    part = name % n
                    rows += [(home, min(part, other), max(part, other), name, value) for other in range(n)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _MEMBER.types)], schema=_MEMBER)

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        least = link_sets([unpack_sorted(s) for s in group["shingles"].to_pylist()], ids, percent)
        return pa.table({"a": least, "b": ids})

    members = known.mapInArrow(gather, "cluster long, part int, other int, doc_id long, shingles binary")
    links = members.groupBy("cluster", "part", "other").applyInArrow(link, "a long, b long")
    if parts:
        links = connected_components(links).select(F.col("component").alias("a"), F.col("node").alias("b"))
    groups = same.join(links.where("a <> b").distinct(), F.col("copy_of") == F.col("b"), "left").select(
        F.col("first").alias("_first"), F.col("second").alias("_second"), F.coalesce("a", "copy_of").alias("component_id"))
    matched = described.join(groups, (F.col("first") == F.col("_first")) & (F.col("second") == F.col("_second"))
                             & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), "left")
    return matched.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """All rows and columns of `docs` but those of near copies of a document with a smaller doc_id.

    Groups are those of `similar_groups`. Rows without doc_id stay, as do rows that repeat one. The
    ids to leave out are looked up while texts are read, so that no text is shuffled.
    """
    folder = new_folder(docs.sparkSession, "extra-copies")
    with passing_folders():
        extra = stage(similar_groups(docs, words, percent).where("component_id <> doc_id").select("doc_id", F.lit(1).cast("long")).distinct(), "extra")
        shards = max(1, -(-extra.count() // (64 * SHARD_DOCUMENTS)))
        store_values(extra, shards, folder, "extra")
    at = docs.columns.index("doc_id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(at).cast(pa.int64())
            found = look_up(folder, "extra", shards, mix(names.fill_null(0).to_numpy().view(np.uint64)))[1] > 0
            yield batch.filter(pa.array(~found | names.is_null().to_numpy(zero_copy_only=False)))

    return docs.mapInArrow(keep, docs.schema)


_MEMBER = pa.schema([("cluster", pa.int64()), ("part", pa.int32()), ("other", pa.int32()), ("doc_id", pa.int64()), ("shingles", pa.binary())])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document of a data folder belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))
