"""Builds the prefix trie of conversations and measures what its shared prefixes save.

Conversations are sorted by their turns, so that every task holds a contiguous part of the trie.
Tasks cut their part into shards and write each shard as balanced parentheses, one pair per
node: a node's closing parenthesis bounds its subtree, ranks count the leaves in it, and running
sums give its savings. Nodes on a shard's first and last path may go on in the next shard; what
the shards know of these spines is added up in a last, small trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.shared import release_memory, stage
from loadlens.llm.words import ragged_take
from loadlens.sources.tables import read_table

# Conversations with these numbers of turns at most begin with turns of the first one of their group.
GROUP = 5
MAX_SHARED_TURNS = 8
# A task sorts about this many turns and builds a shard whenever it holds this many turns and conversations.
TASK_TURNS = 1 << 20
SHARD_ROWS = 1 << 18
BLOCK = 64

NODE_FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ", ".join(f"{name} long" for name in NODE_FIELDS) + ", ends_sha256 string"
_SPINES = "parent_key long, path array<long>, ids binary, extra binary"
_FAR = np.iinfo(np.int64).max


class Parentheses:
    """Balanced parentheses of nodes in preorder, with the lowest excess of every block of them
    and, level by level, of every two neighbours."""

    def __init__(self, depth: np.ndarray):
        self.opens = 2 * np.arange(len(depth)) - depth
        is_open = np.zeros(2 * len(depth), bool)
        is_open[self.opens] = True
        excess = np.cumsum(np.where(is_open, 1, -1))
        self.excess = np.append(excess, np.full(-len(excess) % BLOCK, _FAR)).reshape(-1, BLOCK)
        self.lowest = [self.excess.min(axis=1)]
        while len(self.lowest[-1]) > 1:
            last = self.lowest[-1]
            self.lowest[-1] = last = np.append(last, np.full(len(last) % 2, _FAR))
            self.lowest.append(last.reshape(-1, 2).min(axis=1))
        self.leaf = ~np.append(is_open, False)[self.opens + 1]

    def find_close(self) -> np.ndarray:
        """The place of the closing parenthesis of every node: the first one with a lower excess."""
        block, place = self.opens // BLOCK, self.opens % BLOCK
        target = self.excess[block, place]
        closes = np.empty(len(block), np.int64)
        for start in range(0, len(block), 1 << 16):
            part = slice(start, start + (1 << 16))
            lower = (self.excess[block[part]] < target[part, None]) & (np.arange(BLOCK) > place[part, None])
            closes[part] = np.where(lower.any(axis=1), block[part] * BLOCK + lower.argmax(axis=1), -1)
        left = np.flatnonzero(closes < 0)
        node, found, want = block[left] + 1, np.full(len(left), -1), target[left]
        for level, lowest in enumerate(self.lowest):
            open_ = np.flatnonzero(found < 0)
            hit = lowest[np.minimum(node[open_], len(lowest) - 1)] < want[open_]
            found[open_[hit]] = level
            node[open_[~hit]] = (node[open_[~hit]] + 1) >> 1
        for level in range(len(self.lowest) - 1, 0, -1):
            down = np.flatnonzero(found >= level)
            node[down] *= 2
            node[down] += self.lowest[level - 1][node[down]] >= want[down]
        closes[left] = node * BLOCK + (self.excess[node] < want[:, None]).argmax(axis=1)
        return closes


def range_min(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest value in every range, from two overlapping ranges of a power of two."""
    power = np.frexp((end - start).astype(float))[1] - 1
    out = np.empty(len(start), values.dtype)
    for k in range(int(power.max(initial=0)) + 1):
        own = power == k
        out[own] = np.minimum(values[start[own]], values[end[own] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


class Trie:
    """The trie of sorted paths; nodes are in preorder and the root is node 0.

    `turns` holds two numbers per turn, whose last 31 bits are the bytes of its text.
    """

    def __init__(self, turns: np.ndarray, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        common = np.minimum(lengths[1:], lengths[:-1])
        place = ragged_take(np.zeros(len(common), np.int64), common)
        row = np.repeat(np.arange(len(common)), common)
        differ = np.flatnonzero((turns[starts[1:][row] + place] != turns[starts[:-1][row] + place]).any(axis=1))[::-1]
        common[row[differ]] = place[differ]  # the last assignment is the first difference
        shared = np.append(-1, common)
        self.shared, self.ends_at = shared, np.cumsum(lengths - shared) - 1
        self.depth = ragged_take(shared + 1, lengths - shared)
        turn = np.repeat(starts, lengths - shared) + self.depth - 1
        self.bytes = np.where(self.depth > 0, turns[turn, 1] & 0x7FFFFFFF, 0) if len(turns) else np.zeros(len(self.depth), np.int64)
        n = len(self.depth)
        keys = np.sort(self.depth * n + np.arange(n))
        before = np.searchsorted(keys, (self.depth - 1) * n + np.arange(n)) - 1
        self.parent = np.where(self.depth > 0, keys[before] % n, -1)
        self.pairs = Parentheses(self.depth)
        self.end = np.arange(n) + (self.pairs.find_close() - self.pairs.opens + 1) // 2

    def path(self, node: int) -> np.ndarray:
        """The nodes from the root to this one."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return np.array(found[::-1])

    def inside(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value over every subtree."""
        sums = np.append(0, np.cumsum(values))
        return sums[self.end] - sums[: len(values)]


class Counts:
    """What is known of every node apart from its place in the trie."""

    def __init__(self, n: int):
        self.convs, self.leaves, self.saved, self.children = np.zeros((4, n), np.int64)
        self.least = np.full(n, _FAR)

    def rows(self) -> np.ndarray:
        return np.stack([self.convs, self.leaves, self.saved, self.children, self.least], axis=1)

    def add(self, at: np.ndarray, rows: np.ndarray) -> None:
        for total, own in zip((self.convs, self.leaves, self.saved, self.children), rows.T):
            np.add.at(total, at, own)
        np.minimum.at(self.least, at, rows[:, 4])


def measure(trie: Trie, known: Counts, complete: np.ndarray) -> dict[str, np.ndarray]:
    """The node fields of a trie. Nodes that are not `complete` add no savings and no leaf of their own."""
    n_convs = trie.inside(known.convs)
    leaf = trie.pairs.leaf & (known.children == 0) & complete
    saved = np.where(complete, (n_convs - 1) * trie.bytes, 0)
    conv_id = range_min(known.least, np.arange(len(trie.depth)), trie.end)
    return {"conv_id": conv_id, "depth": trie.depth, "parent_conv_id": conv_id[trie.parent], "n_convs": n_convs,
            "n_children": np.bincount(trie.parent[1:], minlength=len(leaf)) + known.children,
            "n_leaves": trie.inside(known.leaves + leaf), "saved_tokens": trie.inside(known.saved + saved), "leaf": leaf, "saved": saved}


def path_keys(turns: np.ndarray) -> np.ndarray:
    """A 64-bit name for every prefix of a path, the empty one included."""
    digest = hashlib.blake2b(digest_size=8)
    keys = [digest.copy().digest()]
    for turn in np.ascontiguousarray(turns):
        digest.update(turn.tobytes())
        keys.append(digest.copy().digest())
    return np.frombuffer(b"".join(keys), np.int64)


NOTHING = hashlib.sha256().hexdigest()


class Rows:
    """Sorted rows (path, conv_id, ...) gathered from Arrow batches."""

    def __init__(self) -> None:
        self.batches: list[pa.RecordBatch] = []
        self.size = 0

    def add(self, batch: pa.RecordBatch) -> None:
        self.batches.append(batch)
        self.size += batch.num_rows + len(batch.column("path").flatten()) // 2

    def take(self) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """All rows, their turns and their numbers of turns."""
        table = pa.Table.from_batches(self.batches)
        self.__init__()
        paths = table["path"].combine_chunks()
        return table, paths.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2), np.diff(paths.offsets.to_numpy()) // 2


def _batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


_SHARD = pa.schema([*((name, pa.int64()) for name in NODE_FIELDS), ("ends_sha256", pa.string()), ("parent_key", pa.int64()),
                    ("path", pa.list_(pa.int64())), ("ids", pa.binary()), ("extra", pa.binary())])
_MERGED = pa.schema([*((name, pa.int64()) for name in NODE_FIELDS), ("ends_sha256", pa.string()), ("node_key", pa.int64())])


def build_shard(rows: Rows) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a shard, and rows with a `path` for what it knows of its two spines."""
    table, turns, lengths = rows.take()
    ids, trie = table["conv_id"].to_numpy(), Trie(turns, lengths)
    known = Counts(len(trie.depth))
    np.add.at(known.convs, trie.ends_at, 1)
    np.minimum.at(known.least, trie.ends_at, ids)
    spines = [trie.path(trie.ends_at[0]), trie.path(trie.ends_at[-1])]
    spine = np.zeros(len(trie.depth), bool)
    spine[np.concatenate(spines)] = True
    found = measure(trie, known, ~spine)

    firsts = np.flatnonzero(np.append(True, np.diff(trie.ends_at) > 0))
    ends = {int(trie.ends_at[a]): ",".join(map(str, ids[a:b].tolist())).encode() for a, b in zip(firsts, np.append(firsts[1:], len(ids)))}
    keys = np.zeros(len(trie.depth), np.int64)
    for nodes, row in zip(spines, (0, len(lengths) - 1)):
        end = int(lengths[: row + 1].sum())
        keys[nodes] = path_keys(turns[end - lengths[row] : end])
    own = np.flatnonzero(~spine)
    if len(own):
        above = trie.parent[own]
        columns = {name: found[name][own] for name in NODE_FIELDS}
        columns["parent_conv_id"] = pa.array(columns["parent_conv_id"], mask=spine[above])
        columns["parent_key"] = pa.array(keys[above], mask=~spine[above])
        columns["ends_sha256"] = [hashlib.sha256(ends[i]).hexdigest() if i in ends else NOTHING for i in own.tolist()]
        yield _batch(columns, _SHARD)

    # Every node belongs to the nearest spine node at or above it.
    owner = np.where(spine, np.arange(len(spine)), trie.parent)
    while (further := owner[owner] != owner).any():
        owner[further] = owner[owner[further]]
    total, single = Counts(len(trie.depth)), Counts(len(trie.depth))
    single.convs, single.leaves, single.saved, single.least = known.convs, found["leaf"].astype(np.int64), found["saved"], known.least
    total.add(owner, single.rows())
    np.add.at(total.children, trie.parent[own], 1)
    table_rows = total.rows()
    told = np.zeros(len(spine), bool)
    for nodes, row in zip(spines, (0, len(lengths) - 1)):
        extra = np.where(told[nodes][:, None], [0, 0, 0, 0, _FAR], table_rows[nodes])
        end = int(lengths[: row + 1].sum())
        path = turns[end - lengths[row] : end]
        yield _batch({"conv_id": [int(ids[row])], "path": [path.ravel()], "extra": [extra.tobytes()]}, _SHARD)
        for node in nodes[~told[nodes]].tolist():
            if node in ends:
                yield _batch({"conv_id": [int(known.least[node])], "path": [path[: trie.depth[node]].ravel()], "ids": [ends[node]]}, _SHARD)
        told[nodes] = True


def merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that lie on spines, from all sorted spine rows."""
    rows, digests, last = Rows(), [], None
    at = 0
    for batch in batches:
        for k, (path, ids) in enumerate(zip(batch.column("path"), batch.column("ids"))):
            if ids.is_valid:
                name = path.values.to_numpy(zero_copy_only=False).tobytes()
                if name == last:
                    digests[-1][1].update(b",")
                else:
                    digests.append((at + k, hashlib.sha256()))
                digests[-1][1].update(ids.as_buffer())
                last = name
        at += batch.num_rows
        rows.add(batch.select(["path", "extra"]))
    if not at:
        return
    table, turns, lengths = rows.take()
    trie = Trie(turns, lengths)
    known, keys = Counts(len(trie.depth)), np.zeros(len(trie.depth), np.int64)
    starts = np.cumsum(lengths) - lengths
    for row, extra in enumerate(table["extra"].to_pylist()):
        if extra is not None:
            nodes = trie.path(trie.ends_at[row])
            known.add(nodes, np.frombuffer(extra, np.int64).reshape(-1, 5))
            keys[nodes] = path_keys(turns[starts[row] : starts[row] + lengths[row]])
    found = measure(trie, known, np.ones(len(trie.depth), bool))
    hashes = {int(trie.ends_at[row]): digest.hexdigest() for row, digest in digests}
    columns = {name: found[name] for name in NODE_FIELDS}
    columns["parent_conv_id"] = pa.array(columns["parent_conv_id"], mask=trie.depth == 0)
    yield _batch({**columns, "ends_sha256": [hashes.get(i, NOTHING) for i in range(len(keys))], "node_key": keys}, _MERGED)


def rebuilt_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, path) for every conversation; a path holds two numbers per turn.

    Turns are ordered by `turn`, null first, then by role and the start of the text. The first turns,
    up to MAX_SHARED_TURNS by the id's checksum, are those of the first conversation in the id's
    group of five, if there is one; the conversation's own turns follow after as many.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    name = F.col("conv_id").cast("long")
    size = F.octet_length(text).cast("long")
    second = F.shiftleft(F.xxhash64(F.lit(2), role, text), 31).bitwiseOR(size)
    turns = conversations.where("conv_id IS NOT NULL").select(
        name.alias("conv_id"), (name - name % GROUP).alias("first_id"),
        F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("start"),
                 F.xxhash64(F.lit(1), role, text).alias("a"), second.alias("b")).alias("t"))
    # One shuffle by group serves both steps.
    own = turns.repartition("first_id").groupBy("first_id", "conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    own = own.withColumn("own", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))))
    head = F.when(F.col("conv_id") == F.col("first_id"), F.slice("own", 1, 2 * MAX_SHARED_TURNS))
    taken = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(MAX_SHARED_TURNS + 1)).cast("int") * 2
    return own.withColumn("head", F.coalesce(F.max(head).over(Window.partitionBy("first_id")), F.array().cast("array<long>"))).select(
        "conv_id", F.concat(F.slice("head", F.lit(1), taken), F.slice("own", taken + 1, F.greatest(F.size("own"), F.lit(1)))).alias("path"))


def prefix_trie(paths: DataFrame, task_turns: int = TASK_TURNS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct prefix of the paths (conv_id, path), the empty one included.

    conv_id is the smallest conversation that begins with the prefix, depth its turns, n_convs all
    such conversations; n_children and n_leaves count nodes below, saved_tokens the bytes of text
    that the subtree's sharing saves, and ends_sha256 is the SHA-256 of the ids that end here, in
    order and joined by commas. Ids are distinct. Without conversations there are no rows. A
    single conversation must fit in a task's memory, at 16 bytes a turn.
    """
    paths = stage(paths, "conversation-paths")
    turns = paths.agg(F.coalesce(F.sum(F.size("path") / 2 + 1), F.lit(0)).cast("long")).first()[0]
    parts = -(-turns // task_turns) or 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = Rows()
        for batch in batches:
            rows.add(batch)
            if rows.size >= shard_rows:
                yield from build_shard(rows)
        if rows.size:
            yield from build_shard(rows)
        release_memory()

    in_order = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    built = stage(in_order.mapInArrow(build, f"{_NODES}, {_SPINES}"), "trie-shards")
    spines = built.where("path IS NOT NULL").select("path", "conv_id", "ids", "extra")
    merged = stage(spines.repartition(1).sortWithinPartitions("path", "conv_id").mapInArrow(merge_spines, f"{_NODES}, node_key long"), "trie-spines")
    above = merged.select("node_key", F.col("conv_id").alias("above"))
    below = built.where("path IS NULL").join(above, F.col("parent_key") == F.col("node_key"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    fields = [*NODE_FIELDS, "ends_sha256"]
    return below.select(fields).union(merged.select(fields))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of a data folder's conversations, each begun like the first of its group."""
    return prefix_trie(rebuilt_conversations(read_table(spark, data_dir, "conversations")))
