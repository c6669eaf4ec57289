"""A key-upsert sink for `foreachBatch`, stored as versioned Parquet snapshots.

Every micro-batch brings the groups that changed. Rows are dealt into parts by a hash of their
key, and a micro-batch rewrites only the parts that it touches. Version `v=<epoch>` lists the
folder of every part; the newest complete version is what readers see. A replayed epoch (after a
restart) rewrites its own parts from the same earlier version, so replays never double count. Of
the versions one sink object writes, it keeps the newest two and removes older ones with the
parts that only they use; what earlier runs left is never touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.operators.joins import null_safe_join

VERSION_PREFIX = "v="
PARTS = 64
_PART = "snapshot_part"


def replace_keys(previous: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """The earlier rows of all other keys, and the updates."""
    return null_safe_join(previous, updates.select(*keys), keys, "left_anti").unionByName(updates)


class SnapshotSink:
    """`keys` deal rows into parts. `merge` makes a part's new rows of its earlier rows, the updates
    and the keys; by default an update replaces the row of its key."""

    def __init__(self, spark: SparkSession, path: str, keys, schema: T.StructType,
                 merge: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = replace_keys, parts: int = PARTS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.merge = merge
        self.parts = parts
        self._written: dict[int, dict[int, str]] = {}

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Epochs of the complete versions, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(VERSION_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
                found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def _version_path(self, epoch: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{epoch:012d}"

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """The folder of every part in the newest complete version (older than `before`)."""
        found = [v for v in self.versions() if before is None or v < before]
        if not found:
            return {}
        return {r.part: r.folder for r in self.spark.read.schema("part int, folder string").json(self._version_path(found[-1])).collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete version (older than `before`), or an empty table."""
        return self._read(list(self._folders(before).values()))

    def write_epoch(self, updates: DataFrame, epoch_id: int) -> None:
        dealt = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        updates = updates.select(*self.schema.names).persist()
        try:
            folders = self._folders(before=epoch_id)
            touched = sorted(r[0] for r in updates.select(dealt).distinct().collect())
            if touched:
                earlier = self._read([folders[p] for p in touched if p in folders])
                merged = self.merge(earlier, updates, self.keys).withColumn(_PART, dealt)
                merged.repartition(_PART).write.mode("overwrite").partitionBy(_PART).parquet(f"{self.path}/parts/{epoch_id}")
                folders |= {p: f"parts/{epoch_id}/{_PART}={p}" for p in touched}
        finally:
            updates.unpersist()
        listed = self.spark.createDataFrame(sorted(folders.items()), "part int, folder string")
        listed.coalesce(1).write.mode("overwrite").json(self._version_path(epoch_id))
        self._written[epoch_id] = folders
        self._remove_own_old_versions()

    def _remove_own_old_versions(self, keep: int = 2) -> None:
        """Deletes versions this object wrote that are older than its newest `keep`, and their unused parts."""
        jvm = self.spark.sparkContext._jvm
        _, fs = self._fs()
        old = sorted(self._written)[:-keep]
        used = {folder for epoch in self._written if epoch not in old for folder in self._written[epoch].values()}
        own = {f"parts/{epoch}/" for epoch in self._written}
        for epoch in old:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._version_path(epoch)), True)
            for folder in set(self._written[epoch].values()) - used:
                if any(folder.startswith(start) for start in own):
                    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}"), True)
        # What newer versions still use may be removed later, so its epochs stay known.
        for epoch in old:
            if not any(folder.startswith(f"parts/{epoch}/") for folder in used):
                del self._written[epoch]
            else:
                self._written[epoch] = {}


def run_available(agg: DataFrame, handler, checkpoint_path: str, output_mode: str = "update") -> None:
    """Runs a streaming aggregation over all input available now, then stops. Started
    again with the same checkpoint, it continues where the last run committed."""
    q = (
        agg.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
