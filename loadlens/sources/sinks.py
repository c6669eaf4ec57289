"""Tables the audit writes: the registry, the load fact, run summaries and quarantines.

Each table is a Parquet folder. Appends add files; a writer that runs at the same time as
others appends into its own sub-folder (`writer=<name>`), so that no two Spark jobs share
one output folder and its temporary files. Readers list the folder recursively, so all
writers' files form one table. Replacing the contents writes a new version in a hidden
sub-folder; readers and writers use the newest complete one, so a replacement that stops
halfway changes nothing. Older versions stay until someone removes them.

Compacting a table writes a new version too, which takes the place of the files that it names in a
list beside it. Files that others append to the older folder meanwhile are not in the list, so
readers go on to see them. One run at a time may replace or compact a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The size that compacted files aim for.
FILE_BYTES = 128 << 20


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where jobs keep the tables they write."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the workspace root for one run's tables."""
    return f"{workspace_root(spark)}/loadlens/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points `SparkContext` checkpoints at the workspace root when nothing else did."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{workspace_root(spark)}/loadlens/checkpoints")


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def current_folder(spark: SparkSession, path: str) -> tuple[str, int]:
    """The folder of the newest complete version, and its number; the table's own is 0."""
    number = 0
    while _complete(spark, f"{path}/_v{number + 1}"):
        number += 1
    return (f"{path}/_v{number}" if number else path), number


def _data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """The data files below a folder, with their sizes; hidden files and folders are left out."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(root)
    found, files = {}, fs.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        name = file.getPath().toUri().getPath()
        if not any(part.startswith(("_", ".")) for part in name[len(root.toUri().getPath()) + 1 :].split("/")):
            found[file.getPath().toString()] = file.getLen()
    return found


def _replaced(spark: SparkSession, path: str, number: int) -> set[str] | None:
    """The files that a compacted version stands for; None when it replaced the whole table."""
    listed = f"{path}/_v{number}-replaces"
    if not _complete(spark, listed):
        return None
    return {r[0] for r in spark.read.schema("file string").json(listed).collect()}


def _older_files(spark: SparkSession, path: str, number: int) -> dict[str, int]:
    """Files of older versions that still count, with their sizes."""
    gone, found = set(), {}
    while number and (replaced := _replaced(spark, path, number)) is not None:
        gone |= replaced
        number -= 1
        found |= _data_files(spark, f"{path}/_v{number}" if number else path)
    return {file: size for file, size in found.items() if file not in gone}


def compact(spark: SparkSession, path: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> None:
    """Rewrites all writers' files as few files of about `file_bytes` each, without changing a row.

    The list of replaced files is written first; the new files count from the moment that their
    write is complete. A run stopped before that changes nothing and can be started again.
    """
    folder, number = current_folder(spark, path)
    files = _data_files(spark, folder) | _older_files(spark, path, number)
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    listed = spark.createDataFrame([(file,) for file in files], "file string")
    listed.coalesce(1).write.mode("overwrite").json(f"{path}/_v{number + 1}-replaces")
    rows.coalesce(-(-sum(files.values()) // file_bytes) or 1).write.mode("overwrite").parquet(f"{path}/_v{number + 1}")


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table written by this module, whichever writer added them."""
    folder, number = current_folder(spark, path)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder, *_older_files(spark, path, number))


def create_table(df: DataFrame, path: str) -> None:
    """Writes the first contents of a table, replacing nothing that exists."""
    df.write.mode("errorifexists").parquet(path)


def append(df: DataFrame, path: str, writer: str | None = None) -> None:
    """Appends rows in one write. `writer` names a sub-folder for a concurrent writer."""
    folder, _ = current_folder(df.sparkSession, path)
    target = folder if writer is None else f"{folder}/writer={writer}"
    df.write.mode("append").parquet(target)


def overwrite(df: DataFrame, path: str) -> None:
    """Replaces a table's contents with `df`, which may read the table, as its next version."""
    _, number = current_folder(df.sparkSession, path)
    if path_exists(df.sparkSession, f"{path}/_v{number + 1}-replaces"):
        raise RuntimeError(f"a compaction of {path} was stopped; compact the table again before replacing it")
    df.write.mode("overwrite").parquet(f"{path}/_v{number + 1}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def checkpoint_copy(df: DataFrame, path: str, reuse: bool = False) -> DataFrame:
    """Writes `df` as a table at `path` and returns it read back, cutting its lineage.
    With `reuse`, a complete table at `path` is read instead of being written again."""
    spark = df.sparkSession
    if not (reuse and _complete(spark, path)):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
