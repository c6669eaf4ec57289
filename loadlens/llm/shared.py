"""Tables and array files in the folder that the whole cluster shares.

The folder is the one `spark.checkpoint.dir` names, or the session's checkpoint folder. Each
call makes new names below it, so that nothing is ever overwritten.
"""

from __future__ import annotations

import ctypes
import io
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession


_passing: list[list[str]] = []


@contextmanager
def passing_folders() -> Iterator[None]:
    """Removes every folder that `new_folder` names inside the block when the block ends. All that
    reads them must have run by then."""
    _passing.append([])
    try:
        yield
    finally:
        for folder in _passing.pop():
            files, root = _filesystem(folder)
            if files.get_file_info(root).type == FileType.Directory:
                files.delete_dir(root)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder, as a URI that Spark and `write_array` take."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if _passing:
        _passing[-1].append(folder)
    return folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows to the shared folder and reads them back, which cuts their lineage."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=8)
def _filesystem(folder: str):
    from pyarrow import fs

    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "file://", 1))


def write_bytes(folder: str, name: str, data: bytes) -> None:
    """Writes one file in full under its final name, so that repeated tasks are harmless."""
    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, f"{root}/{name}")


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.save(buffer, values)
    write_bytes(folder, name, buffer.getbuffer())


def read_bytes(folder: str, name: str) -> bytes:
    files, root = _filesystem(folder)
    with files.open_input_file(f"{root}/{name}") as f:
        return f.read()


def open_array(folder: str, name: str) -> np.ndarray:
    """A stored array, memory-mapped; from a remote store, a worker first copies it to a
    temporary file of its own."""
    from pyarrow import fs

    files, root = _filesystem(folder)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(f"{root}/{name}", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy:
        with files.open_input_stream(f"{root}/{name}") as source:
            while chunk := source.read(8 << 20):
                copy.write(chunk)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the map outlives the file's name


def release_memory() -> None:
    """Gives what this Python worker has freed back to the system. Workers outlive their tasks,
    and the allocators of Arrow and of the C library would keep it for the next one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
