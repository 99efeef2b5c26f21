"""Streaming and range-based binary file I/O within tasks, which Spark's built-in data sources do not support.

Spark lists the files and PyArrow opens them, so they may be local, on HDFS or in an object store.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from attrition.sources.filesystem import list_visible_names, make_dir


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `length` of each non-empty file matching a path or glob, without reading its contents."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for `task_file` and return its fully qualified path. Raises if it already contains visible files."""
    if list_visible_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return make_dir(spark, path)


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the path of the current task's part file and an output stream for it.

    Data goes to a hidden temporary file that is renamed on success. A retried task overwrites its earlier output.
    """
    file_name = f"part-{TaskContext.get().partitionId():06}{suffix}"
    filesystem, fs_path = _resolve_filesystem(folder)
    temp_path = f"{fs_path}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield f"{folder}/{file_name}", stream
    filesystem.move(temp_path, f"{fs_path}/{file_name}")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@')}"
    )
