"""Hadoop FileSystem helpers for directory listings and marker files on local disk, HDFS or object stores."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Name prefixes of marker files and uncommitted writes.
_METADATA_PREFIXES = ("_", ".spark-staging")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` if the path does not exist, including `description` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; choose a new path")


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden. Empty if it does not exist."""
    return [
        name
        for name in _list_all_names(spark, directory)
        if not name.startswith((".", "_"))
    ]


def check_safe_to_overwrite(
    spark: SparkSession, path: str, own_names: tuple[str, ...] = ("part-",)
) -> None:
    """Raise `FileExistsError` if the path contains anything other than previous output and its metadata files."""
    allowed_prefixes = (*own_names, *_METADATA_PREFIXES)
    unexpected_names = [
        name
        for name in _list_all_names(spark, path)
        if not name.startswith(allowed_prefixes) and not name.endswith(".crc")
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced; it holds {unexpected_names[0]}"
        )


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal completion."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file via a temporary file and rename, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} could not be created")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _list_all_names(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
