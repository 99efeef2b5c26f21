"""Read and write WARC (ISO 28500) records and files. DataFrames hold each record's raw bytes in the `record` column."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from attrition.llm.batches import SLICE_BYTES, BatchSchema, slice_batches
from attrition.llm.files import list_files, open_file, create_output_folder, task_file
from attrition.llm.gzip_members import MAGIC, GzipMembers
from attrition.runtime import materialize

VERSION = "WARC/1.1"

# Rows must stay under 2 GiB, with headroom for copying.
MAX_RECORD_BYTES = 1 << 30

_BUFFER_BYTES = 1 << 20
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,20}")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_LINE_BREAKS_TO_SPACES = str.maketrans("\r\n", "  ")
_RECORDS_SCHEMA = BatchSchema(path="string", position="int64", record="binary")
_FILES_SCHEMA = BatchSchema(path="string", records="int64")


class Message(NamedTuple):
    """A parsed WARC record or HTTP message: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        pairs = (line.split(":", 1) for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, value in pairs],
            b"".join(body),
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raises `ValueError` if it is invalid or truncated."""
    record = Message.parse(data)
    length = record.by_name().get("content-length", "")
    if not record.first_line.startswith("WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record")
    if len(record.body) < int(length):
        raise ValueError("the record is shorter than its Content-Length")
    return record._replace(body=record.body[: int(length)])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding `Content-Length`."""
    lines = [
        f"{name}: {value.translate(_LINE_BREAKS_TO_SPACES)}"
        for name, value in fields.items()
        if value is not None
    ]
    return b"\r\n\r\n".join(
        (
            "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"]).encode(),
            block,
            b"",
        )
    )


def digest(data: bytes) -> str:
    """Compute a digest in the conventional WARC format: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(declared: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against the data. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (declared or "").lower().replace("sha-", "sha").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its file `path` and zero-based `position`.

    Each task streams one file. Each corrupt region yields one unparseable record, so the data loss is
    visible downstream, and reading resumes at the next record or gzip member. A record whose declared
    length exceeds `MAX_RECORD_BYTES` is treated as corrupt.
    """
    files = list_files(spark, path).select("path")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        _read_files, _RECORDS_SCHEMA.schema
    )


def write_warc(
    records: DataFrame, output_dir: str, suffix: str = ".warc.gz"
) -> DataFrame:
    """Write each non-null `record` as a gzip member, one file per partition. Return each `path` and its `records` count."""
    target_dir = create_output_folder(records.sparkSession, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        with task_file(target_dir, suffix) as (path, stream):
            for batch in slice_batches(batches, "record"):
                stream.write(
                    b"".join(
                        gzip.compress(record, 6, mtime=0)
                        for record in batch["record"].to_pylist()
                    )
                )
                count += len(batch)
        yield _FILES_SCHEMA.batch([path], [count])

    return materialize(
        records.select("record")
        .dropna()
        .mapInArrow(write_partition, _FILES_SCHEMA.schema)
    )


def iter_records(file: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an open file, handling corruption as described in `read_warc`."""
    stream = io.BufferedReader(file, _BUFFER_BYTES)
    previous_is_complete = True
    splitter = (
        _split_members if stream.peek(len(MAGIC)).startswith(MAGIC) else _split_records
    )
    for record, is_complete in splitter(stream):
        if is_complete or previous_is_complete:
            yield record
        previous_is_complete = is_complete


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        rows, buffered_bytes = [], 0
        with open_file(path) as file:
            for position, record in enumerate(iter_records(file)):
                rows.append((path, position, record))
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield _RECORDS_SCHEMA.from_rows(rows)
                    rows, buffered_bytes = [], 0
        yield _RECORDS_SCHEMA.from_rows(rows)


def _split_members(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    while True:
        members = GzipMembers(stream)
        try:
            yield from _split_records(io.BufferedReader(members, _BUFFER_BYTES))
            return
        except zlib.error:
            yield b"", False
            members.skip_damage()


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Yield `(data, is_complete)` for each record or corrupt fragment."""
    header_lines = []
    for line in iter(partial(stream.readline, _BUFFER_BYTES), b""):
        if header_lines or line.startswith(b"WARC/"):
            header_lines.append(line)
        elif line.strip():
            yield b"", False
        if header_lines and not line.strip():
            header, header_lines = b"".join(header_lines), []
            yield _read_record_block(header, stream)
    if header_lines:
        yield b"".join(header_lines), False


def _read_record_block(header: bytes, stream: BinaryIO) -> tuple[bytes, bool]:
    length = Message.parse(header).by_name().get("content-length", "")
    if not _CONTENT_LENGTH_PATTERN.fullmatch(length) or int(length) > MAX_RECORD_BYTES:
        return header, False
    block = stream.read(int(length))
    return (
        (header + block + b"\r\n\r\n", True)
        if len(block) == int(length)
        else (header + block, False)
    )
