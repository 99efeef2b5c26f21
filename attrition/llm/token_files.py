"""Flat token files: concatenated token ids with a separator after each document and no index.

To count tokens per document, files are split into blocks that are scanned for separators in
parallel. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the end position of the last one, which may be several blocks earlier.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from attrition.llm.batches import (
    BatchSchema,
    slice_batches,
    flatten_bytes,
    broadcast_model,
)
from attrition.llm.files import list_files, open_file, create_output_folder, task_file
from attrition.llm.speculation import encode_bytes
from attrition.llm.vocabulary import Vocabulary
from attrition.runtime import materialize

BLOCKS_PER_TASK = 8

_WRITE_RESULT_SCHEMA = BatchSchema(doc_id="int64", path="string", document="int64")
_SCAN_RESULT_SCHEMA = BatchSchema(
    path="string", block="int64", ends=pa.list_(pa.int64()), open_end="int64"
)


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes files of token ids of NumPy type `dtype`, with each document terminated by `separator`."""

    separator: int = 50256
    dtype: str = "<u2"
    block_tokens: int = 1 << 22

    def count_tokens(self, spark: SparkSession, path: str) -> DataFrame:
        """Return each document's file `path`, index in that file (`document`), `start`, `n_tokens` and `terminated`.

        Separators are not counted, so two consecutive separators delimit an empty document. Ids after
        a file's last separator form a document that is not `terminated`; documents never span files.
        Trailing bytes too short for a whole id are ignored, and an empty file has no documents.
        """
        files = list_files(spark, path).selectExpr(
            "path", f"length DIV {np.dtype(self.dtype).itemsize} AS tokens"
        )
        last_block = expr(f"(tokens - 1) DIV {self.block_tokens}")
        blocks = files.filter("tokens > 0").withColumn(
            "block", explode(sequence(lit(0), last_block))
        )
        num_tasks = blocks.count() // BLOCKS_PER_TASK + 1
        scanned = materialize(
            blocks.repartition(num_tasks).mapInArrow(
                self._scan, _SCAN_RESULT_SCHEMA.schema
            )
        )

        preceding_blocks = (
            Window.partitionBy("path")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = scanned.select(
            "path",
            "block",
            size("ends").alias("found"),
            array_max("ends").alias("last"),
        )
        block_offsets = summaries.select(
            "path",
            "block",
            coalesce(F.sum("found").over(preceding_blocks), lit(0)).alias(
                "documents_before"
            ),
            coalesce(F.max("last").over(preceding_blocks), lit(-1)).alias("end_before"),
        )
        previous_ends = array_prepend("ends", col("end_before")).alias("previous")
        bounds = arrays_zip(previous_ends, col("ends").alias("end"))
        documents = scanned.join(block_offsets, ["path", "block"]).select(
            "*", posexplode(bounds).alias("place", "bounds")
        )
        return documents.filter("bounds.end IS NOT NULL").selectExpr(
            "path",
            "documents_before + place AS document",
            "bounds.previous + 1 AS start",
            "bounds.end - bounds.previous - 1 AS n_tokens",
            "bounds.end IS DISTINCT FROM open_end AS terminated",
        )

    def write(
        self, documents: DataFrame, vocabulary: Vocabulary, output_dir: str
    ) -> DataFrame:
        """Tokenize the rows into one file per partition, and return each `doc_id`'s `path` and `document` index.

        Null text is written as an empty document. Special tokens that appear in the text are encoded
        as ordinary text, so they cannot be mistaken for a separator.
        """
        if max(vocabulary.size - 1, self.separator) > np.iinfo(self.dtype).max:
            raise ValueError(f"The ids do not fit the type {self.dtype}")
        spark = documents.sparkSession
        target_dir = create_output_folder(spark, output_dir)
        broadcast_vocab = broadcast_model(spark, vocabulary)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with task_file(target_dir, ".bin") as (path, stream):
                num_written = 0
                for batch in slice_batches(batches, "text"):
                    ids, offsets = encode_bytes(
                        broadcast_vocab.value,
                        *flatten_bytes(batch["text"]),
                        specials_as_text=True,
                    )
                    stream.write(
                        np.insert(ids.astype(self.dtype), offsets[1:], self.separator)
                    )
                    yield _WRITE_RESULT_SCHEMA.batch(
                        batch["doc_id"],
                        [path] * len(batch),
                        num_written + np.arange(len(batch)),
                    )
                    num_written += len(batch)

        texts = documents.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
        )
        return materialize(
            texts.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA.schema)
        )

    def _scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the document end positions in each block, as token offsets from the start of the file."""
        itemsize = np.dtype(self.dtype).itemsize
        for batch in batches:
            for path, num_tokens, block in zip(*batch.to_pydict().values()):
                start = block * self.block_tokens
                count = min(self.block_tokens, num_tokens - start)
                with open_file(path) as file:
                    ids = np.frombuffer(
                        file.read_at(count * itemsize, start * itemsize),
                        self.dtype,
                        count,
                    )
                ends = start + np.flatnonzero(ids == self.separator)
                if start + count == num_tokens and ids[-1] != self.separator:
                    yield _SCAN_RESULT_SCHEMA.batch(
                        [path], [block], [np.append(ends, num_tokens)], [num_tokens]
                    )
                else:
                    yield _SCAN_RESULT_SCHEMA.batch([path], [block], [ends], [None])
