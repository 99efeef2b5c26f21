"""Pack tokenised documents into training sequences with little padding.

Each document fills as many full sequences as it can, and the remainders are bin-packed with the
minimum bin slack heuristic. The packing plan is computed once for the whole corpus, from the
histogram of piece lengths. Each piece is then matched to a placement by its index among pieces of
the same length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    rpad,
    spark_partition_id,
    struct,
)

from attrition.llm.arrays import lengths_to_offsets, ranges
from attrition.llm.batches import (
    BatchSchema,
    to_binary_array,
    slice_batches,
    flatten_bytes,
    broadcast_model,
)
from attrition.llm.bin_slack import Placement, plan_windows
from attrition.llm.bpe import PACKED_ID
from attrition.llm.speculation import encode_bytes
from attrition.llm.vocabulary import Vocabulary
from attrition.runtime import broadcast_if_small, materialize, create_small_dataframe

PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "token_ids",
]

_SLICE_KEY, _START_BYTES = ["length", "slice"], 48
_PIECES_SCHEMA = BatchSchema(
    doc_id="int64",
    start="int64",
    length="int64",
    doc_tokens="int64",
    number="int64",
    token_ids="binary",
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most `capacity` tokens, appending `separator` to each document.

    A remainder is split further only if its sequence would otherwise have more than `max_slack`
    padding tokens. Set `max_slack=capacity` to never split remainders.
    """

    capacity: int = 1024
    separator: int = 0
    max_slack: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.max_slack < 0:
            raise ValueError(
                "The capacity must be positive and the slack must not be negative"
            )

    def pack(self, documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return one row per document piece, with the columns in `PIECE_COLUMNS`.

        A piece covers `length` of the document's `doc_tokens` tokens, beginning at `start`. Its ids are
        binary-packed in `token_ids`, and it is placed at `offset` in its sequence. Sequence ids are
        consecutive from 0. Null or empty text yields only the separator. Every row is packed, including
        duplicates and rows with a null id. Remainders of equal length are placed in input order. Other
        columns are ignored.
        """
        # Checkpoint so that each piece's Spark partition id (`slice`) and its index within it stay stable.
        split_df = self._cut(documents, vocabulary)
        pieces_df = materialize(split_df.withColumn("slice", spark_partition_id()))
        counts_df = materialize(
            pieces_df.groupBy(*_SLICE_KEY).agg(count("*").alias("count"))
        )
        histogram = dict(counts_df.groupBy("length").agg(F.sum("count")).collect())
        placements = plan_windows(histogram, self.capacity, self.max_slack)

        preceding_window = (
            Window.partitionBy("length")
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = counts_df.select(
            *_SLICE_KEY,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("earlier"),
        )

        # Full-length pieces hold most of the tokens and need only one offset per Spark partition,
        # so broadcast those offsets to avoid shuffling the pieces.
        is_full = col("length") == self.capacity
        full_offsets_df = broadcast_if_small(
            offsets_df.filter(is_full), _START_BYTES * pieces_df.rdd.getNumPartitions()
        )
        remainders_df = pieces_df.filter(~is_full).join(
            offsets_df.hint("merge"), _SLICE_KEY
        )
        indexed_df = (
            pieces_df.filter(is_full)
            .join(full_offsets_df, _SLICE_KEY)
            .union(remainders_df)
        )
        indexed_df = indexed_df.withColumn(
            "number", expr("earlier + number")
        ).withColumnRenamed("length", "whole")

        # The plan is safe to broadcast: its size depends on the capacity, not on the corpus.
        schema = ", ".join(f"{name} BIGINT" for name in Placement._fields)
        plan_df = broadcast(
            create_small_dataframe(documents.sparkSession, placements, schema)
        )
        placed_df = indexed_df.join(plan_df, "whole").filter(
            "number >= first AND number < first + count"
        )
        return placed_df.selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            "doc_tokens",
            "window + number - first AS sequence_id",
            "offset",
            f"substring(token_ids, skip * {PACKED_ID.itemsize} + 1, length * {PACKED_ID.itemsize}) AS token_ids",
        )

    def sequences(self, pieces_df: DataFrame, padding: int = 0) -> DataFrame:
        """Return one row per sequence, with its padded `token_ids`, unpadded `length` and piece `offsets`."""
        sorted_parts = array_sort(collect_list(struct("offset", "token_ids"))).alias(
            "parts"
        )
        concatenated_ids = aggregate(
            "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        padded_ids = rpad(
            concatenated_ids,
            self.capacity * PACKED_ID.itemsize,
            lit(np.array(padding, PACKED_ID).tobytes()),
        )
        grouped_df = pieces_df.groupBy("sequence_id").agg(
            sorted_parts, F.sum("length").alias("length")
        )
        offsets = col("parts.offset").alias("offsets")
        return grouped_df.select(
            "sequence_id", padded_ids.alias("token_ids"), "length", offsets
        )

    def _cut(self, documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Tokenise documents and split them into full-length pieces and remainders.

        `number` is a piece's index among the pieces of the same length in its Spark partition.
        """
        broadcast_vocabulary = broadcast_model(documents.sparkSession, vocabulary)

        def split_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            running_counts = np.zeros(self.capacity + 1, np.int64)
            for batch in slice_batches(batches, "text"):
                ids, offsets = encode_bytes(
                    broadcast_vocabulary.value, *flatten_bytes(batch["text"])
                )
                ids = np.insert(ids, offsets[1:], self.separator).astype(PACKED_ID)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // self.capacity)
                doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
                starts = self.capacity * ranges(
                    np.zeros_like(piece_counts), piece_counts
                )
                lengths = np.minimum(doc_lengths[doc_idx] - starts, self.capacity)

                piece_idx = np.empty_like(lengths)
                length_counts = np.bincount(lengths, minlength=len(running_counts))
                piece_idx[np.argsort(lengths, kind="stable")] = ranges(
                    running_counts, length_counts
                )
                running_counts += length_counts
                token_ids = to_binary_array(ids, lengths_to_offsets(lengths))
                yield _PIECES_SCHEMA.batch(
                    batch["doc_id"].take(doc_idx),
                    starts,
                    lengths,
                    doc_lengths[doc_idx],
                    piece_idx,
                    token_ids,
                )

        texts_df = documents.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
        )
        return texts_df.mapInArrow(split_documents, _PIECES_SCHEMA.schema)
