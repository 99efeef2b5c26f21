"""Passage-level deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed. The hashes are aggregated across the corpus to find the
first document containing each span, then joined back to remove the sentences of all later occurrences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, struct
from xxhash import xxh3_64_intdigest

from attrition.llm.arrays import lengths_to_offsets, run_starts, mix64
from attrition.llm.batches import (
    BatchSchema,
    slice_batches,
    to_bytes_list,
    flatten_bytes,
    with_arrow_columns,
)
from attrition.llm.rows import ROW_KEY, with_row_key, unique_column_name
from attrition.llm.spans import SPANS_SQL_TYPE, cut_out, merge_spans
from attrition.operators.records import skew_aware_join

# A sentence ends at a newline, at a full-width terminator, or at whitespace that follows an ASCII
# terminator and at most one closing quote or bracket.
STOPS = b".!?"
CLOSERS = b"\"')]"
WIDE_STOPS = "。！？"

_SPANS_SCHEMA = BatchSchema(
    doc_id="int64",
    text_hash="int64",
    span="int64",
    size="int32",
    start="int32",
    length="int32",
    again="bool",
)


@dataclass(frozen=True)
class SentenceSpanDedup:
    """Removes every sentence covered by a duplicate of an earlier span.

    A span is a window of `sentences` consecutive sentences, extended until it reaches `min_bytes`
    because shorter spans repeat by chance. A window with fewer sentences also counts once it reaches
    `long_bytes`, so sparsely punctuated passages are still detected. Sentences are compared by 64-bit
    hash and length, after normalizing whitespace and ASCII case.
    """

    sentences: int = 3
    min_bytes: int = 50
    long_bytes: int = 150

    def __post_init__(self):
        if self.sentences < 1:
            raise ValueError("A span needs at least one sentence")

    def apply(self, documents: DataFrame, removed_col: str = "removed") -> DataFrame:
        """Remove duplicate spans from `text` and record their byte ranges in `removed_col`.

        All input rows and columns are returned. The first occurrence is the one with the smallest
        `doc_id`, then the leftmost within the text. Rows with the same id are not deduplicated against
        each other. Rows with a null id are returned unchanged and do not affect other rows. Null and
        empty texts are unchanged, and a fully duplicated text becomes empty. If `removed_col` already
        exists, it is overwritten.
        """
        keyed_df = with_row_key(documents)
        texts_df = keyed_df.filter("doc_id IS NOT NULL").select(*ROW_KEY, "row.text")
        # Not cached: hashing twice is cheaper than persisting all spans between the aggregation and the join.
        spans_df = texts_df.mapInArrow(self._span_rows, _SPANS_SCHEMA.schema)
        span_stats_df = spans_df.groupBy("span", "size").agg(
            F.min("doc_id").alias("first"), count("*").alias("occurrences")
        )
        repeated_df = span_stats_df.filter("occurrences > 1").drop("occurrences")
        duplicates_df = skew_aware_join(spans_df, repeated_df, ["span", "size"]).filter(
            "doc_id > first OR again"
        )
        removals_df = duplicates_df.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "length")).alias("cuts")
        )

        temp_col = unique_column_name(documents, "work")
        joined_df = skew_aware_join(keyed_df, removals_df, ROW_KEY, "left")
        joined_df = joined_df.select(
            "row.*", struct("row.text", "cuts").alias(temp_col)
        ).drop("text")
        return with_arrow_columns(
            joined_df,
            temp_col,
            f"text STRING, {removed_col} {SPANS_SQL_TYPE}",
            _cut,
            keep_source=False,
        )

    def spans_of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extract all spans from concatenated texts.

        Returns arrays of text index, span hash, normalized size in bytes, and start and end offset within the text.
        """
        starts, ends = split_sentences(data, offsets)
        text = data.tobytes().lower()
        normalized = [
            b" ".join(text[start:end].split())
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        sentence_hashes = np.fromiter(map(xxh3_64_intdigest, normalized), np.uint64)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        max_end_idx = np.searchsorted(starts, offsets[text_idx + 1])
        cum_sizes = lengths_to_offsets(list(map(len, normalized)))

        sentence_idx = np.arange(len(starts))
        end_idx = np.maximum(
            sentence_idx + self.sentences,
            np.searchsorted(cum_sizes, cum_sizes[:-1] + self.min_bytes),
        )
        windows = [
            (sentence_idx[end_idx <= max_end_idx], end_idx[end_idx <= max_end_idx])
        ]
        for window_size in range(1, self.sentences):
            start_idx = sentence_idx[sentence_idx + window_size <= max_end_idx]
            start_idx = start_idx[
                cum_sizes[start_idx + window_size] - cum_sizes[start_idx]
                >= self.long_bytes
            ]
            windows.append((start_idx, start_idx + window_size))
        start_idx, end_idx = map(np.concatenate, zip(*windows))

        # Include the last sentence's trailing whitespace in the span.
        span_ends = np.minimum(
            np.append(starts[1:], len(data))[end_idx - 1],
            offsets[text_idx[start_idx] + 1],
        )
        text_starts = offsets[text_idx[start_idx]]
        span_hashes = _hash_spans(sentence_hashes, start_idx, end_idx)
        return (
            text_idx[start_idx],
            span_hashes,
            cum_sizes[end_idx] - cum_sizes[start_idx],
            starts[start_idx] - text_starts,
            span_ends - text_starts,
        )

    def _span_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            span_arrays = self.spans_of(*flatten_bytes(batch["text"]))
            order = np.argsort(span_arrays[1], kind="stable")
            text_idx, span_hashes, sizes, starts, ends = (
                values[order] for values in span_arrays
            )
            is_repeat_in_text = np.ones(len(order), bool)
            is_repeat_in_text[run_starts(span_hashes, sizes, text_idx)] = False
            keys = batch.select(ROW_KEY).take(text_idx).columns
            yield _SPANS_SCHEMA.batch(
                *keys, span_hashes, sizes, starts, ends - starts, is_repeat_in_text
            )


def split_sentences(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the sentences in UTF-8 texts, excluding surrounding whitespace."""
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    candidates = (
        np.flatnonzero(
            np.isin(data, np.frombuffer(STOPS, np.uint8), kind="sort")
            & ~is_boundary[1:]
        )
        + 1
    )
    candidates += (
        np.isin(data[candidates], list(CLOSERS)) & ~is_boundary[candidates + 1]
    )
    is_boundary[candidates[is_space[candidates]]] = True
    is_boundary[:-1] |= data == ord("\n")
    for terminator in map(str.encode, WIDE_STOPS):
        matches = np.flatnonzero(data[:-2] == terminator[0])
        is_boundary[
            matches[
                (data[matches + 1] == terminator[1])
                & (data[matches + 2] == terminator[2])
            ]
            + 3
        ] = True

    boundaries = np.flatnonzero(is_boundary)
    space_starts, space_ends = (
        np.flatnonzero(np.diff(is_space, prepend=False, append=False)).reshape(-1, 2).T
    )
    starts = boundaries[:-1].copy()
    ends = boundaries[1:].copy()
    has_leading_space = is_space[starts]
    has_trailing_space = is_space[ends - 1]
    starts[has_leading_space] = space_ends[
        np.searchsorted(space_ends, starts[has_leading_space], "right")
    ]
    ends[has_trailing_space] = space_starts[
        np.searchsorted(space_starts, ends[has_trailing_space]) - 1
    ]
    return starts[starts < ends], ends[starts < ends]


def _hash_spans(
    sentence_hashes: np.ndarray, start_idx: np.ndarray, end_idx: np.ndarray
) -> np.ndarray:
    """Compute each span's hash by chaining the hashes of its sentences."""
    span_hashes = np.zeros(len(start_idx), np.uint64)
    active_spans = np.arange(len(start_idx))
    current_idx = start_idx
    while len(active_spans):
        span_hashes[active_spans] = mix64(
            span_hashes[active_spans] + sentence_hashes[current_idx]
        )
        has_next = current_idx + 1 < end_idx[active_spans]
        active_spans = active_spans[has_next]
        current_idx = current_idx[has_next] + 1
    return span_hashes.view(np.int64)


def _cut(work: pa.StructArray) -> list:
    texts, removals = work.flatten()
    starts, lengths = (values.to_numpy() for values in removals.flatten().flatten())
    offsets = lengths_to_offsets(
        removals.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    ends = starts + lengths
    removed_spans = [
        list(zip(*merge_spans(starts[lo:hi], ends[lo:hi]))) if hi > lo else []
        for lo, hi in pairwise(offsets)
    ]
    deduped_texts = pa.array(
        list(map(cut_out, to_bytes_list(texts), removed_spans)),
        pa.binary(),
        mask=texts.is_null(),
    )
    return [deduped_texts.view(pa.string()), removed_spans]
