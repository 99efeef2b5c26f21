"""Helpers for merging byte spans and removing them from text."""

import numpy as np
import pyarrow as pa

# Arrow and Spark SQL types for a list of half-open spans.
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
SPANS_SQL_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap_before = np.ones(len(starts) + 1, bool)
    has_gap_before[1:-1] = starts[1:] > max_ends[:-1]
    return starts[has_gap_before[:-1]], max_ends[has_gap_before[1:]]


def cut_out(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given spans from `text`. Spans must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
