"""Minimizer fingerprints (anchors) for finding candidate duplicate substrings and co-locating them.

The anchor of a window is the minimum hash of its shorter substrings. Identical windows have identical
anchors, and adjacent windows usually share one, so a text has about a tenth as many anchors as bytes.
If an anchor occurs in only one document, all its windows can be pruned. Every other anchor is assigned
a home tile, the shuffle key shared by its occurrences. Hash collisions only add false-positive candidates.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from attrition.llm.arrays import sliding_uint64_view, run_lengths, run_starts, mix64
from attrition.llm.batches import BatchSchema, to_binary_array, flatten_bytes

# Anchors that first occur in the same tile of a document share a home tile, so a duplicated passage is not fragmented.
TILE_BYTES = 512

# The lowest bit of a home tile key flags it as one of several salted keys for a skewed anchor.
MULTI_TILE_HOME = 1

# Both are shuffled as packed arrays: 32 bits per home tile or anchor (whose upper bits are its bucket), 16 per tile or count.
OCCURRENCES_SCHEMA = BatchSchema(
    bucket="int32", block="int32", anchors="binary", tiles="binary", tallies="binary"
)
SHARED_ANCHORS_SCHEMA = BatchSchema(
    block="int32", bucket="int32", anchors="binary", homes="binary"
)

_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share a document, tile and anchor."""

    starts: np.ndarray
    counts: np.ndarray
    documents: np.ndarray
    anchors: np.ndarray


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_length: int, num_buckets: int
) -> AnchorRuns:
    """Run-length encode the anchors of all windows of `window_length` bytes that fit within one document.

    The upper 32 bits of an anchor hold its bucket.
    """
    doc_sizes = np.diff(offsets)
    chunk_results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - window_length + 1, _CHUNK_SIZE):
        minimizers = _compute_minimizers(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_length - 1],
            window_length,
        )
        change_points = run_starts(minimizers)
        chunk_results.append((chunk_start + change_points, minimizers[change_points]))
    change_points, hashes = map(np.concatenate, zip(*chunk_results))

    is_start = np.zeros(len(data) + 1, bool)
    is_start[change_points] = True
    is_start[np.maximum(offsets[1:] - window_length + 1, offsets[:-1])] = True
    for start, size in zip(offsets.tolist(), doc_sizes.tolist()):
        is_start[start : start + size : TILE_BYTES] = True
    starts = np.flatnonzero(is_start[:-1])
    counts = run_lengths(starts, len(data))
    doc_indices = np.repeat(
        np.arange(len(doc_sizes)), np.diff(np.searchsorted(starts, offsets))
    )

    in_bounds = starts + window_length <= offsets[doc_indices + 1]
    hashes = mix64(
        hashes[np.searchsorted(change_points, starts[in_bounds], "right") - 1]
    ).view(np.int64)
    return AnchorRuns(
        starts[in_bounds],
        counts[in_bounds],
        doc_indices[in_bounds],
        (hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF,
    )


def collect_anchor_occurrences(
    block_id: int, runs: AnchorRuns, offsets: np.ndarray
) -> pa.Table:
    """Group a block's distinct anchors by bucket, each with the tile index of its first occurrence.

    Each `tallies` entry is twice the anchor's run count, plus one if the runs span multiple documents.
    """
    codes, anchors = pd.factorize(runs.anchors)
    first_indices = run_starts(np.maximum.accumulate(codes))
    first_docs = runs.documents[first_indices]
    packed_counts = 2 * np.minimum(np.bincount(codes), 0x7FFF)
    packed_counts[codes[runs.documents != first_docs[codes]]] |= 1
    tiles = (
        (runs.starts[first_indices] - offsets[first_docs] % TILE_BYTES) // TILE_BYTES
        + first_docs
    ).astype(np.uint16)
    return OCCURRENCES_SCHEMA.table(
        *_pack_by_receiver(
            anchors >> 32,
            block_id,
            anchors.astype(np.uint32),
            tiles,
            packed_counts.astype(np.uint16),
        )
    )


def find_shared_anchors(occurrences: pa.Table, skew_threshold: int) -> pa.Table:
    """Given one bucket's occurrences, return each block's multi-document anchors with their home tiles.

    The home tile is a hash of the anchor's tile in the first block that contains it. An anchor with more than
    `skew_threshold` runs is salted by block, with about one home tile per `skew_threshold` runs.
    """
    occurrences = occurrences.sort_by("block")
    anchors, blocks = _unpack_column(occurrences, "anchors", np.uint32, "block")
    tiles, packed_counts = (
        flatten_bytes(occurrences[name])[0].view(np.uint16)
        for name in ("tiles", "tallies")
    )
    codes, _ = pd.factorize(anchors)
    shared_indices = np.flatnonzero(
        (np.bincount(codes)[codes] > 1) | (packed_counts & 1 == 1)
    )
    run_counts = np.bincount(codes, packed_counts >> 1).astype(np.int64)[
        codes[shared_indices]
    ]
    first_indices = run_starts(np.maximum.accumulate(codes))[codes[shared_indices]]
    home_tiles = mix64(
        blocks[first_indices].astype(np.int64) << 16 | tiles[first_indices]
    ).astype(np.uint32) & ~np.uint32(MULTI_TILE_HOME)
    blocks = blocks[shared_indices]

    skewed = np.flatnonzero(run_counts > skew_threshold)
    # Round up to a power of two so that the anchors of one passage are salted alike even if their counts differ slightly.
    num_salts = 1 << np.ceil(np.log2(run_counts[skewed] / skew_threshold)).astype(
        np.int64
    )
    home_tiles[skewed] = (
        mix64(blocks[skewed] % num_salts << 32 | home_tiles[skewed]).astype(np.uint32)
        | MULTI_TILE_HOME
    )
    return SHARED_ANCHORS_SCHEMA.table(
        *_pack_by_receiver(
            blocks,
            occurrences["bucket"][0].as_py(),
            anchors[shared_indices],
            home_tiles,
        )
    )


def lookup_home_tiles(anchors: np.ndarray, shared_anchors: pa.Table) -> np.ndarray:
    """Return the home tile of each of a block's anchors, or -1 if the anchor occurs in no other document."""
    anchor_hashes, buckets = _unpack_column(
        shared_anchors, "anchors", np.uint32, "bucket"
    )
    home_tiles = np.append(
        flatten_bytes(shared_anchors["homes"])[0].view(np.uint32), -1
    )
    return home_tiles[
        pd.Index(buckets.astype(np.int64) << 32 | anchor_hashes).get_indexer(anchors)
    ]


def _compute_minimizers(data: np.ndarray, window_length: int) -> np.ndarray:
    """Return each window's minimum k-mer hash, where k is about two thirds of the window length."""
    kmer_length = max(window_length // 12, 1) * 8
    word_hashes = mix64(sliding_uint64_view(data))
    num_kmers = len(data) - kmer_length + 1
    hashes = word_hashes[:num_kmers].copy()
    for offset in range(8, kmer_length, 8):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_kmers]
    span = kmer_length
    while span < window_length:
        step = min(span - kmer_length + 1, window_length - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _pack_by_receiver(receivers: np.ndarray, sender: int, *columns: np.ndarray) -> list:
    """Group by receiver into one row each, packing the group's values from each column into a binary value."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    group_offsets = np.append(run_starts(receivers[order]), len(order))
    group_keys = receivers[order[group_offsets[:-1]]]
    return [
        group_keys,
        np.full(len(group_keys), sender),
        *(to_binary_array(values[order], group_offsets) for values in columns),
    ]


def _unpack_column(
    table: pa.Table, column: str, dtype: type, sender_col: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(table[column])
    return data.view(dtype), np.repeat(
        table[sender_col].to_numpy(), np.diff(offsets) // np.dtype(dtype).itemsize
    )
