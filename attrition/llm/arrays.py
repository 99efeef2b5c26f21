"""Run-length, range and hashing utilities for flat NumPy arrays."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the lengths of consecutive runs, the last of which ends at `total_length`."""
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:]
    ends[-1:] = total_length
    return ends - starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item after concatenation, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of a byte array as overlapping 64-bit integers, one starting at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
