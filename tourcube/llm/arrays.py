"""NumPy helpers for hashing and for ragged data stored as a flat array with offsets."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to evenly distributed uint64 values with the SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Return one hash per row of equal-length integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + GOLDEN_GAMMA + column.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    return pd.Series(values, copy=False).duplicated(keep=False).to_numpy()


def cumcount(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element's value."""
    duplicate_idx = np.flatnonzero(is_duplicated(values))
    duplicate_idx = duplicate_idx[np.argsort(values[duplicate_idx], kind="stable")]
    counts = np.zeros(len(values), np.int64)
    counts[duplicate_idx] = concat_ranges(
        0, np.diff(run_offsets(values[duplicate_idx]))
    )
    return counts


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any window `[start, start + width)`."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
