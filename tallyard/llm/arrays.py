"""NumPy utilities for runs, ranges and sliding windows."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# SplitMix64 increment and mixing multipliers.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like `numpy.isin`, using a hash table instead of a sort."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + _STEP
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _STEP
        combined += hashes[offset : offset + num_windows]
    return combined


def label_equal_windows(
    items: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Label the `width`-column windows of `items` at `starts`; windows share a label if and only if they are equal.

    Windows are grouped by sorting on their hash, then compared with the first window in their group.
    Hash collisions are resolved in later iterations. Each label is the index of a representative window.
    """
    labels = np.arange(len(starts))
    if not len(starts):
        return labels
    item_hashes = reduce(lambda acc, row: scrambled(acc + row), items, np.uint64(0))
    # Pack each window's index into the low bits of its hash so a plain sort can replace a much slower argsort.
    index_bits = len(starts).bit_length()
    pending = window_hashes(item_hashes, width)[
        starts
    ] >> index_bits << index_bits | labels.view(np.uint64)
    pending.sort()
    while len(pending):
        duplicates = np.flatnonzero(~is_run_start(pending >> index_bits))
        run_starts = np.maximum.accumulate(
            (duplicates - 1) * is_run_start(duplicates - np.arange(len(duplicates)))
        )
        candidates, representatives = pending[[duplicates, run_starts]].view(
            np.int64
        ) & ((1 << index_bits) - 1)
        is_equal = np.ones(len(duplicates), bool)
        for windows in sliding_window_view(items, width, axis=1):
            is_equal &= (
                windows[starts[candidates]] == windows[starts[representatives]]
            ).all(axis=1)
        labels[candidates[is_equal]] = representatives[is_equal]
        pending = pending[duplicates[~is_equal]]
    return labels
