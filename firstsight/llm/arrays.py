"""NumPy helpers used within a task. Many short sequences are stored as segments of a flat array, delimited by offsets."""

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO_64
    for shift, factor in zip((30, 27), MIX_FACTORS):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *sums.shape[1:]), sums.dtype)
    result[is_nonempty] = sums
    return result


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted values.

    Hashes are sorted with their index packed into the low bits, which is several times faster than ``argsort``.
    Falls back to ``argsort`` if the overwritten bits affect the order.
    """
    if values.dtype == np.uint64:
        index_mask = np.uint64((1 << len(values).bit_length()) - 1)
        order = (
            np.sort(values & ~index_mask | np.arange(len(values), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        sorted_values = values[order]
        if (sorted_values[1:] >= sorted_values[:-1]).all():
            return order, sorted_values
    order = np.argsort(values)
    return order, values[order]


class Groups:
    """An array grouped by value, with the distinct ``keys`` in ascending order and their group ``sizes``.

    ``inverse`` holds each element's group index, and ``examples`` holds the index of one element per group.
    """

    def __init__(self, values: np.ndarray):
        order, sorted_values = _sort_with_indices(values)
        starts = find_run_starts(sorted_values)
        self.keys = sorted_values[starts]
        self.examples = order[starts]
        self.sizes = np.diff(starts, append=len(values))
        self.inverse = np.empty(len(values), np.int64)
        self.inverse[order] = np.repeat(np.arange(len(starts)), self.sizes)

    def __len__(self) -> int:
        return len(self.keys)

    def total(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self), np.int64)
        np.add.at(totals, self.inverse, values)
        return totals

    def least(self, values: np.ndarray) -> np.ndarray:
        minima = values[self.examples]
        np.minimum.at(minima, self.inverse, values)
        return minima
