"""NumPy helpers for hashing and for ragged arrays, which are stored as a flat array plus row sizes."""

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return mix_hashes(left * _GOLDEN + np.asarray(right).astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, indexed by its start. Each pass doubles the width covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, batch_size: int) -> list[slice]:
    """Return slices that group consecutive whole rows into batches of about ``batch_size`` elements."""
    starts, counts = find_runs(sizes_to_offsets(sizes)[:-1] // batch_size)
    return [
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def distinct_per_row(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the new row sizes."""
    values, _, sizes = counts_per_row(values, sizes)
    return values, sizes


def counts_per_row(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts within the row, and the new row sizes."""
    values = values.copy()
    offsets = sizes_to_offsets(sizes).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    run_starts, counts = find_runs(values, parent_indices(sizes))
    return values[run_starts], counts, np.diff(np.searchsorted(run_starts, offsets))


class HashLookup:
    """Bucketed index over distinct, well-mixed 64-bit hashes. Lookups are much faster than a binary search."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        self._firsts = np.searchsorted(
            self._hashes, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype("i4")

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash in the original array, or -1 if it is not found."""
        slots = self._firsts[(queries >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[slots] < queries)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < queries[pending]]
        return np.where(self._hashes[slots] == queries, self._places[slots], -1)
