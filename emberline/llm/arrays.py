"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to well-distributed unsigned hashes, using the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    return splitmix64(splitmix64(first) + second.astype(np.uint64))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling at most ``max_weight``. An oversized item gets its own slice."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights,
                    cum_weights[start] - weights[start] + max_weight,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def blocks(count: int, size: int) -> Iterator[slice]:
    """Split ``count`` items into consecutive slices of at most ``size``."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return table[name].to_numpy(zero_copy_only=False)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key is split across batches."""
    pending = []
    for batch in batches:
        keys = column(batch, key)
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each node to the smallest node in its connected component.

    Tasks do this before emitting edges, so a cluster of n near-duplicates yields n - 1 edges instead of all pairs.
    """
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


class RowAccumulator:
    """Scatter-adds rows into a table in double precision. Each input row is added to ``fan_out`` target rows.

    NumPy scatters one element at a time. Rows are therefore buffered and added column by column, which avoids a
    per-element index and stays in the CPU cache. Pairs of columns are packed into a single complex column.
    """

    def __init__(self, num_rows: int, width: int, fan_out: int, capacity: int = 2**15):
        self._width, self._held = width, 0
        self._sums = np.zeros(((width + 1) // 2, num_rows), complex)
        self._values = np.empty((len(self._sums), capacity), np.complex64)
        self._targets = np.empty((fan_out, capacity), np.intp)

    def add(self, targets: np.ndarray, values: np.ndarray) -> None:
        """Add up to ``capacity`` contiguous float32 rows: ``values[i]`` to each of the rows ``targets[:, i]``."""
        if self._held + len(values) > self._targets.shape[1]:
            self._flush()
        padded = np.pad(values, ((0, 0), (0, 1))) if self._width % 2 else values
        slots = slice(self._held, self._held + len(values))
        self._values[:, slots], self._targets[:, slots], self._held = (
            padded.view(np.complex64).T,
            targets,
            slots.stop,
        )

    def totals(self) -> np.ndarray:
        """Flush the buffer and return the table of accumulated sums."""
        self._flush()
        return self._sums.T.copy().view(float)[:, : self._width]

    def _flush(self) -> None:
        for sums, values in zip(self._sums, self._values[:, : self._held]):
            # Copying loads the column into the CPU cache sequentially, which is far faster than random access.
            doubles = values.astype(complex)
            cached_sums = sums.copy()
            for targets in self._targets[:, : self._held]:
                np.add.at(cached_sums, targets, doubles)
            sums[:] = cached_sums
        self._held = 0


class HashIndex:
    """Looks up unsigned 64-bit hashes in a fixed list. A bitmap filters out most misses before the binary search."""

    _SHIFT = np.uint64(44)

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._occupied = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        self._occupied[hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes``, and their positions in the indexed list."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._SHIFT).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
