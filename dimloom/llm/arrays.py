"""NumPy helpers for ragged arrays and hashing within a single batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with SplitMix64, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def assign_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map uint64 hashes uniformly to buckets using their upper 32 bits."""
    return ((hashes >> np.uint64(32)).view(np.int64) * num_buckets) >> 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive row slices that each cost at most `budget`. A row over budget gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given `starts` and `sizes`."""
        offsets = sizes_to_offsets(sizes)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @classmethod
    def of_hashes(cls, lists: pa.ListArray) -> "Ragged":
        """Read an array<bigint> column as unsigned hashes."""
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of `per_row` once per value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def rows(self) -> np.ndarray:
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value`, an array aligned with `values`, within each row."""
        is_nonempty = self.sizes > 0
        nonempty_sums = np.add.reduceat(per_value, self.offsets[:-1][is_nonempty])
        totals = np.zeros(len(self), nonempty_sums.dtype)
        totals[is_nonempty] = nonempty_sums
        return totals

    def running_sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative sum of `per_value` within each row."""
        prefix_sums = np.concatenate([[0], np.cumsum(per_value)])
        return prefix_sums[1:] - self.spread(prefix_sums[self.offsets[:-1]])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        indices = Ragged.ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return Ragged(self.values[indices.values], indices.offsets)

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit values to an array<bigint> column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )
