"""Pigeonhole signatures for the Jaccard join (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H elements, where H depends on their sizes. The element universe is
hash-partitioned into segments. A missed exact-match probe proves that a segment has at least one difference,
and an additional missed 1-deletion probe proves that it has at least two. If the missed probes prove H + 1
differences from a set, that set is not similar. Each probe that can prove one difference is a *step*.

The number of segments depends on the size band. A pair is compared in the band of its larger set, so each set
has one *view* in its home band (the `resident` view) and may have a second view in the next band.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column

from dimloom.llm.arrays import Ragged, assign_buckets, mix64

_FIRST_BAND_MAX_SIZE = 8
_MAX_SET_SIZE = 2**31


class SizeBands:
    """Size bands and segment counts for a Jaccard threshold. All bounds are integers to avoid rounding errors."""

    def __init__(self, threshold: float):
        if not 0.01 <= threshold <= 1:
            raise ValueError(
                f"the threshold must lie between 0.01 and 1, not {threshold}"
            )
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        upper_bounds = [_FIRST_BAND_MAX_SIZE]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, self._largest_partner(upper_bounds[-1]))
            )
        self.tops = np.array(upper_bounds)
        # Add a few extra segments so that even the largest set in a band can skip its most frequent ones.
        self.segments = (
            self.steps_needed(self.tops, np.arange(len(upper_bounds))) * 8 // 7 + 2
        )

    def similar(self, intersections: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return self._of * intersections >= self._shared * (size_sums - intersections)

    def within_half(self, intersections: Column, size_sums: Column) -> Column:
        """Check whether the Jaccard distance is at most half the maximum allowed by the threshold."""
        return 2 * self._of * intersections >= (self._of + self._shared) * (
            size_sums - intersections
        )

    def home_of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def views(self, sizes: np.ndarray) -> Ragged:
        """Return the bands in which each set can have a match. Empty sets have none."""
        home_band = self.home_of(sizes)
        return Ragged.ranges(
            home_band,
            (sizes > 0) * (1 + (self._largest_partner(sizes) > self.tops[home_band])),
        )

    def steps_needed(self, sizes: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
        """Return one plus the maximum symmetric difference size between each set and a similar set in the band."""
        size_sums = sizes + np.minimum(
            self._largest_partner(sizes), self.tops[band_ids]
        )
        return (self._of - self._shared) * size_sums // (self._of + self._shared) + 1

    def signatures(
        self, sets: Ragged, band_ids: np.ndarray
    ) -> tuple[Ragged, np.ndarray]:
        """Return each view's per-segment subset hashes and, for each element, the index of its subset's hash.

        Signatures are additive, so subtracting an element gives the signature of the subset without it.
        """
        segments = Ragged.ranges(band_ids << 40, self.segments[band_ids])
        indices = sets.spread(segments.offsets[:-1]) + assign_buckets(
            sets.values, sets.spread(self.segments[band_ids])
        )
        hashes = mix64(segments.values)
        np.add.at(hashes, indices, sets.values)
        return Ragged(hashes, segments.offsets), indices

    def _largest_partner(self, sizes: np.ndarray | int) -> np.ndarray | int:
        return sizes * self._of // self._shared
