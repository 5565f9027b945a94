"""Compact document fingerprints for estimating Jaccard similarity.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in
each bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few low-order bits
of each bin are stored (Li and Koenig, 2010). No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, assign_buckets, mix64
from dimloom.llm.batches import annotate
from dimloom.llm.words import shingles, tokenize_whitespace

_EMPTY_BIN = np.iinfo(np.uint64).max
_NEVER_PROBED = np.iinfo(np.int32).max
_MAX_BINS = 1024


def _probe_order(num_bins: int) -> np.ndarray:
    """Precompute the probe order for densification.

    Element [source, target] is `attempt * num_bins + source` for the first attempt at which the target bin
    probes the source bin. Each bin probes itself first, then follows its own random sequence. The minimum over
    a document's non-empty bins thus gives the source that probing would find, at no extra cost when most are empty.
    """
    targets = np.arange(num_bins)
    order = np.full((num_bins, num_bins), _NEVER_PROBED, np.int32)
    sources = targets
    attempt = 0
    num_missing = num_bins * num_bins
    while num_missing:
        is_new = order[sources, targets] == _NEVER_PROBED
        order[sources[is_new], targets[is_new]] = attempt * num_bins + sources[is_new]
        num_missing = num_missing - is_new.sum()
        attempt = attempt + 1
        sources = assign_buckets(mix64(attempt * num_bins + targets), num_bins)
    return order


@dataclass(frozen=True)
class MinHash:
    """Fingerprint settings: number of `bins`, `bits` per bin, and shingle length in words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or not 0 < self.bins <= _MAX_BINS
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                f"up to {_MAX_BINS} bins of 1, 2, 4, 8 or 16 bits must fill whole 64-bit words"
            )


def _bin_minima(hashes: Ragged, probe_order: np.ndarray) -> np.ndarray:
    num_bins = len(probe_order)
    minima = np.full((len(hashes), num_bins), _EMPTY_BIN, np.uint64)
    np.minimum.at(
        minima.ravel(),
        hashes.rows() * num_bins + assign_buckets(hashes.values, num_bins),
        hashes.values,
    )
    is_nonempty = minima != _EMPTY_BIN
    for row in np.flatnonzero(is_nonempty.any(axis=1) & ~is_nonempty.all(axis=1)):
        minima[row] = minima[row, probe_order[is_nonempty[row]].min(axis=0) % num_bins]
    return minima


def _pack_minima(minima: np.ndarray, bits: int) -> Ragged:
    # Salt with the bin index so collisions are independent, even between bins filled from the same source.
    low_bits = mix64(minima + mix64(np.arange(minima.shape[1]))) & np.uint64(
        2**bits - 1
    )
    words = (
        low_bits.reshape(len(low_bits), -1, 64 // bits)
        << np.arange(0, 64, bits, dtype=np.uint64)
    ).sum(axis=2)
    return Ragged(words.ravel(), np.arange(len(words) + 1) * words.shape[1])


def with_fingerprints(
    docs: DataFrame, scheme: MinHash = MinHash(), output_col: str = "fingerprint"
) -> DataFrame:
    """Add the packed fingerprint of each full `text` as an array<bigint> column.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle forms a single shingle.
    Identical texts get the same fingerprint, as do all null, empty and blank texts. All rows are preserved.
    """
    probe_order = _probe_order(scheme.bins)

    def compute_fingerprints(texts: pa.Array) -> list:
        hashes = shingles(tokenize_whitespace(texts), scheme.shingle_words)
        return [_pack_minima(_bin_minima(hashes, probe_order), scheme.bits).to_arrow()]

    return annotate(docs, compute_fingerprints, f"{output_col} array<bigint>")


def estimate_jaccard(
    left: Column, right: Column, scheme: MinHash = MinHash()
) -> Column:
    """Estimate Jaccard similarity in [0, 1] as the fraction of matching bins, corrected for random collisions."""
    low_bit_mask = (
        sum(1 << shift for shift in range(0, 64, scheme.bits))
        if scheme.bits > 1
        else -1
    )

    def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
        shifted = [
            F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
            for shift in range(scheme.bits)
        ]
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
        )

    num_mismatches = F.aggregate(
        F.zip_with(left, right, count_mismatched_bins), F.lit(0), lambda acc, x: acc + x
    )
    estimate = 1 - num_mismatches / (scheme.bins * (1 - 0.5**scheme.bits))
    return F.when(
        left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
