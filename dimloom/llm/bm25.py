"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

A posting's impact is its BM25 weight normalized by the entry's self-score. A score is therefore the fraction
of an entry's weight matched by the query, and one threshold works for entries of any length.

Blocks are ranges of entry IDs shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013). A block whose
maxima sum to less than the threshold is skipped without reading its postings. In the remaining blocks, cursors
advance from pivot to pivot (Broder et al., 2003; Ding and Suel, 2011), vectorized across queries.

Frequent terms would make every query visit every block, so each entry's most frequent terms are left out of the
posting lists, up to a total impact of half the threshold (Bayardo, Ma and Srikant, 2007). Any match must get the
other half from listed terms. WAND finds those candidates, and only they are fully scored, with no loss of recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, sizes_to_offsets, run_starts, slice_by_budget

K1, B = 1.2, 0.75

_BLOCK_ENTRIES = 4
_UNLISTED_SHARE = 0.5
# Limit on the number of block maxima in memory at once, unless a single query needs more.
_MAX_WORKING_CELLS = 2**18
_EPSILON = 1e-9


def impacts(entries: DataFrame) -> DataFrame:
    """Compute postings (`entry`, `term`, `impact`) from a materialized table of `entry` and non-empty `terms`."""
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    occurrences = entries.select(
        "entry", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    postings = occurrences.groupBy("entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((num_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = (
        idf
        * F.col("tf")
        * (K1 + 1)
        / (F.col("tf") + K1 * (1 - B + B * F.col("length") / (mean_length or 1)))
    )
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("entry"))
    return postings.join(doc_freqs, "term").select(
        "entry", "term", normalized_weight.alias("impact")
    )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and entry. A run holds the postings of one term in one block.

    Attributes:
        threshold: minimum score of a search result.
        terms: term hashes, indexed by term ID.
        runs: run IDs for each term.
        run_offsets, run_blocks, run_maxima: start offset, block ID and maximum impact of each run.
        unlisted: for each entry, the indices of its unlisted postings in `unlisted_terms` and `unlisted_impacts`.
    """

    threshold: float
    terms: pd.Index
    entries: np.ndarray
    impacts: np.ndarray
    runs: Ragged
    run_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    blocks: int
    unlisted: Ragged
    unlisted_terms: np.ndarray
    unlisted_impacts: np.ndarray

    @classmethod
    def of(
        cls,
        entries: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ) -> "BlockMaxIndex":
        """Build an index from postings with zero-based entry IDs."""
        vocabulary, term_ids, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        by_frequency = Ragged(
            np.lexsort([-doc_freqs[term_ids], entries]),
            sizes_to_offsets(np.bincount(entries)),
        )
        is_listed = (
            by_frequency.running_sums(impacts[by_frequency.values])
            > threshold * _UNLISTED_SHARE
        )
        listed = by_frequency.values[is_listed]
        unlisted = by_frequency.where(~is_listed)
        listed = listed[np.argsort(term_ids[listed], kind="stable")]
        block_ids = entries[listed] // _BLOCK_ENTRIES
        starts = np.flatnonzero(run_starts(term_ids[listed]) | run_starts(block_ids))
        run_counts = np.bincount(term_ids[listed[starts]], minlength=len(vocabulary))
        return cls(
            threshold=threshold,
            terms=pd.Index(vocabulary),
            entries=entries[listed],
            impacts=impacts[listed],
            runs=Ragged(np.arange(len(starts)), sizes_to_offsets(run_counts)),
            run_offsets=np.append(starts, len(listed)),
            run_blocks=block_ids[starts],
            run_maxima=np.maximum.reduceat(impacts[listed], starts),
            blocks=int(block_ids.max(initial=0)) + 1,
            unlisted=Ragged(np.arange(len(unlisted.values)), unlisted.offsets),
            unlisted_terms=term_ids[unlisted.values],
            unlisted_impacts=impacts[unlisted.values],
        )

    def search(self, queries: Ragged) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) meeting `threshold`. Queries hold term hashes; duplicates count once."""
        term_ids = self.terms.get_indexer(queries.values)
        pairs = np.sort((queries.rows() << 32 | term_ids)[term_ids >= 0])
        pairs = pairs[run_starts(pairs)]
        terms = Ragged(
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs, np.arange(len(queries) + 1) << 32),
        )
        for query_ids, entries, partial_scores in self._search_lists(
            terms, self.threshold * (1 - _UNLISTED_SHARE) - _EPSILON
        ):
            unlisted = self.unlisted.take(entries)
            lookup_pairs = (
                unlisted.spread(query_ids) << 32 | self.unlisted_terms[unlisted.values]
            )
            in_query = (
                pairs.take(np.searchsorted(pairs, lookup_pairs), mode="clip")
                == lookup_pairs
            )
            scores = partial_scores + unlisted.sums(
                self.unlisted_impacts[unlisted.values] * in_query
            )
            is_hit = scores >= self.threshold - _EPSILON
            yield from zip(
                query_ids[is_hit], entries[is_hit], scores[is_hit], strict=True
            )

    def _search_lists(
        self, terms: Ragged, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of the queries, entries and scores that meet `threshold` using only listed terms."""
        run_counts = terms.sums(self.runs.sizes[terms.values])
        for chunk in slice_by_budget(run_counts + self.blocks, _MAX_WORKING_CELLS):
            runs = self.runs.take(
                terms.values[terms.offsets[chunk.start] : terms.offsets[chunk.stop]]
            ).values
            cells = (
                np.repeat(
                    np.arange(chunk.stop - chunk.start) * self.blocks, run_counts[chunk]
                )
                + self.run_blocks[runs]
            )
            is_candidate = (np.bincount(cells, self.run_maxima[runs]) >= threshold)[
                cells
            ]
            for hit_cells, entries, scores in self._wand(
                cells[is_candidate], runs[is_candidate], threshold
            ):
                yield chunk.start + hit_cells // self.blocks, entries, scores

    def _wand(
        self, cells: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per run. Cursors in the same cell, a (query, block) pair, advance together."""
        positions = self.run_offsets[runs]
        while len(positions):
            order = np.argsort(
                cells * _BLOCK_ENTRIES + self.entries[positions] % _BLOCK_ENTRIES
            )
            cells = cells[order]
            runs = runs[order]
            positions = positions[order]
            cursors = Ragged(
                positions, np.append(np.flatnonzero(run_starts(cells)), len(positions))
            )
            cell_starts = cursors.offsets[:-1]
            # The pivot is the first entry where the cumulative sum of the cursors' maxima reaches the threshold.
            bounds = np.cumsum(self.run_maxima[runs])
            bounds -= cursors.spread(
                bounds[cell_starts] - self.run_maxima[runs[cell_starts]]
            )
            sentinel = self.blocks * _BLOCK_ENTRIES
            pivots = np.minimum.reduceat(
                np.where(bounds >= threshold, self.entries[positions], sentinel),
                cell_starts,
            )
            pivot = cursors.spread(pivots)
            ends = self.run_offsets[runs + 1]
            contributions = np.zeros(len(positions))
            active = np.flatnonzero(pivot < sentinel)
            while len(
                active := active[self.entries[positions[active]] <= pivot[active]]
            ):
                contributions[active] = self.impacts[positions[active]] * (
                    self.entries[positions[active]] == pivot[active]
                )
                positions[active] += 1
                active = active[positions[active] < ends[active]]
            scores = cursors.sums(contributions)
            is_hit = (scores >= threshold) & (pivots < sentinel)
            yield cells[cell_starts][is_hit], pivots[is_hit], scores[is_hit]
            has_next = (positions < ends) & (pivot < sentinel)
            cells = cells[has_next]
            runs = runs[has_next]
            positions = positions[has_next]
