"""Build the distinct shingle sets of a corpus and prune those that cannot be similar to any other.

Most sets have enough unique segments to rule out any match. Identifying them takes one shuffle of twelve bytes
per segment. Only the remaining sets are stored or indexed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, assign_buckets, mix64, run_starts
from dimloom.llm.batches import annotate, map_text_partitions
from dimloom.llm.bloom import bloom_join
from dimloom.llm.frames import row_key
from dimloom.llm.segments import SizeBands
from dimloom.llm.words import shingles, tokenize_whitespace
from dimloom.workspace import materialize

# Number of signatures a task buffers before flushing, and the approximate number per bucket.
_SIGNATURES_PER_BATCH = 500_000
_MIN_BUCKETS = 512
_KNOWN_SHARED = np.uint64(1)
_NO_VIEW = 0


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[Ragged, np.ndarray]:
    """Return each text's shingle set and a hash of the set that serves as its ID."""
    sets = shingles(tokenize_whitespace(texts), shingle_words).distinct()
    return sets, sets.sums(sets.values).view(np.int64)


def describe_shingle_sets(
    docs: DataFrame, bands: SizeBands, shingle_words: int
) -> DataFrame:
    """Return each row's `key`, `set_id`, `n_shingles` and `views`, with total and spare segment counts per view."""

    def describe_batch(texts: pa.Array) -> list:
        sets, set_ids = _build_shingle_sets(texts, shingle_words)
        views = bands.views(sets.sizes)
        segment_counts = bands.segments[views.values]
        spare_counts = segment_counts - bands.steps_needed(
            views.spread(sets.sizes), views.values
        )
        fields = [
            views.spread(set_ids) ^ views.values,
            views.values,
            segment_counts,
            spare_counts,
        ]
        structs = pa.StructArray.from_arrays(
            fields, ["view", "band", "segments", "spare"]
        )
        return [
            set_ids,
            sets.sizes,
            pa.ListArray.from_arrays(views.offsets.astype(np.int32), structs),
        ]

    views_type = (
        "array<struct<view: bigint, band: bigint, segments: bigint, spare: bigint>>"
    )
    keyed_docs = docs.select(row_key().alias("key"), "text")
    return annotate(
        keyed_docs,
        describe_batch,
        f"set_id bigint, n_shingles bigint, views {views_type}",
    ).drop("text")


def _sort_and_flag_shared(
    signatures: np.ndarray, views: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both arrays sorted by signature, plus a mask of the signatures shared by multiple distinct views."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    views = views[order]
    runs = Ragged(views, np.append(np.flatnonzero(run_starts(signatures)), len(views)))
    return (
        signatures,
        views,
        runs.spread(runs.sums(views != runs.spread(views[runs.offsets[:-1]])) > 0),
    )


def _pack_signatures(
    signatures: np.ndarray, views: np.ndarray, num_buckets: int
) -> list:
    """Deduplicate signatures and pack them into one row per bucket.

    Views whose signature is already shared within the batch are flagged and salted across all buckets. Only the
    low 32 bits of a signature are shuffled; a hash collision can only retain an extra candidate view.
    """
    signatures, views, is_shared = _sort_and_flag_shared(
        signatures & ~_KNOWN_SHARED, views
    )
    is_first = run_starts(signatures)
    salted_keys = (
        mix64(signatures[is_shared] + views[is_shared].view(np.uint64)) | _KNOWN_SHARED
    )
    keys = np.concatenate([signatures[is_first], salted_keys])
    view_ids = np.concatenate(
        [np.where(is_shared, _NO_VIEW, views)[is_first], views[is_shared]]
    )
    keys, unique_indices = np.unique(keys, return_index=True)
    bucket_ids = assign_buckets(keys, num_buckets)
    starts = np.flatnonzero(run_starts(bucket_ids))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (keys.astype(np.int32), view_ids[unique_indices])
    ]
    return [bucket_ids[starts], *lists]


def _count_shared(parcels: pa.Table) -> pa.Table:
    keys, views = (
        parcels[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "views")
    )
    keys, views, is_shared = _sort_and_flag_shared(keys, views)
    should_count = (is_shared | (keys & int(_KNOWN_SHARED) > 0)) & (views != _NO_VIEW)
    pairs = pa.table({"view": views[should_count], "key": keys[should_count]})
    counts = pairs.group_by("view", use_threads=False).aggregate(
        [("key", "count_distinct")]
    )
    return pa.table({"view": counts["view"], "shared": counts["key_count_distinct"]})


def _count_shared_segments(
    docs: DataFrame, bands: SizeBands, shingle_words: int, num_buckets: int
) -> DataFrame:
    """Return an upper bound on the number of segments each view shares with other views."""

    def emit_signatures(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        signatures, view_ids = [], []
        for chunk in chunks:
            sets, set_ids = _build_shingle_sets(chunk["text"], shingle_words)
            views = bands.views(sets.sizes)
            view_signatures, _ = bands.signatures(sets.take(views.rows()), views.values)
            signatures.append(view_signatures.values)
            view_ids.append(
                view_signatures.spread(views.spread(set_ids) ^ views.values)
            )
            if sum(map(len, view_ids)) >= _SIGNATURES_PER_BATCH:
                yield _pack_signatures(
                    np.concatenate(signatures), np.concatenate(view_ids), num_buckets
                )
                signatures, view_ids = [], []
        if view_ids:
            yield _pack_signatures(
                np.concatenate(signatures), np.concatenate(view_ids), num_buckets
            )

    packed_df = map_text_partitions(
        docs, emit_signatures, "bucket bigint, keys array<int>, views array<bigint>"
    )
    counts = packed_df.groupBy("bucket").applyInArrow(
        _count_shared, "view bigint, shared bigint"
    )
    return counts.groupBy("view").agg(F.sum("shared").alias("shared"))


def find_candidate_views(
    docs: DataFrame, sets: DataFrame, bands: SizeBands, shingle_words: int
) -> DataFrame:
    """Return views with more shared segments than spare segments: `view`, `band`, `set_id`, `copies`, `shingles`.

    `sets` must be a materialized table with one `describe_shingle_sets` row per set, plus its number of `copies`.
    """
    views = sets.select("key", "set_id", "copies", F.inline("views"))
    num_buckets = max(
        _MIN_BUCKETS,
        (views.agg(F.sum("segments")).first()[0] or 0) // _SIGNATURES_PER_BATCH,
    )
    candidates = (
        views.join(
            _count_shared_segments(docs, bands, shingle_words, num_buckets), "view"
        )
        .where(F.col("shared") > F.col("spare"))
        .select("key", "view", "band", "set_id", "copies")
    )
    texts = bloom_join(
        docs.select(row_key().alias("key"), "text"),
        materialize(candidates, "contenders"),
    )
    texts = texts.drop("key").dropDuplicates(["view"])
    with_shingles = annotate(
        texts,
        lambda chunk: [_build_shingle_sets(chunk, shingle_words)[0].to_arrow()],
        "shingles array<bigint>",
    )
    return with_shingles.drop("text")
