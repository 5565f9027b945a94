"""Candidate generation for the Jaccard join, using cost-based probing of an inverted index of segment subsets.

Each view first looks for enough short posting lists of exactly matching subsets. A view that cannot find them
is *crowded*: it is mostly boilerplate, or one of many near duplicates. Crowded views get a second index that
includes their 1-deletion neighborhoods, so a rare segment can count twice and a frequent one can be skipped.
A pair with an uncrowded view is found by that view's probes, so the large second index holds only crowded views.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, slice_by_budget
from dimloom.llm.batches import arrow_schema, to_record_batch
from dimloom.llm.segments import SizeBands
from dimloom.workspace import broadcast_if_small, materialize

_POSTINGS_SCHEMA = "signature bigint, segment int, deleted boolean, view bigint, resident boolean, spare int"
_SHINGLES_PER_BATCH = 200_000


def _postings(views: DataFrame, bands: SizeBands, with_deletions: bool) -> DataFrame:
    """Build one posting per view and segment and, optionally, one per subset with a single element `deleted`."""
    schema = arrow_schema(_POSTINGS_SCHEMA)

    def index_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = Ragged.of_hashes(chunk["shingles"])
        band_ids = chunk["band"].to_numpy()
        view_signatures, signature_indices = bands.signatures(sets, band_ids)
        spare_steps = (1 + with_deletions) * bands.segments[
            band_ids
        ] - bands.steps_needed(sets.sizes, band_ids)
        view_cols = (
            chunk["view"].to_numpy(),
            bands.home_of(sets.sizes) == band_ids,
            spare_steps,
        )
        # Offset the signatures to keep the posting lists of the two indexes separate.
        signatures = view_signatures.values + np.uint64(with_deletions)
        segments = view_signatures.positions()
        variants = [(view_signatures, signatures, segments, False)]
        if with_deletions:
            variants.append(
                (
                    sets,
                    signatures[signature_indices] - sets.values,
                    segments[signature_indices],
                    True,
                )
            )
        for rows, hashes, segment_ids, deleted in variants:
            columns = [
                hashes.view(np.int64),
                segment_ids,
                np.full(len(hashes), deleted),
                *map(rows.spread, view_cols),
            ]
            yield to_record_batch(columns, schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_budget(
                batch["shingles"].value_lengths().to_numpy(), _SHINGLES_PER_BATCH
            ):
                yield from index_chunk(batch[row_slice])

    return views.select("view", "band", "shingles").mapInArrow(
        index_partition, _POSTINGS_SCHEMA
    )


def _allocate_probes(postings: DataFrame, with_deletions: bool) -> DataFrame:
    """Select the posting `lists` each view must probe, skipping up to `spare` of its most expensive steps.

    A segment's first step reads exactly matching subsets. Its second step reads subsets with one element added
    or removed, and requires the first. A step's cost is the number of postings it reads; zero-cost steps have
    no row. The result also includes `dearest`, the view's maximum step cost, and `group`, the minimum view ID
    across its lists.
    """
    deleted = F.col("deleted")
    exact_count = F.col("whole")
    deletion_count = F.col("cut")
    list_stats = (
        postings.groupBy("signature")
        .agg(
            F.count_if(~deleted).alias("whole"),
            F.count_if(deleted).alias("cut"),
            F.min("view").alias("least"),
            F.bool_or("resident").alias("has_resident"),
        )
        .where(
            (exact_count > 0)
            & (exact_count + deletion_count > 1)
            & F.col("has_resident")
        )
    )
    # Spark can split the skewed partition of a very frequent signature only when joining a materialized table.
    with_stats = postings.join(materialize(list_stats, "lists"), "signature")
    steps = with_stats.where(~deleted).withColumns(
        {"step": F.lit(1), "length": exact_count - 1}
    )
    cost = F.col("length")
    if with_deletions:
        second_step = {
            "step": F.lit(2),
            "length": F.when(deleted, exact_count).otherwise(deletion_count),
            "deleted": ~deleted,
        }
        steps = steps.union(with_stats.withColumns(second_step))
        # Use a cumulative cost so that a segment's second step is always skipped before its first.
        cost = F.sum("length").over(
            Window.partitionBy("view", "segment").orderBy("step")
        )
    by_cost_desc = Window.partitionBy("view").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    return (
        steps.repartition("view")
        .withColumn("cost", cost)
        .withColumn("rank", F.dense_rank().over(by_cost_desc))
        .where((F.col("rank") > F.col("spare")) & (F.col("length") > 0))
        .groupBy("view")
        .agg(
            F.min("least").alias("group"),
            F.max("cost").alias("dearest"),
            F.collect_list(F.struct("signature", "deleted")).alias("lists"),
        )
    )


def find_candidate_groups(
    views: DataFrame, bands: SizeBands, max_list_size: int
) -> DataFrame:
    """Return comparison candidates as groups rather than pairs: `group`, `view`, `asks`, `listed`, `crowded`.

    A view is on the probe side (`asks`) of only one group. That group's indexed side (`listed`) contains all its
    matches, except the uncrowded matches of a crowded view. Near duplicates probe mostly the same posting lists,
    so they share a group and each list is read once per group. A view is crowded if it must probe a list with
    more than `max_list_size` other views.
    """
    exact_index = _postings(views, bands, with_deletions=False)
    exact_probes = materialize(
        _allocate_probes(exact_index, with_deletions=False), "probes"
    )
    is_crowded = F.col("dearest") > max_list_size
    crowded_views = broadcast_if_small(
        exact_probes.where(is_crowded).select("view", F.lit(True).alias("crowded"))
    )
    deletion_index = _postings(
        views.join(crowded_views, "view", "left_semi"), bands, with_deletions=True
    )
    probes = exact_probes.where(~is_crowded).union(
        materialize(_allocate_probes(deletion_index, with_deletions=True), "probes")
    )
    probe_keys = probes.select("group", F.inline("lists")).distinct()
    matched_postings = probe_keys.join(
        exact_index.union(deletion_index), ["signature", "deleted"]
    )
    return (
        probes.select("group", "view", F.lit(True).alias("asks"))
        .union(matched_postings.select("group", "view", F.lit(False)))
        .groupBy("group", "view")
        .agg(F.bool_or("asks").alias("asks"), F.bool_or(~F.col("asks")).alias("listed"))
        .join(crowded_views, "view", "left")
        .fillna(False, "crowded")
    )
