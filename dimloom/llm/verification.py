"""Exact verification of the Jaccard join's candidate groups, without materializing a row per pair.

Each group is partitioned into bounded-size tiles, and all intersection sizes are computed per tile. Sets close to
the centroid of a large group are first extracted as a *clique*. Jaccard distance satisfies the triangle
inequality, so these sets all match each other and large clusters of near-duplicates need no pairwise comparison.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged
from dimloom.llm.components import find_local_roots
from dimloom.llm.frames import index_range, int_div
from dimloom.llm.segments import SizeBands
from dimloom.workspace import broadcast_keys_if_small, broadcast_if_small, materialize

_TILE_SHINGLES = 500_000
_MATRIX_COLUMNS = 4096
_TILES_PER_ROW = 2**32


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying incidence matrices."""
    codes, elements = pd.factorize(np.concatenate([left.values, right.values]))
    sides = np.split(codes, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(elements)) for side in sides)
    )
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    coordinates = [
        (len(sets), sets.rows(), columns[side])
        for sets, side in zip((left, right), sides, strict=True)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    width = int(is_shared.sum())
    for start in range(0, width, _MATRIX_COLUMNS):
        matrices = []
        for height, row_idx, col_idx in coordinates:
            in_block = (col_idx >= start) & (col_idx < start + _MATRIX_COLUMNS)
            matrices.append(
                np.zeros((height, min(_MATRIX_COLUMNS, width - start)), np.float32)
            )
            matrices[-1][row_idx[in_block], col_idx[in_block] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def _verify(tile: pa.Table, bands: SizeBands) -> pa.Table:
    """Return each matched set's root (the lowest connected set ID in the tile) and its number of matching documents."""
    tile = tile.sort_by("set_id")
    ids, copies, crowded, clique = (
        tile[name].to_numpy() for name in ("set_id", "copies", "crowded", "clique")
    )
    probes, indexed = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("asks", "listed")
    )
    sets = Ragged.of_hashes(tile["shingles"].combine_chunks())
    sizes = sets.sizes
    is_similar = bands.similar(
        _intersection_sizes(sets.take(probes), sets.take(indexed)),
        sizes[probes, None] + sizes[indexed],
    )
    # Count each pair once: in the home band of its larger set, and from the side guaranteed to find the other.
    in_home_band = bands.home_of(sizes) == tile["band"][0].as_py()
    rank = crowded * len(ids) + np.arange(len(ids))
    is_canonical_pair = (in_home_band[probes, None] | in_home_band[indexed]) & (
        rank[probes, None] < rank[indexed]
    )
    rows, columns = np.nonzero(
        is_similar & is_canonical_pair & (clique[probes, None] != clique[indexed])
    )
    left, right = probes[rows], indexed[columns]
    link_counts = (
        np.bincount(left, copies[right], len(ids))
        + np.bincount(right, copies[left], len(ids))
    ).astype(np.int64)
    return pa.table(
        {
            "set_id": ids,
            "root": ids[find_local_roots(len(ids), left, right)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _find_cliques(
    groups: DataFrame, views: DataFrame, bands: SizeBands, min_sets: int
) -> DataFrame | None:
    """Find cliques in groups with more than `min_sets` probe sets. Return `set_id`, `root` and intra-clique `links`.

    Centroid shingles are chosen by majority vote. A set near the centroid in both its bands joins the higher band's clique.
    """
    probes = groups.where("asks").select("group", "view")
    large_groups = (
        probes.groupBy("group")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > min_sets)
    )
    if not large_groups.count():
        return None
    members = probes.join(
        broadcast_if_small(materialize(large_groups, "large_groups")), "group"
    ).join(views, "view")
    member_shingles = members.select(
        "group", "members", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        member_shingles.groupBy(*member_shingles.columns)
        .count()
        .where(2 * F.col("count") > F.col("members"))
    )
    centroids = materialize(
        majority_shingles.groupBy("group").agg(
            F.collect_list("shingle").alias("centre")
        ),
        "centres",
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre")).cast("bigint")
    clique_members = materialize(
        members.join(broadcast_if_small(centroids), "group")
        .where(
            bands.within_half(intersection_size, F.size("shingles") + F.size("centre"))
        )
        .groupBy("set_id", "copies")
        .agg(F.max_by("group", "band").alias("group")),
        "close_sets",
    )
    totals = clique_members.groupBy("group").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    link_counts = (F.col("documents") - F.col("copies")).alias("links")
    return clique_members.join(
        broadcast_if_small(materialize(totals, "cliques")), "group"
    ).select("set_id", "root", link_counts)


def _grid_axis(role: str, capacity: Column, in_core: Column) -> tuple[Column, Column]:
    """Return a view's bucket on one axis of its group's grid, and how many buckets on that axis it is compared with.

    Core views occupy the last buckets and are not compared with each other.
    """
    n_outer_buckets = F.ceil(
        (F.col(f"n_{role}") - F.coalesce(F.col("core")[role], F.lit(0))) / capacity
    )
    n_core_buckets = F.ceil(F.coalesce(F.col("core")[role], F.lit(0)) / capacity)
    bucket = F.pmod(
        F.xxhash64("view"),
        F.greatest(
            F.when(in_core, n_core_buckets).otherwise(n_outer_buckets), F.lit(1)
        ),
    )
    return F.when(in_core, n_outer_buckets + bucket).otherwise(bucket), F.when(
        in_core, n_outer_buckets
    ).otherwise(n_outer_buckets + n_core_buckets)


def _tiles(
    groups: DataFrame, views: DataFrame, bands: SizeBands, tile_sets: int
) -> DataFrame:
    """Partition each group into a grid of probe views by indexed views. A group's *core* is its largest clique."""
    clique_sizes = groups.groupBy("group", "clique").agg(
        *[F.count_if(role).alias(role) for role in ("asks", "listed")]
    )
    group_sizes = clique_sizes.groupBy("group").agg(
        F.sum("asks").alias("n_asks"),
        F.sum("listed").alias("n_listed"),
        F.max(
            F.when(F.col("clique").isNotNull(), F.struct("asks", "listed", "clique"))
        ).alias("core"),
    )
    capacity = F.lit(np.clip(_TILE_SHINGLES // bands.tops, 1, tile_sets).tolist())[
        F.col("band").cast("int")
    ]
    in_core = F.col("clique") == F.col("core.clique")
    (row, height), (column, width) = (
        _grid_axis(role, capacity, in_core) for role in ("asks", "listed")
    )
    row_tiles = F.transform(
        index_range(F.when(F.col("asks"), width)),
        lambda i: F.col("row") * _TILES_PER_ROW + i,
    )
    column_tiles = F.transform(
        index_range(F.when(F.col("listed"), height)),
        lambda i: i * _TILES_PER_ROW + F.col("column"),
    )
    return (
        groups.join(
            broadcast_keys_if_small(materialize(group_sizes, "group_sizes")), "group"
        )
        .join(views, "view")
        .withColumns({"row": row, "column": column})
        .withColumn("tile", F.explode(F.array_union(row_tiles, column_tiles)))
        .select(
            *("group", "tile", "band", "set_id", "copies", "crowded", "shingles"),
            F.coalesce("clique", "set_id").alias("clique"),
            (
                F.col("asks") & (int_div(F.col("tile"), _TILES_PER_ROW) == F.col("row"))
            ).alias("asks"),
            (
                F.col("listed") & (F.col("tile") % _TILES_PER_ROW == F.col("column"))
            ).alias("listed"),
        )
    )


def verify_candidates(
    groups: DataFrame, views: DataFrame, bands: SizeBands, tile_sets: int
) -> DataFrame:
    """Return rows of `set_id`, a connected `root` and `links`. Summing `links` per set gives its matching document count."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify(tile, bands)

    def verify_groups(members: DataFrame) -> DataFrame:
        tiles = _tiles(members, views, bands, tile_sets).groupBy(
            "group", "band", "tile"
        )
        return tiles.applyInArrow(
            verify_tile, "set_id bigint, root bigint, links bigint"
        )

    cliques = _find_cliques(groups, views, bands, tile_sets)
    if cliques is None:
        return verify_groups(groups.withColumn("clique", F.lit(None).cast("bigint")))
    view_cliques = views.join(cliques, "set_id").select(
        "view", F.col("root").alias("clique")
    )
    return verify_groups(groups.join(view_cliques, "view", "left")).union(cliques)
