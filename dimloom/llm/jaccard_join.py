"""Exact similarity self-join of documents using Jaccard similarity over word shingles.

1. Deduplicate identical shingle sets and prune sets that cannot match any other (`shingle_sets`).
2. Probe an index of segment subsets with the remaining sets to find candidate groups (`segment_index`).
3. Verify each group exactly, producing link counts and a spanning forest (`verification`).
4. Merge the forests into connected components (`components`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.files import unique_name
from dimloom.llm.bloom import without
from dimloom.llm.components import connected_components
from dimloom.llm.frames import row_key
from dimloom.llm.segment_index import find_candidate_groups
from dimloom.llm.segments import SizeBands
from dimloom.llm.shingle_sets import find_candidate_views, describe_shingle_sets
from dimloom.llm.verification import verify_candidates
from dimloom.session import overridden
from dimloom.workspace import (
    SHUFFLE_CLEANUP_CONF,
    broadcast_keys_if_small,
    broadcast_if_small,
    materialize_and_clean_up,
    materialize,
)


def _min_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull().alias("last"), "key"))["key"]


def _with_component_leaders(shingle_sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return `set_id`, `n_links` and `leader` (the component's minimum key) for sets with linked documents."""
    roots = connected_components(forests.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    linked_sets = (
        shingle_sets.join(
            forests.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .where(F.col("n_links") > 0)
        .join(roots, "set_id", "left")
        .select("set_id", "key", "n_links", F.coalesce("root", "set_id").alias("root"))
    )
    leaders = materialize(
        linked_sets.groupBy("root").agg(_min_key().alias("leader")), "leaders"
    )
    return linked_sets.join(leaders, "root").select("set_id", "n_links", "leader")


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, crowd: int, tile_sets: int
) -> DataFrame:
    """Return `key`, `n_shingles`, `n_links` and the component `leader` for each input row."""
    bands = SizeBands(threshold)
    doc_sets = materialize(
        describe_shingle_sets(docs, bands, shingle_words), "documents"
    )

    def link_sets() -> DataFrame:
        sets = doc_sets.where(F.col("n_shingles") > 0).groupBy("set_id", "views")
        sets = materialize(
            sets.agg(_min_key().alias("key"), F.count("*").alias("copies")), "sets"
        )
        views = materialize(
            find_candidate_views(docs, sets, bands, shingle_words), "views"
        )
        groups = materialize(find_candidate_groups(views, bands, crowd), "candidates")
        return _with_component_leaders(
            sets,
            materialize(verify_candidates(groups, views, bands, tile_sets), "forests"),
        )

    with overridden(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        linked_sets = materialize_and_clean_up(link_sets, "linked_sets")
    return doc_sets.join(broadcast_keys_if_small(linked_sets), "set_id", "left").select(
        "key",
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("leader", "key").alias("leader"),
    )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    crowd: int = 32,
    tile_sets: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Each document is represented by its distinct word shingles, after splitting on ASCII whitespace and
    lowercasing A-Z. A text with fewer than `shingle_words` words yields a single shingle. Two rows are linked if
    their Jaccard similarity is at least `threshold`. Null and blank texts are never linked.

    `n_links` counts a row's matches, including identical texts and duplicate rows. `component_id` is the minimum
    id in the connected component, and is null only if every id in the component is null.

    `crowd` (see `find_candidate_groups`) and `tile_sets` (the maximum number of sets per tile side) are tuning
    parameters that do not affect the result.
    """
    return _assign_components(docs, threshold, shingle_words, crowd, tile_sets).select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    crowd: int = 32,
    tile_sets: int = 1024,
) -> DataFrame:
    """Return the row with the minimum id, unchanged, from each component of `find_similar_documents`.

    Texts without words are retained, but rows with the same id and text are always deduplicated to one row.
    """
    components = _assign_components(docs, threshold, shingle_words, crowd, tile_sets)
    key_col = unique_name("key")
    key_counts = components.groupBy(
        F.col("key").alias(key_col), (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    key_counts = materialize(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)), "duplicates"
    )
    keyed_docs = docs.select(row_key().alias(key_col), "*")
    deduplicated = without(keyed_docs, F.col(key_col), key_counts.select(key_col))
    if not (duplicate_leaders := key_counts.where("leads").select(key_col)).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(duplicate_leaders), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
