"""Traverse chains of links of any length using pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.operators.skew import lookup, salted_join
from dimloom.workspace import materialize_and_clean_up, fits_broadcast, materialize

ENDED, CYCLE, _OPEN = "ended", "cycle", "open"

# Jumps need no shuffle while the paths are small enough to broadcast, so several run per iteration.
_MAX_BROADCAST_JUMPS = 5


def _extend_paths(joined: DataFrame) -> DataFrame:
    """Extend each open path with `ahead`, the path starting at the node it has reached."""
    is_open = F.col("state") == _OPEN

    def update_if_open(name: str, value: Column) -> Column:
        return F.when(is_open, value).otherwise(F.col(name)).alias(name)

    return joined.select(
        "node",
        update_if_open("reached", F.col("ahead.reached")),
        update_if_open("hops", F.col("hops") + F.col("ahead.hops")),
        update_if_open("path", F.concat("ahead.path", "path")),
        update_if_open("end", F.col("ahead.end")),
        update_if_open("state", F.col("ahead.state")),
    )


def _advance_open_paths(paths: DataFrame) -> DataFrame:
    successor_paths = paths.select(
        F.col("node").alias("reached"), F.struct(*paths.columns[1:]).alias("ahead")
    )
    open_paths = paths.where(F.col("state") == _OPEN)
    if fits_broadcast(paths):
        for _ in range(_MAX_BROADCAST_JUMPS):
            open_paths = _extend_paths(
                open_paths.join(F.broadcast(successor_paths), "reached", "left")
            )
    else:
        open_paths = _extend_paths(
            salted_join(open_paths, successor_paths, ["reached"])
        )
    # Stop a path once it revisits a node; otherwise it would double in length on every later iteration.
    has_cycle = (F.col("state") == _OPEN) & F.array_contains("path", F.col("reached"))
    open_paths = open_paths.withColumn(
        "state", F.when(has_cycle, CYCLE).otherwise(F.col("state"))
    )
    open_paths = open_paths.withColumn(
        "path", F.when(F.col("state") != CYCLE, F.col("path"))
    )
    return paths.where(F.col("state") != _OPEN).unionByName(open_paths)


def follow_links(nodes: DataFrame, with_paths: bool = False) -> DataFrame:
    """Follow the links from every node to its terminal node.

    `nodes` has a unique `node`, a `link` that is null or another row's node, and an arbitrary `label`. The
    result has `node` and `state` (`ENDED` or `CYCLE`). `ENDED` rows also have `end` (the terminal node's
    label), `hops` and, if `with_paths` is set, the `path` from the terminal node back to the start node.

    Each iteration at least doubles the distance covered, so the iteration count is logarithmic in the longest
    chain. Each iteration is materialized to truncate the lineage. If one completes no new path, all
    remaining open paths lead into cycles.
    """
    return materialize_and_clean_up(
        lambda: _traverse_to_terminal_nodes(nodes, with_paths), "chain_ends"
    )


def _traverse_to_terminal_nodes(nodes: DataFrame, with_paths: bool) -> DataFrame:
    has_link = F.col("link").isNotNull()
    paths = nodes.select(
        "node",
        F.coalesce("link", "node").alias("reached"),
        has_link.cast("bigint").alias("hops"),
        F.array_compact(
            F.array(F.when(has_link & F.lit(with_paths), F.col("node")))
        ).alias("path"),
        F.when(~has_link, F.col("label")).alias("end"),
        F.when(has_link, _OPEN).otherwise(ENDED).alias("state"),
    )
    previous_ended_count = None
    while True:
        paths = materialize(paths, "walks")
        ended_count, open_count = paths.agg(
            F.count_if(paths.state == ENDED), F.count_if(paths.state == _OPEN)
        ).first()
        if not open_count or ended_count == previous_ended_count:
            break
        paths = _advance_open_paths(paths)
        previous_ended_count = ended_count
    has_ended = F.col("state") == ENDED
    path_columns = (
        [F.when(has_ended, F.array_prepend("path", F.col("reached"))).alias("path")]
        if with_paths
        else []
    )
    return paths.select(
        "node",
        F.when(has_ended, ENDED).otherwise(CYCLE).alias("state"),
        "end",
        F.when(has_ended, F.col("hops")).alias("hops"),
        *path_columns,
    )


def subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each `node` and its descendants, in a forest where `link` is the parent.

    In each iteration a node propagates its sums to the linked ancestor, then doubles its link distance. This
    avoids building the transitive closure.
    """
    sum_exprs = [
        F.sum(name).cast(nodes.schema[name].dataType).alias(name) for name in measures
    ]

    def propagate_sums() -> DataFrame:
        partial_sums = materialize(nodes.select("node", "link", *measures), "subtrees")
        while not (linked_nodes := partial_sums.dropna(subset="link")).isEmpty():
            with_next_link = lookup(
                partial_sums,
                linked_nodes.selectExpr("node AS link", "link AS further"),
                ["link"],
            )
            contributions = with_next_link.select("node", "further", *measures).union(
                linked_nodes.select("link", F.lit(None), *measures)
            )
            partial_sums = materialize(
                contributions.groupBy("node").agg(
                    F.max("further").alias("link"), *sum_exprs
                ),
                "subtrees",
            )
        return partial_sums.drop("link")

    return materialize_and_clean_up(propagate_sums, "subtree_sums")
