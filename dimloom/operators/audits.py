"""Data quality checks for the dimension tables and their routing rules."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.text import ascii_lower, is_non_empty
from dimloom.functions.times import floor_div
from dimloom.operators.cells import (
    CELL_KEY_COLUMNS,
    ROW_PARTITION_COLUMNS,
    ROW_KEY_COLUMNS,
    explode_fields,
    is_tombstone,
    replay,
    to_entries,
)
from dimloom.operators.envelopes import DELETE, once, payload
from dimloom.operators.ordered import Timeline
from dimloom.operators.routing import ROUTED_COLUMNS
from dimloom.operators.rules import LOG_START, RuleSet
from dimloom.operators.skew import lookup, top_per_group
from dimloom.workspace import broadcast_pinned, materialize, pin


def _align_cells(**cells_by_name: DataFrame) -> DataFrame:
    """Return one row per cell key with a value column per named input, null where the cell is absent.

    The result is partitioned by dimension row, so per-row aggregations need no further shuffle.
    """
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            cells.select(*CELL_KEY_COLUMNS, F.col("value").alias(name))
            for name, cells in cells_by_name.items()
        ],
    )
    value_aggs = [F.max(name).alias(name) for name in cells_by_name]
    return (
        unioned.repartition(*ROW_PARTITION_COLUMNS)
        .groupBy(*ROW_PARTITION_COLUMNS, "qualifier", "family")
        .agg(*value_aggs)
    )


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two snapshots, with counts of added, removed and changed cells."""
    old_value, new_value = F.col("was"), F.col("now")
    change_type = (
        F.when(F.count(old_value) == 0, "inserted")
        .when(F.count(new_value) == 0, "deleted")
        .otherwise("updated")
    )
    return (
        _align_cells(was=before, now=after)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            change_type.alias("change"),
            F.count_if(old_value.isNull()).cast("int").alias("cells_added"),
            F.count_if(new_value.isNull()).cast("int").alias("cells_removed"),
            F.count_if(old_value != new_value).cast("int").alias("cells_changed"),
        )
        .where(F.greatest("cells_added", "cells_removed", "cells_changed") > 0)
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the store with the source and return the missing, extra and mismatched cells."""
    source_value = F.col("source_value")
    store_value = F.col("store_value")
    issue = (
        F.when(store_value.isNull(), "missing")
        .when(source_value.isNull(), "extra")
        .otherwise("different")
    )
    mismatches = _align_cells(source_value=expected, store_value=stored).where(
        ~source_value.eqNullSafe(store_value)
    )
    return mismatches.select(
        *CELL_KEY_COLUMNS, issue.alias("issue"), source_value, store_value
    )


def find_stale_cells(routed: DataFrame, rules: RuleSet, stored: DataFrame) -> DataFrame:
    """Return the cells that still hold a value after the source set the field to null or empty."""
    routed = materialize(rules.surviving(routed).select(*ROUTED_COLUMNS), "routed")
    empty_entries = explode_fields(routed).where(
        ~is_tombstone() & ~is_non_empty(F.col("value"))
    )
    clear_events = materialize(
        empty_entries.select(*CELL_KEY_COLUMNS, "seq", "value").distinct(), "clearings"
    )
    stale_candidates = (
        replay(routed, rules, stored)
        .where(F.col("value") != "")
        .join(
            clear_events.select(*CELL_KEY_COLUMNS).distinct(),
            list(CELL_KEY_COLUMNS),
            "left_semi",
        )
        .select(
            *CELL_KEY_COLUMNS,
            F.col("value").alias("shown"),
            F.coalesce("seq", F.lit(LOG_START)).alias("written_seq"),
        )
    )
    return (
        lookup(
            clear_events,
            materialize(stale_candidates, "cleared_cells"),
            CELL_KEY_COLUMNS,
        )
        .where(F.col("seq") > F.col("written_seq"))
        .groupBy(*CELL_KEY_COLUMNS, "shown")
        .agg(
            F.min("seq").alias("cleared_seq"),
            F.when(F.min_by(F.isnull("value"), "seq"), "null")
            .otherwise("empty")
            .alias("cleared_to"),
            F.count("*").alias("clearings"),
        )
        .withColumnRenamed("shown", "value")
    )


def arrival_order_divergence(routed: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the cells that would differ if changes were applied in arrival order instead of log order.

    Both replays are computed in a single aggregation that takes the latest value under each ordering.
    """
    orderings = {"log": F.col("seq"), "arrival": F.struct("arrived_at", "seq")}

    def get_final_value(name: str) -> Column:
        deleted_at = F.max(F.when(is_tombstone(), F.col(name))).over(
            Window.partitionBy(*ROW_PARTITION_COLUMNS)
        )
        return F.when(
            deleted_at.isNull() | (F.col(name) > deleted_at), F.col(f"{name}_value")
        ).alias(f"{name}_value")

    return (
        to_entries(rules.surviving(routed), carry=["arrived_at"])
        .groupBy(F.xxhash64(*CELL_KEY_COLUMNS), *CELL_KEY_COLUMNS)
        .agg(
            *[F.max(sort_key).alias(name) for name, sort_key in orderings.items()],
            *[
                F.max_by("value", sort_key).alias(f"{name}_value")
                for name, sort_key in orderings.items()
            ],
        )
        .select(*CELL_KEY_COLUMNS, *map(get_final_value, orderings))
        .where(~F.col("log_value").eqNullSafe(F.col("arrival_value")))
    )


def shared_target_conflicts(routed: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the rows written or deleted by multiple source tables, and how often the source switched."""
    events = materialize(
        once(
            rules.surviving(routed).select(
                *ROW_KEY_COLUMNS, "seq", "source_table", "op"
            )
        ),
        "row_changes",
    )
    return (
        Timeline.of(events, ROW_PARTITION_COLUMNS, F.col("seq"))
        .previous(source_before=F.col("source_table"))
        .rows.groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("source_table")).alias("source_tables"),
            F.count("*").alias("changes"),
            F.count_if(F.col("source_table") != F.col("source_before")).alias(
                "handovers"
            ),
            F.max_by("source_table", "seq").alias("last_source"),
            F.max_by("op", "seq").alias("last_op"),
        )
        .where(F.col("handovers") > 0)
    )


def find_hot_rows(routed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each table's `top_n` most frequently changed rows, with their share of its changes."""
    # Table totals are computed as grouping-set subtotals, which rank first, so the topic is scanned only once.
    with_totals = (
        routed.select(
            "seq", *ROW_KEY_COLUMNS, (F.col("op") == DELETE).alias("is_delete")
        )
        .distinct()
        .groupingSets([ROW_KEY_COLUMNS, ["sink_table"]], *ROW_KEY_COLUMNS)
        .agg(F.count("*").alias("changes"), F.count_if("is_delete").alias("deletes"))
    )
    ranked = top_per_group(
        with_totals,
        "sink_table",
        [F.desc("changes"), F.asc_nulls_first("row_key")],
        top_n + 1,
    )
    share = F.col("changes") / F.max("changes").over(Window.partitionBy("sink_table"))
    return ranked.select(
        "sink_table",
        (F.col("position") - 1).alias("position"),
        "row_key",
        "changes",
        "deletes",
        share.alias("share"),
    ).where(F.col("position") > 0)


def compute_split_points(cells: DataFrame, ranges: int = 8) -> DataFrame:
    """Return the row keys that split each table into `ranges` key ranges with near-equal row counts."""
    if ranges < 2:
        raise ValueError(f"ranges must be at least 2, not {ranges}")
    row_keys = materialize(cells.select(*ROW_KEY_COLUMNS).distinct(), "row_keys")
    table_sizes = pin(
        row_keys.groupBy("sink_table").agg(F.count("*").alias("row_count")),
        "table_sizes",
    )
    split_ranks = table_sizes.withColumn(
        "split_no", F.explode(F.sequence(F.lit(1), F.lit(ranges - 1)))
    ).withColumn(
        "rank", floor_div(F.col("split_no") * F.col("row_count") + ranges - 1, ranges)
    )
    ranked = (
        Timeline.of(row_keys, ["sink_table"], F.col("row_key")).numbered("rank").rows
    )
    return ranked.join(
        broadcast_pinned(split_ranks, table_sizes), ["sink_table", "rank"]
    ).select("sink_table", "split_no", F.col("row_key").alias("split_key"), "row_count")


def column_coverage(changes: DataFrame, rules: RuleSet) -> DataFrame:
    """Compare each current rule's column list with the fields observed in its source table's changes."""
    current_rules = rules.current()
    matched_changes = changes.join(
        rules.for_join(current_rules), "source_table", "left_semi"
    )
    non_empty_flags = F.transform_values(payload(), lambda _, value: value != "")
    observed_fields = (
        once(
            matched_changes.select(
                "seq", "source_table", non_empty_flags.alias("filled")
            )
        )
        .select("source_table", F.explode("filled").alias("field", "is_filled"))
        .groupBy("source_table", "field")
        .agg(F.count("*").alias("seen"), F.count_if("is_filled").alias("filled"))
    )
    configured_fields = current_rules.select(
        "source_table",
        F.explode("kept_columns").alias("field"),
        F.lit(True).alias("listed"),
    )
    is_observed = F.col("seen") > 0
    normalized_name_window = Window.partitionBy(
        "source_table", ascii_lower(F.trim("field"))
    )
    return (
        observed_fields.join(configured_fields, ["source_table", "field"], "full")
        .fillna(0, ["seen", "filled"])
        .select(
            "source_table",
            "field",
            F.when(~is_observed, "never_seen")
            .when(F.col("listed"), "kept")
            .otherwise("pruned")
            .alias("status"),
            "seen",
            "filled",
            F.when(
                ~is_observed,
                F.min(F.when(is_observed, F.col("field"))).over(normalized_name_window),
            ).alias("near_match"),
        )
    )
