"""Maintenance jobs that reconcile the store's tables and columns with the rules."""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.rules import RuleSet
from dimloom.sinks.store import DimensionStore
from dimloom.workspace import materialize

_COLUMN_KEY = ["sink_table", "family", "qualifier"]


def apply_lifecycle(store: DimensionStore, rules: RuleSet) -> None:
    """Create, drop and recreate tables according to the rule events, and purge the dropped tables' files.

    Deleting a rule drops its target table even if another source shares it. The sync jobs recreate
    the table as they continue writing for that source.
    """
    with store.altering() as catalog:
        catalog.follow(rules.table_states(keep_fed=False).collect())
    store.purge_dropped()


def create_missing_tables(
    store: DimensionStore, rules: RuleSet, all_families: bool = False
) -> None:
    """Create any missing target tables for the current rules, leaving existing tables unchanged.

    A new table gets the column families of its oldest rule or, with `all_families`, of all its rules.
    """
    current_rules = sorted(
        rules.current()
        .select("sink_table", "position", "source_table", "families", "seq")
        .collect()
    )
    with store.altering() as catalog:
        for table_name, (oldest_rule, *other_rules) in groupby(
            current_rules, key=lambda rule: rule.sink_table
        ):
            extra_families = (
                [family for rule in other_rules for family in rule.families]
                if all_families
                else []
            )
            catalog.create_table(
                table_name, oldest_rule.families + extra_families, oldest_rule.seq
            )


def drop_orphaned_tables(store: DimensionStore, rules: RuleSet) -> None:
    """Drop tables in the store's namespace that no current rule targets, and purge their cells."""
    target_tables = {
        rule.sink_table
        for rule in rules.current().select("sink_table").distinct().collect()
    }
    with store.altering() as catalog:
        for table_name in set(catalog.tables.get(store.namespace, ())) - target_tables:
            catalog.drop_table(table_name)
    store.purge_dropped()


def _with_action(cells: DataFrame, rules: RuleSet) -> DataFrame:
    """Add an `action` column based on the current rules: keep, drop_table, drop_family or drop_column."""
    array_cols = ("families", "kept_columns")
    allowlists = (
        rules.current()
        .groupBy("sink_table")
        .agg(*[F.flatten(F.collect_set(name)).alias(name) for name in array_cols])
    )
    action = (
        F.when(F.col("families").isNull(), "drop_table")
        .when(~F.array_contains("families", F.col("family")), "drop_family")
        .when(~F.array_contains("kept_columns", F.col("qualifier")), "drop_column")
        .otherwise("keep")
    )
    return (
        cells.join(rules.for_join(allowlists), "sink_table", "left")
        .withColumn("action", action)
        .drop(*array_cols)
    )


def _remove_unlisted_cells(store: DimensionStore, rules: RuleSet) -> None:
    store.remove_cells(
        lambda cells: _with_action(cells, rules).withColumn(
            "doomed", F.col("action") != "keep"
        )
    )


def prune_to_rules(store: DimensionStore, rules: RuleSet) -> DataFrame:
    """Remove tables, column families and columns that no current rule references.

    Returns one row per stored column, with its `action` and its cell counts before and after pruning.
    """

    def count_cells(count_col: str) -> DataFrame:
        return store.cells().groupBy(*_COLUMN_KEY).agg(F.count("*").alias(count_col))

    initial_counts = materialize(
        _with_action(count_cells("cells_before"), rules), "stored_columns"
    )
    drop_orphaned_tables(store, rules)
    _remove_unlisted_cells(store, rules)
    report = initial_counts.join(
        count_cells("cells_after"), _COLUMN_KEY, "left"
    ).fillna(0, "cells_after")
    return report.select(*_COLUMN_KEY, "action", "cells_before", "cells_after")


def maintain(
    store: DimensionStore, rules: RuleSet, deleted_rows: DataFrame
) -> DataFrame:
    """Drop unruled tables, create missing ones, delete some rows and remove unlisted cells, in that order.

    Returns each table that existed before or exists now, with its `action`, its families, and how many cells it
    had, lost to either removal and has left. Running it again changes nothing.
    """
    join_keys = ["name_space", "table_name"]

    def snapshot_counts(count_col: str) -> DataFrame:
        return materialize(
            store.listing().withColumnRenamed("cell_count", count_col), count_col
        )

    initial_counts = snapshot_counts("cells_before").select(*join_keys, "cells_before")
    drop_orphaned_tables(store, rules)
    create_missing_tables(store, rules, all_families=True)
    store.delete_rows(deleted_rows)
    unpruned_counts = snapshot_counts("unpruned").select(*join_keys, "unpruned")
    _remove_unlisted_cells(store, rules)
    cells_before = F.col("cells_before")
    cells_unpruned = F.col("unpruned")
    cells_after = F.col("cells_after")
    report = (
        snapshot_counts("cells_after")
        .join(unpruned_counts, join_keys)
        .join(initial_counts, join_keys, "full")
    )
    return report.select(
        *join_keys,
        F.when(cells_before.isNull(), "created")
        .when(cells_after.isNull(), "dropped")
        .otherwise("kept")
        .alias("action"),
        F.sort_array(F.array_distinct("families")).alias("families"),
        cells_before,
        (cells_before - cells_unpruned).alias("cells_deleted"),
        (cells_unpruned - cells_after).alias("cells_pruned"),
        cells_after,
    ).fillna(0)
