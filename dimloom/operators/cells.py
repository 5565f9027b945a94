"""Merge routed changes into the cells of dimension tables.

A dimension row is a sparse set of cells, and a change only writes the cells it has values for. A row
can therefore hold cells from many changes, so row-level last-write-wins would be incorrect.

Instead, changes are exploded into *entries*: one per written cell, or one tombstone with a null
family and qualifier per delete. The state is the latest entry per cell key, excluding cells older
than their row's tombstone. As a max aggregation, this is unaffected by ordering, grouping or
duplicates. Changes never need to be replayed sequentially, hot rows are partially aggregated before
the shuffle, and late or duplicate batches need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.envelopes import DELETE
from dimloom.operators.rules import LOG_START, RuleSet

ROW_KEY_COLUMNS = ("sink_table", "row_key")
CELL_KEY_COLUMNS = (*ROW_KEY_COLUMNS, "family", "qualifier")
# `ROW_KEY_COLUMNS` reordered for grouping and windows: Spark's sort is only fast with a high-cardinality leading key.
ROW_PARTITION_COLUMNS = ROW_KEY_COLUMNS[::-1]


def is_tombstone() -> Column:
    return F.col("qualifier").isNull()


def explode_fields(routed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one entry per payload field in `kept_columns`, even if null or empty, and one tombstone per delete."""
    # Filtering after the explode, rather than reading `fields`, keeps this within whole-stage codegen.
    is_upsert = F.col("op") != DELETE
    return (
        routed.drop("value")
        .select(
            "*",
            F.explode_outer(F.when(is_upsert, F.col("data"))).alias(
                "qualifier", "value"
            ),
        )
        .where(is_tombstone() | F.array_contains("kept_columns", F.col("qualifier")))
        .select(
            *ROW_KEY_COLUMNS,
            F.when(is_upsert, F.col("family")).alias("family"),
            "qualifier",
            "value",
            "seq",
            *carry
        )
    )


def to_entries(
    routed: DataFrame, empty_overwrites: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert changes to entries, skipping null fields and, unless `empty_overwrites` is set, empty strings."""
    has_value = F.col("value").isNotNull() if empty_overwrites else F.col("value") != ""
    return explode_fields(routed, carry).where(is_tombstone() | has_value)


def stored_entries(cells: DataFrame) -> DataFrame:
    """Convert cells that predate the log to entries older than every change and reset."""
    return cells.select(*CELL_KEY_COLUMNS, "value", F.lit(LOG_START).alias("seq"))


def get_latest_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest entry per cell key within each group of the `by` columns."""
    # Strings force a sort-based aggregation; the hash gives the sort a high-cardinality leading key.
    return (
        entries.groupBy(
            F.xxhash64(*CELL_KEY_COLUMNS).alias("_sort_prefix"), *by, *CELL_KEY_COLUMNS
        )
        .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
        .drop("_sort_prefix")
    )


def compact_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compact a union of a few `get_latest_entries` results to the live cells and each row's latest tombstone.

    A single task processes all of a row's entries, so do not pass raw entries: deduplicate them with
    `get_latest_entries` first to bound their number.
    """
    row_window = Window.partitionBy(*by, *ROW_PARTITION_COLUMNS).orderBy(
        F.asc_nulls_first("family"), "qualifier", F.desc("seq")
    )
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    column_key = F.struct("family", "qualifier")
    is_superseded = F.lag(column_key).over(row_window).eqNullSafe(column_key)
    is_deleted = F.col("seq") < F.first(F.when(is_tombstone(), F.col("seq"))).over(
        running_window
    )
    return (
        entries.withColumn("_gone", is_superseded | is_deleted.eqNullSafe(True))
        .where(~F.col("_gone"))
        .drop("_gone")
    )


def live_cells(compacted_entries: DataFrame) -> DataFrame:
    """Drop tombstones from compacted entries and set `seq` to null for cells that predate the log."""
    return compacted_entries.where(~is_tombstone()).withColumn(
        "seq", F.nullif("seq", F.lit(LOG_START))
    )


def replay(
    routed: DataFrame,
    rules: RuleSet,
    stored: DataFrame | None = None,
    empty_overwrites: bool = False,
) -> DataFrame:
    """Apply routed changes and rule resets on top of any `stored` cells, and return the live cells."""
    entries = get_latest_entries(to_entries(rules.surviving(routed), empty_overwrites))
    if stored is not None:
        entries = entries.unionByName(rules.surviving(stored_entries(stored)))
    return live_cells(compact_entries(entries))


def cell_value(family: str, qualifier: str) -> Column:
    """Return an aggregate expression that extracts one cell's value from a row, aliased to its qualifier."""
    is_target_cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max(F.when(is_target_cell, F.col("value"))).alias(qualifier)


def pivot(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Pivot the cells in `family` to one row per dimension row, with one string column per qualifier."""
    columns = [cell_value(family, qualifier) for qualifier in qualifiers]
    return (
        cells.where(F.col("family") == family)
        .groupBy(*ROW_PARTITION_COLUMNS)
        .agg(*columns)
    )


def select_dimension(df: DataFrame, table: str, **column_mapping: str) -> DataFrame:
    """Filter to one sink table and select the columns given as `output_name="source_column"`."""
    return df.where(F.col("sink_table") == table).select(
        *[F.col(source).alias(alias) for alias, source in column_mapping.items()]
    )


def get_effective_changes(routed: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the changes that determine the final state: the latest write per live cell and delete per row."""
    # Only the latest entry per cell key matters here, not its value, so reuse `value` to hold the operation.
    entries = to_entries(rules.surviving(routed), carry=["op"]).withColumn(
        "value", F.col("op")
    )
    return (
        compact_entries(get_latest_entries(entries))
        .groupBy("seq", *ROW_KEY_COLUMNS, F.col("value").alias("op"))
        .agg(F.count("qualifier").cast("int").alias("live_cells"))
    )
