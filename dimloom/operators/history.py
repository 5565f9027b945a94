"""Dimension table history: snapshots, SCD versions and point-in-time lookups by log position."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimloom.functions.evaluation import evaluate_once
from dimloom.functions.times import utc_day
from dimloom.operators.cells import (
    CELL_KEY_COLUMNS,
    ROW_PARTITION_COLUMNS,
    ROW_KEY_COLUMNS,
    is_tombstone,
    get_latest_entries,
    live_cells,
    compact_entries,
    stored_entries,
    to_entries,
)
from dimloom.operators.envelopes import DELETE, INSERT, once
from dimloom.operators.ordered import SLICE, Timeline
from dimloom.operators.rules import LOG_END, LOG_START, RuleSet
from dimloom.workspace import materialize


def _is_delete() -> Column:
    return F.col("op") == DELETE


def change_events(routed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Deduplicate and materialize routed changes, keeping only the `fields` each one writes."""
    written_fields = F.when(
        ~_is_delete(), F.map_filter("fields", lambda _, value: value != "")
    )
    return materialize(
        once(
            routed.select(
                *ROW_KEY_COLUMNS,
                "seq",
                "op",
                "family",
                written_fields.alias("fields"),
                *extra_columns,
            )
        ),
        "row_events",
    )


def _as_initial_inserts(events: DataFrame) -> DataFrame:
    return events.withColumns({"seq": F.lit(LOG_START), "op": F.lit(INSERT)})


def _stored_events(stored: DataFrame) -> DataFrame:
    return _as_initial_inserts(
        stored.select(
            *ROW_KEY_COLUMNS,
            "family",
            F.create_map("qualifier", "value").alias("fields"),
        )
    )


def _row_timeline(
    events: DataFrame, rules: RuleSet, position: Column | None = None
) -> Timeline:
    timeline = Timeline.of(
        events, ROW_PARTITION_COLUMNS, F.col("seq") if position is None else position
    )
    return timeline.apply(rules.with_next_reset)


def _stamped(value: Column) -> Column:
    """Wrap a non-null value in a struct with the `seq` and `next_reset` that `_value_if_still_valid` needs."""
    return F.when(
        value.isNotNull(), F.struct(value.alias("value"), "seq", "next_reset")
    )


def _value_if_still_valid(stamped: str) -> Column:
    """Return an earlier write's value, or null if `last_delete` or a reset falls between it and this event."""
    write = F.col(stamped)
    is_deleted = (write["seq"] < F.col("last_delete")).eqNullSafe(True)
    return F.when(
        (write["next_reset"] == F.col("next_reset")) & ~is_deleted, write["value"]
    )


def _with_previous_row_state(
    timeline: Timeline, family: str = "", qualifiers: Sequence[str] = ()
) -> Timeline:
    """Add the row's state before each event: an `existed` flag and a `held` array of cell values."""
    cell_writes = {
        f"_cell_{index}": _stamped(
            F.when(F.col("family") == family, F.col("fields")[qualifier])
        )
        for index, qualifier in enumerate(qualifiers)
    }
    previous_state = {
        "existed": _value_if_still_valid("_last_write").isNotNull(),
        "held": F.array(*map(_value_if_still_valid, cell_writes)),
    }
    return timeline.previous(
        last_delete=F.when(_is_delete(), F.col("seq")),
        _last_write=_stamped(F.when(~_is_delete(), True)),
        **cell_writes,
    ).apply(lambda df: df.withColumns(previous_state).drop("_last_write", *cell_writes))


def _explode_cell_writes(timeline: Timeline) -> Timeline:
    """Explode row events into cell writes; an event with no writes yields one row with a null qualifier.

    Most fields only repeat the previous change's values. These no-op writes are dropped.
    """
    previous = F.col("_before")
    is_comparable = (previous["family"] == F.col("family")) & (
        previous["next_reset"] == F.col("next_reset")
    )
    changed_fields = F.map_filter(
        "fields",
        lambda name, value: ~value.eqNullSafe(
            F.when(is_comparable, previous["fields"][name])
        ),
    )
    return timeline.apply(
        lambda df: df.withColumn(
            "_before", timeline.just_before(F.struct("family", "next_reset", "fields"))
        )
        .select("*", F.explode_outer(changed_fields).alias("qualifier", "value"))
        .drop("fields", "_before")
    ).split_by("qualifier", "family")


def cell_versions(routed: DataFrame, rules: RuleSet) -> DataFrame:
    """Return every version of each cell, with its validity interval in the log and the reason it ended."""
    # Two writes belong to the same row lifetime if and only if they share the next delete and the next reset.
    state = F.struct("value", "next_delete", "next_reset")
    changes = _row_timeline(change_events(routed), rules).following(
        next_delete=F.when(_is_delete(), F.col("seq"))
    )
    version_starts = (
        _explode_cell_writes(changes)
        .apply(lambda writes: writes.where(F.col("qualifier").isNotNull()))
        .previous(state_before=state)
        .apply(lambda writes: writes.where(~F.col("state_before").eqNullSafe(state)))
        .following(next_start=F.col("seq"))
        .rows
    )
    valid_to = F.nullif(
        F.least("next_start", "next_delete", "next_reset"), F.lit(LOG_END)
    )
    ended_by = (
        F.when(valid_to == F.col("next_reset"), "reset")
        .when(valid_to == F.col("next_delete"), "delete")
        .when(valid_to.isNotNull(), "overwrite")
    )
    return version_starts.select(
        *CELL_KEY_COLUMNS,
        F.col("seq").alias("valid_from"),
        valid_to.alias("valid_to"),
        "value",
        ended_by.alias("ended_by"),
    )


def row_versions(
    routed: DataFrame,
    rules: RuleSet,
    stored: DataFrame,
    family: str,
    tracked_qualifiers: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 table: one numbered version per interval in which a row's tracked cells are unchanged.

    A stored row's first version is valid from 0.
    """
    is_tracked = (F.col("family") == family) & F.col("qualifier").isin(
        *tracked_qualifiers
    )
    stored_rows = stored.groupBy(*ROW_KEY_COLUMNS).agg(
        F.lit(family).alias("family"),
        F.map_from_entries(
            F.collect_list(F.when(is_tracked, F.struct("qualifier", "value")))
        ).alias("fields"),
    )
    events = change_events(routed).unionByName(
        _as_initial_inserts(materialize(stored_rows, "stored_rows"))
    )
    new_values = F.array(
        *[
            F.coalesce(
                F.when(F.col("family") == family, F.col("fields")[name]),
                F.col("held")[index],
            )
            for index, name in enumerate(tracked_qualifiers)
        ]
    )
    is_boundary = _is_delete() | ~F.col("existed") | (F.col("after") != F.col("held"))
    versions = (
        _with_previous_row_state(
            _row_timeline(events, rules), family, tracked_qualifiers
        )
        .apply(
            lambda df: evaluate_once(df, "held", F.col("held"))
            .withColumn("after", new_values)
            .where(is_boundary)
        )
        .following(next_boundary=F.col("seq"))
        .apply(lambda df: df.where(~_is_delete()))
        .numbered("version_no")
        .rows
    )
    return versions.select(
        *ROW_KEY_COLUMNS,
        "version_no",
        F.when(F.col("seq") == LOG_START, 0)
        .otherwise(F.col("seq"))
        .alias("valid_from"),
        F.nullif(F.least("next_boundary", "next_reset"), F.lit(LOG_END)).alias(
            "valid_to"
        ),
        *[
            F.col("after")[index].alias(name)
            for index, name in enumerate(tracked_qualifiers)
        ],
    )


def lookup_as_of(
    facts: DataFrame,
    key: str,
    table: str,
    family: str,
    columns: Mapping[str, str],
    *,
    changes: DataFrame,
    rules: RuleSet,
    stored: DataFrame,
) -> DataFrame:
    """Enrich each fact with cells from the dimension row matching join key `key`, as of the fact's `seq`.

    `columns` maps each new column to a qualifier, and `changes` comes from `change_events`. Facts are
    unioned and sorted with their row's changes, so the work is linear even when both are skewed to one key.
    """
    in_table = F.col("sink_table") == table
    stored_cells = stored.where(
        in_table
        & (F.col("family") == family)
        & F.col("qualifier").isin(*columns.values())
    )
    fact_events = materialize(facts, "facts").select(
        F.lit(table).alias("sink_table"),
        F.col(key).alias("row_key"),
        "seq",
        F.struct("*").alias("fact"),
    )
    events = changes.where(in_table).unionByName(_stored_events(stored_cells))
    events = events.unionByName(fact_events, allowMissingColumns=True).withColumn(
        "is_fact", F.col("op").isNull()
    )
    timeline = _row_timeline(events, rules, F.struct("seq", "is_fact"))
    enriched_facts = _with_previous_row_state(
        timeline, family, list(columns.values())
    ).rows.where("is_fact")
    return enriched_facts.select(
        "fact.*",
        *[F.col("held")[index].alias(name) for index, name in enumerate(columns)],
    )


def write_effects(routed: DataFrame, rules: RuleSet, stored: DataFrame) -> DataFrame:
    """Count the changes that created, updated or deleted a row, or were no-ops, per table and arrival day."""
    changes = change_events(routed, utc_day(F.col("arrived_at")).alias("arrival_day"))
    events = changes.unionByName(_stored_events(stored), allowMissingColumns=True)
    timeline = _with_previous_row_state(_row_timeline(events, rules))
    writes = (
        _explode_cell_writes(timeline)
        .previous(write_before=_stamped(F.col("value")))
        .rows
    )
    change_effects = (
        writes.where(F.col("seq") > LOG_START)
        .groupBy(
            *ROW_KEY_COLUMNS,
            SLICE,
            "seq",
            "arrival_day",
            "existed",
            _is_delete().alias("deletes"),
        )
        .agg(
            F.bool_or(
                ~F.col("value").eqNullSafe(_value_if_still_valid("write_before"))
            ).alias("alters")
        )
    )
    existed = F.col("existed")
    is_delete = F.col("deletes")
    is_modified = F.col("alters")
    return change_effects.groupBy("sink_table", "arrival_day").agg(
        F.count_if(~is_delete & ~existed).alias("created"),
        F.count_if(~is_delete & existed & is_modified).alias("changed"),
        F.count_if(~is_delete & existed & ~is_modified).alias("unchanged"),
        F.count_if(is_delete & existed).alias("removed"),
        F.count_if(is_delete & ~existed).alias("absent_deletes"),
    )


def _ceiling_index(seq: Column, cutoffs: Sequence[int]) -> Column:
    """Return the index of the first cutoff >= `seq` in the ascending `cutoffs`, or `len(cutoffs)` if none."""
    index = F.when(seq.isNull(), len(cutoffs))
    for i, cutoff in enumerate(cutoffs):
        index = index.when(seq <= cutoff, i)
    return index.otherwise(len(cutoffs))


def snapshots_at(
    routed: DataFrame, rules: RuleSet, positions: Mapping[date, int]
) -> DataFrame:
    """Return a snapshot of the cells at each given log position, with its date in `as_of`.

    Changes are deduplicated once per interval between positions; only the latest entries are replicated per snapshot.
    """
    cutoffs = sorted(positions.values())
    changes_in_range = routed.where(F.col("seq") <= max(cutoffs, default=LOG_START))
    binned_changes = changes_in_range.withColumn(
        "stretch", _ceiling_index(F.col("seq"), cutoffs)
    )
    entries = rules.with_next_reset(
        get_latest_entries(
            to_entries(binned_changes, carry=["stretch"]), by=["stretch"]
        )
    )
    snapshot_points = F.array(
        *[
            F.struct(F.lit(day), F.lit(seq).cast("bigint"))
            for day, seq in positions.items()
        ]
    )
    entries = entries.select(
        "*", F.inline(snapshot_points.cast("array<struct<as_of:date,mark:bigint>>"))
    )
    visible_entries = entries.where(
        (F.col("seq") <= F.col("mark")) & (F.col("mark") < F.col("next_reset"))
    )
    return live_cells(
        compact_entries(
            visible_entries.select("as_of", *CELL_KEY_COLUMNS, "value", "seq"),
            by=["as_of"],
        )
    )


def reset_losses(routed: DataFrame, rules: RuleSet, stored: DataFrame) -> DataFrame:
    """Count the rows and cells removed by each reset, and how many of those rows are still missing."""
    resets = rules.resets().select("seq", "op", "source_table", "sink_table")

    def assign_reset_epochs(df: DataFrame) -> DataFrame:
        return rules.with_next_reset(
            df.join(rules.for_join(resets), "sink_table", "left_semi")
        )

    epoch_columns = ["next_reset"]
    entries = get_latest_entries(
        to_entries(assign_reset_epochs(routed), carry=epoch_columns), by=epoch_columns
    ).unionByName(assign_reset_epochs(stored_entries(stored)))
    losses = (
        live_cells(
            compact_entries(
                entries.repartition(*ROW_PARTITION_COLUMNS), by=epoch_columns
            )
        )
        .groupBy(*epoch_columns, *ROW_KEY_COLUMNS)
        .agg(F.count("*").alias("cells"))
        .withColumn(
            "came_back",
            F.max("next_reset").over(Window.partitionBy(*ROW_PARTITION_COLUMNS))
            == LOG_END,
        )
        .groupBy(F.col("next_reset").alias("seq"), "sink_table")
        .agg(
            F.count("*").alias("rows_lost"),
            F.sum("cells").alias("cells_lost"),
            F.count_if(~F.col("came_back")).alias("rows_still_missing"),
        )
    )
    count_columns = ["rows_lost", "cells_lost", "rows_still_missing"]
    return (
        resets.join(losses, ["seq", "sink_table"], "left")
        .fillna(0, count_columns)
        .select(*resets.columns, *count_columns)
    )


def sizes_by_step(
    entries: DataFrame, rules: RuleSet, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute table sizes after each of a series of merges, in one pass over the entries.

    Merge `step` (zero-based) adds that step's entries, which must be deduplicated by `get_latest_entries`,
    and applies the resets up to `cutoffs[step]`. A cell is live from its own step until the first step
    with a newer write, a newer tombstone or a reset. Only the aggregates per live interval are
    exploded to one row per step.
    """
    row_window = Window.partitionBy(*ROW_PARTITION_COLUMNS)
    cell_window = Window.partitionBy(*ROW_PARTITION_COLUMNS, "qualifier", "family")

    def with_preceding_frame(window: WindowSpec, sort_key: Column) -> WindowSpec:
        return window.orderBy(sort_key, "step").rowsBetween(
            Window.unboundedPreceding, -1
        )

    live_intervals = (
        rules.with_next_reset(
            entries.select(
                *CELL_KEY_COLUMNS, F.length("value").alias("chars"), "seq", "step"
            )
        )
        .withColumn(
            "deleted",
            F.min(F.when(is_tombstone(), F.col("step"))).over(
                with_preceding_frame(row_window, F.desc("seq"))
            ),
        )
        .where(~is_tombstone())
        .withColumn(
            "overwritten",
            F.min("step").over(with_preceding_frame(cell_window, F.desc("seq"))),
        )
        .withColumn(
            "end",
            F.least(
                "deleted", "overwritten", _ceiling_index(F.col("next_reset"), cutoffs)
            ),
        )
        .where(F.col("step") < F.col("end"))
        # To avoid double counting, only a row's first cell covering a step adds to that step's row count.
        .withColumn(
            "counts_row_from",
            F.greatest(
                "step",
                F.max("end").over(with_preceding_frame(row_window, F.col("step"))),
            ),
        )
        .groupBy("sink_table", "step", "end", "counts_row_from")
        .agg(
            F.count("*").alias("cells"),
            F.sum("chars").alias("chars"),
            F.max("seq").alias("seq"),
        )
    )
    return (
        live_intervals.withColumn(
            "step", F.explode(F.sequence("step", F.col("end") - 1))
        )
        .groupBy("step", "sink_table")
        .agg(
            F.sum(
                F.when(F.col("step") >= F.col("counts_row_from"), F.col("cells"))
            ).alias("row_count"),
            F.sum("cells").alias("cell_count"),
            F.sum("chars").alias("value_chars"),
            F.max("seq").alias("last_seq"),
        )
    )
