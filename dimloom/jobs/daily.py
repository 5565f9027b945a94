"""Scheduled incremental merge, batched by arrival date."""

import logging
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.times import utc_midnight, utc_day
from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.cells import get_latest_entries
from dimloom.operators.history import sizes_by_step
from dimloom.operators.rules import LOG_START, RuleSet
from dimloom.operators.skew import filter_by_keys
from dimloom.sinks.tables import keyed_table
from dimloom.workspace import pin

_log = logging.getLogger(__name__)

_SIZES_SCHEMA = "arrival_day date, sink_table string, row_count bigint, cell_count bigint, value_chars bigint, last_seq bigint"
_COUNT_COLUMNS = ("row_count", "cell_count", "value_chars")


class DailyMerge:
    """Merges each complete UTC arrival day into a warehouse exactly once and records the resulting table sizes.

    Each day uses the rule messages up to the high-water mark, the highest log position received so far. Changes may
    arrive any number of days late: they never overwrite a newer cell, restore a deleted row or survive a reset.
    """

    def __init__(
        self, warehouse: Warehouse, rule_snapshot: DataFrame, rule_messages: DataFrame
    ):
        self._warehouse = warehouse
        self._store = warehouse.store
        self._rule_feeds = (rule_snapshot, rule_messages)
        sizes_path = f"{warehouse.path}/daily_sizes"
        self._sizes = keyed_table(
            warehouse.spark, sizes_path, _SIZES_SCHEMA, ["arrival_day", "sink_table"]
        )

    def merged_days(self) -> dict[date, int]:
        """Return a mapping from each merged day to the high-water mark as of that day."""
        recorded = self._store.table.properties.get("merged_days", {})
        return {date.fromisoformat(day): position for day, position in recorded.items()}

    def sizes(self) -> DataFrame:
        """Return row, cell and character counts and the last write position per non-empty table and merged day."""
        return self._sizes.read().withColumn(
            "last_seq", F.nullif("last_seq", F.lit(LOG_START))
        )

    def merge_day(self, messages: DataFrame, day: date) -> None:
        """Merge the messages that arrived on a completed day. Rerunning a day is a no-op."""
        arrived_at = F.col("arrived_at")
        self.catch_up(
            messages.where(
                (arrived_at >= utc_midnight(day))
                & (arrived_at < utc_midnight(day + timedelta(days=1)))
            )
        )

    def catch_up(self, messages: DataFrame) -> None:
        """Merge all pending days in `messages`, oldest first. Pass only completed days.

        Messages are parsed once regardless of the number of pending days. Their entries, the table resets and the
        merge metadata are committed atomically.
        """
        merged_days = self.merged_days()
        arrival_day = utc_day(F.col("arrived_at"))
        pending = messages.where(~arrival_day.isin(*merged_days))
        max_seq_by_day = dict(
            sorted(pending.groupBy(arrival_day).agg(F.max("seq")).collect())
        )
        if not max_seq_by_day:
            return
        days = list(max_seq_by_day)
        # Step 0 is the current state of the store; each pending day adds one step.
        high_water_marks = list(
            accumulate(
                max_seq_by_day.values(),
                max,
                initial=max(merged_days.values(), default=LOG_START),
            )
        )
        rules = self._warehouse.screen_rules(*self._rule_feeds)
        catalog = self._store.catalog()
        states = rules.table_states(high_water_marks[1:]).collect()
        catalog.follow(sorted(states, key=lambda state: state.as_of))
        merge_metadata = {
            str(day): position
            for day, position in [
                *merged_days.items(),
                *zip(days, high_water_marks[1:], strict=True),
            ]
        }
        # Unlike the merged-days filter, a lower bound lets the scan skip old files.
        recent = pending.where(F.col("arrived_at") >= utc_midnight(days[0]))
        messages_with_step = recent.withColumn(
            "step", F.array_position(F.lit(days), arrival_day).cast("int")
        )
        # A reset only takes effect on its own day, so the sizes for earlier days need the entries it removes.
        with self._warehouse.screened(
            messages_with_step, rules.without_resets(), days[0].isoformat(), by=["step"]
        ) as entries:
            # Write the sizes before merging, so that a crash cannot leave a merged day without them.
            sizes = self._sizes_by_step(entries, rules, high_water_marks).where(
                F.col("step") > 0
            )
            self._sizes.append(
                sizes.withColumn("arrival_day", F.get(F.lit(days), F.col("step") - 1))
            )
            self._store.merge(
                get_latest_entries(entries),
                catalog=catalog.stored(),
                merged_days=merge_metadata,
            )
        self._sizes.publish(store_version=self._store.table.version, day=str(days[-1]))
        _log.info(
            "merged %s to %s, up to position %d",
            days[0],
            days[-1],
            high_water_marks[-1],
        )

    def _sizes_by_step(
        self, entries: DataFrame, rules: RuleSet, high_water_marks: list[int]
    ) -> DataFrame:
        """Compute sizes incrementally from the rows that `entries` touch, using the last recorded sizes for the rest.

        A table is fully recounted if it is reset or loses its last write. All tables are recounted if another job
        has written to the store since the sizes were recorded.
        """

        def compute_sizes(base_entries: DataFrame) -> DataFrame:
            all_entries = (
                base_entries.withColumn("step", F.lit(0))
                .select(*entries.columns)
                .union(entries)
            )
            return pin(sizes_by_step(all_entries, rules, high_water_marks), "sizes")

        stored_entries = self._store.entries()
        sizes_metadata = self._sizes.properties
        if sizes_metadata.get("store_version") != self._store.table.version:
            return compute_sizes(stored_entries)
        previous_sizes = pin(
            self._sizes.read().where(
                F.col("arrival_day") == date.fromisoformat(sizes_metadata["day"])
            ),
            "sizes",
        )
        touched_entries = filter_by_keys(stored_entries, entries.select("row_key"))
        resets = rules.resets().where(
            F.col("position").between(high_water_marks[0] + 1, high_water_marks[-1])
        )
        tables_to_recount = {
            row.sink_table for row in resets.select("sink_table").collect()
        }
        while True:
            needs_recount = F.col("sink_table").isin(list(tables_to_recount))
            sizes = compute_sizes(
                self._store.entries(tables_to_recount).unionByName(
                    touched_entries.where(~needs_recount)
                )
            )
            if not (
                stale_tables := _find_tables_losing_last_write(
                    previous_sizes, sizes, len(high_water_marks)
                )
                - tables_to_recount
            ):
                return _add_untouched_sizes(
                    previous_sizes, sizes, len(high_water_marks), tables_to_recount
                )
            tables_to_recount |= stale_tables


def _find_tables_losing_last_write(
    previous_sizes: DataFrame, touched_sizes: DataFrame, num_steps: int
) -> set[str]:
    """Return tables whose last write is in a touched row and whose touched rows' `last_seq` later drops below it."""
    last_seqs = {
        (row.sink_table, row.step): row.last_seq for row in touched_sizes.collect()
    }
    return {
        row.sink_table
        for row in previous_sizes.collect()
        if last_seqs.get((row.sink_table, 0)) == row.last_seq
        and any(
            last_seqs.get((row.sink_table, step), LOG_START) < row.last_seq
            for step in range(num_steps)
        )
    }


def _add_untouched_sizes(
    previous_sizes: DataFrame,
    touched_sizes: DataFrame,
    num_steps: int,
    recounted_tables: set[str],
) -> DataFrame:
    """Add the sizes of untouched rows, derived from `previous_sizes`, to `touched_sizes` at every step."""
    negated_baseline = touched_sizes.where(F.col("step") == 0).select(
        "sink_table", *[-F.col(name) for name in _COUNT_COLUMNS], F.lit(None)
    )
    untouched_sizes = previous_sizes.select(
        "sink_table", *_COUNT_COLUMNS, "last_seq"
    ).union(negated_baseline)
    untouched_sizes = untouched_sizes.where(
        ~F.col("sink_table").isin(list(recounted_tables))
    )
    return (
        touched_sizes.unionByName(
            untouched_sizes.withColumn(
                "step", F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1)))
            )
        )
        .groupBy("step", "sink_table")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max("last_seq").alias("last_seq"),
        )
        .where(F.col("cell_count") > 0)
    )
