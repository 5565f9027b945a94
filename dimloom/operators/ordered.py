"""Skew-tolerant window operations over each key's ordered events.

A window partitioned by key sends all of that key's rows to one task. Here a hot key is range-partitioned into
consecutive slices, and windows run within each slice. State crosses slice boundaries through one small
summary row per slice, pre-aggregated and joined back. Other keys are not split.

The partition count scales with the row count. Spark would size partitions by compressed bytes, up to a fixed
count, but a task holds its rows uncompressed, with one copy per sort.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimloom.config import TIMELINE_TASK_ROWS
from dimloom.functions.evaluation import evaluate_once
from dimloom.operators.skew import plan_slices
from dimloom.workspace import broadcast_pinned, pin

# Zero for a key that is not split; a hot key's slices are numbered from 1 in position order.
SLICE = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and ordered by `position`. All operations on a timeline share one shuffle."""

    rows: DataFrame
    keys: tuple[str, ...]
    position: Column
    has_hot_keys: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], position: Column) -> "Timeline":
        """Build a timeline, splitting hot keys into slices. `df` is read several times, so materialize it first.

        Positions may be structs and must not be null. Equal positions stay in one slice.
        """
        spark, row_count = df.sparkSession, df.count()
        num_partitions = row_count // TIMELINE_TASK_ROWS.get(spark) + 1

        def repartition_if_needed(df: DataFrame, *columns: str) -> DataFrame:
            return (
                df.repartition(
                    max(num_partitions, spark.sparkContext.defaultParallelism), *columns
                )
                if num_partitions > 1
                else df
            )

        slice_plan = plan_slices(df, keys, position, row_count, num_partitions)
        if slice_plan is None:
            return cls(
                repartition_if_needed(df, *keys).withColumn(SLICE, F.lit(0)),
                tuple(keys),
                position,
                False,
            )
        max_boundary_count = max(
            row[0] for row in slice_plan.select(F.size("_cuts")).collect()
        )
        sliced = df.join(
            broadcast_pinned(slice_plan), F.struct(*keys) == F.col("_key"), "left"
        )
        sliced = sliced.withColumn(SLICE, F.col("_cuts").isNotNull().cast("int"))
        # Binary search over the slice boundaries, unrolled so that it stays in generated code.
        for power in reversed(range(max_boundary_count.bit_length())):
            candidate_slice = F.col(SLICE) + 2**power
            meets_lower_bound = F.get("_cuts", candidate_slice - 2) <= position
            sliced = sliced.withColumn(
                SLICE,
                F.when(meets_lower_bound, candidate_slice).otherwise(F.col(SLICE)),
            )
        # A filter on the slice would otherwise inline the search, tripling the expression size with each step.
        sliced = evaluate_once(sliced.drop("_key", "_cuts"), SLICE, F.col(SLICE))
        return cls(
            repartition_if_needed(sliced, *keys, SLICE), tuple(keys), position, True
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply `transform` to the rows; it must preserve the keys, the position and `SLICE`."""
        return replace(self, rows=transform(self.rows))

    def split_by(self, *columns: str) -> "Timeline":
        """Add `columns` to the window partition keys, for example to track each cell of a row."""
        return replace(self, keys=(*self.keys, *columns))

    def previous(self, **values: Column) -> "Timeline":
        """Add, for each named expression, its last non-null value among the key's earlier rows."""
        return self._nearest(values, F.asc, F.max_by)

    def following(self, **values: Column) -> "Timeline":
        """Add, for each named expression, its first non-null value among the key's later rows."""
        return self._nearest(values, F.desc, F.min_by)

    def just_before(self, value: Column) -> Column:
        """Lag `value` by one row. Null at the start of each slice, but cheap and sufficient for optimizations."""
        return F.lag(value).over(self._in_slice(F.asc))

    def numbered(self, name: str) -> "Timeline":
        """Add a 1-based row number within each key."""
        df = self.rows.withColumn(
            name, F.row_number().over(self._in_slice(F.asc)).cast("bigint")
        )
        return self._across_slices(
            df,
            {name: F.count("*")},
            F.asc,
            F.sum,
            lambda row_number, offset: row_number + F.coalesce(offset, F.lit(0)),
        )

    def _in_slice(self, sort_order: Callable) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(sort_order(self.position))

    def _nearest(
        self, values: dict[str, Column], sort_order: Callable, boundary_agg: Callable
    ) -> "Timeline":
        def last_non_null(value: Column | str) -> Column:
            return F.last(value, ignorenulls=True)

        preceding_window = self._in_slice(sort_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self.rows.withColumns(
            {
                name: last_non_null(value).over(preceding_window)
                for name, value in values.items()
            }
        )
        boundary_values = {
            name: boundary_agg(value, F.when(value.isNotNull(), self.position))
            for name, value in values.items()
        }
        return self._across_slices(
            df, boundary_values, sort_order, last_non_null, F.coalesce
        )

    def _across_slices(
        self,
        df: DataFrame,
        agg_exprs: dict[str, Column],
        sort_order: Callable,
        accumulate: Callable,
        combine: Callable,
    ) -> "Timeline":
        """Aggregate each hot-key slice, then combine each row with the running aggregate of the preceding slices."""
        if not self.has_hot_keys:
            return replace(self, rows=df)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(sort_order(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_id = F.struct(*self.keys, SLICE)
        slice_summaries = pin(
            self.rows.where(F.col(SLICE) > 0)
            .groupBy(*self.keys, SLICE)
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .select(
                slice_id.alias("_slice_id"),
                F.struct(
                    *[
                        accumulate(name).over(preceding_window).alias(name)
                        for name in agg_exprs
                    ]
                ).alias("_carried"),
            ),
            "slice_summaries",
        )
        join_condition = F.when(F.col(SLICE) > 0, slice_id) == F.col("_slice_id")
        joined = df.join(broadcast_pinned(slice_summaries), join_condition, "left")
        combined = {
            name: combine(F.col(name), F.col("_carried")[name]) for name in agg_exprs
        }
        return replace(
            self, rows=joined.withColumns(combined).drop("_slice_id", "_carried")
        )
