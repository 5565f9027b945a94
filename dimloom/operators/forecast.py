"""Forecast each table's hourly change volume from its daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.times import epoch_hours, floor_div
from dimloom.operators.envelopes import BOOTSTRAP_INSERT
from dimloom.workspace import materialize

# Smoothing weight: the per-table and global seasonal factors are weighted equally at this expected count per slot.
_COMMON_WEIGHT = 100.0


def hourly_volume(changes: DataFrame) -> DataFrame:
    """Count distinct changes per table and epoch `hour`, excluding bulk loads as they are not regular traffic."""
    return (
        changes.where(
            (F.col("op") != BOOTSTRAP_INSERT) & F.col("source_table").isNotNull()
        )
        .select("seq", "source_table", epoch_hours(F.col("arrived_at")).alias("hour"))
        .distinct()
        .groupBy("source_table", "hour")
        .agg(F.count("*").alias("actual"))
    )


def _seasonal_slots(hour: Column) -> dict[str, Column]:
    return {
        "hour_of_day": F.pmod(hour, F.lit(24)),
        "day_of_week": F.pmod(floor_div(hour, 24), F.lit(7)),
    }


def _global_seasonal_factors(hourly_series: DataFrame, slot: str) -> DataFrame:
    """Return each slot's mean volume across all tables relative to the hourly training mean (at most 24 rows)."""
    slot_means = hourly_series.groupBy(slot).agg(F.avg("observed").alias("mean"))
    global_mean = hourly_series.agg(F.avg("observed")).scalar()
    return F.broadcast(
        slot_means.select(
            slot,
            F.coalesce(F.col("mean") / global_mean, F.lit(1.0)).alias(f"common_{slot}"),
        )
    )


def _smoothed_seasonal_factor(slot: str) -> Column:
    """Return a table's ratio of observed to baseline volume for a slot, shrunk towards the global factor."""
    slot_window = Window.partitionBy("source_table", slot)
    observed_total = F.coalesce(F.sum("observed").over(slot_window), F.lit(0))
    expected_total = F.col("level") * F.count("observed").over(slot_window)
    return (observed_total + _COMMON_WEIGHT * F.col(f"common_{slot}")) / (
        expected_total + _COMMON_WEIGHT
    )


def forecast_volume(
    changes: DataFrame,
    train_from: datetime,
    train_until: datetime,
    horizon_hours: int = 168,
) -> DataFrame:
    """Forecast `horizon_hours` hours after the training period, alongside the `actual` counts where known.

    The model multiplies a table's mean hourly count by hour-of-day and day-of-week seasonal factors.
    Low-volume tables rely mostly on the topic-wide factors, as their own estimates would be noisy.
    """
    train_start, forecast_start = (
        int(dt.timestamp()) // 3600 for dt in (train_from, train_until)
    )
    hour = F.col("hour")
    counts_by_table = (
        hourly_volume(changes)
        .where(hour.between(train_start, forecast_start + horizon_hours - 1))
        .groupBy("source_table")
        .agg(
            F.min(hour).alias("since"),
            F.map_from_entries(F.collect_list(F.struct(hour, "actual"))).alias(
                "counts"
            ),
        )
        .where(F.col("since") < forecast_start)
    )
    actual = F.coalesce(F.col("counts")[hour], F.lit(0))
    all_hours = F.explode(
        F.sequence(F.lit(train_start), F.lit(forecast_start + horizon_hours - 1)).cast(
            "array<bigint>"
        )
    )
    hourly_series = counts_by_table.withColumn("hour", all_hours).withColumns(
        {
            "actual": actual,
            "observed": F.when(hour < forecast_start, actual),
            **_seasonal_slots(hour),
        }
    )
    hourly_series = materialize(hourly_series.drop("counts", "since"), "hourly_volume")
    fitted = hourly_series.withColumn(
        "level", F.avg("observed").over(Window.partitionBy("source_table"))
    )
    predicted = F.col("level")
    for slot in _seasonal_slots(hour):
        fitted = fitted.join(_global_seasonal_factors(hourly_series, slot), slot)
        predicted = predicted * _smoothed_seasonal_factor(slot)
    return (
        fitted.withColumn("predicted", predicted)
        .where(hour >= forecast_start)
        .select(
            "source_table",
            F.timestamp_seconds(hour * 3600).alias("hour_start"),
            "actual",
            "predicted",
        )
    )
