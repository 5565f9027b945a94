"""Approximate aggregations using fixed-size, mergeable sketches where exact results would be expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.times import epoch_millis, utc_day
from dimloom.operators.cells import ROW_KEY_COLUMNS

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _distinct_sketch(value_col: str) -> Column:
    return F.hll_sketch_agg(value_col, _HLL_BITS).alias("sketch")


def _distinct_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def estimate_touched_rows(routed: DataFrame) -> DataFrame:
    """Count changes and estimate distinct row keys per table and day; a null day marks the table total."""
    daily_sketches = (
        routed.select(
            "seq", *ROW_KEY_COLUMNS, utc_day(F.col("arrived_at")).alias("arrival_day")
        )
        .distinct()
        .groupBy("sink_table", "arrival_day")
        .agg(F.count("*").alias("changes"), _distinct_sketch("row_key"))
    )
    rollup = daily_sketches.groupingSets(
        [["sink_table", "arrival_day"], ["sink_table"]], "sink_table", "arrival_day"
    )
    return rollup.agg(
        F.sum("changes").alias("changes"), _distinct_estimate().alias("approx_keys")
    )


def rolling_distinct(
    df: DataFrame,
    group_col: str,
    timestamp_col: str,
    item_col: str,
    window_days: int = 7,
) -> DataFrame:
    """Count rows and estimate distinct items over the trailing `window_days` days, per group and day with data."""
    daily_sketches = (
        df.where(F.col(timestamp_col).isNotNull() & F.col(item_col).isNotNull())
        .groupBy(group_col, utc_day(F.col(timestamp_col)).alias("own_day"))
        .agg(F.count("*").alias("rows"), _distinct_sketch(item_col))
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(group_col, F.date_add("own_day", "age").alias("day"))
        .agg(
            F.sum("rows").alias("window_rows"),
            _distinct_estimate().alias("approx_items"),
            F.min("age").alias("age"),
        )
        .where(F.col("age") == 0)
        .drop("age")
    )


def frequent_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all message keys with at least `min_share` of their partition's rows, and none below half that share.

    The frequent-items sketch is sized for an error below a tenth of `min_share`, and the filter
    threshold is midway between the two bounds.
    """
    num_candidates = round(2 / min_share)
    top_keys = F.call_function(
        "approx_top_k",
        F.col("msg_key"),
        F.lit(num_candidates),
        F.lit(15 * num_candidates),
    )
    return (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy("partition_no")
        .agg(top_keys.alias("top"), F.count("*").alias("partition_rows"))
        .select(
            "partition_no",
            F.inline("top").alias("msg_key", "approx_rows"),
            "partition_rows",
        )
        .where(F.col("approx_rows") >= F.col("partition_rows") * (0.75 * min_share))
    )


def delay_quantiles(changes: DataFrame) -> DataFrame:
    """Return each table's commit-to-arrival latency in milliseconds: approximate p50, p95 and p99, and the maximum."""
    delay_ms = F.try_subtract(
        epoch_millis(F.col("arrived_at")), F.try_multiply("commit_s", F.lit(1000))
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        changes.where(F.col("commit_s").isNotNull())
        .select("seq", "source_table", delay_ms.alias("delay"))
        .distinct()
        .groupBy("source_table")
        .agg(
            F.count("*").alias("changes"),
            *[
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("delay").alias("max_ms"),
        )
    )
