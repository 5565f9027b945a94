"""Plans based on approximate aggregations or trained models, for sizing jobs and caches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimloom.functions.times import utc_midnight
from dimloom.operators import estimates
from dimloom.operators.audits import compute_split_points
from dimloom.operators.forecast import forecast_volume
from dimloom.plans.inputs import Inputs
from dimloom.shop.segments import segment_buyers


def change_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct row keys with changes in each dimension table, per day and overall."""
    return estimates.estimate_touched_rows(
        Inputs(spark, data_dir).routed(keys_only=True)
    )


def change_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot message keys in each topic partition without counting every key."""
    return estimates.frequent_keys(Inputs(spark, data_dir).messages)


def change_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from commit to arrival, per source table."""
    return estimates.delay_quantiles(Inputs(spark, data_dir).changes())


def region_rolling_buyers_approx(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate the number of distinct buyers per region over a rolling window, one week by default."""
    rolling_df = estimates.rolling_distinct(
        Inputs(spark, data_dir).sales(), "region", "ts", "userid", days
    )
    return rolling_df.withColumnsRenamed(
        {"day": "sale_day", "approx_items": "approx_buyers"}
    )


def store_split_points_approx(
    spark: SparkSession, data_dir: str, ranges: int = 8
) -> DataFrame:
    """Return the row keys that split each stored table into ranges of roughly equal size."""
    return compute_split_points(Inputs(spark, data_dir).stored(), ranges)


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2024, 3, 4),
    train_until: date = date(2024, 3, 25),
) -> DataFrame:
    """Forecast each source table's hourly change counts for the week after the training period."""
    return forecast_volume(
        Inputs(spark, data_dir).changes(),
        utc_midnight(train_from),
        utc_midnight(train_until),
    )


def buyer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM), as an attribute for the user dimension."""
    return segment_buyers(Inputs(spark, data_dir).sales(), segments)
