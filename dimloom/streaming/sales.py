"""Running totals over the sales stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.times import utc_hour
from dimloom.operators.cells import select_dimension
from dimloom.operators.skew import lookup, filter_by_keys
from dimloom.shop import INFO_FAMILY, USER
from dimloom.shop.sales import roll_up_totals, totals
from dimloom.sinks.tables import keyed_table, totals_table
from dimloom.streaming.runner import (
    RunningJob,
    StreamOptions,
    start_batches,
    start_upserts,
)
from dimloom.workspace import cached, materialize

_HOURLY_SCHEMA = "hour_start timestamp, region string, user_level string, row_count bigint, amount decimal(26,2)"
_HOURLY_KEYS = ("hour_start", "region", "user_level")


class RegionCounts:
    """Sales count and latest sale timestamp per region."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = keyed_table(
            spark,
            path,
            "region string, row_count bigint, latest_ts timestamp",
            ["region"],
        )

    def start(self, sales: DataFrame, options: StreamOptions) -> RunningJob:
        # Partial aggregation limits skew: the dominant region's state receives only one row per task.
        counts = sales.groupBy("region").agg(
            F.count("*").alias("row_count"), F.max("ts").alias("latest_ts")
        )
        return start_upserts(counts, self._table, options)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlySales:
    """Sales per hour, region and user level.

    Each batch appends its own totals to the table. No streaming state is kept, so late sales are always counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = totals_table(spark, path, _HOURLY_SCHEMA, _HOURLY_KEYS)

    def start(
        self, sales: DataFrame, cells: DataFrame, options: StreamOptions
    ) -> RunningJob:
        """Start the aggregation, using a snapshot of the user levels currently in `cells`."""
        level_cells = cells.where(
            (F.col("family") == INFO_FAMILY) & (F.col("qualifier") == "level")
        )
        user_levels = materialize(
            select_dimension(level_cells, USER, user_key="row_key", user_level="value"),
            "user_levels",
        )
        sales_with_hour = sales.where(F.col("ts").isNotNull()).select(
            utc_hour(F.col("ts")).alias("hour_start"),
            "region",
            F.col("userid").cast("string").alias("user_key"),
            "sale_amount",
        )

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            with cached(
                totals(batch_df, "hour_start", "region", "user_key")
            ) as user_totals:
                with cached(
                    filter_by_keys(user_levels, user_totals.select("user_key"))
                ) as matched_levels:
                    self._table.append(
                        roll_up_totals(
                            lookup(user_totals, matched_levels, ["user_key"]),
                            *_HOURLY_KEYS
                        ),
                        batch_id,
                    )

        return start_batches(sales_with_hour, write_batch, options)

    def read(self) -> DataFrame:
        return self._table.read()
