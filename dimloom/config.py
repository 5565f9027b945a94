"""Deployment configuration: source names, write policies and size thresholds."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SyncConfig:
    """Names and policies shared by the batch and streaming jobs.

    Attributes:
        database: the source database; changes from other databases are filtered out.
        rule_database: the database that holds the rule table.
        rule_table: the table that defines which source tables are dimensions.
        namespace: the namespace in which dimension tables are created.
        empty_overwrites: write empty strings as regular values instead of skipping them like nulls.
        reset_on_rule_update: truncate a target table when its rule is updated, not only when it is deleted.
    """

    database: str = "shop"
    rule_database: str = "shop_config"
    rule_table: str = "dim_rules"
    namespace: str = "shop_dim"
    empty_overwrites: bool = False
    reset_on_rule_update: bool = True


DEFAULT_CONFIG = SyncConfig()


@dataclass(frozen=True)
class Limit:
    """A size threshold at which an operator switches execution strategy. It never affects results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


MAX_PINNED_ROWS = Limit("spark.dimloom.maxPinnedRows", 100_000)
MAX_BROADCAST_BYTES = Limit("spark.dimloom.maxBroadcastBytes", 32 * 1024 * 1024)
MAX_BROADCAST_KEYS = Limit("spark.dimloom.maxBroadcastKeys", 100_000)
MIN_SLICE_ROWS = Limit("spark.dimloom.minSliceRows", 10_000)
TIMELINE_TASK_ROWS = Limit("spark.dimloom.timelineTaskRows", 100_000)
MAX_FILE_ROWS = Limit("spark.dimloom.maxFileRows", 2_000_000)
