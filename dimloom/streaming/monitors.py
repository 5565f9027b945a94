"""Running topic metrics. Each batch appends metrics for its new messages to a table; no streaming state is kept."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.times import epoch_seconds, utc_hour
from dimloom.operators.envelopes import (
    BOOTSTRAP_INSERT,
    DELETE,
    INSERT,
    UPDATE,
    message_digest,
    parse_valid_changes,
)
from dimloom.sinks.tables import totals_table
from dimloom.sources.positions import StartPosition, with_committed_offsets
from dimloom.streaming.deliveries import ProcessedPositions
from dimloom.streaming.runner import RunningJob, StreamOptions

_RATES_SCHEMA = (
    "hour_start timestamp, source_table string, inserts bigint, updates bigint, deletes bigint, "
    "bootstrap_inserts bigint, delayed bigint, max_delay_s bigint"
)
_SENDS_SCHEMA = "digest binary, first_seq bigint, last_seq bigint, sends bigint, source_table string, op string"
_CONSUMPTION_SCHEMA = (
    "start_mode string, partition_no bigint, messages bigint, first_offset bigint, next_offset bigint, "
    "group_id string, committed_at timestamp"
)


class ChangeRateMonitor:
    """Tracks change counts by operation and commit-to-arrival latency, per source table and arrival hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = totals_table(
            spark,
            path,
            _RATES_SCHEMA,
            ["hour_start", "source_table"],
            {"max_delay_s": F.max},
        )
        self._deliveries = ProcessedPositions(spark, path)

    def start(
        self,
        changes: DataFrame,
        database: str,
        options: StreamOptions,
        late_after_s: int = 60,
    ) -> RunningJob:
        op = F.col("op")
        delay = F.try_subtract(epoch_seconds(F.col("arrived_at")), "commit_s")

        def write_metrics(new_df: DataFrame, batch_id: str) -> None:
            rates = new_df.groupBy(
                utc_hour(F.col("arrived_at")).alias("hour_start"), "source_table"
            ).agg(
                F.count_if(op == INSERT).alias("inserts"),
                F.count_if(op == UPDATE).alias("updates"),
                F.count_if(op == DELETE).alias("deletes"),
                F.count_if(op == BOOTSTRAP_INSERT).alias("bootstrap_inserts"),
                F.count_if(delay > late_after_s).alias("delayed"),
                F.max(delay).alias("max_delay_s"),
            )
            self._table.append(rates, batch_id)

        valid_changes = parse_valid_changes(changes, database).select(
            "seq", "arrived_at", "source_table", "op", "commit_s"
        )
        return self._deliveries.start(valid_changes, write_metrics, options)

    def read(self) -> DataFrame:
        return self._table.read()


class ResendMonitor:
    """Tracks byte-identical changes that were resent at a new position."""

    _KEYS = ("digest", "source_table", "op")

    def __init__(self, spark: SparkSession, path: str):
        self._table = totals_table(
            spark,
            path,
            _SENDS_SCHEMA,
            self._KEYS,
            {"first_seq": F.min, "last_seq": F.max},
        )
        self._deliveries = ProcessedPositions(spark, path)

    def start(
        self, changes: DataFrame, database: str, options: StreamOptions
    ) -> RunningJob:
        def write_metrics(new_df: DataFrame, batch_id: str) -> None:
            agg_exprs = (
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
                F.count("*").alias("sends"),
            )
            self._table.append(new_df.groupBy(*self._KEYS).agg(*agg_exprs), batch_id)

        valid_changes = parse_valid_changes(changes, database).withColumn(
            "digest", message_digest()
        )
        return self._deliveries.start(
            valid_changes.select("seq", *self._KEYS), write_metrics, options
        )

    def read(self) -> DataFrame:
        return self._table.read().where(F.col("sends") > 1).drop("digest")


class ConsumptionMonitor:
    """What a consumer group reads from each partition under one or several start modes."""

    _KEYS = ("group_id", "start_mode", "partition_no")

    def __init__(self, spark: SparkSession, path: str):
        agg_functions = {
            "first_offset": F.min,
            "next_offset": F.max,
            "committed_at": F.max,
        }
        self._table = totals_table(
            spark, path, _CONSUMPTION_SCHEMA, self._KEYS, agg_functions
        )
        self._path = path

    def start(
        self,
        changes: DataFrame,
        offsets: DataFrame,
        group_id: str,
        modes: Sequence[str],
        options: StreamOptions,
        subscribed_at: datetime | None = None,
    ) -> RunningJob:
        """Start monitoring. The topic is read once, regardless of how many modes are compared."""
        spark = changes.sparkSession
        start_positions = [
            StartPosition(mode, group_id, subscribed_at).anchored(
                spark, options.checkpoint
            )
            for mode in modes
        ]
        matching_modes = F.array_compact(
            F.array(*[F.when(start.admits(), start.mode) for start in start_positions])
        )
        positions = with_committed_offsets(
            changes.select("seq", "partition_no", "msg_offset", "arrived_at"),
            offsets,
            group_id,
        )
        consumed_df = positions.select(
            "seq", "partition_no", "msg_offset", matching_modes.alias("modes")
        ).where(F.size("modes") > 0)
        return ProcessedPositions(spark, self._path).start(
            consumed_df,
            lambda new_df, batch_id: self.commit(
                new_df, group_id, F.explode("modes"), batch_id
            ),
            options,
        )

    def commit(
        self, messages: DataFrame, group_id: str, mode: Column, batch_id: str
    ) -> None:
        """Record that a consumer group has processed `messages`, which must already be deduplicated."""
        metrics = (
            messages.withColumn("start_mode", mode)
            .groupBy("start_mode", "partition_no")
            .agg(
                F.count("*").alias("messages"),
                F.min("msg_offset").alias("first_offset"),
                (F.max("msg_offset") + 1).alias("next_offset"),
            )
            .withColumns(
                {"group_id": F.lit(group_id), "committed_at": F.current_timestamp()}
            )
        )
        self._table.append(metrics, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("group_id", "committed_at")

    def reached_offsets(self, mode: str, previous_offsets: DataFrame) -> DataFrame:
        """Return the committed offsets for the next run: `previous_offsets` advanced by what `mode` has consumed."""
        consumed_offsets = (
            self._table.read()
            .where(F.col("start_mode") == mode)
            .select(*previous_offsets.columns)
        )
        max_commit = F.max(F.struct("next_offset", "committed_at")).alias("commit")
        commits = (
            previous_offsets.union(consumed_offsets)
            .groupBy("group_id", "partition_no")
            .agg(max_commit)
        )
        return commits.select("group_id", "partition_no", "commit.*")
