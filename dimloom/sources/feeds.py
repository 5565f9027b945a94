"""Locations and connection settings for a deployment's three inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import SyncConfig
from dimloom.sources import jdbc, kafka
from dimloom.sources.parquet import read_stream
from dimloom.sources.positions import StartPosition, from_position
from dimloom.sources.schemas import CHANGE_MESSAGES, RULE_MESSAGES

_BATCH_MESSAGES_PER_CORE = 250_000


@dataclass(frozen=True)
class Feeds:
    """Source settings for the change topic, rule table and rule feed. A job needs only the sources it reads.

    Attributes:
        changes, rule_messages: Parquet directories, or topic names if `kafka` bootstrap servers are set.
        rule_snapshot: a Parquet path or a JDBC URL.
        kafka_options, jdbc_options: passed through to Spark's readers, including credentials.
        seq: a SQL expression that extracts the source log position from a Kafka record.
        partitions: the change topic's partition count. Required for Kafka if any has no committed group offset.
        batch_bytes, batch_messages: micro-batch size limits for files and Kafka; defaults scale with the cluster.
    """

    changes: str | None = None
    rule_snapshot: str | None = None
    rule_messages: str | None = None
    kafka: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    seq: str | None = None
    partitions: int | None = None
    batch_bytes: int | None = None
    batch_messages: int | None = None

    def snapshot(self, spark: SparkSession, config: SyncConfig) -> DataFrame:
        if not self.rule_snapshot.startswith("jdbc:"):
            return spark.read.parquet(self.rule_snapshot)
        table = f"{config.rule_database}.{config.rule_table}"
        return jdbc.read_rule_table(
            spark, self.rule_snapshot, table, **self.jdbc_options
        )

    def rule_stream(self, spark: SparkSession) -> DataFrame:
        if self.kafka:
            return self._topic(spark, self.rule_messages, "earliest")
        return read_stream(spark, self.rule_messages, RULE_MESSAGES)

    def change_stream(
        self,
        spark: SparkSession,
        start: StartPosition = StartPosition(),
        offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Stream the change topic from `start`. Kafka seeks by offset only; file sources are filtered."""
        if not self.kafka:
            return from_position(
                read_stream(spark, self.changes, CHANGE_MESSAGES, self.batch_bytes),
                start,
                offsets,
            )
        committed_offsets = dict.fromkeys(range(self.partitions or 0))
        if start.uses_commits:
            if offsets is None:
                raise ValueError(f"start mode {start.mode} needs the committed offsets")
            group_offsets = (
                offsets.where(F.col("group_id") == start.group)
                .select("partition_no", "next_offset")
                .collect()
            )
            committed_offsets |= {
                partition: offset
                for partition, offset in group_offsets
                if partition in committed_offsets or not self.partitions
            }
        return self._topic(
            spark,
            self.changes,
            kafka.starting_offsets(self.changes, start, committed_offsets),
        )

    def _topic(self, spark: SparkSession, topic: str, offsets: str) -> DataFrame:
        max_offsets = (
            self.batch_messages
            or _BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        options = {"maxOffsetsPerTrigger": str(max_offsets), **self.kafka_options}
        return kafka.read_topic(
            spark,
            self.kafka,
            topic,
            offsets,
            F.expr(self.seq) if self.seq else None,
            **options,
        )
