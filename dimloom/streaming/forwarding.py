"""Streams that forward each message to downstream layers exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions.times import utc_day
from dimloom.operators.envelopes import (
    decode_messages,
    parse_envelopes,
    parse_valid_changes,
    with_payload,
)
from dimloom.operators.routing import apply_rules, unrouted_changes
from dimloom.operators.rules import RuleSet
from dimloom.sinks.folders import PartitionedBatchSink
from dimloom.streaming.deliveries import ProcessedPositions
from dimloom.streaming.rule_feed import RuleFeed
from dimloom.streaming.runner import RunningJob, StreamOptions

FIELDS_SCHEMA = "field_names array<string>, field_values array<string>"

_ROUTED_SCHEMA = f"seq bigint, database_name string, source_table string, op string, sink_table string, {FIELDS_SCHEMA}"
_FACTS_SCHEMA = (
    f"seq bigint, source_table string, op string, commit_s bigint, {FIELDS_SCHEMA}"
)
_ARCHIVE_SCHEMA = "seq bigint, partition_no bigint, msg_offset bigint, arrival_day date, message_text string, had_bad_bytes boolean"


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Convert raw messages to the `Archive` schema."""
    decoded = decode_messages(
        messages.select("seq", "partition_no", "msg_offset", "arrived_at", "value")
    )
    return decoded.withColumn("arrival_day", utc_day(F.col("arrived_at"))).drop(
        "arrived_at"
    )


class Archive(PartitionedBatchSink):
    """Sink for the topic's decoded messages, partitioned by UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _ARCHIVE_SCHEMA, "arrival_day")

    def start(self, changes: DataFrame, options: StreamOptions) -> RunningJob:
        return ProcessedPositions(self._spark, self._root.path).start(
            to_archive_rows(changes), self.append, options
        )


class RoutedRecords(PartitionedBatchSink):
    """Sink for messages that match a rule, pruned and tagged but not validated, partitioned by sink table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _ROUTED_SCHEMA, "sink_table")

    def start(
        self, changes: DataFrame, feed: RuleFeed, options: StreamOptions
    ) -> RunningJob:
        processed_positions = ProcessedPositions(self._spark, self._root.path)

        def write_batch(messages: DataFrame, rules: RuleSet, batch_id: str) -> None:
            with_data = parse_envelopes(messages, feed.config.database).where(
                F.col("field_count").isNotNull()
            )
            routed = apply_rules(with_data, rules).select(
                "*", *J.field_arrays(F.col("fields"))
            )
            processed_positions.pass_new(
                routed.select(*self._schema.names), batch_id, self.append
            )

        return feed.govern(changes.select("seq", "value"), write_batch, options)


class FactChanges(PartitionedBatchSink):
    """Sink for valid changes that match no dimension rule, partitioned by source table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _FACTS_SCHEMA, "source_table")

    def start(
        self, changes: DataFrame, feed: RuleFeed, options: StreamOptions
    ) -> RunningJob:
        processed_positions = ProcessedPositions(self._spark, self._root.path)

        def write_batch(messages: DataFrame, rules: RuleSet, batch_id: str) -> None:
            facts = with_payload(
                unrouted_changes(
                    parse_valid_changes(messages, feed.config.database), rules
                )
            )
            facts = facts.select("*", *J.field_arrays(F.col("data")))
            processed_positions.pass_new(
                facts.select(*self._schema.names), batch_id, self.append
            )

        return feed.govern(changes.select("seq", "value"), write_batch, options)
