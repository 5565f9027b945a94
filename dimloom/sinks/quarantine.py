"""Quarantine for invalid input, partitioned by rejection reason, so that it can be fixed and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.rules import ACCEPTED, RULE_LOG_SCHEMA
from dimloom.sinks.folders import PartitionedBatchSink
from dimloom.sources.schemas import CHANGE_MESSAGES, SOURCE_ROWS


class Rejects(PartitionedBatchSink):
    """A sink for the rejected records of one input type."""

    def read(self) -> DataFrame:
        """Return the rejected records, deduplicated by key across batches."""
        return super().read().dropDuplicates(list(self._key))


class Quarantine:
    """Sinks for rejected `messages`, `rules` and `dump_rows`."""

    def __init__(self, spark: SparkSession, path: str):
        message_schema = (
            f"{CHANGE_MESSAGES}, reason string, source_table string, sink_table string"
        )
        rule_schema = f"{RULE_LOG_SCHEMA}, reason string"
        self.messages = Rejects(spark, f"{path}/messages", message_schema, "reason")
        self.rules = Rejects(
            spark,
            f"{path}/rules",
            rule_schema,
            "reason",
            ("origin", "seq", "source_table"),
        )
        self.dump_rows = Rejects(
            spark,
            f"{path}/dump_rows",
            f"{SOURCE_ROWS}, reason string",
            "reason",
            ("row_no",),
        )

    def add_rules(self, rule_log: DataFrame, batch: str) -> None:
        """Quarantine the events in a materialized rule log that were not accepted."""
        rejected_events = rule_log.where(F.col("status") != ACCEPTED)
        if not rejected_events.isEmpty():
            self.rules.append(
                rejected_events.withColumn("reason", F.col("status")), batch
            )
