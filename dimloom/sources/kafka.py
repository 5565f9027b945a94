"""Kafka source for the feeds. Requires the `spark-sql-kafka` package on the cluster."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sources.positions import StartPosition

# Kafka's sentinel values for a partition's earliest and latest offsets.
_EARLIEST, _LATEST = -2, -1
_PARTITION_BITS = 16


def starting_offsets(
    topic: str,
    start: StartPosition,
    committed_offsets: Mapping[int, int | None] | None = None,
) -> str:
    """Convert a start position to Spark's `startingOffsets` option.

    For the committed modes, `committed_offsets` must include every partition of the topic, with None
    where the group has no offset.
    """
    if not start.uses_commits:
        return start.mode
    if not committed_offsets:
        raise ValueError(
            f"start mode {start.mode} needs the topic's partitions and their offsets"
        )
    fallback = _LATEST if start.skips_backlog else _EARLIEST
    return json.dumps(
        {
            topic: {
                partition: fallback if offset is None else offset
                for partition, offset in committed_offsets.items()
            }
        }
    )


def as_messages(records: DataFrame, seq: Column | None = None) -> DataFrame:
    """Convert Kafka records to the change message schema. The rule feed uses only `seq` and `value`.

    Pass a `seq` derived from the source log position to give both feeds a shared order. The default
    is derived from the offset. It orders the changes for each key, since a key stays in one partition,
    but does not order them relative to the rules, so it only suits jobs that run without a shared order.
    """
    default_seq = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records.select(
        (default_seq if seq is None else seq).cast("bigint").alias("seq"),
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
    )


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    offsets: str = "earliest",
    seq: Column | None = None,
    **options: str,
) -> DataFrame:
    """Stream a topic from `offsets` (see `starting_offsets`). Pass credentials and rate limits in `options`."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": offsets,
        **options,
    }
    return as_messages(
        spark.readStream.format("kafka").options(**reader_options).load(), seq
    )
