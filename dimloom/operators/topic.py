"""Log-level operations on the topic: point-in-time positions and consumer lag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.times import utc_midnight
from dimloom.operators.envelopes import once
from dimloom.workspace import broadcast_pinned, fits_broadcast, pin


def positions_at(messages_df: DataFrame, days: Sequence[date]) -> dict[date, int]:
    """Return the highest `seq` received before the start of each UTC day, omitting days with no earlier arrival."""
    max_seq_df = messages_df.agg(
        *[
            F.max(F.when(F.col("arrived_at") < utc_midnight(day), F.col("seq")))
            for day in days
        ]
    )
    return {
        day: seq
        for day, seq in zip(days, max_seq_df.first(), strict=True)
        if seq is not None
    }


def messages_at(messages_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the deduplicated messages whose `seq` is in `positions_df`, a materialized table."""
    if fits_broadcast(positions_df):
        return once(messages_df.join(F.broadcast(positions_df), "seq", "left_semi"))
    # Deduplicate first: duplicates are combined map-side, and the join reuses the same shuffle.
    return once(messages_df).join(positions_df, "seq", "left_semi")


def consumer_backlog(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """What each consumer group has yet to read in each partition; everything where it has no commit."""
    offsets_df = pin(
        offsets_df.select("group_id", "partition_no", "next_offset"), "consumer_offsets"
    )
    commits_df = offsets_df.groupBy("partition_no").agg(
        F.collect_set("next_offset").alias("commits")
    )
    # Pre-aggregate by the ranges between committed offsets, so messages don't fan out per consumer group.
    range_start = F.array_max(
        F.filter("commits", lambda commit: commit <= F.col("msg_offset"))
    )
    offset_ranges_df = (
        messages_df.select(
            "seq",
            "partition_no",
            "msg_offset",
            "arrived_at",
            F.octet_length("value").alias("bytes"),
        )
        .distinct()
        .join(broadcast_pinned(commits_df, offsets_df), "partition_no", "left")
        .groupBy("partition_no", range_start.alias("stretch_start"))
        .agg(
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    is_pending = F.col("next_offset").isNull() | (
        F.col("stretch_start") >= F.col("next_offset")
    )
    return (
        offset_ranges_df.withColumn(
            "groups", offsets_df.agg(F.collect_set("group_id")).scalar()
        )
        .withColumn("group_id", F.explode("groups"))
        .join(broadcast_pinned(offsets_df), ["group_id", "partition_no"], "left")
        .groupBy("group_id", "partition_no", "next_offset")
        .agg(
            F.sum(F.when(is_pending, F.col("messages"))).alias("pending_messages"),
            F.sum(F.when(is_pending, F.col("bytes"))).alias("pending_bytes"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending_at"),
        )
        .fillna(0, ["pending_messages", "pending_bytes"])
    )
