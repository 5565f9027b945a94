"""Helpers for replaying a recorded dataset through a streaming job."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.plans.inputs import Inputs
from dimloom.sources.replay import RecordedFeeds, Recording, even_split_points
from dimloom.streaming.runner import RunningJob, StreamOptions

NUM_PARTS = 3


def available_now_options(spark: SparkSession, output: str) -> StreamOptions:
    """Return options that process all available data and then stop, with one state partition per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return StreamOptions(
        f"{output}/checkpoint",
        interval=None,
        rule_interval="0 seconds",
        state_partitions=num_cores,
    )


def long_running_options(spark: SparkSession, output: str) -> StreamOptions:
    """Return options that keep the job running and trigger a micro-batch as soon as data arrives."""
    return replace(available_now_options(spark, output), interval="0 seconds")


def arrival_split_points(
    messages_df: DataFrame, num_parts: int = NUM_PARTS
) -> list[int]:
    return even_split_points(messages_df, F.unix_micros("arrived_at"), num_parts)


def recorded_feeds(inputs: Inputs) -> RecordedFeeds:
    return RecordedFeeds(
        inputs.messages, inputs.rule_messages, arrival_split_points(inputs.messages)
    )


def sources(
    inputs: Inputs, feeds: RecordedFeeds
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the change stream, rule snapshot and rule stream, in the order the streaming jobs expect."""
    return feeds.changes.stream(), inputs.rule_snapshot, feeds.rules.stream()


def replay_recording(
    job: RunningJob, recording: RecordedFeeds | Recording, parts: Iterable[int]
) -> None:
    """Deliver the parts in order, waiting for the job to process each one, then stop the job."""
    with job:
        for part in parts:
            recording.deliver(part)
            job.drain()
        # A restarted job may still have a backlog even if all parts were already delivered.
        job.drain()
