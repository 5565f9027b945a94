"""Helpers to start, monitor and restart streaming queries."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimloom.functions.text import decode_utf8
from dimloom.session import overridden
from dimloom.sinks.tables import VersionedTable

_log = logging.getLogger(__name__)

RESTART_PERIOD_SECONDS = 30 * 24 * 3600


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: the checkpoint location, where progress is saved after each batch. It is retained after a stop.
        interval: the trigger interval; None processes all available data and then stops.
        rule_interval: the trigger interval of the rule feed.
        state_partitions: the number of state stores, fixed at the first start; defaults to the session's
            number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = "5 seconds"
    rule_interval: str = "1 second"
    state_partitions: int | None = None


class RunningJob:
    """A streaming query and the helper queries it depends on. As a context manager, stops them all on exit."""

    def __init__(self, query: StreamingQuery, helpers: Sequence[StreamingQuery] = ()):
        self.query = query
        self._helpers = helpers

    def __enter__(self) -> "RunningJob":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def drain(self) -> None:
        """Block until all available data has been processed."""
        for query in (*self._helpers, self.query):
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until the job terminates, and raise if any of its queries fails."""
        with self:
            while not self.query.awaitTermination(1):
                for failure in filter(
                    None, (helper.exception() for helper in self._helpers)
                ):
                    raise failure
            for helper in self._helpers:
                helper.processAllAvailable()

    def stop(self) -> None:
        for query in (self.query, *self._helpers):
            query.stop()


def start_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> RunningJob:
    """Call `write_batch` with each micro-batch and a batch ID that repeats only if that batch is replayed."""
    # Batch numbers restart with each new checkpoint, so prefix them with the query ID, known only after startup.
    query_id: Future[str] = Future()

    def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        write_batch(batch_df, f"{query_id.result()}-{batch_number}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_batch_id)
        .trigger(**trigger)
    )
    conf_overrides = (
        {"spark.sql.shuffle.partitions": options.state_partitions}
        if options.state_partitions
        else {}
    )
    # A query copies the session config when it starts, so the overrides are only needed until then.
    with overridden(stream.sparkSession, conf_overrides):
        query = writer.option("checkpointLocation", options.checkpoint).start()
    query_id.set_result(query.id)
    return RunningJob(query)


def start_upserts(
    aggregates: DataFrame, table: VersionedTable, options: StreamOptions
) -> RunningJob:
    """Upsert the results of a streaming aggregation into a keyed table.

    A replayed batch is rewritten rather than skipped: its rows are identical, and Spark commits
    the aggregation state only if the batch is consumed.
    """
    return start_batches(
        aggregates, lambda updated_df, _: table.append(updated_df), options, "update"
    )


def start_console(stream: DataFrame, options: StreamOptions) -> RunningJob:
    """Print every row of a stream, for debugging during development."""
    return start_batches(stream, lambda df, _: print_rows(df), options)


def print_rows(df: DataFrame) -> None:
    """Print each row as an untruncated JSON line. The driver holds only one partition at a time."""
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def print_values(messages: DataFrame, label: str) -> None:
    """Print each non-null `value` of a batch on its own line. Intended for low-volume feeds such as the rule feed."""
    for (text,) in (
        messages.select(decode_utf8(F.col("value")).alias("text"))
        .dropna()
        .toLocalIterator()
    ):
        print(f"{label}> {text}")


def run_with_restarts(
    run_job: Callable[[], None],
    max_restarts: int = 3,
    delay_seconds: float = 3.0,
    period_seconds: float | None = None,
) -> None:
    """Call `run_job`, which starts a job and awaits its termination, and retry whenever the job fails.

    Startup failures, such as unreachable storage, also count toward the limit.
    Gives up after `max_restarts` restarts in total or, if `period_seconds` is set, within that sliding window.
    """
    failure_times: list[float] = []
    while True:
        try:
            return run_job()
        except (PySparkException, Py4JJavaError, OSError):
            now = time.monotonic()
            failure_times = [
                ts
                for ts in failure_times
                if period_seconds is None or now - ts < period_seconds
            ] + [now]
            if len(failure_times) > max_restarts:
                raise
            _log.warning(
                "stream failed; restart %d of %d follows",
                len(failure_times),
                max_restarts,
                exc_info=True,
            )
            time.sleep(delay_seconds)
