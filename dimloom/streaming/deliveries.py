"""Stream deduplication by position, with no limit on how far apart duplicates arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators.envelopes import once
from dimloom.operators.skew import filter_by_keys
from dimloom.sinks.tables import VersionedTable
from dimloom.streaming.runner import RunningJob, StreamOptions, start_batches
from dimloom.workspace import cached


class ProcessedPositions:
    """Tracks the positions a job has processed in a table under its output path.

    Streaming state would either grow without bound or need a watermark, which would drop late messages.
    This table is sorted by `seq`, so a batch scans only the ranges that contain its own positions.
    `schema` may include additional columns to store.
    """

    def __init__(self, spark: SparkSession, output: str, schema: str = "seq bigint"):
        self._seen = VersionedTable(
            spark, f"{output}/_delivered", schema, lambda df: df, ["seq"]
        )

    def pass_new(
        self,
        df: DataFrame,
        batch_id: str,
        write_batch: Callable[[DataFrame, str], None],
    ) -> None:
        """Deduplicate `df` and call `write_batch` with the unprocessed rows. Filter and prune columns beforehand.

        Positions are recorded only after the write. After a failure between the two steps, `write_batch` is
        retried with the same rows and batch ID, which every sink handles idempotently.
        """
        if self._seen.holds(batch_id):
            return
        with cached(once(df)) as deduplicated_df:
            if self._seen.is_new:
                self._hand_over(deduplicated_df, batch_id, write_batch)
            else:
                processed_df = filter_by_keys(
                    self._seen.scan(), deduplicated_df.select("seq")
                )
                with cached(
                    deduplicated_df.join(processed_df, "seq", "left_anti")
                ) as new_df:
                    self._hand_over(new_df, batch_id, write_batch)

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        options: StreamOptions,
    ) -> RunningJob:
        """Apply `pass_new` to every micro-batch of a stream."""
        return start_batches(
            stream,
            lambda df, batch_id: self.pass_new(df, batch_id, write_batch),
            options,
        )

    def read(self) -> DataFrame:
        return self._seen.read()

    def _hand_over(
        self,
        new_df: DataFrame,
        batch_id: str,
        write_batch: Callable[[DataFrame, str], None],
    ) -> None:
        write_batch(new_df, batch_id)
        self._seen.append(new_df, batch_id)
