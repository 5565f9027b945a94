"""Consumer start positions for the change topic."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.files import Location
from dimloom.workspace import broadcast_pinned, pin

START_MODES = ("earliest", "latest", "committed_or_earliest", "committed_or_latest")


@dataclass(frozen=True)
class StartPosition:
    """A consumer's initial read position. Later runs resume from their checkpoint.

    Attributes:
        mode: `earliest` reads all messages and `latest` only those that arrive after subscribing. The
            committed modes use the group's offsets, falling back to `earliest` or `latest` where it has none.
        group: the consumer group whose offsets the committed modes use.
        subscribed_at: the subscription time used by `latest`; defaults to the time the job first started.
    """

    mode: str = "earliest"
    group: str | None = None
    subscribed_at: datetime | None = None

    def __post_init__(self) -> None:
        if self.mode not in START_MODES:
            raise ValueError(
                f"start mode must be one of {', '.join(START_MODES)}, not {self.mode!r}"
            )
        if self.uses_commits and self.group is None:
            raise ValueError(f"start mode {self.mode} needs a consumer group")

    @property
    def uses_commits(self) -> bool:
        return self.mode.startswith("committed")

    @property
    def skips_backlog(self) -> bool:
        return self.mode.endswith("latest")

    def anchored(self, spark: SparkSession, checkpoint: str) -> "StartPosition":
        """Persist the subscription time in the checkpoint, so that a restart does not skip more messages."""
        if self.subscribed_at or not self.skips_backlog:
            return self
        timestamp_file = Location(spark, checkpoint) / "subscribed_at"
        if not timestamp_file.exists():
            timestamp_file.create_text(datetime.now(UTC).isoformat())
        return replace(
            self, subscribed_at=datetime.fromisoformat(timestamp_file.read_text())
        )

    def admits(self) -> Column:
        """Return a predicate for messages to read. Committed modes need the column from `with_committed_offsets`."""
        if self.skips_backlog and not self.subscribed_at:
            raise ValueError(f"start mode {self.mode} needs the moment of subscribing")
        fallback = (
            F.col("arrived_at") >= self.subscribed_at
            if self.skips_backlog
            else F.lit(True)
        )
        return (
            F.coalesce(F.col("msg_offset") >= F.col("committed_offset"), fallback)
            if self.uses_commits
            else fallback
        )


def with_committed_offsets(
    messages: DataFrame, offsets: DataFrame, group: str
) -> DataFrame:
    """Add `committed_offset`: the group's offset for the message's partition, or null if it has none."""
    group_offsets = offsets.where(F.col("group_id") == group)
    committed_offsets = pin(
        group_offsets.select(
            "partition_no", F.col("next_offset").alias("committed_offset")
        ),
        "commits",
    )
    return messages.join(broadcast_pinned(committed_offsets), "partition_no", "left")


def from_position(
    messages: DataFrame, start: StartPosition, offsets: DataFrame | None = None
) -> DataFrame:
    """Filter a batch or streaming DataFrame to the messages at or after the start position."""
    if not start.uses_commits:
        return messages.where(start.admits())
    if offsets is None:
        raise ValueError(f"start mode {start.mode} needs the committed offsets")
    return (
        with_committed_offsets(messages, offsets, start.group)
        .where(start.admits())
        .select(*messages.columns)
    )
