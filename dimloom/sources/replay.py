"""Replay recorded feeds to a streaming job one part at a time, to test the job or reprocess an archive."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.files import Location
from dimloom.operators.rules import LOG_START
from dimloom.sources.parquet import read_stream
from dimloom.workspace import scratch_path

# Each row group is read by one task. The default size yields so few per part that most cores would be idle.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def even_split_points(rows: DataFrame, column: Column, num_parts: int) -> list[int]:
    """Return the split points that divide an integer column's range into equal-width parts."""
    min_value, max_value = rows.agg(
        F.coalesce(F.min(column), F.lit(0)), F.coalesce(F.max(column), F.lit(0))
    ).first()
    return [
        min_value + (max_value - min_value) * i // num_parts
        for i in range(1, num_parts)
    ]


def part_number(column: Column, split_points: Sequence[int]) -> Column:
    """Return a value's part index: the number of ascending split points at or below it. Null maps to 0."""
    return sum(
        (F.when(column >= split_point, 1).otherwise(0) for split_point in split_points),
        F.lit(0),
    )


class Recording:
    """A table split into numbered parts, which are delivered to a file stream one at a time."""

    def __init__(self, rows: DataFrame, part: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        self._root = Location(self._spark, scratch_path(self._spark, "recording"))
        writer = rows.withColumn("part", part).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("part").parquet(f"{self._root.path}/waiting")
        (self._root / "delivered").make_folder()

    def stream(self) -> DataFrame:
        return read_stream(self._spark, f"{self._root.path}/delivered", self._schema)

    def deliver(self, part: int) -> None:
        pending_folder = self._root / f"waiting/part={part}"
        if pending_folder.exists():
            pending_folder.move_to(self._root / f"delivered/{part}")


class RecordedFeeds:
    """The change topic split by arrival time, and the rule feed split into matching parts.

    `split_points` are in epoch microseconds. By default, a rule message is delivered as late as a shared
    order allows: with the first change that has an equal or higher `seq`. If `rule_time` is given, also in
    epoch microseconds, the rule feed is split on it instead, independently of the changes.
    """

    def __init__(
        self,
        messages: DataFrame,
        rule_messages: DataFrame,
        split_points: Sequence[int],
        rule_time: Column | None = None,
    ):
        self.parts = range(len(split_points) + 1)
        self.last_delivered: int | None = None
        change_part = part_number(F.unix_micros("arrived_at"), split_points)
        if rule_time is None:
            max_seq_by_part = dict(
                messages.groupBy(change_part.alias("part")).agg(F.max("seq")).collect()
            )
            running_max_seqs = accumulate(
                (max_seq_by_part.get(part, LOG_START) for part in self.parts[:-1]), max
            )
            rule_part = part_number(F.col("seq"), [seq + 1 for seq in running_max_seqs])
        else:
            rule_part = part_number(rule_time, split_points)
        self.changes = Recording(messages, change_part)
        self.rules = Recording(rule_messages, rule_part)

    def deliver(self, part: int) -> None:
        self.last_delivered = part
        self.rules.deliver(part)
        self.changes.deliver(part)
