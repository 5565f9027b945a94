"""Taking over a consumer group: working off its backlog into an existing warehouse, and committing the progress."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.envelopes import parse_envelopes
from dimloom.operators.routing import APPLIED, REJECTED, classify
from dimloom.operators.rules import RuleSet
from dimloom.sinks.tables import keyed_table
from dimloom.sources.feeds import Feeds
from dimloom.sources.positions import StartPosition
from dimloom.sources.schemas import CONSUMER_OFFSETS
from dimloom.streaming.deliveries import ProcessedPositions
from dimloom.streaming.monitors import ConsumptionMonitor
from dimloom.streaming.rule_feed import RuleFeed
from dimloom.streaming.runner import RunningJob, StreamOptions
from dimloom.workspace import cached

_START_MODE = "committed_or_earliest"
_OUTCOMES_SCHEMA = "seq bigint, partition_no bigint, outcome string"


class GroupCatchUp:
    """Resumes a consumer `group` from `offsets` and stores its committed offsets in the target warehouse."""

    def __init__(self, warehouse: Warehouse, group: str, offsets: DataFrame):
        self._warehouse = warehouse
        self._group = group
        self._offsets = offsets
        self._consumption = ConsumptionMonitor(
            warehouse.spark, f"{warehouse.path}/commits"
        )
        self._consumed = ProcessedPositions(
            warehouse.spark,
            f"{warehouse.path}/groups/of-{quote(group, safe='')}",
            _OUTCOMES_SCHEMA,
        )

    def commits(self) -> DataFrame:
        """Return the current committed offsets of all groups."""
        return self._consumption.reached_offsets(_START_MODE, self._offsets)

    def start(self, feeds: Feeds, options: StreamOptions) -> RunningJob:
        """Start each partition at its committed offset, or else the earliest. A batch is committed after its writes.

        The starting offsets are saved with the checkpoint. Files may arrive out of offset order, so a
        restart from later committed offsets could skip messages.
        """
        warehouse = self._warehouse
        spark = self._warehouse.spark
        start_offsets = keyed_table(
            spark,
            f"{options.checkpoint}/start",
            CONSUMER_OFFSETS,
            ["group_id", "partition_no"],
        )
        if start_offsets.is_new:
            start_offsets.replace(self.commits())
        pending_messages = feeds.change_stream(
            spark, StartPosition(_START_MODE, self._group), start_offsets.read()
        )
        snapshot = feeds.snapshot(spark, warehouse.config)
        rule_feed = RuleFeed(
            snapshot, feeds.rule_stream(spark), warehouse.path, warehouse.config
        )
        return rule_feed.govern(
            pending_messages, self._write, options, warehouse.follow
        )

    def progress(self) -> DataFrame:
        """Report each partition's start and current offsets, with outcome and live cell counts for that range."""
        consumed = self._consumed.read()
        outcome = F.col("outcome")
        message_counts = consumed.groupBy("partition_no").agg(
            F.count("*").alias("messages"),
            F.count_if(outcome == APPLIED).alias("routed"),
            F.count_if(outcome.isin(*REJECTED)).alias("rejected"),
        )
        written_cells = self._warehouse.store.cells().join(
            consumed.where(outcome == APPLIED), "seq"
        )
        live_cell_counts = written_cells.groupBy("partition_no").agg(
            F.count("*").alias("live_cells")
        )
        metric_columns = ["messages", "routed", "rejected", "live_cells"]
        report = self._own(self.commits(), "next_offset")
        for partition_stats in (
            self._own(self._offsets, "start_offset"),
            message_counts,
            live_cell_counts,
        ):
            report = report.join(partition_stats, "partition_no", "left")
        return report.fillna(0, metric_columns).select(
            "partition_no", "start_offset", *metric_columns, "next_offset"
        )

    def _own(self, offsets: DataFrame, offset_alias: str) -> DataFrame:
        return offsets.where(F.col("group_id") == self._group).select(
            "partition_no", F.col("next_offset").alias(offset_alias)
        )

    def _write(self, messages: DataFrame, rules: RuleSet, batch: str) -> None:
        with cached(messages):
            self._warehouse.apply(messages, rules, batch)
            outcomes = classify(
                parse_envelopes(messages, self._warehouse.config.database),
                rules,
                keys_only=True,
            )
            positions = outcomes.select("seq", "partition_no", "msg_offset", "outcome")
            self._consumed.pass_new(positions, batch, self._commit)

    def _commit(self, messages: DataFrame, batch: str) -> None:
        self._consumption.commit(messages, self._group, F.lit(_START_MODE), batch)
