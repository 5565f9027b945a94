"""Streaming version of the main job: syncs the dimension tables from the topic and applies live rule updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.rules import RuleSet
from dimloom.sources.positions import StartPosition, from_position
from dimloom.streaming.rule_feed import RuleFeed
from dimloom.streaming.runner import RunningJob, StreamOptions


def start_sync(
    warehouse: Warehouse,
    changes: DataFrame,
    rule_snapshot: DataFrame,
    rule_messages: DataFrame,
    options: StreamOptions,
    *,
    start: StartPosition | None = None,
    offsets: DataFrame | None = None,
    shared_order: bool = True,
    after_write: Callable[[DataFrame | None], None] | None = None,
) -> RunningJob:
    """Start syncing a warehouse from a stream of changes and a stream of rule messages.

    Tables are created, dropped and recreated as soon as a rule message requires it. Each batch of
    changes is reduced and appended, at a cost independent of the store's size. Changes may be
    out of order or duplicated, and replaying a batch after a crash is idempotent.

    Args:
        start: the initial position in a file stream; the committed modes read the consumer group's position
            from `offsets`. For a Kafka topic, `Feeds.change_stream` sets the start position instead.
        shared_order: whether rules and changes share one `seq` ordering. If so, each change uses the rule
            in effect at its position, and the result matches the batch job. If not, a batch is routed by
            the rules received so far, and a reset truncates whatever the table contains at that time.
        after_write: called after the store has changed, with the batch's entries, or with
            None after a rule update. The batch is complete only once this callback returns.
    """

    def alter_tables(rules: RuleSet) -> None:
        warehouse.follow(rules, shared_order)
        if after_write:
            after_write(None)

    def write_batch(messages: DataFrame, rules: RuleSet, batch_id: str) -> None:
        if warehouse.store.table.holds(batch_id) and not after_write:
            # Rejects are written before the store, so there is no need to parse the messages again. The batch
            # must still be consumed, or Spark won't commit the state of a stateful stream.
            messages.count()
            return
        with warehouse.screened(
            messages, rules if shared_order else rules.frozen(), batch_id
        ) as entries:
            warehouse.store.merge(entries, batch_id)
            if after_write:
                after_write(entries)

    if start:
        changes = from_position(
            changes, start.anchored(warehouse.spark, options.checkpoint), offsets
        )
    feed = RuleFeed(rule_snapshot, rule_messages, warehouse.path, warehouse.config)
    return feed.govern(
        changes, write_batch, options, alter_tables, wait_for_rules=shared_order
    )
