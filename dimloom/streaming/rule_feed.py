"""Live rule updates for running jobs."""

from collections.abc import Callable
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.config import DEFAULT_CONFIG, SyncConfig
from dimloom.operators.rules import (
    ACCEPTED,
    RULE_LOG_SCHEMA,
    RuleSet,
    feed_log,
    snapshot_log,
)
from dimloom.sinks.quarantine import Quarantine
from dimloom.sinks.tables import VersionedTable, keyed_table
from dimloom.sources.schemas import RULE_SNAPSHOT
from dimloom.streaming.runner import (
    RunningJob,
    StreamOptions,
    print_values,
    start_batches,
)
from dimloom.workspace import coalesce_if_tiny, pin

CURRENT_RULES_SCHEMA = f"{RULE_SNAPSHOT}, seq bigint, origin string"


def _noop(_: RuleSet) -> None:
    pass


class RuleFeed:
    """Persists the rule snapshot and its stream of updates to a log under `output`.

    The full log is retained, not just the current rules, because a late change needs the rule in effect at its
    position. A restart therefore restores the log and doesn't reread the snapshot.

    Args:
        echo: whether to print each rule message as it arrives.
    """

    def __init__(
        self,
        snapshot: DataFrame,
        messages: DataFrame,
        output: str,
        config: SyncConfig = DEFAULT_CONFIG,
        echo: bool = False,
    ):
        spark = snapshot.sparkSession
        self.config = config
        self._snapshot = snapshot
        self._messages = messages
        self._echo = echo
        self._log = keyed_table(
            spark,
            f"{output}/rule_log",
            RULE_LOG_SCHEMA,
            ["origin", "seq", "source_table"],
        )
        self._quarantine = Quarantine(spark, f"{output}/quarantine")
        self._rules: RuleSet | None = None
        # Prevents a rule update and a batch of changes from writing concurrently.
        self._turn = Lock()

    def follow(
        self, options: StreamOptions, on_change: Callable[[RuleSet], None] = _noop
    ) -> RunningJob:
        """Load the rules and stream their updates. Call `on_change` initially and after each accepted update."""

        def reload_rules() -> None:
            rules = RuleSet.from_log(
                self._log.settled(coalesce_if_tiny(self._log.scan())), self.config
            )
            with self._turn:
                on_change(rules)
                self._rules = rules

        def process_batch(messages: DataFrame, batch_id: str) -> None:
            if self._echo:
                print_values(messages, "rule")
            if self._record(feed_log(messages, self.config), batch_id):
                reload_rules()

        if not self._log.version:
            self._record(snapshot_log(self._snapshot), "snapshot")
        reload_rules()
        return start_batches(
            self._messages,
            process_batch,
            replace(options, checkpoint=f"{options.checkpoint}/rules"),
        )

    def govern(
        self,
        changes: DataFrame,
        write_batch: Callable[[DataFrame, RuleSet, str], None],
        options: StreamOptions,
        on_change: Callable[[RuleSet], None] = _noop,
        wait_for_rules: bool = True,
    ) -> RunningJob:
        """Stream rule updates, and call `write_batch` with each batch of changes, the rules and the batch ID.

        With `wait_for_rules`, all available rule messages are processed before each batch. A rule message
        delivered no later than a change is then never missed, regardless of how the two streams are throttled.
        """
        rule_query = self.follow(
            replace(options, interval=options.rule_interval), on_change
        ).query

        def write_with_rules(messages: DataFrame, batch_id: str) -> None:
            if wait_for_rules:
                rule_query.processAllAvailable()
            if not rule_query.isActive:
                raise RuntimeError("the rule feed has stopped")
            with self._turn:
                write_batch(messages, self._rules, batch_id)

        try:
            job = start_batches(
                changes,
                write_with_rules,
                replace(options, checkpoint=f"{options.checkpoint}/changes"),
            )
        except Exception:
            rule_query.stop()
            raise
        return RunningJob(job.query, [rule_query])

    def _record(self, events: DataFrame, batch_id: str) -> bool:
        """Log or quarantine each event, and return whether any was accepted."""
        events = pin(events, "rule_log")
        self._quarantine.add_rules(events, batch_id)
        accepted = events.where(F.col("status") == ACCEPTED)
        any_accepted = not accepted.isEmpty()
        if any_accepted or self._log.is_new:
            self._log.append(coalesce_if_tiny(accepted), batch_id)
        return any_accepted


def start_rule_state(
    feed: RuleFeed, table: VersionedTable, options: StreamOptions
) -> RunningJob:
    """Keep a table with schema `CURRENT_RULES_SCHEMA` in sync with the active rules."""
    return feed.follow(
        options, lambda rules: table.replace(coalesce_if_tiny(rules.current()))
    )
