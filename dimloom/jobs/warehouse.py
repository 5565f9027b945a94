"""Output location and shared input validation for the dimension jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import DEFAULT_CONFIG, SyncConfig
from dimloom.operators.cells import get_latest_entries, to_entries
from dimloom.operators.envelopes import parse_envelopes
from dimloom.operators.routing import APPLIED, classify, reject_record
from dimloom.operators.rules import RuleSet, rule_log
from dimloom.sinks.quarantine import Quarantine
from dimloom.sinks.store import DimensionStore
from dimloom.workspace import cached, pin


class Warehouse:
    """A directory containing the dimension `store` and the `quarantine` for rejected input."""

    def __init__(
        self, spark: SparkSession, path: str, config: SyncConfig = DEFAULT_CONFIG
    ):
        self.spark = spark
        self.path = path
        self.config = config
        self.store = DimensionStore(spark, f"{path}/dimensions", config.namespace)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def screen_rules(self, snapshot: DataFrame, messages: DataFrame) -> RuleSet:
        """Quarantine invalid rules and return the valid ones."""
        log_df = pin(rule_log(snapshot, messages, self.config), "rule_log")
        self.quarantine.add_rules(log_df, "log")
        return RuleSet.from_log(log_df, self.config)

    def follow(self, rules: RuleSet, shared_order: bool = True) -> None:
        """Create, drop and recreate tables according to the rules."""
        with self.store.altering() as catalog:
            catalog.follow(rules.table_states().collect(), shared_order)

    def apply(self, messages: DataFrame, rules: RuleSet, batch_name: str) -> None:
        """Merge a streaming micro-batch into the store and quarantine its invalid messages."""
        with self.screened(messages, rules, batch_name) as entries:
            self.store.merge(entries, batch_name)

    @contextmanager
    def screened(
        self,
        messages: DataFrame,
        rules: RuleSet,
        batch_name: str,
        by: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Quarantine invalid messages and yield the valid entries, deduplicated by `get_latest_entries`.

        Rejected records pass through the aggregation with a null table and row key. This way each message is
        parsed once, and only the aggregated result needs to be cached for the store and quarantine writes.
        """
        is_applied = F.col("outcome") == APPLIED
        masked_cols = {
            name: F.when(is_applied, F.col(name))
            for name in ("sink_table", "row_key", "data")
        }
        classified_df = (
            classify(parse_envelopes(messages, self.config.database), rules)
            .where(is_applied | reject_record().isNotNull())
            .withColumns({"reject": reject_record(), **masked_cols})
        )
        group_cols = ["reject", *by]
        entries = to_entries(
            rules.surviving(classified_df),
            self.config.empty_overwrites,
            carry=group_cols,
        )
        with cached(get_latest_entries(entries, by=group_cols)) as latest_df:
            self.quarantine.messages.append(
                latest_df.select("reject").dropna().select("reject.*"), batch_name
            )
            yield latest_df.where(F.col("reject").isNull()).drop("reject")
