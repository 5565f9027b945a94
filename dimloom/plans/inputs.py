"""Input stages shared by most plans, computed from a dataset directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import DEFAULT_CONFIG, SyncConfig
from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.cells import CELL_KEY_COLUMNS, replay
from dimloom.operators.envelopes import parse_envelopes, parse_valid_changes
from dimloom.operators.routing import route
from dimloom.operators.rules import RuleSet, rule_log
from dimloom.sources.parquet import Dataset
from dimloom.workspace import scratch_path

CELL_COLUMNS = (*CELL_KEY_COLUMNS, "value", "seq")


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "output")


class Inputs:
    """Accessors for a dataset's tables, rules, and changes at each stage from parsed to merged."""

    def __init__(
        self, spark: SparkSession, data_dir: str, config: SyncConfig = DEFAULT_CONFIG
    ):
        self.spark = spark
        self.config = config
        self.dataset = Dataset(spark, data_dir)

    @cached_property
    def messages(self) -> DataFrame:
        return self.dataset.read("change_messages")

    @cached_property
    def rule_snapshot(self) -> DataFrame:
        return self.dataset.read("rule_snapshot")

    @cached_property
    def rule_messages(self) -> DataFrame:
        return self.dataset.read("rule_messages")

    @cached_property
    def rules(self) -> RuleSet:
        return RuleSet.from_log(self.rule_log(), self.config)

    def rule_log(self) -> DataFrame:
        return rule_log(self.rule_snapshot, self.rule_messages, self.config)

    def sales(self) -> DataFrame:
        return self.dataset.read("region_sales")

    def dump(self) -> DataFrame:
        return self.dataset.read("source_rows")

    def stored(self, tables: Collection[str] | None = None) -> DataFrame:
        cells_df = self.dataset.read("stored_cells")
        return (
            cells_df
            if tables is None
            else cells_df.where(F.col("sink_table").isin(*tables))
        )

    def envelopes(self) -> DataFrame:
        return parse_envelopes(self.messages, self.config.database)

    def changes(self, tables: Collection[str] | None = None) -> DataFrame:
        return parse_valid_changes(self.messages, self.config.database, tables)

    def routed(
        self, rules: RuleSet | None = None, keys_only: bool = False
    ) -> DataFrame:
        rules = rules or self.rules
        return route(self.changes(rules.few_sources()), rules, keys_only)

    def merged_cells(
        self,
        tables: Collection[str] | None = None,
        columns: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the stored cells with the entire topic applied.

        If `tables` is given, only their changes are parsed. If `columns` is also given, only cells with
        those qualifiers are guaranteed to be up to date, although all rows are still returned.
        """
        rules = (
            self.rules if tables is None else self.rules.for_targets(tables, columns)
        )
        return replay(
            self.routed(rules), rules, self.stored(tables), self.config.empty_overwrites
        )

    def warehouse(self, output: str | None) -> Warehouse:
        return Warehouse(
            self.spark, resolve_output_path(self.spark, output), self.config
        )
