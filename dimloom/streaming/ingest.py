"""Ingestion into every warehouse layer from a single topic subscription."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.files import unique_name
from dimloom.functions import json_values as J
from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.envelopes import parse_valid_changes, with_payload
from dimloom.operators.routing import route, unrouted_changes
from dimloom.operators.rules import RuleSet
from dimloom.sinks.folders import PartitionedBatchSink
from dimloom.sinks.wide import export_wide, fold_wide
from dimloom.streaming.deliveries import ProcessedPositions
from dimloom.streaming.forwarding import (
    FIELDS_SCHEMA,
    Archive,
    FactChanges,
    to_archive_rows,
)
from dimloom.streaming.rule_feed import RuleFeed
from dimloom.streaming.runner import RunningJob, StreamOptions
from dimloom.workspace import cached

_ROUTED_SCHEMA = f"seq bigint, source_table string, op string, sink_table string, family string, row_key string, {FIELDS_SCHEMA}"


class Ingest:
    """Writes a warehouse's dimensions and quarantine, plus the `archive`, `routed` and `facts` outputs.

    Every output is idempotent per batch, so a failure between two writes causes no data loss or duplicates.
    """

    def __init__(self, warehouse: Warehouse):
        spark, path = warehouse.spark, warehouse.path
        self.warehouse = warehouse
        self.archive = Archive(spark, f"{path}/archive")
        self.routed = PartitionedBatchSink(
            spark, f"{path}/routed", _ROUTED_SCHEMA, "sink_table"
        )
        self.facts = FactChanges(spark, f"{path}/facts")

    def start(
        self,
        changes: DataFrame,
        rule_snapshot: DataFrame,
        rule_messages: DataFrame,
        options: StreamOptions,
    ) -> RunningJob:
        warehouse = self.warehouse
        processed_positions = ProcessedPositions(warehouse.spark, warehouse.path)

        def write_batch(messages: DataFrame, rules: RuleSet, batch_id: str) -> None:
            processed_positions.pass_new(
                messages,
                batch_id,
                lambda new_df, label: self._write(new_df, rules, label),
            )

        feed = RuleFeed(rule_snapshot, rule_messages, warehouse.path, warehouse.config)
        return feed.govern(
            changes.where(F.col("value").isNotNull()),
            write_batch,
            options,
            warehouse.follow,
        )

    def publish_wide(self) -> dict[str, DataFrame]:
        """Export the dimensions to a new folder and, once complete, point the store's `wide` property to it."""
        store = self.warehouse.store
        folder = unique_name(f"wide/version-{store.table.version}")
        tables = export_wide(store.cells(), f"{self.warehouse.path}/{folder}")
        store.table.publish(wide=folder)
        return tables

    def inventory(self, wide_tables: dict[str, DataFrame]) -> DataFrame:
        """Return the record count and `seq` range for each partition of each output."""
        outputs = {
            "archive": (self.archive.read(), "arrival_day"),
            "routed": (self.routed.read(), "sink_table"),
            "cells": (self.warehouse.store.cells(), "sink_table"),
            "wide": (
                fold_wide(self.warehouse.spark, wide_tables).withColumnRenamed(
                    "last_seq", "seq"
                ),
                "sink_table",
            ),
            "facts": (self.facts.read(), "source_table"),
            "rejects": (self.warehouse.quarantine.messages.read(), "reason"),
        }
        output_dfs = [
            df.select(
                F.lit(name).alias("output_name"),
                F.col(partition_col).cast("string").alias("part_name"),
                "seq",
            )
            for name, (df, partition_col) in outputs.items()
        ]
        agg_exprs = (
            F.count("*").alias("record_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
        return (
            reduce(DataFrame.unionByName, output_dfs)
            .groupBy("output_name", "part_name")
            .agg(*agg_exprs)
        )

    def _write(self, messages: DataFrame, rules: RuleSet, batch_id: str) -> None:
        self.archive.append(to_archive_rows(messages), batch_id)
        self.warehouse.apply(messages, rules, batch_id)
        parsed = with_payload(
            parse_valid_changes(messages, self.warehouse.config.database)
        )
        with cached(
            parsed.select("seq", "source_table", "op", "commit_s", "data")
        ) as changes:
            self.routed.append(
                route(changes, rules).select("*", *J.field_arrays(F.col("fields"))),
                batch_id,
            )
            self.facts.append(
                unrouted_changes(changes, rules).select(
                    "*", *J.field_arrays(F.col("data"))
                ),
                batch_id,
            )
