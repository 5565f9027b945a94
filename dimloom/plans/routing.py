"""Plans that show the results of routing the topic, end to end and at each stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions.text import decode_utf8
from dimloom.operators.cells import to_entries
from dimloom.operators.envelopes import once
from dimloom.operators.routing import (
    ROUTED_COLUMNS,
    apply_rules,
    classify,
    outcome_counts,
    rejected_records,
)
from dimloom.plans.inputs import Inputs

_RECORD_COLUMNS = ("seq", "source_table", "op", "sink_table", "family", "row_key")


def _distinct_records(routed: DataFrame, *columns: str) -> DataFrame:
    return once(routed.select(*columns, "fields")).select(
        *columns, *J.field_arrays(F.col("fields"))
    )


def route_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each change by the rule in effect at its log position, returning its row key and retained fields."""
    return _distinct_records(Inputs(spark, data_dir).routed(), *_RECORD_COLUMNS)


def route_by_current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each change by its table's current rule, regardless of the rule in effect at the time."""
    inputs = Inputs(spark, data_dir)
    return _distinct_records(inputs.routed(inputs.rules.frozen()), *_RECORD_COLUMNS)


def rule_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each routed change used a rule from the live feed or fell back to the startup snapshot."""
    routed_df = Inputs(spark, data_dir).routed(keys_only=True)
    return routed_df.select(
        "seq", "source_table", "sink_table", "rule_origin"
    ).distinct()


def pruned_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained fields and dropped field names of each valid change after applying its rule."""
    inputs = Inputs(spark, data_dir)
    dropped_names = F.sort_array(
        F.array_except(F.map_keys("data"), F.map_keys("fields"))
    )
    pruned_df = apply_rules(inputs.changes(), inputs.rules).withColumn(
        "dropped_names", dropped_names
    )
    return _distinct_records(pruned_df, "seq", "source_table", "dropped_names")


def tagged_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed change's sink operation, along with any retained payload field named `type`."""
    routed_df = Inputs(spark, data_dir).routed()
    return routed_df.select(
        "seq", "sink_table", "op", F.col("fields")["type"].alias("type_field")
    ).distinct()


def row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key of each valid change that matches a rule. Missing keys are null or empty."""
    inputs = Inputs(spark, data_dir)
    return (
        apply_rules(inputs.changes(), inputs.rules, keys_only=True)
        .select("seq", "sink_table", "row_key")
        .distinct()
    )


def cell_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell write from the routed changes, including those superseded by later changes."""
    entries_df = to_entries(
        once(Inputs(spark, data_dir).routed().select(*ROUTED_COLUMNS))
    )
    return entries_df.where(F.col("qualifier").isNotNull())


def change_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages by table and outcome: applied, filtered, unrouted or rejected."""
    inputs = Inputs(spark, data_dir)
    return outcome_counts(classify(inputs.envelopes(), inputs.rules, keys_only=True))


def change_rejects_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and list the messages that are malformed or lack a key, keeping raw bytes and topic positions."""
    inputs = Inputs(spark, data_dir)
    quarantine = inputs.warehouse(output).quarantine.messages
    quarantine.append(
        rejected_records(classify(inputs.envelopes(), inputs.rules, keys_only=True)),
        "topic",
    )
    return quarantine.read().select(
        "seq",
        "reason",
        "source_table",
        "sink_table",
        decode_utf8(F.col("value")).alias("message_text"),
        F.octet_length("value").cast("bigint").alias("byte_count"),
    )
