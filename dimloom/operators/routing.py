"""Match changes to routing rules to determine their target table, row key and fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.evaluation import evaluate_once
from dimloom.functions.text import is_non_empty
from dimloom.operators.envelopes import (
    DELETE,
    prefilter_messages,
    once,
    payload,
    payload_field,
    parse_valid_changes,
)
from dimloom.operators.rules import RULE_FIELDS, RuleSet

APPLIED = "applied"
REJECTED = ("malformed", "missing_key")

# Columns needed to merge a routed change into the table state.
ROUTED_COLUMNS = (
    "seq",
    "op",
    "sink_table",
    "family",
    "row_key",
    "kept_columns",
    "data",
)


def _join_rules(changes: DataFrame, rules: RuleSet, how: str) -> DataFrame:
    """Join each change to the single rule version in effect for its source table at its `seq`."""
    versions = rules.versions().select(
        F.col("source_table").alias("_source"),
        F.col("position").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("origin").alias("rule_origin"),
        F.col("seq").alias("rule_seq"),
        "sink_table",
        F.get("families", 0).alias("family"),
        "sink_row_key",
        "kept_columns",
    )
    is_effective = (F.col("_from") <= F.col("seq")) & (
        F.col("_to").isNull() | (F.col("seq") < F.col("_to"))
    )
    join_condition = (F.col("source_table") == F.col("_source")) & is_effective
    return changes.join(rules.for_join(versions), join_condition, how).drop(
        "_source", "_from", "_to"
    )


def apply_rules(
    changes: DataFrame, rules: RuleSet, how: str = "inner", keys_only: bool = False
) -> DataFrame:
    """Add the rule's `sink_table`, `family`, `kept_columns`, `rule_origin` and `rule_seq`, without validation.

    Changes that match a rule also get `row_key`, the payload `data`, and `fields`: the payload filtered to
    `kept_columns` by exact name. `keys_only` skips `data` and `fields`, which halves the cost. The
    operation stays in its own column `op`, so a payload field named `type` is an ordinary field.
    """
    joined = _join_rules(changes, rules, how)
    has_rule = F.col("sink_table").isNotNull()
    key_field = F.col("sink_row_key")
    if keys_only:
        return evaluate_once(
            joined, "row_key", F.when(has_rule, payload_field(key_field))
        )
    # Dump rows already have a payload column; for messages it must be extracted from the envelope.
    if "data" not in changes.columns:
        joined = evaluate_once(joined, "data", F.when(has_rule, payload()))
    fields = F.map_filter(
        "data", lambda name, _: F.array_contains("kept_columns", name)
    )
    return joined.withColumns({"row_key": F.col("data")[key_field], "fields": fields})


def route(changes: DataFrame, rules: RuleSet, keys_only: bool = False) -> DataFrame:
    """Route valid changes, keeping those with a matching rule and a non-empty row key."""
    return apply_rules(changes, rules, keys_only=keys_only).where(
        F.col("row_key") != ""
    )


def deleted_rows(messages: DataFrame, database: str, rules: RuleSet) -> DataFrame:
    """Return the `sink_table` and `row_key` of every routed delete in the topic."""
    deletes = parse_valid_changes(
        prefilter_messages(messages, [DELETE]), database
    ).where(F.col("op") == DELETE)
    return route(deletes, rules, keys_only=True).select("sink_table", "row_key")


def unrouted_changes(changes: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the facts: valid changes with a non-empty source table and no rule in effect at their `seq`."""
    return _join_rules(changes.where(F.col("source_table") != ""), rules, "left_anti")


def classify(
    envelopes: DataFrame, rules: RuleSet, keys_only: bool = False
) -> DataFrame:
    """Route parsed messages without dropping any, labelling each with its `outcome`."""
    outcome = (
        F.when(F.col("value").isNull(), "skipped")
        .when(~F.col("is_object"), "malformed")
        .when(~F.col("is_valid"), "filtered")
        .when(F.col("sink_table").isNull(), "unrouted")
        .when(~is_non_empty(F.col("row_key")), "missing_key")
        .otherwise(APPLIED)
    )
    return evaluate_once(
        apply_rules(envelopes, rules, "left", keys_only), "outcome", outcome
    )


def reject_record() -> Column:
    """Build a classified message's dead-letter struct (reason and fields needed for replay); null if not rejected."""
    message_columns = (
        "seq",
        "partition_no",
        "msg_offset",
        "arrived_at",
        "msg_key",
        "value",
    )
    details = F.struct(
        *message_columns, F.col("outcome").alias("reason"), "source_table", "sink_table"
    )
    return F.when(F.col("outcome").isin(*REJECTED), details)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Return the `reject_record` fields of each rejected message, deduplicated."""
    return once(
        classified.select(reject_record().alias("reject")).dropna().select("reject.*")
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Count distinct messages and their duplicates per source table and outcome."""
    return (
        classified.groupBy("seq", "source_table", "outcome")
        .agg(F.count("*").alias("copies"))
        .groupBy("source_table", "outcome")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
    )


def rule_match_counts(changes: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the valid `changes` matching each rule version, and how many of them lack a row key (`keyless`)."""
    rule_id_columns = ["source_table", "origin", "seq"]
    counts = (
        apply_rules(changes, rules, keys_only=True)
        .select(
            "seq",
            "source_table",
            "rule_origin",
            "rule_seq",
            is_non_empty(F.col("row_key")).alias("has_key"),
        )
        .distinct()
        .groupBy("source_table", "rule_origin", "rule_seq")
        .agg(F.count("*"), F.count_if(~F.col("has_key")))
        .toDF(*rule_id_columns, "changes", "keyless")
    )
    versions = rules.versions().select(*rule_id_columns, "op", *RULE_FIELDS[1:])
    return versions.join(counts, rule_id_columns, "left").fillna(
        0, ["changes", "keyless"]
    )
