"""Batch jobs that update the dimension tables from the topic, or from a source dump plus the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.text import is_non_empty
from dimloom.jobs.maintenance import create_missing_tables
from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.capture import dump_position, parse_dump
from dimloom.operators.cells import get_latest_entries, to_entries
from dimloom.operators.routing import apply_rules
from dimloom.operators.rules import RuleSet
from dimloom.workspace import cached

# All batch runs share one quarantine batch name, so a rerun only appends new rejected records.
_BATCH_NAME = "topic"


def sync(
    warehouse: Warehouse,
    messages: DataFrame,
    rule_snapshot: DataFrame,
    rule_messages: DataFrame,
    compact: bool = False,
) -> None:
    """Apply the topic's changes to the warehouse, using the rule in effect at each change's position.

    Tables are created, dropped and recreated according to the rules, and invalid input is quarantined.
    The job is idempotent. If the store already has data, changes are appended as new files at a cost
    independent of its size. Set `compact` to rewrite the store for faster reads instead.
    """
    rules = warehouse.screen_rules(rule_snapshot, rule_messages)
    warehouse.follow(rules)
    with warehouse.screened(messages, rules, _BATCH_NAME) as entries:
        if compact or warehouse.store.table.is_new:
            warehouse.store.compact(entries)
        else:
            warehouse.store.merge(entries)


def rebuild(
    warehouse: Warehouse,
    messages: DataFrame,
    rule_snapshot: DataFrame,
    rule_messages: DataFrame,
) -> None:
    """Replay the full topic into a new warehouse using the current rules, so rule edits apply retroactively."""
    with warehouse.screened(
        messages, _init_warehouse(warehouse, rule_snapshot, rule_messages), _BATCH_NAME
    ) as entries:
        warehouse.store.compact(entries)


def backfill(
    warehouse: Warehouse,
    dump: DataFrame,
    messages: DataFrame,
    rule_snapshot: DataFrame,
    rule_messages: DataFrame,
) -> None:
    """Load a new warehouse from a source dump and subsequent changes, using the current rules."""
    rules = _init_warehouse(warehouse, rule_snapshot, rule_messages)
    position = dump_position(dump)
    has_rule = F.col("sink_table").isNotNull()
    reason = F.when(F.col("data").isNull(), "malformed").when(
        has_rule & ~is_non_empty(F.col("row_key")), "missing_key"
    )
    is_rejected = F.col("reason").isNotNull()
    validated_df = (
        apply_rules(parse_dump(dump), rules, "left")
        .withColumn("reason", reason)
        .where(has_rule | is_rejected)
        .withColumn("row_json", F.when(is_rejected, F.col("row_json")))
        .drop("fields")
    )
    with cached(validated_df) as rows:
        warehouse.quarantine.dump_rows.append(
            rows.where(is_rejected).dropDuplicates(["row_no"]), "dump"
        )
        dump_entries = dump_to_entries(
            rows.where(~is_rejected), position, warehouse.config.empty_overwrites
        )
        with warehouse.screened(
            messages.where(F.col("seq") > position), rules, _BATCH_NAME
        ) as entries:
            warehouse.store.compact(entries.unionByName(dump_entries))


def dump_to_entries(
    routed_rows: DataFrame, position: int, empty_overwrites: bool = False
) -> DataFrame:
    """Return the latest cell entries from the routed dump rows, with `seq` set to the dump's position."""
    return get_latest_entries(to_entries(routed_rows, empty_overwrites)).withColumn(
        "seq", F.lit(position).cast("bigint")
    )


def _init_warehouse(
    warehouse: Warehouse, rule_snapshot: DataFrame, rule_messages: DataFrame
) -> RuleSet:
    """Create the tables for the current rules in a new warehouse, and return those rules.

    Past resets are marked as handled; otherwise the next sync would delete the restored data.
    """
    if not warehouse.store.table.is_new:
        raise ValueError(
            f"{warehouse.path} already holds dimension tables; choose a new location"
        )
    rules = warehouse.screen_rules(rule_snapshot, rule_messages)
    with warehouse.store.altering() as catalog:
        catalog.waive_resets(rules.table_states().collect())
    create_missing_tables(warehouse.store, rules)
    return rules.frozen()
