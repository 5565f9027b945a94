"""Plans that audit the dimension tables and their rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.jobs.sync import dump_to_entries
from dimloom.operators import audits
from dimloom.operators.capture import dump_position, parse_dump
from dimloom.operators.cells import replay
from dimloom.operators.routing import route
from dimloom.plans.inputs import Inputs


def dim_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row inserts, deletes and updates from merging the topic, for downstream replicas and caches."""
    inputs = Inputs(spark, data_dir)
    return audits.net_changes(inputs.stored(), inputs.merged_cells())


def dim_reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between the source dump and the store as of the dump's log position."""
    inputs = Inputs(spark, data_dir)
    position = dump_position(inputs.dump())
    rules = inputs.rules.until(position)
    expected_df = dump_to_entries(
        route(parse_dump(inputs.dump()), rules.frozen()), position
    )
    actual_df = replay(
        inputs.routed(rules).where(F.col("seq") <= position), rules, inputs.stored()
    )
    return audits.reconcile(
        expected_df,
        actual_df.join(rules.for_join(rules.current()), "sink_table", "left_semi"),
    )


def dim_stale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that are stale because the source cleared the field and cleared values are never written."""
    inputs = Inputs(spark, data_dir)
    return audits.find_stale_cells(inputs.routed(), inputs.rules, inputs.stored())


def dim_arrival_order_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that would differ if changes were applied in arrival order instead of log order."""
    inputs = Inputs(spark, data_dir)
    return audits.arrival_order_divergence(inputs.routed(), inputs.rules)


def dim_shared_target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows written by multiple source tables, where one source can silently overwrite another."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules.sharing_targets()
    return audits.shared_target_conflicts(inputs.routed(rules, keys_only=True), rules)


def dim_hot_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequently written rows of each dimension table, which become hotspots in the store."""
    return audits.find_hot_rows(Inputs(spark, data_dir).routed(keys_only=True), count)


def rule_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's column list with the payload fields to find misspelled columns and dropped fields."""
    inputs = Inputs(spark, data_dir)
    return audits.column_coverage(inputs.changes(), inputs.rules)
