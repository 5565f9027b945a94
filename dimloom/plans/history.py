"""Plans that reconstruct the history of the dimension tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators import history
from dimloom.operators.topic import positions_at
from dimloom.plans.inputs import Inputs, resolve_output_path
from dimloom.shop import INFO_FAMILY, USER
from dimloom.sinks.folders import write_partitioned
from dimloom.workspace import save

_WEEK_STARTS = (date(2024, 3, 11), date(2024, 3, 18), date(2024, 3, 25))
_TRACKED_USER_COLUMNS = ("nick_name", "level", "region")


def dim_point_in_time(
    spark: SparkSession, data_dir: str, days: Sequence[date] = _WEEK_STARTS
) -> DataFrame:
    """Return snapshots of the dimension tables as of the topic's position at the start of each day."""
    inputs = Inputs(spark, data_dir)
    return history.snapshots_at(
        inputs.routed(), inputs.rules, positions_at(inputs.messages, days)
    )


def dim_cell_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each cell, with its validity range in the log and the reason it ended."""
    inputs = Inputs(spark, data_dir)
    versions_df = history.cell_versions(inputs.routed(), inputs.rules)
    return write_partitioned(
        versions_df, resolve_output_path(spark, output), "sink_table"
    )


def dim_user_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the user dimension as an SCD Type 2 table that tracks nickname, level and region."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules.for_targets([USER], _TRACKED_USER_COLUMNS)
    versions_df = history.row_versions(
        inputs.routed(rules),
        rules,
        inputs.stored([USER]),
        INFO_FAMILY,
        _TRACKED_USER_COLUMNS,
    )
    return save(versions_df.drop("sink_table"), resolve_output_path(spark, output))


def dim_write_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count effective and no-op writes per dimension table and day."""
    inputs = Inputs(spark, data_dir)
    return history.write_effects(inputs.routed(), inputs.rules, inputs.stored())


def rule_reset_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each rule update or delete removed from its target, and how much was never restored."""
    inputs = Inputs(spark, data_dir)
    return history.reset_losses(inputs.routed(), inputs.rules, inputs.stored())
