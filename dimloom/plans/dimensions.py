"""Plans that build the dimension tables in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import DEFAULT_CONFIG, SyncConfig
from dimloom.jobs.daily import DailyMerge
from dimloom.jobs.sync import backfill, rebuild, sync
from dimloom.operators.cells import (
    get_latest_entries,
    replay,
    get_effective_changes,
    to_entries,
)
from dimloom.operators.envelopes import DELETE
from dimloom.operators.topic import messages_at
from dimloom.plans.inputs import CELL_COLUMNS, Inputs, resolve_output_path
from dimloom.sinks.wide import export_wide, fold_wide
from dimloom.workspace import materialize, save


def dim_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: SyncConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build keyed dimension tables from the raw topic and the rule history, and return their cells."""
    inputs = Inputs(spark, data_dir, config)
    warehouse = inputs.warehouse(output)
    sync(warehouse, inputs.messages, inputs.rule_snapshot, inputs.rule_messages)
    return warehouse.store.cells().select(*CELL_COLUMNS)


def dim_merge_into_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a store from the existing cells, merge the topic into it, and return its cells."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output)
    warehouse.store.load(inputs.stored())
    sync(warehouse, inputs.messages, inputs.rule_snapshot, inputs.rule_messages)
    return warehouse.store.cells().select(*CELL_COLUMNS)


def dim_merge_daily_increments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge messages incrementally by arrival date, and return the table sizes after each day."""
    inputs = Inputs(spark, data_dir)
    daily_merge = DailyMerge(
        inputs.warehouse(output), inputs.rule_snapshot, inputs.rule_messages
    )
    daily_merge.catch_up(inputs.messages)
    return daily_merge.sizes()


def dim_rebuild_current_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all dimension tables with the current rules, so that rule updates apply retroactively."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output)
    rebuild(warehouse, inputs.messages, inputs.rule_snapshot, inputs.rule_messages)
    return warehouse.store.cells().select(*CELL_COLUMNS)


def dim_backfill_from_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the dimension tables from the source dump, then apply the topic from the dump's position."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output)
    backfill(
        warehouse,
        inputs.dump(),
        inputs.messages,
        inputs.rule_snapshot,
        inputs.rule_messages,
    )
    return warehouse.store.cells().select(*CELL_COLUMNS)


def _replay_with_config(
    spark: SparkSession, data_dir: str, config: SyncConfig
) -> DataFrame:
    inputs = Inputs(spark, data_dir, config)
    return replay(
        inputs.routed(), inputs.rules, empty_overwrites=config.empty_overwrites
    )


def dim_sync_empty_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced cells, treating empty strings as values and skipping only nulls."""
    return _replay_with_config(spark, data_dir, SyncConfig(empty_overwrites=True))


def dim_sync_keep_on_rule_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced cells, without truncating a target table when its rule is updated."""
    return _replay_with_config(spark, data_dir, SyncConfig(reset_on_rule_update=False))


def last_non_empty_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-empty value upserted into each cell, even if a delete or reset later removed it."""
    return get_latest_entries(
        to_entries(Inputs(spark, data_dir).routed().where(F.col("op") != DELETE))
    )


def last_non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value upserted into each cell. Empty strings overwrite earlier values."""
    return get_latest_entries(
        to_entries(
            Inputs(spark, data_dir).routed().where(F.col("op") != DELETE),
            empty_overwrites=True,
        )
    )


def change_log_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the raw messages needed to rebuild the dimension tables, and return the retained changes."""
    inputs = Inputs(spark, data_dir)
    retained_df = materialize(
        get_effective_changes(inputs.routed(), inputs.rules), "kept_changes"
    )
    save(
        messages_at(inputs.messages, retained_df.select("seq")),
        resolve_output_path(spark, output),
    )
    return retained_df


def dim_wide_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each merged dimension as a wide table, and return the rows read back from the export."""
    return fold_wide(
        spark,
        export_wide(
            Inputs(spark, data_dir).merged_cells(), resolve_output_path(spark, output)
        ),
    )
