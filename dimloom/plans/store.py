"""Plans that maintain the store at `output`, initializing it from the existing cells if it doesn't exist yet."""

from pyspark.sql import DataFrame, SparkSession

from dimloom.jobs import maintenance
from dimloom.operators.cells import CELL_KEY_COLUMNS
from dimloom.operators.routing import deleted_rows
from dimloom.plans.inputs import Inputs, resolve_output_path
from dimloom.sinks.store import DimensionStore


def _loaded_store(
    inputs: Inputs, output: str | None, with_catalog: bool = False
) -> DimensionStore:
    store = inputs.warehouse(output).store
    if store.table.is_new:
        store.load(
            inputs.stored(),
            inputs.dataset.read("stored_tables") if with_catalog else None,
        )
    return store


def dim_table_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create, drop and recreate tables as rules are read, inserted, updated and deleted, then list the tables."""
    inputs = Inputs(spark, data_dir)
    store = _loaded_store(inputs, output, with_catalog=True)
    maintenance.apply_lifecycle(store, inputs.rules)
    return store.listing()


def tables_after_create(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create any missing tables that the current rules require, and list all tables."""
    inputs = Inputs(spark, data_dir)
    store = _loaded_store(inputs, output, with_catalog=True)
    maintenance.create_missing_tables(store, inputs.rules)
    return store.listing()


def tables_after_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop the tables that no current rule targets, and list the remaining tables."""
    inputs = Inputs(spark, data_dir)
    store = _loaded_store(inputs, output, with_catalog=True)
    maintenance.drop_orphaned_tables(store, inputs.rules)
    return store.listing()


def store_delete_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge every stored row that has a delete event in the topic, and return the remaining cells."""
    inputs = Inputs(spark, data_dir)
    store = _loaded_store(inputs, output)
    store.delete_rows(
        deleted_rows(inputs.messages, inputs.config.database, inputs.rules)
    )
    return store.cells().select(*CELL_KEY_COLUMNS, "value", "written_at")


def store_prune_to_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove the tables, column families and columns that no current rule uses, and return a per-column report."""
    inputs = Inputs(spark, data_dir)
    return maintenance.prune_to_rules(_loaded_store(inputs, output), inputs.rules)


def warehouse_maintain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open a store by path, apply the rules and the topic's deletes to its tables and cells, and return a report."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output)
    _loaded_store(inputs, output, with_catalog=True)
    deletes_df = deleted_rows(inputs.messages, inputs.config.database, inputs.rules)
    return maintenance.maintain(
        inputs.warehouse(output).store, inputs.rules, deletes_df
    )
