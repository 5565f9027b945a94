"""Export dimensions as plain wide Parquet tables, with one column per `family:qualifier` pair."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.text import folder_name
from dimloom.operators.cells import ROW_PARTITION_COLUMNS
from dimloom.sinks.folders import FOLDER, as_struct, empty_dataframe, write_partitioned
from dimloom.workspace import scratch_path

_FOLDED_SCHEMA = "sink_table string, row_key string, column_names array<string>, column_values array<string>, last_seq bigint"
_MAX_CONCURRENT_TABLES = 8


def _cell_id(family: str, qualifier: str) -> Column:
    return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"))


def _wide_columns(cell_ids: Sequence[Row]) -> list[Column]:
    """Build the wide columns, appending `~` on name collisions. Metadata keeps the exact family and qualifier."""
    columns, used_names = [], set()
    for cell_id in cell_ids:
        name = f"{cell_id.family}:{cell_id.qualifier}"
        while name.casefold() in used_names:
            name += "~"
        used_names.add(name.casefold())
        metadata = {"family": cell_id.family, "qualifier": cell_id.qualifier}
        columns.append(
            F.col("cells")[_cell_id(**metadata)].alias(name, metadata=metadata)
        )
    return columns


def export_wide(cells: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write one wide table per dimension under `path`, and return DataFrames that read them back, keyed by name."""
    spark = cells.sparkSession
    rows = cells.groupBy(*ROW_PARTITION_COLUMNS).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.struct("family", "qualifier"), "value"))
        ).alias("cells"),
        F.max("seq").alias("last_seq"),
    )
    staging_path = scratch_path(spark, "dimension_rows")
    rows = write_partitioned(rows, staging_path, "sink_table")
    cell_ids = rows.select(
        "sink_table", F.explode(F.map_keys("cells")).alias("kind")
    ).distinct()
    layouts = cell_ids.groupBy("sink_table").agg(
        F.sort_array(F.collect_list("kind")).alias("layout")
    )
    tables = layouts.withColumn(
        "folder", folder_name(F.col("sink_table"))
    ).toLocalIterator()

    def export_table(table: Row) -> tuple[str, DataFrame]:
        output_path = f"{path}/{table.folder}"
        table_rows = spark.read.schema(rows.schema).parquet(
            f"{staging_path}/{FOLDER}={table.folder}"
        )
        table_rows.select(
            "row_key", *_wide_columns(table.layout), "last_seq"
        ).write.parquet(output_path)
        return table.sink_table, spark.read.parquet(output_path)

    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(export_table), table)
            for table in tables
        ]
        return dict(future.result() for future in futures)


def _fold_table(name: str, table: DataFrame) -> DataFrame:
    cell_metadata = [
        column.metadata for column in table.schema if "qualifier" in column.metadata
    ]
    cell_columns = [f"cell_{i}" for i in range(len(cell_metadata))]
    pairs = [
        F.struct(
            F.lit("{family}:{qualifier}".format(**metadata)).alias("name"),
            F.col(cell_column).alias("value"),
        )
        for metadata, cell_column in zip(cell_metadata, cell_columns, strict=True)
    ]
    non_null_pairs = F.filter(F.array(*pairs), lambda pair: pair["value"].isNotNull())
    return (
        table.toDF("row_key", *cell_columns, "last_seq")
        .withColumn("held", non_null_pairs)
        .select(
            F.lit(name).alias("sink_table"),
            "row_key",
            F.col("held.name").alias("column_names"),
            F.col("held.value").alias("column_values"),
            "last_seq",
        )
    )


def fold_wide(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Union exported tables into one schema, with each row's non-null columns as arrays of names and values."""
    normalized_tables = [_fold_table(name, table) for name, table in tables.items()]
    return reduce(
        DataFrame.unionByName,
        normalized_tables,
        empty_dataframe(spark, as_struct(_FOLDED_SCHEMA)),
    )
