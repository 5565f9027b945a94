"""Plain Parquet outputs partitioned by table, region or reason, readable by any tool."""

from collections.abc import Sequence
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from dimloom.files import Location
from dimloom.functions.text import folder_name

# The partition column, derived by applying `folder_name` to a data column. The data column is written unchanged.
FOLDER = "folder"


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def write_partitioned(
    rows: DataFrame, path: str, column: str, subpartition_columns: Sequence[str] = ()
) -> DataFrame:
    """Write a new table partitioned by `column`, then read it back and return it."""
    rows_with_folder = rows.withColumn(FOLDER, folder_name(F.col(column)))
    rows_with_folder.write.partitionBy(FOLDER, *subpartition_columns).parquet(path)
    return (
        rows.sparkSession.read.schema(rows_with_folder.schema)
        .parquet(path)
        .select(*rows.columns)
    )


class PartitionedBatchSink:
    """An append-only sink partitioned as `folder=<value>/batch=<label>`.

    Writes are idempotent: retrying a batch appends only rows whose `key` is not already in that batch's
    partitions. Redelivery after a crash, even mid-write, therefore causes no data loss or duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folder_by: str,
        key: Sequence[str] = ("seq",),
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = as_struct(schema)
        self._folder_by = folder_by
        self._key = key

    def append(self, rows: DataFrame, batch: str) -> None:
        if existing_paths := self._root.paths(f"{FOLDER}=*/batch={batch}"):
            existing_keys = self._scan(existing_paths).select(
                F.struct(*self._key).alias("_written")
            )
            rows = rows.join(
                existing_keys, F.struct(*self._key) == F.col("_written"), "left_anti"
            )
        partition_value = F.col(self._folder_by)
        is_date = isinstance(self._schema[self._folder_by].dataType, DateType)
        partition_columns = {
            FOLDER: (
                partition_value.cast("string")
                if is_date
                else folder_name(partition_value)
            ),
            "batch": F.lit(batch),
        }
        # Rebalance so that small partitions are written as one file and large ones are split.
        rebalanced = rows.select(*self._schema.names).hint("rebalance", self._folder_by)
        writer = (
            rebalanced.withColumns(partition_columns)
            .write.mode("append")
            .partitionBy(*partition_columns)
        )
        # A unique attempt id prevents this write from committing task files left by a crashed attempt.
        writer.option("mapreduce.job.application.attempt.id", randbits(30)).parquet(
            self._root.path
        )

    def read(self) -> DataFrame:
        folders = self._root.paths(f"{FOLDER}=*")
        return (
            self._scan(folders)
            if folders
            else empty_dataframe(self._spark, self._schema)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(*folders)
        )
