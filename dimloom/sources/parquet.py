"""Parquet sources for feeds and tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sources.schemas import SCHEMAS_BY_TABLE

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the files under a directory recursively, in size-limited micro-batches."""
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default, Spark silently skips files with a timestamp over a week older than the newest it has seen.
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(batch_bytes),
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `row_id` to a file scan, as a hash of the file name and row index.

    It distinguishes duplicate rows and, unlike a random number, is deterministic across task retries.
    """
    return df.withColumn(
        "row_id", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )


@dataclass(frozen=True)
class Dataset:
    """A directory with one `<table>.parquet` file or subdirectory per table in `schemas.SCHEMAS_BY_TABLE`."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS_BY_TABLE[table]).parquet(self.path(table))

    def pattern(self, table: str) -> str:
        """Return `path` as a glob pattern, which is the only way to use a single file as a streaming source."""
        return self.path(f"{{{table}}}")

    def stream(self, table: str) -> DataFrame:
        return read_stream(self.spark, self.pattern(table), SCHEMAS_BY_TABLE[table])
