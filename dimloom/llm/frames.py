"""DataFrame helpers that run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it doesn't start a Python worker."""
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def row_key() -> Column:
    """Return a composite key that identifies documents even with null or duplicate IDs. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for any bigint."""
    return F.call_function("div", dividend, F.lit(divisor))


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., `count` - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
