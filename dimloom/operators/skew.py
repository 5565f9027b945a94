"""Skew-aware aggregations, ranking and joins for data where one key may hold a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.config import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from dimloom.functions.times import floor_div
from dimloom.workspace import broadcast_pinned, decoded_bytes, fits_broadcast, pin

DEFAULT_SALTS = 16

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_MAX_KEY_RANGES = 32


def with_salt(
    df: DataFrame, num_salts: int = DEFAULT_SALTS, row_id_col: str | None = None
) -> DataFrame:
    """Add a `salt` column, uniform over 0 to `num_salts` - 1 within each key, even for duplicate rows.

    The salt is a separate column, so keys are unchanged and null is handled like any other key. It is a
    hash of `row_id_col` if given, otherwise of the row's position in its partition. That position is stable
    across task retries for a file scan but not after a shuffle, so shuffled input requires `row_id_col`.
    """
    if num_salts < 1:
        raise ValueError(f"salts must be at least 1, not {num_salts}")
    row_id = F.col(row_id_col) if row_id_col else F.monotonically_increasing_id()
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(row_id), F.lit(num_salts)).cast("int")
    )


def partial_counts(salted_df: DataFrame, key: str) -> DataFrame:
    """Count rows per key and salt, the first stage of a salted count."""
    return salted_df.groupBy(key, "salt").agg(F.count("*").alias("partial_count"))


def salted_count(
    df: DataFrame,
    key: str,
    num_salts: int = DEFAULT_SALTS,
    row_id_col: str | None = None,
) -> DataFrame:
    """Count rows per key by summing the partial counts per key and salt."""
    partial_counts_df = partial_counts(with_salt(df, num_salts, row_id_col), key)
    return partial_counts_df.groupBy(key).agg(F.sum("partial_count").alias("row_count"))


def salt_balance(
    salted_df: DataFrame, key: str, num_salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Return the partial count per key and salt, including unused salts, with the key's total as `key_count`."""
    per_key_df = (
        partial_counts(salted_df, key)
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("salt", "partial_count"))).alias(
                "by_salt"
            ),
            F.sum("partial_count").alias("key_count"),
        )
    )
    return per_key_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    ).select(
        key,
        "salt",
        F.coalesce(F.col("by_salt")[F.col("salt")], F.lit(0)).alias("partial_count"),
        "key_count",
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1, num_tasks: int = 64
) -> DataFrame:
    """Find each column's values with at least `min_percent` of the rows, and their salt counts for `num_tasks`."""
    counts_df = (
        df.select(*[F.col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
    totals_df = counts_df.groupBy("key_column").agg(
        F.sum("row_count").alias("total"), F.count("*").alias("distinct_values")
    )
    row_count = F.col("row_count")
    total = F.col("total")
    # The totals are safe to broadcast: there is only one row per profiled column.
    return (
        counts_df.join(F.broadcast(totals_df), "key_column")
        .where(row_count * 100 >= total * min_percent)
        .select(
            "key_column",
            "key_value",
            "row_count",
            (row_count / total).alias("share"),
            "distinct_values",
            floor_div(row_count * num_tasks + total - 1, total)
            .cast("int")
            .alias("salts"),
        )
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number as `position`.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large group.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    total_rows: int | None = None,
    min_tasks: int = 1,
) -> DataFrame | None:
    """Find the hot keys that would overload a task, and the split points that divide each into balanced slices.

    Returns `_key` (a struct of the keys) and `_cuts` (ascending split positions), or None if no key
    spans more than two slices. `total_rows` is the row count, if known. Slices are sized for the
    session's parallelism or `min_tasks`, whichever is greater.

    As in range partitioning, split points are estimated from a sample whose size depends on the task count,
    not the row count. They only control partitioning: a poor estimate affects run time, never correctness.
    """
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        min_tasks,
    )
    total_rows = df.count() if total_rows is None else total_rows
    rows_per_slice = max(
        MIN_SLICE_ROWS.get(spark), total_rows // (_SLICES_PER_TASK * num_tasks), 1
    )
    if total_rows <= rows_per_slice:
        return None
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    hot_keys_df = pin(
        df.sample(step / rows_per_slice, seed=0)
        .groupBy(F.struct(*keys).alias("_key"))
        .agg(F.sort_array(F.collect_list(position)).alias("probes"))
        .where(F.size("probes") > 2 * step)
        .select(
            "_key",
            F.filter(
                "probes", lambda _, index: (index > 0) & (index % step == 0)
            ).alias("_cuts"),
        ),
        "hot_keys",
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to the rows whose key is in `keys_df`, a cached single-column DataFrame.

    Range predicates let the scan of a sorted table skip files and pages: a few keys yield one range each, and many
    yield a few wide ranges. Small key sets are broadcast, so selecting a micro-batch's rows doesn't shuffle the table.
    """
    (column,) = keys_df.columns
    keys_df = keys_df.dropna()
    buckets_df = keys_df.groupBy(F.pmod(F.hash(column), _MAX_KEY_RANGES)).agg(
        F.min(column), F.max(column), decoded_bytes(keys_df)
    )
    key_ranges, total_bytes = [], 0
    for low, high, size_bytes in sorted(bucket[1:] for bucket in buckets_df.collect()):
        total_bytes += size_bytes
        if key_ranges and low <= key_ranges[-1][1]:
            key_ranges[-1][1] = max(high, key_ranges[-1][1])
        else:
            key_ranges.append([low, high])
    in_key_range = reduce(
        or_,
        [F.col(column).between(*key_range) for key_range in key_ranges],
        F.lit(False),
    )
    join_keys_df = (
        F.broadcast(keys_df)
        if total_bytes <= MAX_BROADCAST_BYTES.get(keys_df.sparkSession)
        else keys_df.distinct()
    )
    return df.where(in_key_range).join(join_keys_df, column, "left_semi")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join `df`, whose join keys may be heavily skewed, to a lookup table with one row per key.

    Uses a broadcast join if the lookup table's measured size allows it, and `salted_join` otherwise. Both
    inputs are read more than once, so pass materialized tables rather than expensive query plans.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, join_keys, key_source)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting each hot key (including null) across as many tasks as it needs.

    Only the lookup rows for hot keys are replicated. `key_source` is an optional, cheaper DataFrame with
    the same keys as `df`, used to detect the hot keys.
    """
    hot_keys_df = plan_slices(
        df if key_source is None else key_source, join_keys, F.lit(0)
    )
    if hot_keys_df is None:
        return df.join(lookup_df, list(join_keys), "left")
    salt_counts_df = broadcast_pinned(
        hot_keys_df.select("_key", (F.size("_cuts") + 1).alias("_salts")), hot_keys_df
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            salt_counts_df, F.struct(*join_keys) == F.col("_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts).cast("int"))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")
