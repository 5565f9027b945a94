"""Helpers to materialize and cache intermediate results, and to decide when to broadcast them."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import MAX_BROADCAST_BYTES, MAX_BROADCAST_KEYS, MAX_PINNED_ROWS
from dimloom.files import Location, unique_name
from dimloom.session import overridden

# For steps that are written to the shared folder, whose shuffle files can be deleted as soon as they finish.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_FIELD_OVERHEAD_BYTES = 16
_MAX_PINNED_BYTES = 32 * 1024 * 1024
_TINY_BYTES = 256 * 1024
# Spark's minimum file split size per task, regardless of how many cores are idle.
_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_REPARTITION_TASKS = 32

_scoped_folders: ContextVar[list[Location]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new folder, deleted on application exit or by `materialize_and_clean_up`."""
    folder = Location(spark, shared_folder(spark)) / unique_name("dimloom")
    folder.make_folder()
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return f"{folder.path}/{label}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to scratch storage for reuse and truncate their lineage. The result survives executor loss."""
    return save(rows, scratch_path(rows.sparkSession, label))


def materialize_and_clean_up(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it created."""
    scratch_folders: list[Location] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        rows = compute()
    finally:
        _scoped_folders.reset(token)
    result = materialize(rows, label)
    for folder in scratch_folders:
        folder.remove()
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    # Without this setting, Spark would not coalesce the small partitions of a cached result.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a kilobyte-scale input into one partition to avoid shuffles."""
    return rows.coalesce(1) if _estimated_bytes(rows) <= _TINY_BYTES else rows


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a megabyte-scale input by `key` if its file splits would leave half the cores idle."""
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, _MAX_REPARTITION_TASKS
    )
    if (
        rows.isStreaming
        or not _TINY_BYTES < _estimated_bytes(rows) < num_partitions * _SPLIT_BYTES / 2
    ):
        return rows
    return rows.repartition(num_partitions, key)


def pin(rows: DataFrame, label: str) -> DataFrame:
    """Compute a result that is expected to be very small, such as the rules, and keep it for reuse.

    Within the row and byte limits, it becomes a local relation in the query plan and `isLocal()` is true,
    which marks it as safe to broadcast. Otherwise it is materialized to storage.
    """
    spark = rows.sparkSession
    max_rows = MAX_PINNED_ROWS.get(spark)
    # Arrow rejects a null struct with non-nullable fields.
    schema = rows.schema.toNullable()
    nullable_structs = {
        f.name: rows[f.name].cast(f.dataType)
        for f in schema
        if "struct<" in f.dataType.simpleString()
    }
    arrow_table = rows.withColumns(nullable_structs).limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > _MAX_PINNED_BYTES:
        return materialize(rows, label)
    return spark.createDataFrame(arrow_table, schema)


def broadcast_pinned(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if `rows`, or the `source` they derive from, was pinned as a local relation."""
    return F.broadcast(rows) if (rows if source is None else source).isLocal() else rows


def decoded_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates a table's in-memory size, which is many times its compressed file size."""
    field_sizes = [
        F.coalesce(F.octet_length(rows[name].cast("string")), F.lit(0))
        for name in rows.columns
    ]
    return F.coalesce(
        F.sum(
            sum(
                field_sizes,
                F.lit(_FIELD_OVERHEAD_BYTES * len(field_sizes)).cast("long"),
            )
        ),
        F.lit(0),
    )


def fits_broadcast(rows: DataFrame) -> bool:
    return rows.agg(decoded_bytes(rows)).first()[0] <= MAX_BROADCAST_BYTES.get(
        rows.sparkSession
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or cached table if it fits, to avoid shuffling the other join side."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def keys_fit_broadcast(keys: DataFrame) -> bool:
    """Return whether a narrow table, such as one row per document, is within the broadcast row and byte limits.

    Narrow rows take many times their own size in the hash table, which is rebuilt for each query that joins them.
    """
    row_count, size_bytes = keys.agg(F.count("*"), decoded_bytes(keys)).first()
    return row_count <= MAX_BROADCAST_KEYS.get(
        keys.sparkSession
    ) and size_bytes <= MAX_BROADCAST_BYTES.get(keys.sparkSession)


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join. Without the hint, Spark broadcasts any table whose compressed files are small."""
    return rows.hint("merge")


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys_fit_broadcast(keys) else force_shuffle_join(keys)
