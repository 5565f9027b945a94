"""Helpers for running NumPy code on documents in size-limited chunks of text.

The first use sets the session's maximum Arrow batch size in bytes, unless it is already configured.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimloom.llm.arrays import slice_by_budget

# Small enough for the working arrays to fit in the CPU cache. A longer text gets its own chunk.
_CHUNK_BYTES = 512 * 1024
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _CHUNK_BYTES


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_budget(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)


def _limit_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the Arrow batch size if unset. Copies of default-sized batches use hundreds of MB off-heap per executor."""
    if docs.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        docs.sparkSession.conf.set(_BATCH_LIMIT, str(_BATCH_BYTES))
    return docs


def annotate(
    docs: DataFrame, kernel: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns that `kernel` computes from chunks of complete texts. Only `text` is sent to Python."""
    fields = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_record_batch(kernel(texts[chunk]), fields).to_struct_array()
                for chunk in _chunk_slices(texts)
            ]
        )

    # Spark evaluates a generator such as inline once, however many filters and columns reference its output.
    return (
        _limit_batch_size(docs)
        .drop(*fields.names)
        .select("*", F.inline(F.array(apply_kernel(sanitized_text()))))
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the unmodified rows whose full text satisfies `predicate`."""

    @F.arrow_udf("boolean")
    def apply_predicate(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predicate(texts[chunk]) for chunk in _chunk_slices(texts)])
        )

    return _limit_batch_size(docs).where(apply_predicate(sanitized_text()))


def map_text_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of chunks containing `text` and `extra_cols`."""
    fields = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[chunk] for batch in batches for chunk in _chunk_slices(batch["text"])
        ):
            yield to_record_batch(columns, fields)

    return (
        _limit_batch_size(docs)
        .select(sanitized_text().alias("text"), *extra_cols)
        .mapInArrow(process_partition, schema)
    )


def aggregate_count_array(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    shape: tuple[int, ...],
    *extra_cols: Column | str,
) -> np.ndarray:
    """Sum counts across partitions into an array of the given `shape`. `func` yields flat indices and counts."""
    partial_counts = map_text_partitions(docs, func, "cell int, n bigint", *extra_cols)
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(shape)
    totals.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return totals
