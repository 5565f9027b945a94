"""Distributed symbol pair counts and their exact join with the pairs in each text.

The number of distinct pairs grows roughly linearly with the corpus, so no single process holds them all. They
are partitioned into buckets of bounded size. Each block of texts sends lookup requests to those buckets and
receives one partial sum per text and bucket. Pairs are shuffled as compressed arrays, since one row per pair
would be several times larger than the texts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from math import ceil, gcd
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, mix64, run_starts
from dimloom.llm.batches import arrow_schema, to_record_batch, map_text_partitions
from dimloom.workspace import materialize_and_clean_up, materialize

# A vectorized function of the pairs' first symbols, second symbols and counts (one row for each of two classes).
Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_BUCKET_PAIRS = 2_000_000
_BLOCK_PAIRS = 2**19
# Per-text overhead added to the block size, so that the number of texts per block is also bounded.
_TEXT_PLACES = 32


def _pack_columns(columns: np.ndarray) -> bytes:
    """Delta-encode the sorted first row of an integer matrix, then byte-shuffle and compress all rows."""
    values = np.concatenate([np.diff(columns[0], prepend=0), *columns[1:]], dtype="<i8")
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.ravel(), "zstd", asbytes=True
    )


def _unpack_columns(data: bytes, rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8
    )
    columns = np.stack(np.split(byte_planes, 8), axis=1).view("<i8").reshape(rows, -1)
    columns[0] = np.cumsum(columns[0])
    return columns


def _blocks(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_fn(item)
        if size >= _BLOCK_PAIRS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _split_by_bucket(columns: np.ndarray, num_buckets: int, stride: int) -> list[bytes]:
    """Split the sorted keys in the first row at multiples of `stride` and pack each bucket with relative keys."""
    split_indices = np.searchsorted(columns[0], np.arange(1, num_buckets) * stride)
    columns[0] %= stride
    return [_pack_columns(part) for part in np.split(columns, split_indices, axis=1)]


def _lookup_counts(lookup: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not lookup.size:
        return np.zeros((2, len(keys)), np.int64)
    candidates = lookup.take(np.searchsorted(lookup[0], keys), axis=1, mode="clip")
    return candidates[1:] * (candidates[0] == keys)


@dataclass(frozen=True)
class PairCounts:
    """A bucketed table with two counts per observed pair. A pair's ID is `first * symbols + second`.

    `divmod(pair_id, buckets)` gives the pair's bucket-local key and its bucket. Each row of the materialized
    `table` stores a chunk of one `bucket`'s keys and counts in the `packed` column.
    """

    table: DataFrame
    symbols: int
    buckets: int

    @classmethod
    def of(cls, counts: DataFrame, num_symbols: int) -> "PairCounts":
        """Build the table from three bigint columns: each distinct pair's ID and its two counts."""
        schema, num_buckets = "bucket int, packed binary", 0
        pa_schema = arrow_schema(schema)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stride = num_symbols**2 // num_buckets + 1
            for block in _blocks(batches, len):
                columns = np.stack(
                    [
                        column.to_numpy()
                        for column in pa.Table.from_batches(block).columns
                    ]
                )
                columns[0] = (
                    columns[0] % num_buckets * stride + columns[0] // num_buckets
                )
                yield to_record_batch(
                    [
                        range(num_buckets),
                        _split_by_bucket(
                            columns[:, np.argsort(columns[0])], num_buckets, stride
                        ),
                    ],
                    pa_schema,
                )

        def build_bucketed_table() -> DataFrame:
            nonlocal num_buckets
            pairs_df = materialize(counts, "pairs")
            # Keep the bucket and symbol counts coprime to avoid skew: a common factor would send all pairs
            # ending in a frequent symbol to the same few buckets.
            num_buckets = next(
                n
                for n in count(pairs_df.count() // _BUCKET_PAIRS + 1)
                if gcd(n, num_symbols) == 1
            )
            return pairs_df.mapInArrow(pack_batches, schema)

        table = materialize_and_clean_up(build_bucketed_table, "pair_counts")
        return cls(table, num_symbols, num_buckets)

    def total(self, measure: Measure, shape: tuple[int, ...]) -> np.ndarray:
        """Sum `measure` over all observed pairs. It must return an array of the given `shape`."""
        num_symbols = self.symbols
        num_buckets = self.buckets
        schema = "cell bigint, value double"
        pa_schema = arrow_schema(schema)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            chunks = (
                (row["bucket"], _unpack_columns(row["packed"], 3))
                for row in _iter_rows(batches)
            )
            for block in _blocks(chunks, lambda chunk: chunk[1].size):
                pair_ids = np.concatenate(
                    [columns[0] * num_buckets + bucket for bucket, columns in block]
                )
                sums += measure(
                    *np.divmod(pair_ids, num_symbols),
                    np.hstack([columns[1:] for _, columns in block]),
                )
            cells = np.flatnonzero(sums)
            yield to_record_batch([cells, sums.take(cells)], pa_schema)

        cells = (
            self.table.mapInArrow(sum_partition, schema)
            .groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        totals = np.zeros(shape)
        totals.put(cells["cell"].to_numpy(), cells["value"].to_numpy())
        return totals

    def per_text(
        self,
        docs: DataFrame,
        tag: Column,
        extract_pairs: Callable[[pa.Array], Ragged],
        measure: Measure,
        finalize: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return each document's integer `tag` and its `value`, computed as `finalize(sum_of_terms, num_pairs)`.

        `extract_pairs` maps complete texts to pair IDs, and `measure` computes each pair's term. Unseen pairs
        have counts of 0.
        """
        num_symbols = self.symbols
        num_buckets = self.buckets
        schema = "block bigint, bucket int, tags array<bigint>, sizes array<bigint>, sums array<double>"
        pa_schema = arrow_schema(schema)

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, replica_rows in groupby(_iter_rows(batches), itemgetter("tile")):
                lookup = np.zeros((3, 0), np.int64)
                for is_lookup_data, rows in groupby(
                    replica_rows, lambda row: row["block"] is None
                ):
                    if is_lookup_data:
                        lookup = np.hstack(
                            [_unpack_columns(row["packed"], 3) for row in rows]
                        )
                        lookup = lookup.take(np.argsort(lookup[0]), axis=1)
                    else:
                        yield from (compute_partial_sums(row, lookup) for row in rows)

        def compute_partial_sums(row: dict, lookup: np.ndarray) -> pa.RecordBatch:
            composite_keys, frequencies = _unpack_columns(row["packed"], 2)
            keys, text_indices = np.divmod(composite_keys, row["texts"])
            is_first = run_starts(keys)
            terms = measure(
                *np.divmod(keys[is_first] * num_buckets + row["bucket"], num_symbols),
                _lookup_counts(lookup, keys[is_first]),
            )
            sums = np.bincount(
                text_indices, terms[np.cumsum(is_first) - 1] * frequencies, row["texts"]
            ).astype(float)
            return to_record_batch(
                [
                    [row["block"]],
                    [row["bucket"]],
                    [row["tags"]],
                    [row["sizes"]],
                    [sums],
                ],
                pa_schema,
            )

        def merge_partial_sums(partials: pa.Table) -> pa.Table:
            if len(partials) != num_buckets:
                raise RuntimeError(
                    "a retried task read other texts than before; write the documents to a table first"
                )
            partials = partials.sort_by("bucket")
            tags, sizes, sums = (
                partials[name].combine_chunks().flatten().to_numpy()
                for name in pa_schema.names[2:]
            )
            values = finalize(sums.reshape(num_buckets, -1).sum(axis=0), sizes)
            return pa.table({"tag": tags, "value": values.astype(float)})

        # With fewer buckets than cores, replicate each bucket and distribute the blocks across its replicas.
        num_replicas = ceil(
            docs.sparkSession.sparkContext.defaultParallelism / num_buckets
        )
        replicated_counts = self.table.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        requests = self._asked(docs, tag, extract_pairs).withColumn(
            "copy", F.pmod("block", F.lit(num_replicas)).cast("int")
        )
        return (
            requests.unionByName(replicated_counts, allowMissingColumns=True)
            .withColumn("tile", F.col("bucket") * num_replicas + F.col("copy"))
            .repartitionById(num_buckets * num_replicas, "tile")
            .sortWithinPartitions("tile", F.asc_nulls_first("block"))
            .mapInArrow(process_requests, schema)
            .groupBy("block")
            .applyInArrow(merge_partial_sums, "tag bigint, value double")
        )

    def _asked(
        self, docs: DataFrame, tag: Column, extract_pairs: Callable[[pa.Array], Ragged]
    ) -> DataFrame:
        """Build one lookup request per block and bucket, with the frequency of each key in each text.

        Only one row per block carries the block's `tags` and `sizes`.
        """
        num_buckets = self.buckets
        stride = self.symbols**2 // self.buckets + 1

        def build_requests(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
            encoded = (
                (extract_pairs(chunk["text"]), np.stack([chunk["tag"], chunk["row"]]))
                for chunk in chunks
            )
            for block in _blocks(
                encoded, lambda item: len(item[0].values) + _TEXT_PLACES * len(item[0])
            ):
                tags, row_ids = np.hstack([ids for _, ids in block])
                sizes = np.concatenate([pairs.sizes for pairs, _ in block])
                keys, bucket_ids = np.divmod(
                    np.concatenate([pairs.values for pairs, _ in block]), num_buckets
                )
                text_indices = np.repeat(np.arange(len(sizes)), sizes)
                composite_keys = np.ravel_multi_index(
                    (bucket_ids, keys, text_indices), (num_buckets, stride, len(sizes))
                )
                packed = _split_by_bucket(
                    np.stack(np.unique(composite_keys, return_counts=True)),
                    num_buckets,
                    stride * len(sizes),
                )
                # Use a content hash as the block ID so it is not confused with a different block from a retried task.
                block_id = int(
                    mix64(mix64(mix64(mix64(row_ids)) ^ mix64(tags)) ^ mix64(sizes))
                    .view(np.int64)
                    .sum()
                )
                metadata = [
                    [
                        values if i == block_id % num_buckets else None
                        for i in range(num_buckets)
                    ]
                    for values in (tags, sizes)
                ]
                yield [
                    [block_id] * num_buckets,
                    range(num_buckets),
                    [len(sizes)] * num_buckets,
                    packed,
                    *metadata,
                ]

        schema = "block bigint, bucket int, texts int, packed binary, tags array<bigint>, sizes array<bigint>"
        id_cols = tag.cast("bigint").alias(
            "tag"
        ), F.monotonically_increasing_id().alias("row")
        return map_text_partitions(docs, build_requests, schema, *id_cols)
