"""Bloom filter joins that avoid shuffling unmatched rows, using only DataFrame operations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.workspace import keys_fit_broadcast, materialize, force_shuffle_join

# Caps the broadcast size at 38 MB.
MAX_BLOCKS = 2**19

# A block is one 512-bit cache line. Each key sets one bit in every word of its block.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


class BlockedBloom:
    """A blocked Bloom filter on the `key` column, stored as a table with one 72-byte row per non-empty block.

    Allocates 16 bits per key up to `max_blocks`. Beyond that the false positive rate rises, but there are
    never false negatives.
    """

    def __init__(self, keys: DataFrame, num_keys: int, max_blocks: int):
        self._block = F.pmod(
            F.xxhash64("key"), min(num_keys // _KEYS_PER_BLOCK + 1, max_blocks)
        )
        bit_hash = F.xxhash64(F.lit("bits"), "key")
        self._bits = {
            f"word{i}": F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BLOCK_WORDS)
        }
        one = F.lit(1).cast("bigint")
        words = [
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(name)
            for name, bit in self._bits.items()
        ]
        self._blocks = materialize(
            keys.groupBy(self._block.alias("block")).agg(*words), "bloom_blocks"
        )

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        return self._probe(rows, "left_semi")

    def sure_misses(self, rows: DataFrame) -> DataFrame:
        return self._probe(rows, "left_anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        all_bits_set = reduce(
            lambda a, b: a & b,
            [F.getbit(name, bit) == 1 for name, bit in self._bits.items()],
        )
        return rows.join(
            F.broadcast(self._blocks),
            (self._block == F.col("block")) & all_bits_set,
            how,
        )


def bloom_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join wide rows, such as documents, to a materialized table on a `key` column of the same type.

    If `keys` is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    if keys_fit_broadcast(keys):
        return rows.join(F.broadcast(keys), "key")
    return (
        BlockedBloom(keys, keys.count(), MAX_BLOCKS)
        .possible_hits(rows)
        .join(force_shuffle_join(keys), "key")
    )


def without(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti join wide rows on `key` against `keys`, a materialized table with one column of the same type.

    If `keys` is too large to broadcast, the rows are scanned twice: those that pass its Bloom filter are
    shuffled for an exact check, and the rest skip the shuffle.
    """
    keyed_df = rows.select(key.alias("key"), F.struct("*").alias("row"))
    keys = keys.toDF("key")
    if keys_fit_broadcast(keys):
        return keyed_df.join(F.broadcast(keys), "key", "left_anti").select("row.*")
    bloom = BlockedBloom(keys, keys.count(), MAX_BLOCKS)
    false_positives = bloom.possible_hits(keyed_df).join(
        force_shuffle_join(keys), "key", "left_anti"
    )
    return bloom.sure_misses(keyed_df).unionByName(false_positives).select("row.*")
