"""Mix sources according to target weights using only DataFrame operations.

Each source's words are concatenated and split into fixed-length blocks. Every output shard samples its block
count per source from a multinomial distribution. A source's k-th draw is mapped to a block by a pseudorandom
permutation that changes with each epoch, and blocks are joined by index.

Planning uses word counts only. Text is shuffled once, at the end, and only if it is requested.
"""

from collections.abc import Mapping
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimloom.llm.frames import index_range, int_div, row_key
from dimloom.llm.words import WORD_PATTERN
from dimloom.workspace import broadcast_if_small, materialize

_TICKET_RANGES = 4096
_RANGES_PER_TASK = 8


def _sum_before(value: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _with_start_offset(
    df: DataFrame, value_col: str, range_id: Column, *order_cols: str
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `value_col` within each source.

    The sum is computed within ranges and then across range totals, so no task processes an entire source.
    `range_id` must be non-decreasing when rows are sorted by `order_cols`.
    """
    df = df.withColumn("stretch", range_id)
    totals = df.groupBy("source_no", "stretch").agg(F.sum(value_col).alias("total"))
    base_offsets = totals.withColumn(
        "base", _sum_before("total", Window.partitionBy("source_no").orderBy("stretch"))
    )
    local_offset = _sum_before(
        value_col, Window.partitionBy("source_no", "stretch").orderBy(*order_cols)
    )
    return df.join(base_offsets, ["source_no", "stretch"]).withColumn(
        "start", F.col("base") + local_offset
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    weight_map = F.create_map(
        *[
            F.lit(item)
            for entry in weights.items()
            if entry[0] is not None
            for item in entry
        ]
    )
    mapped_weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source")
    )
    return F.when(F.col("source").isNull(), weights.get(None)).otherwise(mapped_weight)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources are sorted in the order they reach their caps. Each yields a candidate level: the words per unit of
    weight if only the preceding sources were capped. The highest candidate is the final level.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_no"
    )
    budget = F.sum("source_size").over(global_window) * share - _sum_before(
        cap, saturation_window
    )
    uncapped_weight = F.sum(weight).over(global_window) - _sum_before(
        weight, saturation_window
    )
    levels = sources.withColumn(
        "level",
        F.when(weight > 0, F.try_divide(budget, uncapped_weight)).otherwise(0.0),
    )
    return levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(global_window))
    ).drop("level")


def permute_index(
    index: Column, size: Column, key: Column, num_rounds: int = 32
) -> Column:
    """Apply a keyed permutation of [0, `size`), for any size, using the swap-or-not shuffle (Hoang et al., 2012)."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(num_rounds)), index.cast("bigint"), swap_or_not
    )


class Mixture:
    """A sampling plan for a weighted mixture of documents with `doc_id`, `source` and `text` columns.

    Words are delimited by ASCII whitespace; null and blank texts have no words and are never sampled. A null
    source is treated like any other source, and duplicate rows count as separate documents. The result is
    deterministic for the same rows and `seed`, regardless of partitioning.

    Args:
        weights: a mapping from source to weight (unlisted sources get 0), or a column expression over
            `source` and `source_size`.
        share: the mixture size, as a multiple of the corpus word count.
        max_epochs: the maximum number of times a word may be sampled. A source's shortfall is redistributed
            to the other sources by weight.
        block_words: the number of words per block. Only a source's last block may be shorter.
        shard_blocks: the number of blocks drawn per shard.

    Attributes:
        sources: one row per source with its `source_size`, `weight`, `target` in words and `quota` in blocks.
            The sampled word count differs from the target by at most half a block.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Column,
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 128,
        shard_blocks: int = 1024,
        seed: int = 0,
    ):
        if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
            raise ValueError(
                "epochs, block length and shard length must be positive, and the share not negative"
            )
        self._docs = docs
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = F.lit(seed)
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("bigint")
        doc_sizes = docs.select(
            row_key().alias("key"),
            F.col("source").cast("string"),
            word_count.alias("size"),
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        weight = _source_weight(weights) if isinstance(weights, Mapping) else weights
        self.sources = materialize(
            self._plan_sources(doc_sizes, weight, share, max_epochs), "sources"
        )
        self._sources = broadcast_if_small(self.sources)
        self._layout = materialize(self._lay_out(doc_sizes), "layout")

    def slots(self) -> DataFrame:
        """Return block assignments: `shard`, `slot` within the shard, `source_no`, `source`, `epoch` and `block`."""
        draws = self._shard_counts().select(
            "shard",
            "source_no",
            F.explode(F.sequence("first", F.col("stop") - 1)).alias("draw"),
        )
        full_blocks = int_div(F.col("source_size"), self._block_words)
        epoch = int_div(F.col("draw"), F.col("blocks"))
        index = F.col("draw") % F.col("blocks")
        # The partial block comes last in each epoch, so an incomplete epoch samples only full blocks.
        block = F.when(
            index < full_blocks, permute_index(index, F.col("whole"), F.col("order"))
        ).otherwise(index)
        slot_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(self._seed, "source_no", "draw"), "source_no"
        )
        return (
            draws.join(self._sources, "source_no")
            .withColumns(
                {
                    "epoch": epoch,
                    "whole": full_blocks,
                    "order": F.xxhash64(self._seed, "source", epoch),
                }
            )
            .withColumns({"block": block, "slot": F.row_number().over(slot_window) - 1})
            .select("shard", "slot", "source_no", "source", "epoch", "block")
        )

    def usage(self) -> DataFrame:
        """Return per-document usage: `doc_id`, `size`, `source_size`, `target`, `taken` (words) and `source`."""
        sampled_counts = (
            self._placed_spans().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        usage_df = (
            self._layout.join(sampled_counts, "row", "left")
            .fillna(0, "taken")
            .join(self._sources, "source_no")
        )
        return usage_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def pieces(self) -> DataFrame:
        """Return the sampled text spans, with one row per document and slot.

        The columns are `shard`, `slot`, `position` (offset in the block), `source`, `epoch`, `doc_id`,
        `first_word` (offset in the document), `n_words` and `text` (the span's words joined by spaces).
        """
        span = F.struct(
            "shard", "slot", "position", "source", "epoch", "first_word", "n_words"
        )
        doc_spans = (
            self._placed_spans()
            .groupBy("row", "key")
            .agg(F.collect_list(span).alias("spans"))
        )
        words = F.explode(F.array(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)))

        def with_text(span: Column) -> Column:
            span_words = F.slice(
                "words", span["first_word"].cast("int") + 1, span["n_words"].cast("int")
            )
            return span.withField("text", F.concat_ws(" ", span_words))

        return (
            self._with_texts(doc_spans)
            .select("key.doc_id", "spans", words.alias("words"))
            .select("doc_id", F.inline(F.transform("spans", with_text)))
            .select(
                "shard",
                "slot",
                "position",
                "source",
                "epoch",
                "doc_id",
                "first_word",
                "n_words",
                "text",
            )
        )

    def _with_texts(self, doc_spans: DataFrame) -> DataFrame:
        """Join `text` on `key`. Duplicate rows share a key, so only their texts are deduplicated before the join."""
        texts = self._docs.select(row_key().alias("key"), "text")
        dup_keys = materialize(
            self._layout.groupBy("key").count().where("count > 1").select("key"),
            "repeated_rows",
        )
        if dup_keys.isEmpty():
            return doc_spans.join(texts, "key")
        dup_keys = broadcast_if_small(dup_keys)
        # Spark can split the skewed partition of a heavily duplicated row only when joining a materialized table.
        deduped = materialize(
            texts.join(dup_keys, "key", "left_semi").dropDuplicates(["key"]),
            "repeated_texts",
        )
        return doc_spans.join(texts.join(dup_keys, "key", "left_anti"), "key").union(
            doc_spans.join(deduped, "key")
        )

    def _plan_sources(
        self, doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
    ) -> DataFrame:
        """Compute each source's word target and block quota. The global windows see only one row per source."""
        block_size = self._block_words
        size = F.col("source_size")
        by_name = Window.orderBy(F.asc_nulls_last("source"))
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = sources.withColumn(
            "weight", F.greatest(weight.cast("double"), F.lit(0.0))
        )
        sources = _with_targets(
            sources.withColumn("source_no", F.row_number().over(by_name)),
            share,
            max_epochs,
        )
        full_epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
        remaining_blocks = F.round(
            (F.col("target") - full_epochs * size) / block_size
        ).cast("bigint")
        return (
            sources.withColumn("blocks", int_div(size + block_size - 1, block_size))
            .withColumn("quota", full_epochs * F.col("blocks") + remaining_blocks)
            .withColumn("first_ticket", _sum_before("quota", by_name))
        )

    def _lay_out(self, doc_sizes: DataFrame) -> DataFrame:
        """Order documents pseudorandomly within each source and assign each its `start` word offset."""
        bits = (
            int(doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * _RANGES_PER_TASK
        ).bit_length()
        source_ids = self._sources.select(F.col("source").alias("name"), "source_no")
        docs = doc_sizes.join(source_ids, F.col("source").eqNullSafe(F.col("name")))
        docs = docs.withColumn("order", F.xxhash64(self._seed, "key"))
        offsets = _with_start_offset(
            docs, "size", F.shiftright("order", 64 - bits), "order", "key"
        )
        return offsets.select(
            "key",
            "source_no",
            "size",
            "start",
            F.monotonically_increasing_id().alias("row"),
        )

    def _shard_counts(self) -> DataFrame:
        """Return the range of draws [`first`, `stop`) for each shard and source.

        Sampling is multinomial: each slot draws a uniform integer (a ticket), and each source owns an interval
        the size of its quota. To meet quotas exactly, excess draws are dropped and any shortfall is filled in
        trailing shards.
        """
        quota = F.col("quota")
        first_ticket = F.col("first_ticket")
        total_quota = self.sources.agg(F.sum(quota)).first()[0] or 0
        bin_width = total_quota // _TICKET_RANGES + 1
        bins = F.explode(
            F.sequence(
                int_div(first_ticket, bin_width),
                int_div(first_ticket + quota - 1, bin_width),
            )
        )
        source_bins = self.sources.where(quota > 0).select(
            "source_no", "first_ticket", "quota", bins.alias("range")
        )
        ticket = F.pmod(F.xxhash64(self._seed, "id"), max(total_quota, 1))
        counts = materialize(
            self._docs.sparkSession.range(total_quota)
            .withColumn("range", int_div(ticket, bin_width))
            .join(broadcast_if_small(source_bins), "range")
            .where(ticket.between(first_ticket, first_ticket + quota - 1))
            .groupBy(
                int_div(F.col("id"), self._shard_blocks).alias("shard"),
                "source_no",
                "quota",
            )
            .count(),
            "shard_counts",
        )
        num_shards = -(-total_quota // self._shard_blocks)
        offsets = _with_start_offset(
            counts, "count", int_div(F.col("shard"), isqrt(num_shards) + 1), "shard"
        )
        stop = F.least(F.col("start") + F.col("count"), quota)
        sampled = offsets.select(
            "shard", "source_no", F.col("start").alias("first"), stop.alias("stop")
        )
        trailing = self._closing_counts(counts, first_shard=num_shards)
        # Set the partition count explicitly because these few rows are about to be exploded to one row per slot.
        num_partitions = int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            sampled.union(trailing)
            .where(F.col("first") < F.col("stop"))
            .repartition(num_partitions, "shard")
        )

    def _closing_counts(self, counts: DataFrame, first_shard: int) -> DataFrame:
        totals = counts.groupBy("source_no").agg(F.sum("count").alias("drawn"))
        drawn = F.col("drawn")
        shortfall = F.col("quota") - F.col("drawn")
        unmet = (
            self.sources.join(totals, "source_no", "left")
            .fillna(0, "drawn")
            .where(shortfall > 0)
        )
        unmet = unmet.withColumn(
            "shards",
            F.ceil(F.sum(shortfall).over(Window.partitionBy()) / self._shard_blocks),
        )
        return unmet.withColumn("part", F.explode(index_range(F.col("shards")))).select(
            F.col("part") + first_shard,
            "source_no",
            drawn + int_div(shortfall * F.col("part"), F.col("shards")),
            drawn + int_div(shortfall * (F.col("part") + 1), F.col("shards")),
        )

    def _placed_spans(self) -> DataFrame:
        """Split documents into spans at block boundaries and join each span to the slots that sample its block."""
        block_size = self._block_words
        start = F.col("start")
        stop = F.col("start") + F.col("size")
        blocks = F.explode(
            F.sequence(int_div(start, block_size), int_div(stop - 1, block_size))
        )
        begin = F.greatest(start, F.col("block") * block_size)
        end = F.least(stop, (F.col("block") + 1) * block_size)
        spans = self._layout.where(F.col("size") > 0).withColumn("block", blocks)
        spans = spans.withColumns(
            {
                "position": begin % block_size,
                "first_word": begin - start,
                "n_words": end - begin,
            }
        )
        return spans.join(self.slots(), ["source_no", "block"])


def assemble_sequences(spans: DataFrame) -> DataFrame:
    """Concatenate `Mixture.pieces` into training sequences: `shard`, `slot`, `source`, `doc_ids` and `text`."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("position", "doc_id", "text")))
    return spans.groupBy("shard", "slot", "source").agg(
        sorted_spans["doc_id"].alias("doc_ids"),
        F.concat_ws(" ", sorted_spans["text"]).alias("text"),
    )


def write_shards(spans: DataFrame, path: str) -> None:
    """Write the training sequences to a new Parquet table, partitioned by shard and sorted by slot."""
    sequences = assemble_sequences(spans.repartition("shard")).sortWithinPartitions(
        "shard", "slot"
    )
    sequences.write.partitionBy("shard").parquet(path)
