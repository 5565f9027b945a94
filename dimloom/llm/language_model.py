"""Document scoring with a hashed maximum-entropy language model trained on the corpus itself.

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | slot)

The first two factors are the softmaxes in `maxent`. The most frequent words each have a dedicated slot. Other
words are bucketed into slots by suffix, with probability proportional to their count plus one. Counts for the
full vocabulary are stored in a table: those of frequent words are shipped to every task, and the rest are joined.

Texts are tokenized on ASCII whitespace with A-Z lowercased, and an end token is appended to each text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, assign_buckets
from dimloom.llm.batches import (
    annotate,
    arrow_schema,
    to_record_batch,
    map_text_partitions,
    aggregate_count_array,
)
from dimloom.llm.maxent import SLOTS, WIDTH, Softmaxes
from dimloom.llm.words import tokenize_whitespace
from dimloom.workspace import materialize

_END_TOKEN = 1
_SUFFIX_SLOTS = SLOTS // 2
_SUFFIX_BYTES = 2
_CHUNKS_PER_COUNT = 16
_TOKENS_PER_ROW = 1024
_MIN_ROWS = 2**14
_BLOCK_ROWS = 64
_PARTITIONS_PER_LEARNER = 8
_UPDATES_SCHEMA = "block int, visits binary, change binary"


def _tokenize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the token hashes of each text and the suffix slot of each token."""
    words = tokenize_whitespace(texts)
    end_offsets = words.offsets[1:]
    tokens = Ragged(
        np.insert(words.values, end_offsets, _END_TOKEN),
        words.offsets + np.arange(len(words) + 1),
    )
    return tokens, np.insert(
        assign_buckets(words.endings(_SUFFIX_BYTES), _SUFFIX_SLOTS), end_offsets, 0
    )


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words and their counts, by descending frequency. A trailing count of 0 covers all other words."""

    words: pd.Index
    counts: np.ndarray

    def read(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the tokens, their slots and their training counts (0 for words outside the lexicon)."""
        tokens, suffix_slots = _tokenize(texts)
        ranks = self.words.get_indexer(tokens.values)
        has_own_slot = (ranks >= 0) & (ranks < SLOTS - _SUFFIX_SLOTS)
        return (
            tokens,
            np.where(has_own_slot, _SUFFIX_SLOTS + ranks, suffix_slots),
            self.counts[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        train_tokens, vocabulary_size: the total and distinct numbers of training tokens.
        rare_counts: `word` and count `n` of the training words that are not in the lexicon.
        slot_masses: per slot, the sum of its words' add-one smoothed counts, plus 1 for an unknown word.
    """

    train_tokens: int
    vocabulary_size: int
    lexicon: _Lexicon
    rare_counts: DataFrame
    slot_masses: np.ndarray
    softmaxes: Softmaxes


def _count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    while tokenized_chunks := [
        _tokenize(chunk["text"]) for chunk in islice(chunks, _CHUNKS_PER_COUNT)
    ]:
        suffix_slots = np.concatenate(
            [suffix_slots for _, suffix_slots in tokenized_chunks]
        )
        codes, words = pd.factorize(
            np.concatenate([tokens.values for tokens, _ in tokenized_chunks])
        )
        suffix_slot_by_word = np.zeros(len(words), np.int32)
        suffix_slot_by_word[codes] = suffix_slots
        yield [words.view(np.int64), suffix_slot_by_word, np.bincount(codes)]


def _count_slot_pairs(docs: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    def count_pairs(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pair_counts = np.zeros(SLOTS * SLOTS, np.int64)
        for chunk in chunks:
            _, slots, _ = lexicon.read(chunk["text"])
            np.add.at(pair_counts, np.roll(slots, 1) * SLOTS + slots, 1)
        yield [np.flatnonzero(pair_counts), pair_counts[pair_counts > 0]]

    return aggregate_count_array(docs, count_pairs, (SLOTS, SLOTS))


def _stack_blocks(blocks: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype).reshape(
        len(blocks), _BLOCK_ROWS, width
    )


def _train_step(
    docs: DataFrame, lexicon: _Lexicon, global_model: Softmaxes
) -> Softmaxes:
    """Run SGD from `global_model` on each partition, then average each weight row's deltas, weighted by visits."""
    schema = arrow_schema(_UPDATES_SCHEMA)

    def train_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = replace(
            global_model,
            weights=global_model.weights.copy(),
            visits=global_model.visits.copy(),
        )
        for chunk in chunks:
            tokens, slots, _ = lexicon.read(chunk["text"])
            local_model.learn(tokens, slots)
        visits = (
            (local_model.visits - global_model.visits)
            .astype(np.float32)
            .reshape(-1, _BLOCK_ROWS)
        )
        deltas = (
            (local_model.weights - global_model.weights)
            .astype(np.float16)
            .reshape(len(visits), -1)
        )
        blocks = np.flatnonzero(visits.any(axis=1))
        yield [
            blocks,
            [visits[block].tobytes() for block in blocks],
            [deltas[block].tobytes() for block in blocks],
        ]

    def average_updates(
        key: tuple[pa.Scalar, ...], updates: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        visits = np.zeros((_BLOCK_ROWS, 1), np.float32)
        weighted_sum = np.zeros((_BLOCK_ROWS, WIDTH))
        for batch in updates:
            batch_visits = _stack_blocks(batch["visits"], np.float32, 1)
            visits += batch_visits.sum(axis=0)
            weighted_sum += (
                batch_visits.astype(float)
                * _stack_blocks(batch["change"], np.float16, WIDTH)
            ).sum(axis=0)
        mean_delta = (weighted_sum / np.maximum(visits, 1)).astype(np.float16)
        yield to_record_batch(
            [[key[0].as_py()], [visits.tobytes()], [mean_delta.tobytes()]], schema
        )

    mean_updates = (
        map_text_partitions(docs, train_partition, _UPDATES_SCHEMA)
        .groupBy("block")
        .applyInArrow(average_updates, _UPDATES_SCHEMA)
        .toArrow()
    )
    blocks = mean_updates["block"].to_numpy()
    weights = global_model.weights.copy()
    visits = global_model.visits.copy()
    weights.reshape(-1, _BLOCK_ROWS, WIDTH)[blocks] += _stack_blocks(
        mean_updates["change"], np.float16, WIDTH
    )
    visits.reshape(-1, _BLOCK_ROWS, 1)[blocks] += _stack_blocks(
        mean_updates["visits"], np.float32, 1
    )
    return replace(global_model, weights=weights, visits=visits)


def train_language_model(
    docs: DataFrame,
    steps: int = 3,
    max_rows: int = 2**19,
    max_frequent_words: int = 2**21,
) -> LanguageModel:
    """Train on all tokens in `text`. Null texts are treated as empty, and rows are not deduplicated.

    The documents are hash-split into `steps` shards. The tasks' weights are averaged after each shard (iterative
    parameter mixing; McDonald, Hall and Mann, 2010), so they depend slightly on the partitioning. Empty input
    produces a uniform model.

    The weight table and the lexicon are shipped to every task. The table grows with the corpus, up to `max_rows`
    rows of 64 bytes. The lexicon holds the words with relative frequency above 1 / `max_frequent_words`, so it
    has fewer than `max_frequent_words` entries.
    """
    docs = docs.select("text")
    partial_counts = map_text_partitions(
        docs, _count_words, "word bigint, ending int, n bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n")),
        "word_counts",
    )
    suffix_stats = (
        word_counts.groupBy("ending")
        .agg(F.sum("n").alias("tokens"), F.count("*").alias("words"))
        .collect()
    )
    total_tokens = sum(row.tokens for row in suffix_stats)
    vocabulary_size = sum(row.words for row in suffix_stats)

    is_frequent = F.col("n") > total_tokens // max_frequent_words
    frequent_words = (
        word_counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    lexicon = _Lexicon(
        pd.Index(frequent_words["word"].to_numpy().view(np.uint64)),
        np.append(frequent_words["n"].to_numpy(), 0),
    )

    slot_masses = (np.arange(SLOTS) < _SUFFIX_SLOTS).astype(float)
    for row in suffix_stats:
        slot_masses[row.ending] += row.tokens + row.words
    for slot, word in enumerate(
        frequent_words[: SLOTS - _SUFFIX_SLOTS].to_pylist(), _SUFFIX_SLOTS
    ):
        slot_masses[slot] = word["n"] + 1
        slot_masses[word["ending"]] -= slot_masses[slot]

    # Each training task emits a full weight table, so coalesce partitions while keeping all cores busy.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    docs = docs.coalesce(
        max(num_cores, docs.rdd.getNumPartitions() // _PARTITIONS_PER_LEARNER)
    )
    num_blocks = -(
        -min(max(total_tokens // _TOKENS_PER_ROW, _MIN_ROWS), max_rows) // _BLOCK_ROWS
    )
    softmaxes = Softmaxes.untrained(
        _count_slot_pairs(docs, lexicon), slot_masses > 0, num_blocks * _BLOCK_ROWS
    )
    for step in range(steps):
        softmaxes = _train_step(
            docs.where(F.pmod(F.xxhash64("text"), steps) == step), lexicon, softmaxes
        )
    return LanguageModel(
        total_tokens,
        vocabulary_size,
        lexicon,
        word_counts.where(~is_frequent).select("word", "n"),
        slot_masses,
        softmaxes,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full `text` of each document, returning one row per input row regardless of its id.

    The columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability under
    the model) and `base_score` (the same under an add-one unigram baseline). A null or empty text contains only
    the end token. Neither the texts nor the words that were frequent in training are shuffled.
    """
    lexicon = model.lexicon
    softmaxes = model.softmaxes
    slot_masses = model.slot_masses

    def score_batch(texts: pa.Array) -> list:
        tokens, slots, counts = lexicon.read(texts)
        log_per_count = softmaxes.log_probabilities(tokens, slots) / log(10) - np.log10(
            slot_masses[slots]
        )
        rare_tokens = tokens.where(counts == 0).to_arrow()
        return [
            tokens.sizes,
            tokens.sums(counts > 0),
            tokens.sums(np.log10(counts + 1)),
            tokens.sums(log_per_count),
            rare_tokens,
        ]

    schema = "n_tokens bigint, n_frequent bigint, log_counts double, log_per_count double, rare array<bigint>"
    scored_docs = annotate(docs.select("doc_id", "text"), score_batch, schema).drop(
        "text"
    )
    # Materialize the nondeterministic row ids before use so that they are stable join keys.
    scored_docs = materialize(
        scored_docs.withColumn("row", F.monotonically_increasing_id()),
        "scored_documents",
    )
    rare_stats = (
        scored_docs.select("row", F.explode("rare").alias("word"))
        .join(model.rare_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return scored_docs.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (
            log_counts
            - F.col("n_tokens") * log10(model.train_tokens + model.vocabulary_size + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )
