"""Toxicity scoring using the likelihood ratio of two Kneser-Ney bigram models: toxic and ordinary (non-toxic).

Toxic text is scarce, so independently trained models would differ mostly by noise, topic and language. The
models therefore share counts where data is sparse. A word that is neither common nor clearly associated with
toxicity backs off to progressively shorter stems, then to a single rare-word symbol. A bigram's pooled count is
split between the classes using a prior from its two words, unless its own counts clearly disagree. Both
continuation distributions back off to the pooled one. The toxic share is floored at the base rate, so a topic or
language missing from the toxic examples neither offsets an insult nor inflates the scores of all other text.

Training runs three aggregations over all labelled documents: words, bigrams and calibration. Only a few statistics
per symbol are collected to the driver. Bigram counts stay in a table that is joined to each text's bigrams.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged
from dimloom.llm.batches import map_text_partitions, sanitized_text
from dimloom.llm.bloom import bloom_join, without
from dimloom.llm.pair_counts import PairCounts
from dimloom.llm.words import tokenize_alphanumeric
from dimloom.session import overridden
from dimloom.workspace import (
    SHUFFLE_CLEANUP_CONF,
    keys_fit_broadcast,
    broadcast_if_small,
    materialize,
)

DEFAULT_THRESHOLD = 0.3

_START, _RARE, _RESERVED = 0, 1, 2
_STEM_BYTES = (8, 6, 5, 4)
_DISCOUNT = 0.75
# Minimum number of documents per class for a word to count as common.
_COMMON_DOCUMENTS = 100
# Class odds must differ from the expected odds by this factor to be treated as signal.
_MIN_LIFT = 4
# Prior strength: a bigram with this count weights its own class counts and the shared prior equally.
_SHARED_COUNTS = 200
# Score each text as if it had this many extra ordinary words, to stabilise scores for very short texts.
_SMOOTHING_WORDS = 20
# Ratios are calibrated on a scale that is linear up to about this many nats per word, then logarithmic.
_RATIO_UNIT = 0.02
_CALIBRATION_GRID = np.linspace(-10, 10, 1001)
_MAX_LOG_LIFT = 20
_CONTEXT_BITS = 64
_SATURATED_BITS = 56
_TEXT_KEY = "_scored_text"


def _previous_tokens(tokens: Ragged) -> np.ndarray:
    previous = np.roll(tokens.values, 1)
    previous[tokens.offsets[:-1][tokens.sizes > 0]] = _START
    return previous


def _encode_symbols(texts: pa.Array, vocabulary: pd.Index) -> Ragged:
    """Map each word to its symbol ID, falling back to its longest in-vocabulary stem and then to `_RARE`."""
    words = tokenize_alphanumeric(texts)
    indices = vocabulary.get_indexer(words.values)
    for size in _STEM_BYTES:
        indices = np.where(
            indices >= 0, indices, vocabulary.get_indexer(words.beginnings(size))
        )
    return Ragged(np.where(indices >= 0, indices + _RESERVED, _RARE), words.offsets)


def _encode_bigrams(texts: pa.Array, vocabulary: pd.Index) -> Ragged:
    """Map each word to the ID of its (previous symbol, symbol) pair, using the `PairCounts` encoding."""
    symbols = _encode_symbols(texts, vocabulary)
    return Ragged(
        _previous_tokens(symbols) * (len(vocabulary) + _RESERVED) + symbols.values,
        symbols.offsets,
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(class_counts: np.ndarray) -> np.ndarray:
    return np.log(class_counts[1] / class_counts[0])


def _threshold_log_lift(log_lift: np.ndarray) -> np.ndarray:
    return np.where(np.abs(log_lift) > log(_MIN_LIFT), log_lift, 0)


@dataclass(frozen=True)
class _Odds:
    """Baseline log odds of toxicity (`usual`) and each symbol's log lift in the first and second bigram positions."""

    usual: float
    as_first: np.ndarray
    as_second: np.ndarray

    @classmethod
    def of(cls, bigrams: PairCounts) -> "_Odds":
        n_symbols = bigrams.symbols

        def count_symbols(
            first: np.ndarray, second: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [
                    [np.bincount(symbols, weights, n_symbols) for weights in counts]
                    for symbols in (first, second)
                ]
            )

        symbol_counts = bigrams.total(count_symbols, (2, 2, n_symbols))
        totals = symbol_counts[0].sum(axis=1) + 1
        prior = totals[:, None] / totals.sum()
        baseline = _log_odds(totals)
        return cls(
            baseline,
            *(
                _threshold_log_lift(_log_odds(counts + prior) - baseline).clip(0)
                for counts in symbol_counts
            )
        )

    def shares(
        self, first: np.ndarray, second: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fractions of each bigram's pooled count assigned to the ordinary and toxic models."""
        bounds = self.usual, self.usual + _MAX_LOG_LIFT
        prior_logit = (self.usual + self.as_first[first] + self.as_second[second]).clip(
            *bounds
        )
        posterior_logit = _log_odds(
            counts + _SHARED_COUNTS * _logistic(np.stack([-prior_logit, prior_logit]))
        )
        toxic_share = _logistic(
            (prior_logit + _threshold_log_lift(posterior_logit - prior_logit)).clip(
                *bounds
            )
        )
        return 1 - toxic_share, toxic_share


@dataclass(frozen=True)
class _KneserNey:
    """Per-symbol Kneser-Ney parameters for one class, estimated from its `shares` of the `pooled` bigram counts."""

    continuation: np.ndarray
    set_aside: np.ndarray
    totals: np.ndarray

    @staticmethod
    def sums(
        first: np.ndarray,
        second: np.ndarray,
        pooled: np.ndarray,
        shares: np.ndarray,
        n_symbols: int,
    ) -> np.ndarray:
        """Compute five partial sums per symbol for a batch of observed bigrams. Pass the total over all batches to `of`."""
        terms = (
            (second, None),
            (second, shares),
            (first, None),
            (first, shares),
            (first, shares * pooled),
        )
        return np.stack(
            [np.bincount(symbols, weights, n_symbols) for symbols, weights in terms]
        )

    @classmethod
    def of(cls, sums: np.ndarray) -> "_KneserNey":
        (
            n_predecessors,
            predecessor_shares,
            n_successors,
            successor_shares,
            context_counts,
        ) = sums
        pooled_continuation = (n_predecessors + 1) / (
            n_predecessors.sum() + len(n_predecessors)
        )
        continuation = (predecessor_shares + pooled_continuation) / (
            predecessor_shares.sum() + 1
        )
        return cls(
            continuation,
            np.where(n_successors > 0, _DISCOUNT * successor_shares, 1),
            np.where(n_successors > 0, context_counts, 1),
        )

    def chances(
        self,
        first: np.ndarray,
        second: np.ndarray,
        pooled: np.ndarray,
        shares: np.ndarray,
    ) -> np.ndarray:
        """Return the interpolated P(second | first) for seen and unseen bigrams."""
        mass = (
            shares * np.maximum(pooled - _DISCOUNT, 0)
            + self.set_aside[first] * self.continuation[second]
        )
        return mass / self.totals[first]


@dataclass(frozen=True)
class _LogRatios:
    """Per-bigram log-likelihood ratio of the toxic to the ordinary model, centred on the `mean` for ordinary text."""

    odds: _Odds
    ordinary: _KneserNey
    toxic: _KneserNey
    mean: float = 0.0

    @classmethod
    def of(cls, bigrams: PairCounts) -> "_LogRatios":
        n_symbols = bigrams.symbols
        odds = _Odds.of(bigrams)

        def sum_by_class(
            first: np.ndarray, second: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            class_shares = odds.shares(first, second, counts)
            return np.stack(
                [
                    _KneserNey.sums(
                        first, second, counts.sum(axis=0), shares, n_symbols
                    )
                    for shares in class_shares
                ]
            )

        ratios = cls(
            odds, *map(_KneserNey.of, bigrams.total(sum_by_class, (2, 5, n_symbols)))
        )

        def sum_ordinary_ratios(
            first: np.ndarray, second: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [(counts[0] * ratios(first, second, counts)).sum(), counts[0].sum()]
            )

        total, n_words = bigrams.total(sum_ordinary_ratios, (2,))
        return replace(ratios, mean=total / max(n_words, 1))

    def __call__(
        self, first: np.ndarray, second: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        bigrams, (ordinary_share, toxic_share) = (
            first,
            second,
            counts.sum(axis=0),
        ), self.odds.shares(first, second, counts)
        return (
            np.log(
                self.toxic.chances(*bigrams, toxic_share)
                / self.ordinary.chances(*bigrams, ordinary_share)
            )
            - self.mean
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier built from the toxic and ordinary bigram models.

    Attributes:
        vocabulary: hashes of the words and stems that have a symbol ID.
        bigrams: ordinary and toxic counts of all observed symbol pairs, valid for the lifetime of the application.
        log_ratios: computes a bigram's log-likelihood ratio from its counts.
        slope, intercept: logistic calibration parameters that map `evidence` to a probability.
    """

    vocabulary: pd.Index
    bigrams: PairCounts
    log_ratios: _LogRatios
    slope: float = 0.0
    intercept: float = -np.inf

    def evidence(
        self,
        docs: DataFrame,
        tag: Column,
        transform: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return each row's `tag` and `value`: `transform` applied to its scaled, length-normalised log-likelihood ratio."""

        def finalise(totals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
            return transform(
                np.arcsinh(totals / (n_words + _SMOOTHING_WORDS) / _RATIO_UNIT)
            )

        return self.bigrams.per_text(
            docs,
            tag,
            partial(_encode_bigrams, vocabulary=self.vocabulary),
            self.log_ratios,
            finalise,
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return the hash and `score` of each distinct text."""
        slope, intercept = self.slope, self.intercept
        scored = self.evidence(
            docs, _text_hash(), lambda evidence: _logistic(slope * evidence + intercept)
        )
        return scored.groupBy(F.col("tag").alias(_TEXT_KEY)).agg(
            F.max("value").alias("score")
        )


def _text_hash() -> Column:
    return F.xxhash64(sanitized_text())


def _count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the frequency and a bitmap of preceding words for each word or stem, per class.

    Term frequency is sublinear (1 + log n per document), so repeated insults add weight but no long text dominates.
    """
    for chunk in chunks:
        labels = chunk["toxic"].to_numpy()
        for label in np.unique(labels):
            words = tokenize_alphanumeric(chunk["text"].filter(labels == label))
            stem_positions = {
                size: np.flatnonzero(words.lengths >= size) for size in _STEM_BYTES
            }
            keys = np.concatenate(
                [
                    words.values,
                    *(
                        words.beginnings(size)[idx]
                        for size, idx in stem_positions.items()
                    ),
                ]
            )
            positions = np.concatenate(
                [np.arange(len(words.values)), *stem_positions.values()]
            )
            codes, unique_keys = pd.factorize(keys)
            contexts = np.zeros(len(unique_keys), np.uint64)
            np.bitwise_or.at(
                contexts,
                codes,
                np.uint64(1)
                << _previous_tokens(words)[positions] % np.uint64(_CONTEXT_BITS),
            )
            term_doc_pairs, term_counts = np.unique(
                codes * len(words) + words.rows()[positions], return_counts=True
            )
            # Single-precision terms sum exactly as doubles, so the result is independent of partitioning.
            frequencies = np.bincount(
                term_doc_pairs // len(words), 1 + np.log(term_counts.astype(np.float32))
            )
            yield [
                unique_keys.view(np.int64),
                np.full(len(unique_keys), label),
                frequencies,
                contexts.view(np.int64),
            ]


def _effective_count(label: int) -> Column:
    """Return a word's frequency in a class, capped at its estimated distinct contexts to discount duplicate texts."""
    in_class = F.col("toxic") == label
    frequency = F.sum(F.when(in_class, F.col("uses")).otherwise(0))
    bits_set = F.bit_count(F.bit_or(F.when(in_class, F.col("contexts")).otherwise(0)))
    return F.least(
        frequency,
        F.when(
            bits_set < _SATURATED_BITS,
            -_CONTEXT_BITS * F.log1p(-bits_set / _CONTEXT_BITS),
        ),
    )


def _choose_vocabulary(labelled: DataFrame) -> pd.Index:
    """Select words and stems that are common or pass a G-test for toxicity, corrected for multiple comparisons."""
    partial_counts = map_text_partitions(
        labelled,
        _count_words,
        "word bigint, toxic int, uses double, contexts bigint",
        "toxic",
    )
    word_counts = partial_counts.groupBy("word").agg(
        _effective_count(0).alias("ordinary"), _effective_count(1).alias("toxic")
    )
    pooled = F.col("ordinary") + F.col("toxic")
    word_counts = materialize(word_counts, "word_uses")
    ordinary_total, toxic_total, n_tests = word_counts.agg(
        F.sum("ordinary"), F.sum("toxic"), F.count_if(pooled >= 3)
    ).first()
    if not ordinary_total or not toxic_total:
        return pd.Index([], np.uint64)
    log_likelihood_ratio = sum(
        F.when(
            F.col(name) > 0,
            F.col(name)
            * F.log(F.col(name) / pooled * (ordinary_total + toxic_total) / total),
        ).otherwise(0)
        for name, total in (("ordinary", ordinary_total), ("toxic", toxic_total))
    )
    is_discriminative = (log_likelihood_ratio > log(n_tests + 2)) & (
        F.col("toxic") / toxic_total > _MIN_LIFT * F.col("ordinary") / ordinary_total
    )
    selected = word_counts.where(
        is_discriminative | (F.least("ordinary", "toxic") >= _COMMON_DOCUMENTS)
    )
    return pd.Index(
        np.sort(selected.select("word").toArrow()["word"].to_numpy()).view(np.uint64)
    )


def _count_bigrams(labelled: DataFrame, vocabulary: pd.Index) -> PairCounts:
    """Count each observed symbol pair in ordinary and toxic text."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            pairs = _encode_bigrams(chunk["text"], vocabulary)
            keys, frequencies = np.unique(
                pairs.values * 2 + pairs.spread(chunk["toxic"].to_numpy()),
                return_counts=True,
            )
            yield keys // 2, frequencies * (1 - keys % 2), frequencies * (keys % 2)

    partial_counts = map_text_partitions(
        labelled, count_partition, "pair bigint, ordinary bigint, toxic bigint", "toxic"
    )
    counts = partial_counts.groupBy("pair").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    return PairCounts.of(counts, len(vocabulary) + _RESERVED)


def kneser_ney(pooled: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Compute the full P(symbol | previous symbol) matrix from square matrices of pooled counts and class shares."""
    observed = np.nonzero(pooled)
    model = _KneserNey.of(
        _KneserNey.sums(*observed, pooled[observed], shares[observed], len(pooled))
    )
    return model.chances(*np.indices(pooled.shape), pooled, shares)


def _calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the logistic curve to a histogram of all labelled documents, using Newton's method with a small L2 penalty."""
    grid = _CALIBRATION_GRID
    bins = model.evidence(
        labelled, F.col("toxic"), partial(np.searchsorted, (grid[1:] + grid[:-1]) / 2)
    )
    histogram = np.zeros((2, len(grid)))
    for label, bin_index, n_docs in bins.groupBy("tag", "value").count().collect():
        histogram[label, int(bin_index)] = n_docs
    ordinary, toxic = histogram
    features = np.stack([grid, np.ones_like(grid)])
    ridge = np.diag([0.1, 0.01])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _logistic(coefs @ features)
        gradient = features @ (toxic - (toxic + ordinary) * probs) - ridge @ coefs
        step = np.linalg.solve(
            features * (toxic + ordinary) * probs * (1 - probs) @ features.T + ridge,
            gradient,
        )
        coefs += step / max(1, np.abs(step).max())
    return replace(model, slope=coefs[0], intercept=coefs[1])


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `text` and `toxic` on `doc_id`. Null labels and IDs are dropped, and conflicting labels resolve to toxic."""
    join_key = F.col("doc_id").cast("bigint").alias("key")
    deduped_labels = (
        labels.select(join_key, "toxic")
        .dropna()
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
    )
    deduped_labels = materialize(deduped_labels, "labels")
    texts = bloom_join(docs.select(join_key, "text"), deduped_labels).withColumnRenamed(
        "key", "doc_id"
    )
    if keys_fit_broadcast(deduped_labels):
        return texts
    # Training scans the texts three times, so materialize the join to avoid repeating its shuffle.
    with overridden(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(texts, "labelled_texts")


def train_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Train a model on `text` and `toxic` (0 or 1), using every row with a non-null label.

    The model stores all discriminative or common words and the counts of their observed bigrams. With only
    one class, every text scores close to that class's label. With no labelled rows, every text scores 0.
    """
    labelled = labelled.select(
        "text", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    labelled = labelled.dropna(subset="toxic")
    vocabulary = _choose_vocabulary(labelled)
    bigrams = _count_bigrams(labelled, vocabulary)
    model = ToxicityModel(vocabulary, bigrams, _LogRatios.of(bigrams))
    return model if bigrams.table.isEmpty() else _calibrate(model, labelled)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `score` (the probability that the full `text` is toxic) and `predicted` (1 if `score >= threshold`, else 0).

    Null texts and texts without words score like typical ordinary text. Preserves all rows.
    """
    keyed = docs.withColumn(_TEXT_KEY, _text_hash()).drop("score", "predicted")
    # Materializing the scores lets Spark split skewed join partitions caused by heavily duplicated texts.
    scores = materialize(model.scores(docs), "toxicity_scores")
    scored = keyed.join(broadcast_if_small(scores), _TEXT_KEY, "left").drop(_TEXT_KEY)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    toxic_hashes = materialize(
        model.scores(docs).where(F.col("score") >= threshold).select(_TEXT_KEY),
        "toxic_texts",
    )
    return without(docs, _text_hash(), toxic_hashes)
