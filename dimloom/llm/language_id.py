"""Language identification using error-correcting output codes.

Each language is assigned a codeword (Dietterich and Bakiri, 1995). For each bit, a naive Bayes classifier over
hashed byte n-grams separates the languages coded +1 from those coded -1. Loss-weighted decoding
(Escalera, Pujol and Radeva, 2008) then selects the nearest codeword, weighting each classifier by its
accuracy on that language.

Training runs two aggregations over all labelled documents. Their output size is bounded by the number of
languages times the number of buckets.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import GOLDEN_GAMMA, Ragged
from dimloom.llm.batches import annotate, filter_by_text, aggregate_count_array
from dimloom.llm.words import SPACE, byte_windows, normalised_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (3, 5)
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
# Additive smoothing: the probability mass spread uniformly over the buckets for each binary class.
_SMOOTHING = 0.05
# Shrinkage for short texts: a text with this many n-grams has its margins halved.
_SHORT_TEXT_NGRAMS = 10
_SHARPNESS = 8.0
_MAX_EXHAUSTIVE_LANGUAGES = 5


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, using an exhaustive code for few languages, else a Hadamard code."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    code = np.ones((1, 1))
    while len(code) < num_languages:
        code = np.block([[code, code], [code, -code]])
    return code[:num_languages, 1:]


def _ngram_buckets(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the hash buckets of each text's byte n-grams, one array per n-gram order."""
    text_bytes = normalised_bytes(texts)
    is_non_space = text_bytes.values != SPACE
    text_bytes = text_bytes.where(is_non_space | np.roll(is_non_space, 1))
    windows = byte_windows(text_bytes.values)
    for order in _NGRAM_ORDERS:
        starts = Ragged.ranges(
            text_bytes.offsets[:-1], np.maximum(text_bytes.sizes - order + 1, 0)
        )
        hashes = (windows[starts.values] & np.uint64(256**order - 1)) * GOLDEN_GAMMA
        yield Ragged(
            (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64), starts.offsets
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language identification model.

    Attributes:
        languages: the sorted training labels.
        code: codewords, shape (languages, bits).
        weights: classifier weights, shape (bits, buckets), scaled so that a typical text's mean is about +1 or -1.
        trust: per-language accuracy of each classifier, shape (languages, bits), with rows normalised to sum to 1.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the margin of every binary classifier, with shape (texts, bits)."""
        totals = np.zeros((len(texts), len(self.weights)))
        ngram_counts = np.zeros(len(texts))
        for buckets in _ngram_buckets(texts):
            ngram_counts += buckets.sizes
            for bit, weights in enumerate(self.weights):
                totals[:, bit] += buckets.sums(weights.take(buckets.values))
        return totals / (ngram_counts + _SHORT_TEXT_NGRAMS)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return (texts, languages) scores: a softmax over the negated, accuracy-weighted exponential losses."""
        positive_weights = self.trust * (self.code > 0)
        negative_weights = self.trust * (self.code < 0)
        clipped_margins = margins.clip(-20, 20)
        losses = (
            np.exp(-clipped_margins) @ positive_weights.T
            + np.exp(clipped_margins) @ negative_weights.T
        )
        scores = np.exp(
            -_SHARPNESS * (losses - losses.min(axis=1, keepdims=True)).round(9)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def _count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for chunk in chunks:
        labels = chunk["language"].to_numpy()
        for language in np.unique(labels):
            for buckets in _ngram_buckets(chunk["text"].filter(labels == language)):
                counts[language] += np.bincount(buckets.values, minlength=_NUM_BUCKETS)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield [
            language * _NUM_BUCKETS + nonzero_buckets,
            bucket_counts[nonzero_buckets],
        ]


def _fit_bit_classifier(profiles: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return per-bucket log-likelihood ratios, shifted and scaled so that the class means are +1 and -1."""
    positive_probs = profiles[signs > 0].mean(axis=0)
    negative_probs = profiles[signs < 0].mean(axis=0)
    smoothing = _SMOOTHING / _NUM_BUCKETS
    log_ratios = np.log((positive_probs + smoothing) / (negative_probs + smoothing))
    positive_mean = positive_probs @ log_ratios
    negative_mean = negative_probs @ log_ratios
    # N-grams unseen in training get zero weight because they are evidence for neither class.
    return np.where(
        positive_probs + negative_probs > 0,
        (2 * log_ratios - positive_mean - negative_mean)
        / max(positive_mean - negative_mean, 1e-6),
        0,
    )


def _estimate_reliability(
    model: LanguageIdModel, labelled_docs: DataFrame
) -> np.ndarray:
    def count_correct(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        correct_counts = np.zeros(model.code.shape, np.int64)
        for chunk in chunks:
            labels = chunk["language"].to_numpy()
            np.add.at(
                correct_counts,
                labels,
                model.margins(chunk["text"]) * model.code[labels] > 0,
            )
        yield [np.arange(correct_counts.size), correct_counts.ravel()]

    correct_counts = (
        aggregate_count_array(
            labelled_docs, count_correct, model.code.shape, "language"
        )
        + 1
    )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def train_language_id_model(docs: DataFrame) -> LanguageIdModel:
    """Train on all rows with a non-null `lang` and at least one letter in `text`, without deduplicating.

    Raises `ValueError` if there are more than `MAX_LANGUAGES` labels, which caps the model size at 64 MB.
    """
    labelled_docs = (
        docs.select("text", F.col("lang").cast("string"))
        .dropna()
        .where(F.col("text").rlike(r"\p{L}"))
    )
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageIdModel(
            tuple(languages), code, np.zeros((0, _NUM_BUCKETS)), code
        )
    labelled_docs = labelled_docs.withColumn(
        "language", F.array_position(F.lit(languages), F.col("lang")) - 1
    )
    profiles = aggregate_count_array(
        labelled_docs, _count_ngrams, (len(languages), _NUM_BUCKETS), "language"
    )
    profiles /= np.maximum(profiles.sum(axis=1, keepdims=True), 1)
    weights = np.array(
        [_fit_bit_classifier(profiles, signs) for signs in code.T], np.float32
    )
    model = LanguageIdModel(
        tuple(languages), code, weights, np.full(code.shape, 1 / len(weights))
    )
    return replace(model, trust=_estimate_reliability(model, labelled_docs))


def _predict_languages(
    model: LanguageIdModel, texts: pa.Array, min_lead: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not model.languages:
        return (
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.ones(len(texts), bool),
        )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
    scores = model.decode(model.margins(texts))
    second_score, top_score = np.sort(np.pad(scores, ((0, 0), (1, 0))))[:, -2:].T
    predictions = np.where(
        has_letter,
        np.array(model.languages, object)[scores.argmax(axis=1)],
        UNDETERMINED,
    )
    return (
        predictions,
        top_score * has_letter,
        ~has_letter | (top_score - second_score < min_lead),
    )


def with_language(
    docs: DataFrame, model: LanguageIdModel, min_lead: float = 0.3
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns, computed solely from the full `text`.

    A text is ambiguous if its top two scores differ by less than `min_lead`, e.g. for an even mix of languages or
    an unknown script. Ties resolve to the first label. Null texts and texts without letters are labelled `und`,
    scored 0 and marked ambiguous, as are all texts if the model has no languages. No rows are dropped.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return annotate(
        docs, lambda texts: _predict_languages(model, texts, min_lead), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: Collection[str] | None = None,
    min_lead: float = 0.3,
) -> DataFrame:
    """Return the unmodified rows that `with_language` finds unambiguous, restricted to `languages` if given."""
    allowed_languages = list(model.languages if languages is None else languages)

    def is_allowed(texts: pa.Array) -> np.ndarray:
        predictions, _, is_ambiguous = _predict_languages(model, texts, min_lead)
        return ~is_ambiguous & np.isin(predictions, allowed_languages)

    return filter_by_text(docs, is_allowed)
