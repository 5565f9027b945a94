"""Reports that run the corpus operators on a dataset directory, each a function of `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `benchmark`
(item_id, text). Reports that train a model flag the documents that were `held_out` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.llm.decontamination import BenchmarkIndex, split_last_sentence, with_leaks
from dimloom.llm.jaccard_join import find_similar_documents
from dimloom.llm.language_id import (
    LanguageIdModel,
    train_language_id_model,
    with_language,
)
from dimloom.llm.language_model import score_documents, train_language_model
from dimloom.llm.licenses import scan_licenses
from dimloom.llm.mixing import Mixture
from dimloom.llm.token_counts import TokenCounter, with_token_counts
from dimloom.llm.toxicity import (
    ToxicityModel,
    join_labels,
    train_toxicity_model,
    with_toxicity,
)

_HELD_OUT_FOLD = 2
_CLASSIFIER_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(_HELD_OUT_FOLD)
        .alias("held_out")
    )


def fit_language_id_model(spark: SparkSession, data_dir: str) -> LanguageIdModel:
    """Train a language identification model on the dataset's training folds."""
    return train_language_id_model(
        read_table(spark, data_dir).where(~_is_held_out(_CLASSIFIER_FOLDS))
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents in the dataset's training folds."""
    labels = read_table(spark, data_dir, "labels").where(
        ~_is_held_out(_CLASSIFIER_FOLDS)
    )
    return train_toxicity_model(join_labels(read_table(spark, data_dir), labels))


def build_benchmark_index(spark: SparkSession, data_dir: str) -> BenchmarkIndex:
    """Build an index of the dataset's benchmark items."""
    return BenchmarkIndex(split_last_sentence(read_table(spark, data_dir, "benchmark")))


def cycling_weights() -> Column:
    """Assign the repeating weights 1, 2, 3, 1, ... to sources sorted by name, with nulls last."""
    return (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses as a comma-separated list, along with the best match."""
    return scan_licenses(read_table(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on the corpus and a unigram baseline."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum BM25 and overlap scores, and benchmark leaks as JSON."""
    docs = with_leaks(
        read_table(spark, data_dir), build_benchmark_index(spark, data_dir)
    )
    metrics = ("bm25", "question_overlap", "answer_overlap")
    return docs.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        *[
            F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in metrics
        ],
        F.to_json("leaks").alias("leaks"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mixture with source weights cycling 1, 2, 3."""
    return Mixture(read_table(spark, data_dir), cycling_weights()).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions."""
    docs = with_language(
        read_table(spark, data_dir), fit_language_id_model(spark, data_dir)
    )
    return docs.select(
        "doc_id", _is_held_out(_CLASSIFIER_FOLDS), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.9, shingle_words: int = 3
) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its number of similarity links."""
    return find_similar_documents(read_table(spark, data_dir), threshold, shingle_words)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag counts over the context limit. The default tokenizer is in TOKENIZER_DIR."""
    counter = TokenCounter.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    docs = with_token_counts(read_table(spark, data_dir), counter)
    return docs.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = with_toxicity(
        read_table(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return docs.select("doc_id", _is_held_out(_CLASSIFIER_FOLDS), "score", "predicted")
