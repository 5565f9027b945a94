"""Training corpus pipeline: language and toxicity filtering, deduplication, decontamination and source mixing.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`. The dataset directory `sf_dir` provides
the models' training data and the benchmark items. The four filters return rows of `docs` unchanged, including
any extra columns, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dimloom.llm import plans
from dimloom.llm.decontamination import drop_contaminated
from dimloom.llm.jaccard_join import drop_near_duplicates
from dimloom.llm.language_id import filter_by_language
from dimloom.llm.mixing import Mixture
from dimloom.llm.toxicity import drop_toxic
from dimloom.workspace import save, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a known language."""
    return filter_by_language(docs, plans.fit_language_id_model(spark, sf_dir))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    return drop_toxic(docs, plans.fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate rows. Documents without words are kept."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_test_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, plans.build_benchmark_index(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mixed corpus by shard and slot (see `Mixture.pieces`). Documents without words yield no rows."""
    return Mixture(docs, plans.cycling_weights()).pieces()


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_test_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents and return the mixed corpus.

    Each stage's result is written as Parquet to a new directory named after the stage, under `output` or the
    shared scratch directory by default, and read back as the next stage's input.
    """
    docs = plans.read_table(spark, sf_dir)
    output = output or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
