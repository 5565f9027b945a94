from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from dimloom.llm import plans
from dimloom.llm.arrays import Ragged, mix64
from dimloom.llm.duckdb_sql import UNIGRAM_SCORES_SQL
from dimloom.llm.language_model import score_documents, train_language_model
from dimloom.llm.maxent import SLOTS, WIDTH, Softmaxes
from tests.llm.support import (
    corpus_sql,
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)


def make_sentences(random, count, agreeing=True):
    """Generate three-word sentences in which the last word depends on the first and the middle word is random."""
    subject_ids = [random.randrange(6) for _ in range(count)]
    return " ".join(
        f"s{n} {prose(random, 1)} v{n if agreeing else (n + 1) % 6}"
        for n in subject_ids
    )


@pytest.fixture(scope="module")
def training():
    random = Random(1)
    return [(doc_id, make_sentences(random, 60)) for doc_id in range(200)] + [
        (200, None),
        (201, "echo " * 3000),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    # Keep the frequent-word vocabulary small so that most words are looked up via the join.
    return train_language_model(
        with_conflicting_columns(make_documents(spark, training)),
        max_frequent_words=500,
    )


def test_counts_are_exact_for_frequent_rare_and_unknown_words(spark, training, model):
    counts = Counter(token for _, text in training for token in [*words(text), None])
    smoothed_total = counts.total() + len(counts) + 1
    rows = [*training[:5], *edge_case_rows()]
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    assert 0 < model.rare_counts.count() < len(counts)
    actual = score_documents(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    counts_by_doc = [
        (row[0], [counts[token] for token in [*words(row[1]), None]]) for row in rows
    ]
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            round(sum(log10((c + 1) / smoothed_total) for c in freqs), 3),
        )
        for doc_id, freqs in counts_by_doc
    ]
    assert Counter((*row[:3], round(row.base_score, 3)) for row in actual) == Counter(
        expected
    )
    assert all(-np.inf < row.score < 0 for row in actual)


def test_probabilities_sum_to_one(model):
    history = mix64(np.arange(4))
    history_slots = np.array([SLOTS // 2, 3, SLOTS - 1, 9])
    tokens = Ragged(
        np.tile(np.append(history, np.uint64(0)), SLOTS), np.arange(SLOTS + 1) * 5
    )
    slots = np.column_stack(
        [np.tile(history_slots, (SLOTS, 1)), np.arange(SLOTS)]
    ).ravel()
    assert np.exp(
        model.softmaxes.log_probabilities(tokens, slots)[4::5]
    ).sum() == pytest.approx(1, abs=1e-4)
    assert (
        model.slot_masses.sum()
        == model.train_tokens + model.vocabulary_size + SLOTS // 2
    )


def test_skip_gram_features_learn_non_adjacent_agreement(spark, model):
    docs = make_documents(
        spark,
        [
            (1, make_sentences(Random(2), 100)),
            (2, make_sentences(Random(2), 100, agreeing=False)),
        ],
    )
    grammatical, ungrammatical = (
        score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert (
        grammatical.score > grammatical.base_score + 100
        and grammatical.score > ungrammatical.score + 50
    )


@pytest.mark.parametrize("rival", [1, WIDTH], ids=["in one class", "in two classes"])
@pytest.mark.parametrize(
    "rule", [lambda first, _: first, np.bitwise_xor], ids=["skip bigram", "trigram"]
)
def test_context_words_in_same_slot_predict_different_targets(rule, rival):
    softmaxes = Softmaxes.untrained(
        np.ones((SLOTS, SLOTS)), np.ones(SLOTS, bool), 2**14
    )
    first, second = np.random.default_rng(1).integers(0, 2, (2, 20_000))
    last = rule(first, second)
    tokens = Ragged(
        mix64(np.column_stack([first, second + 2, last + 4]).ravel()),
        np.arange(len(last) + 1) * 3,
    )
    positions = np.full((len(last), 3), SLOTS - 1)
    positions[:, 2] = last * rival
    slots = np.argsort(softmaxes.places)[positions.ravel()]
    softmaxes.learn(tokens, slots)
    assert np.exp(softmaxes.log_probabilities(tokens, slots)[2::3]).min() > 0.9


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []), steps=1)
    row = score_documents(make_documents(spark, [(1, "a b")]), model).first()
    assert row[:4] == (1, 3, 0, 0) and row.score == pytest.approx(
        -3 * log10(SLOTS // 2), abs=1e-3
    )
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_report_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, corpus_dir
):
    actual = (
        plans.language_model_scores(spark, corpus_dir).toPandas().sort_values("doc_id")
    )
    expected = (
        corpus_sql(corpus_dir, UNIGRAM_SCORES_SQL).to_pandas().sort_values("doc_id")
    )
    assert actual[expected.columns].to_numpy(float) == pytest.approx(
        expected.to_numpy(float), rel=1e-9
    )
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.9
