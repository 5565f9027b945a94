from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dimloom.llm import plans
from dimloom.llm.language_id import (
    build_codewords,
    filter_by_language,
    train_language_id_model,
    with_language,
)
from tests.llm.support import (
    LANGUAGES,
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_samples(seed, samples_per_language, num_words):
    random = Random(seed)
    return [
        (doc_id, prose(random, num_words, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * samples_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_id_model(
        with_conflicting_columns(
            make_documents(spark, make_samples(1, 20, 100) + edge_case_rows())
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 5, 6, 40])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = build_codewords(languages)
    assert (
        min((left != right).mean() for left, right in combinations(codewords, 2)) >= 0.5
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = with_language(make_documents(spark, make_samples(2, 15, 8)), model).collect()
    assert all(
        row.lang_pred == row.lang and not row.ambiguous and 0.5 < row.score <= 1
        for row in rows
    )


def test_decoding_corrects_one_inverted_classifier(model):
    weights = model.weights.copy()
    weights[0] *= -1
    corrupted_model = replace(model, weights=weights)
    texts = pa.array([text for _, text, _ in make_samples(3, 1, 60)])
    assert corrupted_model.decode(corrupted_model.margins(texts)).argmax(
        axis=1
    ).tolist() == list(range(len(LANGUAGES)))


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *make_samples(4, 1, 40),
                (10, "上海 北京 广州 深圳 " * 3),
                (11, None),
                (12, "1 2"),
            ],
        )
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 2, 3, 4, 5]
    assert [row.lang for row in filter_by_language(docs, model, ["cc"]).collect()] == [
        "cc"
    ]


def test_margins_halfway_between_two_codewords_tie(model):
    probabilities = model.decode((model.code[[0]] + model.code[[1]]) / 2)[0]
    assert probabilities[:2] == pytest.approx([0.5, 0.5], abs=0.02)


def test_edge_case_rows(spark, model):
    rows = with_language(
        with_conflicting_columns(make_documents(spark, edge_case_rows())), model
    ).collect()
    predictions = {
        row.doc_id: (row.lang_pred, row.score, row.ambiguous) for row in rows
    }
    assert len(rows) == len(edge_case_rows()) and predictions[905][0] == "aa"
    assert {predictions[doc_id] for doc_id in (901, 902, 903, 904)} == {
        ("und", 0, True)
    }


@pytest.mark.parametrize(
    ("training", "wanted"),
    [([], ("und", 0)), ([(1, "x", "aa"), (2, "y", None)], ("aa", 1))],
)
def test_training_with_zero_or_one_language(spark, training, wanted):
    model = train_language_id_model(make_documents(spark, training))
    assert (
        with_language(make_documents(spark, [(1, "text")]), model)
        .select("lang_pred", "score")
        .first()
        == wanted
    )
    assert filter_by_language(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_corpus(spark, corpus_dir):
    predictions_df = plans.document_languages(spark, corpus_dir).where("held_out")
    rows = predictions_df.join(plans.read_table(spark, corpus_dir), "doc_id").collect()
    assert (
        len(rows) > 200 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    )
