from random import Random

import numpy as np
import pytest

from dimloom import workspace
from dimloom.llm import pair_counts, plans
from dimloom.llm.toxicity import (
    drop_toxic,
    kneser_ney,
    join_labels,
    train_toxicity_model,
    with_toxicity,
)
from tests.llm.support import (
    broadcast_keys,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

LABELLED_SCHEMA = "text string, toxic bigint"
# Insults made up for the test.
INSULTS = ["grobnik", "grobniks", "zarf", "Zarf!"]


def rude(random, length):
    return " ".join(
        f"{prose(random, length // 2)} {random.choice(INSULTS)}" for _ in range(2)
    )


@pytest.fixture(scope="module")
def copied():
    return rude(Random(7), 60) + " harmless bystander words"


@pytest.fixture(scope="module")
def model(spark, copied):
    random = Random(1)
    rows = [(prose(random, 80), 0) for _ in range(400)] + [
        (rude(random, 80), 1) for _ in range(50)
    ]
    rows += [(apply_random_edits(random, copied, 1), 1) for _ in range(20)] + [
        (None, 0),
        ("", 0),
        ("zarf", None),
    ]
    return train_toxicity_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows))
    )


def test_classifies_unseen_texts(spark, model):
    random = Random(2)
    texts = [prose(random, size) for size in (3, 40, 300) * 10] + [
        rude(random, size) for size in (4, 40, 120) * 10
    ]
    rows = with_toxicity(make_documents(spark, list(enumerate(texts))), model).collect()
    assert {row.doc_id for row in rows if row.predicted} == set(range(30, 60))


def test_unseen_word_backs_off_to_stem_and_near_duplicates_do_not_bias_model(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, "on an grobnikery he"), (2, "harmless bystander words")]
        )
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2]


def test_learns_repeated_insult_from_three_examples(spark):
    random = Random(3)

    def make_toxic_text():
        return " ".join(f"{prose(random, 12)} zarf" for _ in range(6))

    rows = [(prose(random, 80), 0) for _ in range(30)] + [
        (make_toxic_text(), 1) for _ in range(3)
    ]
    model = train_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    texts = [make_toxic_text() for _ in range(5)] + [
        prose(random, 80) for _ in range(20)
    ]
    filtered_df = drop_toxic(make_documents(spark, list(enumerate(texts))), model)
    assert {row.doc_id for row in filtered_df.collect()} == set(range(5, 25))


def test_learns_thousands_of_distinct_insults(spark):
    random = Random(4)
    # Insults made up for the test. With their stems, they need about 10,000 symbols.
    insults = ["".join(random.choices("bcfgjklmpqvwxz", k=10)) for _ in range(2000)]

    def make_toxic_text(insult):
        return " ".join(f"{prose(random, 4)} {insult}" for _ in range(3))

    rows = [(prose(random, 80), 0) for _ in range(15_000)] + [
        (make_toxic_text(insult), 1) for insult in insults * 8
    ]
    model = train_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    texts = [make_toxic_text(insult) for insult in insults] + [
        prose(random, size) for size in (15, 80) * 25
    ]
    filtered_df = drop_toxic(make_documents(spark, list(enumerate(texts))), model)
    assert {row.doc_id for row in filtered_df.collect()} == set(range(2000, 2050))


def test_collected_rows_scale_with_vocabulary_size_not_bigram_count(spark, monkeypatch):
    random = Random(5)
    collected_sizes = []
    dataframe_cls = type(spark.range(0))
    # Synthetic vocabulary: all 300 words are frequent, and nearly all 90,000 bigrams occur.
    words = [f"w{number}" for number in range(300)]

    def make_text(toxic):
        return " ".join(random.choices(words + ["zarf"] * 15 * toxic, k=400))

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            collected_sizes.append(len(result))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls, name, track_result_size(getattr(dataframe_cls, name))
        )
    model = train_toxicity_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(make_text(toxic), toxic) for toxic in (0, 0, 1) * 250],
        )
    )
    filtered_df = drop_toxic(
        make_documents(
            spark, [(doc_id, make_text(doc_id % 2)) for doc_id in range(20)]
        ),
        model,
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(range(0, 20, 2))
    assert max(collected_sizes) < 20 * len(words)


def test_bucketing_bigrams_does_not_change_scores(spark, monkeypatch):
    random = Random(6)
    rows = [(prose(random, 80), 0) for _ in range(300)] + [
        (rude(random, 80), 1) for _ in range(150)
    ]
    texts = [
        make_text(random, size) for make_text in (prose, rude) for size in (2, 40, 300)
    ] + [None, "", "unseen words"]
    docs = make_documents(
        spark, [*enumerate(texts), *enumerate(texts), (None, texts[4])]
    ).repartition(3)

    def collect_scores(model):
        return [
            row.score
            for row in with_toxicity(docs, model)
            .coalesce(1)
            .sortWithinPartitions("doc_id")
            .collect()
        ]

    single_bucket_model = train_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    num_bigrams = single_bucket_model.bigrams.total(
        lambda first, second, counts: np.array([len(first)]), (1,)
    )[0]
    monkeypatch.setattr(pair_counts, "_BUCKET_PAIRS", int(num_bigrams) // 3)
    multi_bucket_model = train_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert (
        single_bucket_model.bigrams.buckets == 1
        and multi_bucket_model.bigrams.buckets > 3
    )
    expected = collect_scores(single_bucket_model)
    assert len(expected) == 2 * len(texts) + 1 and collect_scores(
        multi_bucket_model
    ) == pytest.approx(expected, rel=1e-9)


def test_kneser_ney_matches_hand_computed_probabilities():
    counts = np.array([[0, 3, 1], [0, 2, 0], [0, 0, 0]], float)
    continuation = (np.array([0, 2, 1]) + np.array([1, 3, 2]) / 6) / 4
    expected = [
        ([0, 2.25, 0.25] + 1.5 * continuation) / 4,
        ([0, 1.25, 0] + 0.75 * continuation) / 2,
        continuation,
    ]
    assert kneser_ney(counts, np.ones((3, 3))) == pytest.approx(np.array(expected))


def test_scoring_handles_edge_case_rows_and_empty_input(spark, model):
    rows = with_toxicity(
        with_conflicting_columns(make_documents(spark, edge_case_rows())), model
    ).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.3 and row.predicted == 0 for row in rows
    )
    assert with_toxicity(make_documents(spark, []), model).collect() == []


def test_join_labels_drops_nulls_and_resolves_conflicts_as_toxic(spark):
    labels = make_df(
        spark,
        "doc_id bigint, toxic bigint",
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)],
    )
    docs = make_documents(spark, [(1, "a"), (2, "b"), (3, None), (None, "d")])
    assert to_multiset(join_labels(docs, labels)) == {(1, "a", 1): 1, (3, None, 0): 1}


def test_join_labels_handles_mismatched_key_types_above_broadcast_threshold(
    spark, as_if_large
):
    labels = spark.range(0, 300, 3).selectExpr("int(id) AS doc_id", "id % 2 AS toxic")
    docs = make_documents(
        spark, [(key, f"text {key}") for key in [*range(200), 3, None]]
    )
    assert to_multiset(join_labels(docs, labels)) == {
        (n, f"text {n}", n % 2): 1 + (n == 3) for n in range(0, 200, 3)
    }


def test_large_label_set_broadcasts_only_bloom_filter_regardless_of_file_size(
    spark, monkeypatch
):
    seen_broadcast_keys = set()
    original_save = workspace.save

    def save_spy(df, path):
        seen_broadcast_keys.update(broadcast_keys(df))
        return original_save(df, path)

    monkeypatch.setattr(workspace, "save", save_spy)
    docs = spark.range(240_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(0, 240_000, 2).selectExpr(
        "id AS doc_id", "int(id % 3 = 0) AS toxic"
    )
    joined_df = join_labels(docs, labels).selectExpr(
        "bigint(text) % 6 AS remainder", "toxic"
    )
    assert to_multiset(joined_df) == {(0, 1): 40_000, (2, 0): 40_000, (4, 0): 40_000}
    assert seen_broadcast_keys == {"block"}


def test_dropping_many_toxic_documents_broadcasts_only_bloom_filter(spark, model):
    # The insults are made up for the test.
    text_expr = "concat(if(id % 10 = 0, 'harmless bystander words ', 'grobnik zarf grobnik '), id) AS text"
    filtered_df = drop_toxic(
        spark.range(120_000).selectExpr("id AS doc_id", text_expr), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(0, 120_000, 10)
    )
    assert broadcast_keys(filtered_df) == {"block"}


@pytest.mark.parametrize(
    ("training", "wanted"), [([], 0), ([("a b", 0)] * 3, 0), ([("a b", 1)] * 3, 1)]
)
def test_training_with_fewer_than_two_classes(spark, training, wanted):
    model = train_toxicity_model(make_df(spark, LABELLED_SCHEMA, training))
    assert with_toxicity(
        make_documents(spark, [(1, "a c")]), model
    ).first().score == pytest.approx(wanted, abs=0.05)


def test_held_out_f1_score_on_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = plans.toxicity_scores(spark, data_dir).where("held_out")
    counts = to_multiset(
        scored_df.join(plans.read_table(spark, data_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert 2 * counts[1, 1] / (2 * counts[1, 1] + counts[0, 1] + counts[1, 0]) > 0.9
