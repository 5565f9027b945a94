from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from dimloom.llm import bm25, plans
from dimloom.llm.arrays import Ragged, sizes_to_offsets
from dimloom.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    split_last_sentence,
    with_leaks,
)
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.45, 1.0])
def test_block_max_wand_matches_brute_force(threshold):
    random = np.random.default_rng(1)
    weights = (
        random.random((70, 60)) * (random.random((70, 60)) < 0.12)
        + np.eye(70, 60)
        + np.eye(70, 60, -60)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    entries, terms = np.nonzero(weights)
    index = bm25.BlockMaxIndex.of(
        entries, terms.astype(np.uint64), weights[entries, terms], threshold
    )
    queries = [
        random.integers(0, 70, size, np.uint64)
        for size in random.integers(0, 120, 1500)
    ]
    scores = np.array([weights @ np.isin(np.arange(60), query) for query in queries])
    hits = list(
        index.search(
            Ragged(np.concatenate(queries), sizes_to_offsets(list(map(len, queries))))
        )
    )
    assert (
        sorted(hit[:2] for hit in hits)
        == list(zip(*np.nonzero(scores >= threshold - 1e-9), strict=True))
        != []
    )
    assert np.allclose(
        [score for *_, score in hits],
        [scores[query, entry] for query, entry, _ in hits],
    )


def test_term_in_every_entry_has_no_postings_but_contributes_to_score():
    entries = np.tile(np.arange(100), 2)
    terms = np.append(np.full(100, 500), np.arange(100)).astype(np.uint64)
    index = bm25.BlockMaxIndex.of(
        entries, terms, np.repeat([0.3, 0.7], 100), threshold=0.9
    )
    assert len(index.runs[index.terms.get_loc(500)]) == 0
    queries = Ragged(
        np.array([500, 7, 500, 7], np.uint64), sizes_to_offsets([1, 1, 0, 2])
    )
    assert list(index.search(queries)) == [(3, 7, pytest.approx(1))]


def test_impacts_are_normalized_bm25_weights(spark):
    entries = make_df(
        spark, "entry bigint, terms array<string>", [(1, ["a", "a", "b"]), (2, ["b"])]
    )
    a = log(2) * 2 * 2.2 / (2 + 1.2 * 1.375)
    b = log(1.2) * 2.2 / (1 + 1.2 * 1.375)
    actual = {
        (entry, term): impact for entry, term, impact in bm25.impacts(entries).collect()
    }
    assert actual == pytest.approx(
        {(1, "a"): a / (a + b), (1, "b"): b / (a + b), (2, "b"): 1}
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 400])
def test_detects_injected_items_without_false_positives(spark, shard_words):
    random = Random(1)
    lengths = [(30, 8), (20, 40), (250, 10), (3, 0), *[(25, 5)] * 10]
    # Synthetic benchmark items.
    items = [
        (n, prose(random, question_len), prose(random, answer_len) or None)
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    injected = {
        1: item_texts[0].upper().replace(" ", ",\n"),
        2: items[1][1],
        3: f"{item_texts[2]} {prose(random, 70)} {item_texts[0]}",
        4: item_texts[3],
        5: " ".join(
            "changed" if i == 12 else word
            for i, word in enumerate(item_texts[4].split())
        ),
        6: " ".join(sorted(item_texts[5].split())),
        7: " ".join(item_texts[6].split()[:7]),
    }
    rows = [
        (doc_id, f"{prose(random, 50 * doc_id)} {text} {prose(random, 90)}")
        for doc_id, text in injected.items()
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*rows, (None, item_texts[7]), (None, item_texts[7]), *edge_case_rows()],
        )
    )
    items_df = with_conflicting_columns(
        make_df(
            spark, ITEMS_SCHEMA, [*items, items[0], (50, None, None), (None, "?", "")]
        )
    )
    index = BenchmarkIndex(items_df, shard_words=shard_words)
    results = with_leaks(docs, index).collect()
    leaks = Counter(
        (row.doc_id, leak.item_id, *leak[2:]) for row in results for leak in row.leaks
    )
    expected = [
        (1, 0, 1, 1),
        (2, 1, 1, 0),
        (3, 0, 1, 1),
        (3, 2, 1, 1),
        (4, 3, 1, None),
        (5, 4, 0.96, 1),
    ]
    assert leaks == Counter([*expected, (None, 7, 1, 1), (None, 7, 1, 1)]) and len(
        results
    ) == 9 + len(edge_case_rows())
    clean_df = drop_contaminated(docs, index)
    assert clean_df.columns == docs.columns and clean_df.count() == 2 + len(
        edge_case_rows()
    )
    assert index.shard_count == (1 if shard_words > 400 else 2)


def test_detects_long_excerpt_at_any_offset_in_long_item(spark):
    random = Random(4)
    # Synthetic benchmark item.
    question_words = prose(random, 295).split()
    index = BenchmarkIndex(
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(question_words), prose(random, 5))])
    )
    altered = [
        "changed" if i % 20 == 0 else word
        for i, word in enumerate(question_words[80:220])
    ]
    leaked = [
        question_words[80:220],
        altered,
        *(question_words[i : i + 50] for i in range(246)),
    ]
    excerpts = enumerate(
        [question_words[64:113], question_words[:35] + question_words[192:227], *leaked]
    )
    rows = [
        (
            doc_id,
            " ".join([prose(random, doc_id, "bb"), *excerpt, prose(random, 90, "bb")]),
        )
        for doc_id, excerpt in excerpts
    ]
    docs = make_documents(spark, rows)
    assert {
        row.doc_id for row in with_leaks(docs, index).collect() if not row.leaks
    } == {0, 1}
    assert {row.doc_id for row in drop_contaminated(docs, index).collect()} == {0, 1}


def test_last_sentence_becomes_answer(spark):
    items_df = make_df(
        spark,
        "item_id bigint, text string",
        [(1, "One. Is 2.5 two? No."), (2, "Just this."), (3, None)],
    )
    expected = [
        (1, "One. Is 2.5 two?", " No."),
        (2, "Just this.", None),
        (3, None, None),
    ]
    assert to_multiset(split_last_sentence(items_df)) == Counter(expected)


def test_empty_tables(spark):
    index = BenchmarkIndex(make_df(spark, ITEMS_SCHEMA, []))
    assert with_leaks(make_documents(spark, [(1, "text")]), index).first().leaks == []
    assert drop_contaminated(make_documents(spark, []), index).collect() == []


def test_report_detects_all_verbatim_items_in_corpus(spark, corpus_dir):
    docs, items = (
        pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    actual = {
        row.doc_id
        for row in plans.benchmark_leaks(spark, corpus_dir).collect()
        if row.contaminated
    }
    assert (
        expected
        and expected <= actual
        and len(actual - expected) <= len(expected) // 10
    )
