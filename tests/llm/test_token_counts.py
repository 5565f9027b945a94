import os
import pickle
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from dimloom.llm import plans
from dimloom.llm.token_counts import TokenCounter, with_token_counts
from dimloom.llm.words import utf8_bytes
from tests.llm.support import make_documents, edge_case_rows, with_conflicting_columns

PIECES = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000\u0301\u200b",
    "'s",
    "'LL",
    *"İeé",
    "ΑΣ",
    "12",
]
PIECES += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "the",
    "Hello",
    "!?",
    "😀",
    "上海",
    "À",
    "  ",
    "\x00",
]


@cache
def counter_of(name):
    return TokenCounter.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library_count(counter, text):
    return len(counter.tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=200)
def test_counts_match_tokenizers_library(name, texts):
    counter = counter_of(name)
    assert counter.count(utf8_bytes(pa.array(texts))).tolist() == [
        library_count(counter, text) for text in texts
    ]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    counter = TokenCounter.from_file(f"{tmp_path}/tokenizer.json")
    assert counter.whole_tokens == set(vocabulary) - {"abc"}
    assert counter.count(utf8_bytes(pa.array(["abc ab"]))).tolist() == [3]


def test_paragraphs_without_spaces_are_counted_but_not_cached():
    counter = counter_of("word_bpe_49k.json")
    texts = ["上海" * length for length in range(100, 120)]
    size_before = len(pickle.dumps(counter))
    assert counter.count(utf8_bytes(pa.array(texts))).tolist() == [
        library_count(counter, text) for text in texts
    ]
    assert len(pickle.dumps(counter)) == size_before


def test_edge_case_rows(spark):
    counter = counter_of("word_bpe_49k.json")
    rows = with_token_counts(
        with_conflicting_columns(make_documents(spark, edge_case_rows())), counter
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            library_count(counter, row.text),
        )
    assert with_token_counts(make_documents(spark, []), counter).collect() == []


def test_report_matches_tokenizers_library_on_corpus(spark, corpus_dir):
    counter = counter_of("word_bpe_49k.json")
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: library_count(counter, doc["text"]) for doc in docs}
    rows = plans.document_token_counts(spark, corpus_dir).collect()
    assert {row.doc_id: (row.n_tokens, row.over_limit) for row in rows} == {
        k: (n, n > 2048) for k, n in expected.items()
    }
