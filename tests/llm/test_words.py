import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dimloom.llm.words import tokenize_alphanumeric, shingles, tokenize_whitespace
from tests.llm.support import shingle_set, words

TEXTS = st.lists(
    st.text("aaaAbB \t\n\x0b\x00\x1c\u00a0éÉ😀", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_token_hashes_map_one_to_one_to_words(texts):
    tokens = tokenize_whitespace(pa.array(["not in the slice", *texts])[1:])
    assert tokens.sizes.tolist() == [len(words(text)) for text in texts]
    pairs = set(
        zip(
            tokens.values.tolist(),
            [word for text in texts for word in words(text)],
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingles_preserve_set_size_and_overlap(texts, size):
    hashed = shingles(tokenize_whitespace(pa.array(texts)), size).distinct()
    unhashed = [shingle_set(t, size) for t in texts]
    for row_index, expected in enumerate(unhashed):
        assert len(hashed[row_index]) == len(expected)
        assert len(set(hashed[row_index]) & set(hashed[0])) == len(
            expected & unhashed[0]
        )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    tokens = tokenize_alphanumeric(
        pa.array(["«Ça», VA—très\u00a0bien 2x!", "ça va très bien 2x"])
    )
    assert tokens[0].tolist() == tokens[1].tolist() and len(tokens[0]) == 5
