"""Exact BPE token counting that skips the merges for known single-token strings.

Before any document is read, the merges are applied once to every vocabulary string. Strings that encode to
a single token are stored as whole tokens, so a matching pre-token is counted with a set lookup. Vocabulary
membership alone is not sufficient, because the merge order may never produce that entry.
"""

import json
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dimloom.llm.arrays import Ragged
from dimloom.llm.batches import annotate
from dimloom.llm.words import SPACE, utf8_bytes

_MAX_CACHED_WORDS = 500_000
# In scripts without spaces, a word can be a whole paragraph. Caching those wastes memory, as they rarely repeat.
_MAX_CACHED_WORD_LENGTH = 64
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_SPACING_PROBE = "One two,\nthree's  4 56\n\n(seven) \n é\tend. "


def _pretokenize(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline that follows a visible character. Return the words and per-text offsets."""
    data = texts.values
    separators = np.flatnonzero((data[2:] == SPACE) | (data[2:] == ord("\n"))) + 2
    follows_visible = (data[separators - 1] > SPACE) & (
        (data[separators - 1] < 128) | ~_IS_UNICODE_SPACE_BYTE[data[separators - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[follows_visible]] = is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, texts.offsets)


@dataclass
class TokenCounter:
    """BPE token counter with precomputed whole tokens and a bounded per-task cache of short words."""

    tokenizer: Tokenizer
    whole_tokens: frozenset[str]
    special_strings: re.Pattern
    _known: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a `tokenizer.json` with a BPE model whose pre-tokenizer splits before whitespace."""
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or model["dropout"] or not spec["pre_tokenizer"]:
            raise ValueError(
                f"{path} must hold a BPE model without dropout, and a pre-tokenizer"
            )
        for token in added_tokens:
            flags = (token[flag] for flag in ("single_word", "lstrip", "rstrip"))
            if (
                any(flags)
                or (token["normalized"] and spec["normalizer"])
                or re.search(r"\s", token["content"])
            ):
                raise ValueError(
                    f"the added token {token['content']!r} depends on its surroundings"
                )
        vocab_strings = {
            entry.removesuffix(model["end_of_word_suffix"] or "")
            for entry in model["vocab"]
        }
        whole_tokens = frozenset(
            string
            for string in vocab_strings
            if len(tokenizer.model.tokenize(string)) == 1
        )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        counter = cls(
            tokenizer,
            whole_tokens,
            re.compile("|".join(map(re.escape, longest_first)) or "(?!)"),
        )
        words = _pretokenize(utf8_bytes(pa.array([_SPACING_PROBE])))[0].to_pylist()
        if [
            pre_token for word in words for pre_token in counter._pre_tokens(word)
        ] != counter._pre_tokens(_SPACING_PROBE):
            raise ValueError(
                f"the pre-tokens of {path} reach from a word into the white space after it"
            )
        return counter

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the token count of each UTF-8 text."""
        words, offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        get_cached = self._known.get
        counts = np.array(
            [
                get_cached(word) or self._count_word(word)
                for word in encoded.dictionary.to_numpy(False)
            ],
            int,
        )
        tokens_per_word = Ragged(counts[encoded.indices.to_numpy()], offsets)
        return tokens_per_word.sums(tokens_per_word.values)

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    def _count_word(self, word: str) -> int:
        segments = self.special_strings.split(word)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token in self._pre_tokens(segment):
                n_tokens += (
                    1
                    if pre_token in self.whole_tokens
                    else len(self.tokenizer.model.tokenize(pre_token))
                )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = n_tokens
        return n_tokens


def with_token_counts(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full `text`. Token counts match the tokenizer exactly.

    No BOS/EOS tokens, truncation or padding are applied. A special token inside a text counts as
    one token. Null and empty texts count as 0. Preserves all rows and does not shuffle.
    """

    def count_batch(texts: pa.Array) -> list:
        data = utf8_bytes(texts)
        return [data.sizes, counter.count(data)]

    return annotate(docs, count_batch, "n_bytes bigint, n_tokens bigint")
