"""Vectorised tokenization and shingling of text batches into 64-bit hashes, without a Python object per word.

Equal hashes are treated as equal strings. Two distinct strings collide with probability 1 in 2**64.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimloom.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

# Spark SQL regex that matches the same words as `tokenize_whitespace`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]+"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. The input must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian integer."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _translate_bytes(texts: pa.Array, table: bytes) -> Ragged:
    """Append a space to each text and map its bytes through `table`."""
    padded = utf8_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    return Ragged(
        np.frombuffer(padded.values.tobytes().translate(table), np.uint8),
        padded.offsets,
    )


def normalised_bytes(texts: pa.Array) -> Ragged:
    """Lowercase each text, replace everything except letters, digits and marks with spaces, and append a space."""
    return _translate_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        ),
        _PUNCTUATION_TO_SPACE,
    )


@dataclass(frozen=True)
class Words(Ragged):
    """Word hashes for each text, with the byte offset and length of each word."""

    windows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hash each word's prefix of up to `size` bytes (at most 8)."""
        return mix64(
            self.windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def endings(self, size: int) -> np.ndarray:
        """Hash each word's suffix of up to `size` bytes (at most 8)."""
        suffix_lengths = np.minimum(self.lengths, size)
        return mix64(
            self.windows[self.starts + self.lengths - suffix_lengths]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )


def _split_words(texts: Ragged) -> Words:
    boundaries = np.flatnonzero(np.diff(texts.values != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    windows = byte_windows(texts.values)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_block_idx = Ragged.ranges(1, (lengths[long_word_idx] - 1) // 8)
    word_idx = tail_block_idx.spread(long_word_idx)
    byte_offsets = 8 * tail_block_idx.values
    tail_blocks = (
        windows[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_word_idx] += tail_block_idx.sums(
        mix64(tail_blocks ^ mix64(byte_offsets))
    )
    return Words(
        mix64(hashes), np.searchsorted(starts, texts.offsets), windows, starts, lengths
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _split_words(_translate_bytes(texts, _WHITESPACE_TO_SPACE))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, digits and marks."""
    return _split_words(normalised_bytes(texts))


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive words in a single sequence."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count]
    for offset in range(1, size):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix64(combined)


def shingles(words: Ragged, size: int) -> Ragged:
    """Return each text's n-gram hashes in order. Texts under `size` words yield one shingle, or none if they have no words."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    counts = np.maximum(words.sizes - size + 1, words.sizes > 0)
    shingle_starts = Ragged.ranges(
        words.offsets[:-1] + np.arange(len(words)) * (size - 1), counts
    )
    return Ragged(ngrams(padded, size)[shingle_starts.values], shingle_starts.offsets)
