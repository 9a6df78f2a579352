"""Tokenizer fast path for *plain* words, which contain only Latin, Greek or Cyrillic letters.

For these words, many tokenizers only normalize each character and split off trailing punctuation before
calling the model. That preprocessing costs more than the model itself, but is cheap when done in bulk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerloom.llm.arrays import RaggedArray
from tickerloom.llm.minimizers import as_ragged_bytes

# Letters up to the end of the Cyrillic block take one or two UTF-8 bytes and never compose with the next letter.
# The dotted capital I is excluded because it lowercases to a letter plus a combining mark.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x500)]))
).replace("İ", "")
_PUNCTUATION = ".,;:!?"

_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_LETTER_CODES = [int.from_bytes(letter.encode()) for letter in _LETTERS]
_BYTE_PAIRS = np.arange(1 << 16)
_ENDS_IN_LETTER = np.isin(_BYTE_PAIRS, _LETTER_CODES) | np.isin(
    _BYTE_PAIRS & 0xFF, _LETTER_CODES
)


class PlainWordEncoder:
    """Encodes plain words by calling the tokenizer's model directly, with precomputed per-letter normalization."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}

    def encode(self, words: Sequence[str]) -> RaggedArray:
        tokenize = self._tokenizer.model.tokenize
        rows = [tokenize(word.translate(self._spellings)) for word in words]
        ids = np.array([token.id for row in rows for token in row], np.uint32)
        return RaggedArray.of_lengths(ids, np.fromiter(map(len, rows), np.int64))

    def is_exact(self) -> bool:
        """Check that the fast path matches the full tokenizer on every letter, punctuation mark and added token."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        samples = [f"x{letter}{letter} {letter}x{letter}," for letter in _LETTERS]
        samples += [
            f"Word{mark} it's{mark}{mark}) x{mark}1 a{mark}B" for mark in _PUNCTUATION
        ]
        text = " ".join([*samples, *(f"{token} x{token}x" for token in added_tokens)])
        words = lowercase_ascii_words(
            pc.ascii_split_whitespace(separate_punctuation(pa.array([text]))).flatten()
        )
        rows = [
            self.encode([word]).values.tolist() if is_plain else self._whole(word)
            for word, is_plain in zip(words.to_pylist(), is_plain_word(words))
        ]
        return [token_id for row in rows for token_id in row] == self._whole(text)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )


def is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


def separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each punctuation mark that follows a letter, reducing the number of distinct words."""
    content = as_ragged_bytes(texts.fill_null(""))
    positions = np.flatnonzero(_IS_PUNCTUATION[content.values[2:]]) + 2
    positions = positions[
        _ENDS_IN_LETTER[
            content.values[positions - 2].astype(np.int64) << 8
            | content.values[positions - 1]
        ]
    ]
    offsets = content.offsets + np.searchsorted(positions, content.offsets)
    spaced_bytes = np.insert(content.values, positions, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced_bytes)
    )


def lowercase_ascii_words(words: pa.Array) -> pa.Array:
    """Lowercase words that contain only ASCII letters, leaving other words unchanged."""
    return pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
