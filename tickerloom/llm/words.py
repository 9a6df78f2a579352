"""Tokenize batches of text into arrays of 64-bit word and shingle hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickerloom.llm.arrays import RaggedArray, concat_ranges, mix_hashes

_NON_WORD_PATTERN = r"[^\pL\pN\pM]+"
_UNSPACED_SCRIPTS_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


def map_words(
    texts: pa.Array, convert: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Split texts on ASCII whitespace and replace each token with its row in the output of ``convert``.

    Tokens are dictionary-encoded, so ``convert`` only processes each distinct one once. Tokens can be empty.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    converted = convert(encoded.dictionary).to_arrow().take(encoded.indices)
    offsets = converted.offsets.to_numpy()[tokens.offsets.to_numpy()]
    return RaggedArray(converted.values.to_numpy(), offsets.astype(np.int64))


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Hash the tokens delimited by ASCII whitespace, lowercasing only ASCII letters."""

    def hash_tokens(tokens: pa.Array) -> RaggedArray:
        return _hash_words(pc.ascii_lower(tokens), np.arange(len(tokens) + 1))

    return map_words(texts, hash_tokens)


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash each run of letters and digits, ignoring case and surrounding punctuation.

    In Chinese and Japanese, each character counts as a word.
    """
    return map_words(texts, lambda tokens: _hash_words(*_split_alphanumeric(tokens)))


def hash_words_with_stems(texts: pa.Array, stem_lengths: Sequence[int]) -> RaggedArray:
    """Hash words as in ``hash_normalized_words``, adding one hash per stem length after each word.

    A stem is a fixed-length prefix. A word no longer than the stem length is used as its own stem.
    """

    def hash_tokens(tokens: pa.Array) -> RaggedArray:
        words, offsets = _split_alphanumeric(tokens)
        word_hashes = _hash_words(words, offsets)
        word_lengths = pc.utf8_length(words).to_numpy()
        term_hashes = [word_hashes.values]
        for length in stem_lengths:
            stem_hashes = word_hashes.values + np.uint64(length)
            prefixes = pc.utf8_slice_codeunits(
                words.filter(word_lengths > length), 0, length
            )
            stem_hashes[word_lengths[word_lengths > 0] > length] = _hash_words(
                prefixes, offsets[:0]
            ).values
            term_hashes.append(mix_hashes(stem_hashes))
        return RaggedArray(
            np.column_stack(term_hashes).ravel(), len(term_hashes) * word_hashes.offsets
        )

    return map_words(texts, hash_tokens)


def _split_alphanumeric(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    casefolded = pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss")
    spaced = pc.replace_substring_regex(casefolded, _UNSPACED_SCRIPTS_PATTERN, r" \1 ")
    words = pc.split_pattern_regex(spaced, _NON_WORD_PATTERN)
    return words.flatten(), words.offsets.to_numpy()


def _hash_words(words: pa.Array, offsets: np.ndarray) -> RaggedArray:
    """Hash the non-empty words and group them into rows by ``offsets``."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes[is_nonempty]), np.uint64)
    return RaggedArray(hashes, np.concatenate([[0], np.cumsum(is_nonempty)])[offsets])


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive words. Shorter rows yield one shingle; empty rows yield none."""
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    hashes = words.values.copy()
    for step in range(1, width):
        short_row_starts = words.offsets[:-1][(lengths > 0) & (lengths <= step)]
        saved_hashes = hashes[short_row_starts]
        hashes[:-step] = mix_hashes(hashes[:-step]) + words.values[step:]
        hashes[short_row_starts] = saved_hashes
    return RaggedArray.of_lengths(
        hashes[concat_ranges(words.offsets[:-1], counts)], counts
    )
