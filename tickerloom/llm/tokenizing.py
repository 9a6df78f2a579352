"""Tokenize text on the executors using a vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerloom.llm.arrays import RaggedArray
from tickerloom.llm.plain_encoding import (
    PlainWordEncoder,
    lowercase_ascii_words,
    is_plain_word,
    separate_punctuation,
)
from tickerloom.llm.words import map_words
from tickerloom.operators.partitioning import MAX_BROADCAST_BYTES
from tickerloom.workers import get_or_create_cached

# Size limit of each worker's cache of words and their token ids. The least frequently used are evicted first.
_REMEMBERED_BYTES = 12 << 20

_TEXTS_PER_CALL = 512
_DIVIDER = "^"
_SPACING_PROBE = " It's  2024:\tcafé,\n\n(naïve)   Words . 42\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A serializable handle to a broadcast tokenizer. Only the driver needs access to the tokenizer file."""

    digest: str
    definition: Broadcast[str]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> Vocabulary:
        content = Path(path).read_bytes()
        if len(content) > MAX_BROADCAST_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer definition")
        return cls(
            hashlib.sha256(content).hexdigest(),
            spark.sparkContext.broadcast(content.decode()),
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Encode texts as 32-bit token ids without truncation or special tokens, appending ``end_id`` if given."""
        token_ids = get_or_create_cached(
            self.digest, lambda: _Encoder(self.definition.value)
        ).encode(texts)
        if end_id is None:
            return token_ids
        return RaggedArray.of_lengths(
            np.insert(token_ids.values, token_ids.offsets[1:], end_id),
            token_ids.lengths + 1,
        )


class _Encoder:
    """Encodes word by word with a cache, provided the tokenizer ignores whitespace between words.

    This produces the same token ids several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int32)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_SPACING_PROBE, *added_tokens])
        self._by_word = np.array_equal(
            self._encode_each([probe]).values, self._encode_each(probe.split()).values
        )
        self._divider = self._encode_each([_DIVIDER]).values
        self._plain = PlainWordEncoder(self._tokenizer)
        self._by_plain_word = self._by_word and self._plain.is_exact()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._by_plain_word:
            return map_words(
                separate_punctuation(texts),
                lambda words: self._encode_words(lowercase_ascii_words(words)),
            )
        if self._by_word:
            return map_words(texts, self._encode_words)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_words(self, unique_words: pa.Array) -> RaggedArray:
        unique_words = unique_words.cast(pa.large_string())
        cache_indices = (
            pc.index_in(unique_words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._by_plain_word & is_plain_word(unique_words.take(misses))
        new_ids = (
            encode(words).to_arrow()
            for encode, indices in (
                (self._plain.encode, misses[is_plain]),
                (self._encode_joined, misses[~is_plain]),
            )
            for words in batched(
                unique_words.take(indices).to_numpy(zero_copy_only=False),
                _TEXTS_PER_CALL,
            )
        )
        token_ids, misses = pa.concat_arrays(
            [self._known_ids, *new_ids]
        ), np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = np.arange(len(self._known_ids), len(token_ids))
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, unique_words.take(misses)]),
            token_ids,
        )
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        self._uses[cache_indices] += 1
        self._forget_rare_words()
        return RaggedArray.of_arrow(token_ids.take(cache_indices))

    def _forget_rare_words(self) -> None:
        while self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            keep_mask = self._uses > self._uses.min()
            self._known_words, self._known_ids = self._known_words.filter(
                keep_mask
            ), self._known_ids.filter(keep_mask)
            self._uses = self._uses[keep_mask]

    def _encode_joined(self, words: Sequence[str]) -> RaggedArray:
        """Encode words as one delimited string and split on the delimiter token.

        This is faster than encoding each word separately.
        """
        token_ids = self._encode_each([f" {_DIVIDER} ".join([*words, ""])]).values
        word_ends = (
            np.flatnonzero(token_ids == self._divider[0])
            if len(self._divider) == 1
            else ()
        )
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return RaggedArray.of_lengths(
            np.delete(token_ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )

    def _encode_each(self, texts: Sequence[str]) -> RaggedArray:
        rows = [
            np.array(encoding.ids, np.uint32)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return RaggedArray.of_rows(rows, np.uint32)
