"""Text encoders. Each is a lightweight, picklable object whose model is loaded once per worker."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tickerloom.functions.vectors import l2_normalize

# Embedding dimension of each known pretrained model.
PRETRAINED_DIMS = {
    "sentence-transformers/all-MiniLM-L6-v2": 384,
    "sentence-transformers/all-MiniLM-L12-v2": 384,
    "sentence-transformers/all-mpnet-base-v2": 768,
    "sentence-transformers/paraphrase-multilingual-mpnet-base-v2": 768,
    "BAAI/bge-small-en-v1.5": 384,
    "BAAI/bge-base-en-v1.5": 768,
    "BAAI/bge-large-en-v1.5": 1024,
    "text-embedding-3-small": 1536,
    "text-embedding-3-large": 3072,
}

# Embedding dimension of each model whose token embeddings are stored in a table.
WORDPIECE_DIMS = {"pieces-384": 384, "pieces-768": 768}

HASHING_DIMS = {f"hashed-words-{dim}": dim for dim in PRETRAINED_DIMS.values()}

DEFAULT_ENCODER = "hashed-words-384"

_WORD_PATTERN = re.compile(r"[^\W_]+")
_BUCKETS_PER_WORD = 3


class Encoder(Protocol):
    """Encodes texts as embeddings, each of which depends only on its own text."""

    name: str
    width: int

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of finite values with shape ``(len(texts), width)``."""


def get_embedding_dim(name: str) -> int:
    """Return the named encoder's embedding dimension, or raise ``ValueError`` if it is unknown."""
    dims = HASHING_DIMS | WORDPIECE_DIMS | PRETRAINED_DIMS
    if name not in dims:
        raise ValueError(f"Unknown encoder {name!r}; choose one of: {', '.join(dims)}")
    return dims[name]


def get_encoder(
    name: str = DEFAULT_ENCODER, model_folder: str | None = None
) -> Encoder:
    """Return the named encoder. Pretrained encoders require ``model_folder``."""
    dim = get_embedding_dim(name)
    if name in HASHING_DIMS:
        return HashingEncoder(name, dim)
    if name in WORDPIECE_DIMS:
        raise ValueError(
            f"The encoder {name!r} is loaded from a table of sentence models"
        )
    if not model_folder:
        raise ValueError(
            f"The encoder {name!r} needs a folder with model.onnx and tokenizer.json"
        )
    return PretrainedEncoder(name, dim, model_folder, pools_first_token="/bge-" in name)


@dataclass(frozen=True)
class HashingEncoder:
    """Encoder based on signed feature hashing (Weinberger et al., 2009). Requires no model files.

    Similarity is lexical, not semantic. Each word is hashed into several buckets, so one collision
    does not make two words identical, and is weighted by the square root of its term frequency.
    """

    name: str
    width: int

    def encode(self, texts: pa.Array) -> np.ndarray:
        # Tokenize and dictionary-encode in Arrow, so Python processes each distinct token only once.
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        if not len(tokens):
            return np.zeros((len(texts), self.width))
        vocabulary_size = len(tokens.dictionary)
        pair_keys = pc.list_parent_indices(token_lists).to_numpy() * vocabulary_size
        pair_keys, counts = np.unique(
            pair_keys + tokens.indices.to_numpy(), return_counts=True
        )
        text_indices, token_ids = np.divmod(pair_keys, vocabulary_size)

        vocabulary_hashes = [
            _hash_token(token) for token in tokens.dictionary.to_pylist()
        ]
        hashes = pa.array(vocabulary_hashes, pa.large_list(pa.int32())).take(token_ids)
        pair_indices = pc.list_parent_indices(hashes).to_numpy()
        hash_values = hashes.flatten().to_numpy()
        # Integer weights sum exactly in any order, so the result is independent of the rest of the batch.
        weights = np.rint(1000 * np.sqrt(counts))
        sums = np.bincount(
            text_indices[pair_indices] * self.width + hash_values % self.width,
            np.copysign(weights[pair_indices], hash_values),
            minlength=len(texts) * self.width,
        )
        return l2_normalize(sums.reshape(len(texts), self.width))


@lru_cache(maxsize=1 << 16)
def _hash_token(token: str) -> list[int]:
    """Hash each word in a token. A punctuation-only token counts as a word, so it also gets a vector."""
    words = _WORD_PATTERN.findall(token.lower()) or token.split()
    digests = (
        hashlib.blake2b(word.encode(), digest_size=4 * _BUCKETS_PER_WORD)
        for word in words
    )
    return np.frombuffer(
        b"".join(digest.digest() for digest in digests), "<i4"
    ).tolist()


@dataclass(frozen=True)
class WordPieceEncoder:
    """Encoder that embeds a text as the L2-normalized sum of its pretrained WordPiece embeddings.

    Words are lowercased alphanumeric runs. Each is tokenized by greedy longest match from the left,
    and is skipped if that fails. A text with no tokens yields a zero vector.

    Attributes:
        weights: The token-to-row mapping and the embedding matrix. ``##`` marks a continuation token.
    """

    name: str
    width: int
    weights: Broadcast[tuple[dict[str, int], np.ndarray]]

    def encode(self, texts: pa.Array) -> np.ndarray:
        vocabulary, embeddings = self.weights.value
        tokenize = cache(partial(_tokenize_word, vocabulary, max(map(len, vocabulary))))
        sums = np.zeros((len(texts), self.width))
        for i, text in enumerate(texts.to_pylist()):
            token_ids = np.fromiter(
                chain.from_iterable(map(tokenize, _WORD_PATTERN.findall(text.lower()))),
                np.int64,
            )
            unique_ids, counts = np.unique(token_ids, return_counts=True)
            sums[i] = (embeddings[unique_ids] * counts[:, None]).sum(axis=0)
        return l2_normalize(sums)


def _tokenize_word(rows: dict[str, int], longest: int, word: str) -> list[int]:
    token_ids, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        candidate_ends = range(min(len(word), start + longest), start, -1)
        end = next(
            (end for end in candidate_ends if prefix + word[start:end] in rows), None
        )
        if end is None:
            return []
        token_ids.append(rows[prefix + word[start:end]])
        start = end
    return token_ids


@dataclass(frozen=True)
class PretrainedEncoder:
    """Encoder backed by an ONNX sentence embedding model. Requires ``onnxruntime`` and ``tokenizers``.

    Texts longer than ``window_tokens`` are not truncated: every window is encoded, and the window
    embeddings are averaged, weighted by token count.

    Attributes:
        model_folder: Contains ``model.onnx`` and ``tokenizer.json``; must be readable by every executor.
        pools_first_token: Whether to use first-token (CLS) pooling instead of mean pooling.
    """

    name: str
    width: int
    model_folder: str
    pools_first_token: bool = False
    window_tokens: int = 256
    windows_per_call: int = 32

    def encode(self, texts: pa.Array) -> np.ndarray:
        tokenizer, model = _load_model(self.model_folder, self.window_tokens)
        windows = [
            (text_index, window)
            for text_index, encoding in enumerate(
                map(tokenizer.encode, texts.to_pylist())
            )
            for window in (encoding, *encoding.overflowing)
            if len(window)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda entry: len(entry[1]))
        sums = np.zeros((len(texts), self.width))
        for start in range(0, len(windows), self.windows_per_call):
            text_indices, encodings = zip(
                *windows[start : start + self.windows_per_call], strict=True
            )
            np.add.at(
                sums, list(text_indices), self._weighted_vectors(model, encodings)
            )
        return l2_normalize(sums)

    def _weighted_vectors(self, model, encodings: Sequence) -> np.ndarray:
        lengths = np.array([len(encoding) for encoding in encodings])
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate([encoding.ids for encoding in encodings])
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        hidden_states = model.run(
            None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
        )[0]
        if hidden_states.shape[-1] != self.width:
            raise ValueError(
                f"{self.name} must be {self.width} wide, not {hidden_states.shape[-1]}"
            )
        if self.pools_first_token:
            return hidden_states[:, 0] * lengths[:, None]
        return (hidden_states * mask[:, :, None]).sum(axis=1)


@cache
def _load_model(folder: str, window_tokens: int):
    try:
        import onnxruntime
        from tokenizers import Tokenizer
    except ImportError as error:
        raise RuntimeError(
            "Pretrained encoders need onnxruntime and tokenizers"
        ) from error

    tokenizer = Tokenizer.from_file(str(Path(folder, "tokenizer.json")))
    tokenizer.no_padding()
    tokenizer.enable_truncation(window_tokens)
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    return tokenizer, onnxruntime.InferenceSession(
        str(Path(folder, "model.onnx")), options
    )
