"""Score toxicity by comparing how well two Zstandard dictionaries compress a text.

One dictionary is trained on toxic texts and one on non-toxic texts. Every window of a document is
compressed with both, and is flagged if the toxic dictionary saves at least a calibrated number of
bytes. A logistic regression on the flagged and total window counts gives the document's score.

Toxic texts consist mostly of ordinary words, so dictionaries built from frequency alone differ more
by chance than by toxicity. Two steps remove that noise:

- Before compression, each word and its stems are replaced with 8-byte hashes. Only whole words and
  stems can match, and a short insult carries the same weight as a long one.
- Training is contrastive. Each dictionary contains the discriminative terms of its class, followed
  by the terms common to both classes, whose effect therefore cancels out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import RaggedArray, concat_ranges, split_text_batches
from tickerloom.llm.frames import select_doc_texts
from tickerloom.llm.words import shingles, hash_words_with_stems
from tickerloom.operators.partitioning import (
    broadcast_if_small,
    repartition_small_input,
)
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

REJECTION_THRESHOLD = 0.7
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 4 << 20

WINDOW_WORDS = 8
STEM_LENGTHS = (8, 6, 4)

_MAX_CLASS_TERMS = 8192
_MAX_COMMON_TERMS = 256
# A term is discriminative for a class if it reaches this odds ratio and its G-test gives p < 0.001.
_MIN_ODDS_RATIO = 16.0
_MIN_G_STATISTIC = 10.8

# Zstandard stores a block uncompressed unless it shrinks enough, which would hide a single match.
_COMPRESSIBLE_TAIL = bytes(64)
# Term hashes and windows use about 20 times as much memory as the source text.
_SLICE_BYTES = 1 << 20
_L2_PENALTY = 0.02
_TERMS_PER_SHINGLE = 20
_SHINGLES_PER_SKETCH = 16


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def window_gains(self, texts: pa.Array) -> RaggedArray:
        """Return the bytes saved by the toxic dictionary over the non-toxic one, for each window of each text."""
        terms = hash_words_with_stems(texts, STEM_LENGTHS)
        terms_per_window = WINDOW_WORDS * (1 + len(STEM_LENGTHS))
        counts = -(-terms.lengths // terms_per_window)
        starts = np.repeat(
            terms.offsets[:-1], counts
        ) + terms_per_window * concat_ranges(np.zeros_like(counts), counts)
        term_bytes = terms.values.tobytes()
        byte_offsets = terms.values.itemsize * np.append(starts, len(terms.values))
        windows = [
            term_bytes[start:stop] + _COMPRESSIBLE_TAIL
            for start, stop in pairwise(byte_offsets.tolist())
        ]
        return RaggedArray.of_lengths(
            _compressed_sizes(windows, self.ordinary)
            - _compressed_sizes(windows, self.toxic),
            counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the minimum gain in bytes to flag a window, and logistic regression weights."""

    dictionaries: CompressionDictionaries
    min_gain: int
    weights: tuple[float, float, float]

    def assess(self, texts: pa.Array) -> dict[str, np.ndarray]:
        gains = self.dictionaries.window_gains(texts)
        n_flagged = np.bincount(
            gains.owners[gains.values >= self.min_gain], minlength=len(gains)
        )
        score = _sigmoid(
            _build_features(np.log1p(n_flagged), np.log1p(gains.lengths)) @ self.weights
        )
        return {"score": score, "n_windows": gains.lengths, "toxic_windows": n_flagged}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The dictionaries are trained on a sample of whole texts, limited to ``sample_rows`` and
    ``sample_bytes`` per class. The window threshold and the logistic regression are then fitted on all
    labelled documents. Null labels are ignored, and conflicting labels resolve to toxic. Without
    labels, every text scores 0.5.
    """
    doc_labels = materialize(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(select_doc_texts(docs), "doc_id", "left_semi")
    )
    dictionaries = _train_dictionaries(
        _sample_per_class(select_doc_texts(docs), doc_labels, sample_rows, sample_bytes)
    )
    labelled_docs = repartition_small_input(select_doc_texts(docs)).join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    gains = materialize(
        map_batches(
            labelled_docs,
            partial(_compute_window_gains, dictionaries),
            "toxic int, gains array<int>",
        )
    )
    min_gain = _calibrate_threshold(gains)
    return ToxicityModel(
        dictionaries, min_gain, _fit_logistic_regression(gains, min_gain)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``toxic_windows`` for each input row.

    Each score depends only on the row's full text, so scoring needs no shuffle. A text without words
    has no windows and gets the same score as any text with no flagged windows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | model.assess(batch["text"])
            )

    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    return map_batches(
        texts,
        score_batches,
        "doc_id long, score double, n_windows long, toxic_windows long",
    )


def _sample_per_class(
    texts: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample texts deterministically in hash order, up to ``max_rows`` and ``max_bytes`` per class."""
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label).orderBy(*sort_keys).limit(max_rows)
        for label in (0, 1)
    )
    candidates = texts.filter(F.octet_length("text") <= max_bytes).join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    cumulative_window = (
        Window.partitionBy("toxic")
        .orderBy(*sort_keys, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_running_total = candidates.withColumn(
        "bytes", F.sum(F.octet_length("text") + 1).over(cumulative_window)
    )
    sample = with_running_total.filter(F.col("bytes") <= max_bytes).toArrow()
    return sample.sort_by([("toxic", "ascending"), ("bytes", "ascending")])


def _train_dictionaries(sample: pa.Table) -> CompressionDictionaries:
    term_sets, is_toxic = _drop_near_duplicates(sample)
    if is_toxic.all() or not is_toxic.any():
        return CompressionDictionaries(b"", b"")
    terms, doc_freq = np.unique(term_sets.values, return_counts=True)
    toxic_terms = term_sets.values[np.repeat(is_toxic, term_sets.lengths)]
    toxic_doc_freq = np.bincount(
        np.searchsorted(terms, np.sort(toxic_terms)), minlength=len(terms)
    )
    with_term = np.array([doc_freq - toxic_doc_freq, toxic_doc_freq])
    without_term = np.bincount(is_toxic)[:, None] - with_term
    g_scores = _g_statistic(with_term, without_term)
    odds = (with_term + 0.5) / (without_term + 0.5)
    is_discriminative = (odds >= _MIN_ODDS_RATIO * odds[::-1]) & (
        g_scores >= _MIN_G_STATISTIC
    )

    def select_top_terms(mask: np.ndarray, scores: np.ndarray, k: int) -> bytes:
        return terms[mask][np.argsort(scores[mask], kind="stable")[-k:]].tobytes()

    common_terms = select_top_terms(
        ~is_discriminative.any(axis=0), doc_freq, _MAX_COMMON_TERMS
    )
    non_toxic, toxic = (
        select_top_terms(mask, g_scores, _MAX_CLASS_TERMS) + common_terms
        for mask in is_discriminative
    )
    return CompressionDictionaries(toxic, non_toxic)


def _drop_near_duplicates(sample: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct terms and label of each text that is not a near-duplicate of earlier texts.

    Near-duplicates of a single toxic text would make all of its harmless words look toxic.
    """
    term_sets, labels, seen = [], [], set()
    for batch in split_text_batches(sample.to_batches(), _SLICE_BYTES):
        terms = hash_words_with_stems(batch["text"], STEM_LENGTHS)
        for doc_terms, doc_shingles, label in zip(
            terms, shingles(terms, _TERMS_PER_SHINGLE), batch["toxic"].to_pylist()
        ):
            sketch = set(np.unique(doc_shingles)[:_SHINGLES_PER_SKETCH].tolist())
            if 2 * len(sketch & seen) <= len(sketch):
                term_sets.append(np.unique(doc_terms))
                labels.append(label)
            seen |= sketch
    return RaggedArray.of_rows(term_sets, np.uint64), np.array(labels, bool)


def _compute_window_gains(
    dictionaries: CompressionDictionaries, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        gains = dictionaries.window_gains(batch["text"])
        yield pa.record_batch(
            {"toxic": batch["toxic"], "gains": gains.to_arrow(np.int32)}
        )


def _calibrate_threshold(gains: DataFrame) -> int:
    """Return the positive gain threshold that best separates windows of toxic and non-toxic documents.

    A gain cannot exceed the window size in bytes, which bounds the histogram collected to the driver.
    """
    windows = gains.select("toxic", F.explode("gains").alias("gain"))
    histogram = _collect_label_counts(windows, F.greatest("gain", F.lit(0)))
    if len(histogram) < 2:
        return 1
    tail_counts = np.cumsum(histogram[::-1, 1:], axis=0)[::-1].T
    g_scores = _g_statistic(tail_counts, tail_counts[:, :1] - tail_counts)
    return int(histogram[1 + np.argmax(g_scores[1:]), 0])


def _fit_logistic_regression(
    gains: DataFrame, min_gain: int
) -> tuple[float, float, float]:
    """Fit the logistic regression by Newton's method, on label counts aggregated into log-scale bins."""
    n_flagged = F.size(F.filter("gains", lambda gain: gain >= min_gain))
    bins = _collect_label_counts(
        gains,
        *(F.round(20 * F.log1p(count)) / 20 for count in (n_flagged, F.size("gains"))),
    )
    features = _build_features(bins[:, 0], bins[:, 1])
    n_toxic = bins[:, 3]
    n_total = bins[:, 2:].sum(axis=1)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            n_total @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(3)
    while True:
        probs = _sigmoid(features @ weights)
        hessian = features.T * (
            n_total * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (n_toxic - n_total * probs) - _L2_PENALTY * weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(best_weights) >= loss(weights) - 1e-9:
            return tuple(weights.tolist())
        weights = best_weights


def _collect_label_counts(df: DataFrame, *group_cols: Column) -> np.ndarray:
    """Collect one row per group, sorted by key: the grouping keys, the non-toxic count and the toxic count."""
    counts = df.groupBy(*group_cols).agg(
        F.expr("count_if(toxic = 0)"), F.expr("count_if(toxic = 1)")
    )
    return np.array(sorted(counts.collect()), float).reshape(-1, len(group_cols) + 2)


def _build_features(log_flagged: np.ndarray, log_windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length only discounts flagged windows, as it is no signal on its own."""
    return np.column_stack(
        [
            np.ones(len(log_flagged)),
            log_flagged,
            np.where(log_flagged > 0, log_windows, 0),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _g_statistic(hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic of 2x2 contingency tables, given as arrays with one row per class."""
    observed = np.array([hits, misses], float) + 1e-12
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / observed.sum(axis=(0, 1))
    )
    return 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))


def _compressed_sizes(windows: list[bytes], dictionary_bytes: bytes) -> np.ndarray:
    """Return the compressed size of each window. Both dictionaries use the same compression parameters."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes or bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
