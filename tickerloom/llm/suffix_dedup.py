"""Exact substring deduplication across a corpus, using sharded suffix arrays.

Sharding by document would require comparing every shard with every other. Instead, shards are
partitioned by content, so that identical substrings are co-located:

1. Texts are split into passages such that identical substrings fall in passages with the same anchor
   (see ``minimizers``). A passage whose anchor occurs only once has no duplicates and is not shuffled.
2. The remaining passages are partitioned by anchor. Each shard builds a suffix array, in which all
   occurrences of a substring are adjacent, and its longest common prefix (LCP) array.
3. A hot anchor that is too large for one shard is salted across several. These emit their distinct
   substrings as sorted runs, which are merged by binary search in partitions of bounded size.

Hashes are only used for partitioning. Every duplicate is confirmed by a byte-level comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_start_mask,
    mix_hashes,
    split_text_batches,
)
from tickerloom.llm.minimizers import (
    MAX_WINDOW_BYTES,
    as_ragged_bytes,
    split_into_passages,
    hash_substrings,
)
from tickerloom.llm.suffix_arrays import (
    build_lcp_array,
    mark_shared_strings,
    build_suffix_array,
)
from tickerloom.operators.partitioning import (
    broadcast_if_small,
    repartition_small_input,
)
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

MIN_REPEAT_BYTES = 200
SHARD_BYTES = 1 << 20

# Rows are keyed by id and text hash, so ids may be null or non-unique.
_ROW = ["row_id", "text_hash"]
_SPANS = pa.schema(
    {
        "row_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
_RUNS = pa.schema(
    {"merge_part": pa.int64(), "strings": pa.binary(), "origins": pa.binary()}
)
_FINDINGS = pa.unify_schemas([_SPANS, _RUNS])
_ORIGIN = np.dtype([("row_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4")])
# Merging needs the substrings but no per-byte arrays, so a merge partition can be as large as this many shards.
_MERGE_SHARDS = 16


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. All occurrences
    are removed, including the first, overlapping ones and those within a single document.

    Returns one row per input row: ``row`` (a struct of its other columns), ``n_bytes``, ``removed``
    (the merged removed spans, as byte offsets ``start`` and ``stop``) and ``kept`` (the remaining
    bytes). Null text is treated as empty. Rows with duplicate or null ids are treated as separate
    documents, so a duplicated row of at least ``min_bytes`` loses all of its text.
    """
    return _remove_duplicate_bytes(
        docs, min_bytes, shard_bytes, whole_characters=False
    ).drop("has_text")


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    length_column: str = "n_chars",
) -> DataFrame:
    """Return ``docs`` with all its columns and ``text`` deduplicated as in ``remove_duplicate_spans``.

    A character split by a span boundary is removed entirely, and ``length_column`` is updated if present.
    Documents that become empty are dropped, and documents without duplicate spans are unchanged.
    """
    is_modified = F.size("removed") > 0
    text = F.col("kept").cast("string")
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.when(F.col("has_text"), text)
    }
    if length_column in columns:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        columns[length_column] = F.when(is_modified, length).otherwise(
            columns[length_column]
        )
    deduplicated = _remove_duplicate_bytes(
        docs, min_bytes, shard_bytes, whole_characters=True
    ).where(~is_modified | (text != ""))
    return deduplicated.select(*(value.alias(name) for name, value in columns.items()))


def _remove_duplicate_bytes(
    docs: DataFrame, min_bytes: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = repartition_small_input(docs).select(
        F.struct("*").dropFields("text").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("row_id"),
        F.xxhash64(text).alias("text_hash"),
        F.isnotnull("text").alias("has_text"),
        text.alias("text"),
    )
    duplicate_spans = materialize(
        _maximal_runs(
            _find_duplicate_spans(rows.select(*_ROW, "text"), min_bytes, shard_bytes)
        )
    )
    bound_exprs = [f"nvl({bound}, array()) AS {bound}" for bound in ("start", "stop")]
    with_spans = rows.join(broadcast_if_small(duplicate_spans), _ROW, "left")
    with_spans = with_spans.selectExpr(
        "row", "has_text", "bigint(length(text)) AS n_bytes", *bound_exprs, "text"
    )

    def remove_spans(text: bytes, starts: list[int], stops: list[int]) -> bytes:
        segments = [
            text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
        ]
        return b"".join(
            [s.decode(errors="ignore").encode() for s in segments]
            if whole_characters and starts
            else segments
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            cleaned_texts = list(
                map(
                    remove_spans,
                    *(batch[name].to_pylist() for name in ("text", "start", "stop")),
                )
            )
            yield batch.drop_columns("text").append_column(
                "text", pa.array(cleaned_texts, pa.binary())
            )

    result = map_batches(with_spans, deduplicate_batches, with_spans.schema)
    return result.selectExpr(
        "row",
        "has_text",
        "n_bytes",
        "arrays_zip(start, stop) AS removed",
        "text AS kept",
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte spans that together cover exactly the duplicate substrings."""
    anchor_schema = "row_id long, text_hash long, anchor array<long>, bytes array<int>, sightings array<short>"
    row_anchors = materialize(
        map_batches(texts, partial(_extract_anchors, min_bytes), anchor_schema)
    )
    anchors = row_anchors.selectExpr(
        "row_id", "posexplode(arrays_zip(anchor, bytes, sightings)) AS (place, passage)"
    )
    anchors = anchors.select("row_id", "place", "passage.*")
    anchor_totals = anchors.groupBy("anchor").agg(
        F.sum("bytes").alias("bytes"), F.sum("sightings").alias("sightings")
    )
    repeated_anchors = materialize(
        anchor_totals.where("sightings > 1").drop("sightings")
    )
    # Both sides are materialized, so adaptive query execution can split the skewed partition of a hot anchor.
    candidates = anchors.join(repeated_anchors, "anchor", "left_semi")
    candidate_indices = materialize(
        candidates.groupBy("row_id").agg(F.collect_set("place").alias("places"))
    )
    passages = map_batches(
        _limit_to_two_copies(texts, row_anchors).join(
            broadcast_if_small(candidate_indices), "row_id"
        ),
        partial(_extract_passages, min_bytes),
        "row_id long, text_hash long, start int, anchor long, passage binary",
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_duplicates(shard, min_bytes)

    def merge_runs(runs: pa.Table) -> pa.Table:
        return _merge_runs(runs, min_bytes)

    shards = _assign_shards(passages, repeated_anchors, shard_bytes).groupBy(
        "hot_anchor", "own_shards", "shard"
    )
    shard_results = materialize(
        shards.applyInArrow(search_shard, from_arrow_schema(_FINDINGS))
    )
    runs = shard_results.where("merge_part IS NOT NULL").select(*_RUNS.names)
    cross_shard_spans = runs.groupBy("merge_part").applyInArrow(
        merge_runs, from_arrow_schema(_SPANS)
    )
    return (
        shard_results.where("merge_part IS NULL")
        .select(*_SPANS.names)
        .union(cross_shard_spans)
    )


def _limit_to_two_copies(texts: DataFrame, row_anchors: DataFrame) -> DataFrame:
    """Cap identical rows at two copies, since hash partitioning cannot spread them across shards.

    Two copies are enough to detect every duplicate, and the spans found for a row apply to all its copies.
    """
    hot_keys = materialize(
        row_anchors.where("size(anchor) > 0")
        .groupBy(*_ROW)
        .count()
        .where("count > 2")
        .select(*_ROW)
    )
    if hot_keys.isEmpty():
        return texts
    hot_keys = broadcast_if_small(hot_keys)
    distinct_hot_rows = texts.join(hot_keys, _ROW, "left_semi").distinct()
    return (
        texts.join(hot_keys, _ROW, "left_anti")
        .union(distinct_hot_rows)
        .union(distinct_hot_rows)
    )


def _extract_anchors(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        passages = split_into_passages(as_ragged_bytes(batch["text"]), min_bytes)
        counts = np.bincount(passages.text, minlength=len(batch))
        yield pa.record_batch(
            {
                "row_id": batch["row_id"],
                "text_hash": batch["text_hash"],
                "anchor": RaggedArray.of_lengths(passages.anchor, counts).to_arrow(),
                "bytes": RaggedArray.of_lengths(
                    passages.windows + min_bytes - 1, counts
                ).to_arrow(np.int32),
                "sightings": RaggedArray.of_lengths(
                    passages.sightings, counts
                ).to_arrow(np.int16),
            }
        )


def _extract_passages(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages whose indices are listed in ``places``.

    Rows with the same id share one list, so indices that are out of range for a row are skipped.
    """
    for batch in split_text_batches(batches, SHARD_BYTES):
        texts, indices = as_ragged_bytes(batch["text"]), RaggedArray.of_arrow(
            batch["places"]
        )
        passages = split_into_passages(texts, min_bytes)
        bounds = np.searchsorted(passages.text, np.arange(len(batch) + 1))
        selected = bounds[indices.owners] + indices.values
        row_index, start, window_counts, anchor, _ = (
            column[selected[selected < bounds[indices.owners + 1]]]
            for column in passages
        )
        content, offsets = texts.values.tobytes(), texts.offsets[row_index] + start
        passage_bytes = [
            content[begin:end]
            for begin, end in zip(
                offsets.tolist(), (offsets + window_counts + min_bytes - 1).tolist()
            )
        ]
        columns = {
            "start": start.astype(np.int32),
            "anchor": anchor,
            "passage": pa.array(passage_bytes, pa.binary()),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_index) for name in _ROW} | columns
        )


def _assign_shards(
    passages: DataFrame, repeated_anchors: DataFrame, shard_bytes: int
) -> DataFrame:
    """Add a ``shard`` column by hash partitioning on the anchor.

    An anchor larger than half a shard is a ``hot_anchor`` and is salted across ``own_shards`` dedicated shards.
    """
    n_shared_shards = (
        repeated_anchors.selectExpr("sum(bytes)").first()[0] or 0
    ) // shard_bytes + 1
    hot_anchors = repeated_anchors.where(F.col("bytes") > shard_bytes // 2)
    hot_anchors = hot_anchors.selectExpr(
        "anchor", "anchor AS hot_anchor", f"ceil(bytes / {shard_bytes}) AS own_shards"
    )
    shard = F.coalesce(
        F.pmod(F.xxhash64(*_ROW, "start"), "own_shards"),
        F.pmod(F.xxhash64("anchor"), n_shared_shards),
    )
    return (
        passages.join(broadcast_if_small(hot_anchors), "anchor", "left")
        .withColumn("shard", shard)
        .drop("anchor")
    )


def _find_shard_duplicates(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the duplicate spans within a shard, plus its sorted runs if a cross-shard merge is needed."""
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    unique_passages = as_ragged_bytes(encoded.dictionary)
    passage_codes = encoded.indices.to_numpy()
    window_counts = unique_passages.lengths - min_bytes + 1
    occurrences = np.zeros(len(unique_passages.values), np.int32)
    occurrences[concat_ranges(unique_passages.offsets[:-1], window_counts)] = np.repeat(
        np.bincount(passage_codes), window_counts
    )

    suffix_array = build_suffix_array(unique_passages.values)
    substring_ids = np.cumsum(
        build_lcp_array(unique_passages.values, suffix_array, min_bytes) < min_bytes
    )
    is_window = occurrences[suffix_array] > 0
    windows = suffix_array[is_window]
    substring_ids = substring_ids[is_window]
    is_duplicate = np.bincount(substring_ids, occurrences[windows])[substring_ids] > 1

    origins = np.empty(len(shard), _ORIGIN)
    for name in _ORIGIN.names:
        origins[name] = shard[name].to_numpy()
    results = [
        _expand_spans_to_copies(
            np.sort(windows[is_duplicate]),
            unique_passages,
            passage_codes,
            origins,
            min_bytes,
        )
    ]
    anchor = shard["hot_anchor"][0].as_py()
    n_anchor_shards = shard["own_shards"][0].as_py() or 0
    if n_anchor_shards > 1:
        first_origins = origins[np.unique(passage_codes, return_index=True)[1]]
        n_partitions = -(-n_anchor_shards * min_bytes // (2 * _MERGE_SHARDS))
        unique_windows = windows[run_start_mask(substring_ids)]
        results.append(
            _partition_sorted_runs(
                unique_windows,
                unique_passages,
                first_origins,
                min_bytes,
                anchor,
                n_partitions,
            )
        )
    return pa.concat_tables(
        [_FINDINGS.empty_table(), *results], promote_options="default"
    )


def _expand_spans_to_copies(
    windows: np.ndarray,
    unique_passages: RaggedArray,
    kind: np.ndarray,
    origins: np.ndarray,
    min_bytes: int,
) -> pa.Table:
    """Merge consecutive windows into spans, and emit those spans for every copy of their passage.

    ``windows`` must be in ascending order. ``kind`` maps each copy to its index in ``unique_passages``.
    """
    passage_index = np.searchsorted(unique_passages.offsets, windows, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(passage_index)
        | run_start_mask(windows - np.arange(len(windows)))
    )
    starts = windows[run_starts] - unique_passages.offsets[passage_index[run_starts]]
    lengths = np.diff(run_starts, append=len(windows)) + min_bytes - 1
    bounds = np.searchsorted(
        passage_index[run_starts], np.arange(len(unique_passages) + 1)
    )
    counts = np.diff(bounds)[kind]
    span_index = concat_ranges(bounds[kind], counts)
    span_origins = np.repeat(origins, counts)
    span_origins["start"] += starts[span_index]
    return _build_span_table(span_origins, lengths[span_index])


def _partition_sorted_runs(
    windows: np.ndarray,
    unique_passages: RaggedArray,
    origins: np.ndarray,
    min_bytes: int,
    anchor: int,
    n_partitions: int,
) -> pa.Table:
    """Hash partition a shard's distinct substrings for the cross-shard merge, preserving suffix order."""
    partition_ids = mix_hashes(
        hash_substrings(unique_passages.values, min_bytes)[windows]
    ) % np.uint64(n_partitions)
    sort_order = np.argsort(partition_ids, kind="stable")
    windows, partition_ids = windows[sort_order], partition_ids[sort_order].astype(
        np.int64
    )
    passage_index = np.searchsorted(unique_passages.offsets, windows, "right") - 1
    window_origins = origins[passage_index]
    window_origins["start"] += windows - unique_passages.offsets[passage_index]
    bounds = np.append(
        np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
    )
    substrings = sliding_window_view(unique_passages.values, min_bytes)
    compress = zstandard.ZstdCompressor(1).compress
    columns = [
        partition_ids[bounds[:-1]] ^ anchor,
        [compress(substrings[run].tobytes()) for run in RaggedArray(windows, bounds)],
        [compress(run.tobytes()) for run in RaggedArray(window_origins, bounds)],
    ]
    return pa.table(columns, schema=_RUNS)


def _merge_runs(runs: pa.Table, min_bytes: int) -> pa.Table:
    """Return one span per shard for each substring that occurs in multiple shards.

    Any further occurrences within a shard have already been reported by that shard.
    """
    substrings = [
        np.frombuffer(zstandard.decompress(run), f"S{min_bytes}")
        for run in runs["strings"].to_pylist()
    ]
    origins = np.frombuffer(
        b"".join(map(zstandard.decompress, runs["origins"].to_pylist())), _ORIGIN
    )
    return _build_span_table(origins[mark_shared_strings(substrings)], min_bytes)


def _build_span_table(origins: np.ndarray, lengths: np.ndarray | int) -> pa.Table:
    stops = (origins["start"] + lengths).astype(np.int32)
    return pa.table(
        [*(np.ascontiguousarray(origins[name]) for name in _ORIGIN.names), stops],
        schema=_SPANS,
    )


def _maximal_runs(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans into ``start`` and ``stop`` arrays.

    With starts and stops sorted independently, a gap occurs wherever a start exceeds the previous stop.
    """
    sorted_bounds = spans.groupBy(*_ROW).agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(bound)
            for bound in ("start", "stop")
        )
    )
    return sorted_bounds.selectExpr(
        *_ROW,
        "filter(start, (edge, i) -> nvl(edge > get(stop, i - 1), true)) AS start",
        "filter(stop, (edge, i) -> nvl(get(start, i + 1) > edge, true)) AS stop",
    )
