"""Store a corpus as entropy-coded token ids, in files whose blocks can be decoded in parallel.

A store is a folder of ``.rans`` files and a Parquet ``manifest`` that records each file's offset in
the global token stream. All numbers are little-endian. Each file contains:

1. a frequency table shared by all its blocks, as zlib-compressed 32-bit counts;
2. independent blocks of whole documents: their 64-bit ids, their 32-bit lengths and a rANS stream;
3. a checkpoint per block, with its offsets, its sizes and checksums of its bytes and token ids;
4. a footer with the table size, the block count and a checksum of the table and checkpoints.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.llm import rans, storage
from tickerloom.llm.arrays import RaggedArray, split_by_size, split_text_batches
from tickerloom.llm.frames import select_doc_texts, with_total_before
from tickerloom.llm.storage import CorruptFileError
from tickerloom.llm.tokenizing import Vocabulary
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

TOKENS_PER_FILE = 1 << 23
TOKENS_PER_BLOCK = 1 << 19
MANIFEST = "manifest"

_SLICE_BYTES = 6 << 20
_BLOCKS_PER_TASK = 64
_MAGIC = b"TLRANS01"
_FOOTER = struct.Struct("<III8s")
_CHECKPOINT = np.dtype(
    [(name, "<i8") for name in ("offset", "size", "start", "n_docs", "n_tokens")]
    + [("bytes_crc", "<u4"), ("ids_crc", "<u4")]
)
_WRITTEN_FILES_SCHEMA = "task long, file string, first_doc_id long, last_doc_id long, start long, n_tokens long, n_blocks long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    file_tokens: int = TOKENS_PER_FILE,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ``doc_id`` order.

    Texts are range partitioned by id in a single shuffle and tokenized once. A null or empty text is
    stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by text; rows with a null
    id cannot be ordered and are dropped. Files and blocks end on document boundaries, so they can
    exceed their target size by one document.
    """
    spark = docs.sparkSession
    folder = storage.create_output_folder(spark, folder, MANIFEST)
    sorted_docs = (
        select_doc_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for doc_ids, token_ids in _tokenize_into_files(
            batches, vocabulary, end_id, file_tokens
        ):
            block_ranges = list(split_by_size(token_ids.lengths, block_tokens))
            entry = {
                "task": TaskContext.get().partitionId(),
                "file": storage.write_file(
                    folder, ".rans", _encode_file(doc_ids, token_ids, block_ranges)
                ),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "start": token_offset,
                "n_tokens": len(token_ids.values),
                "n_blocks": len(block_ranges),
            }
            token_offset += len(token_ids.values)
            yield pa.RecordBatch.from_pylist([entry])

    written_files = materialize(
        map_batches(sorted_docs, write_partition, _WRITTEN_FILES_SCHEMA)
    )
    with_offsets = with_total_before(written_files, "task", "n_tokens", "before")
    manifest = with_offsets.withColumns(
        {"start": F.expr("start + before"), "vocabulary": F.lit(vocabulary.digest)}
    )
    storage.write_manifest(manifest.drop("task", "before"), folder, MANIFEST)


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a token store block by block, optionally pruned to an inclusive range of ``doc_ids``.

    Returns one row per document: ``doc_id``, ``start`` (its offset in the token stream), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). Corrupt data raises ``CorruptFileError``.
    """
    manifest = storage.read_manifest(spark, folder, MANIFEST)
    if doc_ids:
        manifest = manifest.filter(
            (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
        )
    blocks = manifest.selectExpr(
        "file", "start", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    n_blocks = blocks.count()
    n_partitions = max(
        min(n_blocks, spark.sparkContext.defaultParallelism),
        n_blocks // _BLOCKS_PER_TASK,
        1,
    )
    decoded = map_batches(
        blocks.repartition(n_partitions),
        partial(_read_blocks, files.qualify_path(spark, folder)),
        _DOCUMENTS_SCHEMA,
    )
    return decoded.filter(F.col("doc_id").between(*doc_ids)) if doc_ids else decoded


def _tokenize_into_files(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Tokenize a partition's documents and yield the document ids and token ids of each output file."""
    doc_ids, rows, buffered_tokens = [], [], 0

    def flush() -> tuple[np.ndarray, RaggedArray]:
        content = np.array(doc_ids, "<i8"), RaggedArray.of_rows(rows, np.uint32)
        doc_ids.clear()
        rows.clear()
        return content

    for batch in split_text_batches(batches, _SLICE_BYTES):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"], end_id)
        ):
            doc_ids.append(doc_id)
            rows.append(token_ids)
            if (buffered_tokens := buffered_tokens + len(token_ids)) >= file_tokens:
                buffered_tokens = 0
                yield flush()
    if rows:
        yield flush()


def _encode_file(
    doc_ids: np.ndarray, token_ids: RaggedArray, block_ranges: list[tuple[int, int]]
) -> Iterator[bytes]:
    n_symbols = int(token_ids.values.max()) + 1
    table = rans.FrequencyTable.fit(
        sum(
            np.bincount(token_ids.rows(*block).values, minlength=n_symbols)
            for block in block_ranges
        )
    )
    header = zlib.compress(table.frequencies.astype("<u4"))
    yield header
    checkpoints = np.zeros(len(block_ranges), _CHECKPOINT)
    offset = len(header)
    for block_index, (start, stop) in enumerate(block_ranges):
        block_rows = token_ids.rows(start, stop)
        block = (
            doc_ids[start:stop].tobytes()
            + block_rows.lengths.astype("<u4").tobytes()
            + rans.encode(block_rows.values, table)
        )
        checksums = zlib.crc32(block), zlib.crc32(block_rows.values)
        checkpoints[block_index] = (
            offset,
            len(block),
            token_ids.offsets[start],
            len(block_rows),
            len(block_rows.values),
            *checksums,
        )
        offset += len(block)
        yield block
    yield checkpoints.tobytes()
    yield _FOOTER.pack(
        len(header),
        len(block_ranges),
        zlib.crc32(header + checkpoints.tobytes()),
        _MAGIC,
    )


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_ref in batch.to_pylist():
            with storage.open_file(folder, block_ref["file"]) as file:
                table, checkpoints = _read_index(file)
                checkpoint = checkpoints[block_ref["block"]]
                doc_ids, token_ids = _decode_block(
                    file.read_at(checkpoint["size"], checkpoint["offset"]),
                    checkpoint,
                    table,
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": block_ref["start"]
                    + checkpoint["start"]
                    + token_ids.offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": pa.array([row.tobytes() for row in token_ids], pa.binary()),
                }
            )


def _read_index(file: pa.NativeFile) -> tuple[rans.FrequencyTable, np.ndarray]:
    table_bytes, n_blocks, checksum, magic = _FOOTER.unpack(
        storage.read_tail(file, _FOOTER.size)
    )
    if magic != _MAGIC or table_bytes > file.size():
        raise CorruptFileError("This is not a complete token file")
    header = file.read_at(table_bytes, 0)
    checkpoints = storage.read_tail(file, n_blocks * _CHECKPOINT.itemsize, _FOOTER.size)
    if zlib.crc32(header + checkpoints) != checksum:
        raise CorruptFileError(
            "The frequency table or the checkpoints fail their checksum"
        )
    return rans.FrequencyTable(
        np.frombuffer(zlib.decompress(header), "<u4")
    ), np.frombuffer(checkpoints, _CHECKPOINT)


def _decode_block(
    block: bytes, checkpoint: np.void, table: rans.FrequencyTable
) -> tuple[np.ndarray, RaggedArray]:
    if zlib.crc32(block) != checkpoint["bytes_crc"]:
        raise CorruptFileError("A block fails its checksum")
    doc_ids = np.frombuffer(block, "<i8", checkpoint["n_docs"])
    lengths = np.frombuffer(block, "<u4", len(doc_ids), doc_ids.nbytes)
    token_ids = rans.decode(
        block[doc_ids.nbytes + lengths.nbytes :], int(checkpoint["n_tokens"]), table
    )
    if zlib.crc32(token_ids) != checkpoint["ids_crc"]:
        raise CorruptFileError("A block's decoded ids fail their checksum")
    return doc_ids, RaggedArray.of_lengths(token_ids, lengths)
