"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder of ``.warc.zst`` bundles and a Parquet ``index``. Records are grouped into
frames, which compress far better than single records while still allowing random access. The index
maps each record id to its bundle, its frame and its offset in the decompressed frame.
"""

from __future__ import annotations

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom import files
from tickerloom.llm import storage
from tickerloom.llm.arrays import split_text_batches
from tickerloom.llm.seekable import FrameReader, compress_frames
from tickerloom.llm.storage import CorruptFileError
from tickerloom.operators.partitioning import (
    lookup_join,
    salted_join,
    repartition_small_input,
)
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

INDEX_DIR = "index"

# Version line and revisit profile defined by the WARC standard.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_TASK = 128

_INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "file": pa.string()}
    | dict.fromkeys(["frame", "offset", "length"], pa.int64())
)
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["record_id", "record_type", "url", "payload_digest", "refers_to_record"],
        pa.string(),
    )
    | dict.fromkeys(["page_id", "payload_bytes", "refers_to"], pa.int64())
    | {"payload": pa.binary()}
)


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed target sizes. A frame or bundle is closed after the record that reaches its target."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    level: int = 3


class _Record(NamedTuple):
    record_id: str
    page_id: int
    content: bytes


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    bundling: BundleConfig = BundleConfig(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets the
    response record, and the others get revisit records that refer to it and have no payload.
    Duplicates are found by shuffling digests; pages are only shuffled if the duplicate digests are
    too large to broadcast.

    A null ``html`` is written as an empty payload. URLs are percent-encoded as needed for the header,
    and a missing URL is written as ``about:blank``. Duplicate rows are each written, with the same
    record id. Rows with a null ``page_id`` cannot be referenced and are dropped.
    """
    folder = storage.create_output_folder(pages.sparkSession, folder, INDEX_DIR)
    hashed_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "coalesce(string(html), '') AS text",
        )
        .where("page_id IS NOT NULL")
        .withColumn("content", F.unhex(F.sha2("text", 256)))
    )
    originals = (
        hashed_pages.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = lookup_join(
        repartition_small_input(hashed_pages),
        materialize(originals),
        ["content"],
        "left",
        salt_by=["page_id"],
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_record(date, **page)
            for batch in split_text_batches(batches)
            for page in batch.to_pylist()
        )
        for first_record in records:
            yield _write_bundle(chain([first_record], records), folder, bundling)

    record_inputs = joined.select(
        "page_id", "url", F.col("text").cast("binary"), "original"
    )
    storage.write_manifest(
        map_batches(record_inputs, write_partition, from_arrow_schema(_INDEX_SCHEMA)),
        folder,
        INDEX_DIR,
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, distributing frames across tasks, and verify each payload's digest.

    Returns ``record_id``, ``record_type``, ``url``, ``payload_digest`` (base32 SHA-1),
    ``refers_to_record``, ``page_id``, ``payload_bytes``, ``refers_to`` (a page id) and ``payload``.
    A revisit record has the size and digest of the full payload, but a null ``payload``.
    """
    frames = storage.read_manifest(spark, folder, INDEX_DIR).where("offset = 0")
    return _read_ranges(frames.withColumn("length", F.lit(None).cast("long")), folder)


def fetch_records(lookup_keys: DataFrame, folder: str) -> DataFrame:
    """Like ``read_archive``, but only for the ``record_id`` or ``page_id`` values in ``lookup_keys``.

    Only the frames containing those records are read, each once. Unknown ids are ignored.
    """
    join_key = "record_id" if "record_id" in lookup_keys.columns else "page_id"
    index = storage.read_manifest(lookup_keys.sparkSession, folder, INDEX_DIR)
    return _read_ranges(
        materialize(index.join(lookup_keys.select(join_key), join_key, "left_semi")),
        folder,
    )


def resolve_revisit_payloads(records: DataFrame, folder: str) -> DataFrame:
    """Populate the ``payload`` of revisit records from the responses they refer to."""
    records = materialize(records)
    revisits = records.where("record_type = 'revisit'").drop("payload")
    responses = fetch_records(
        revisits.selectExpr("refers_to_record AS record_id").distinct(), folder
    )
    payloads = responses.selectExpr(
        "record_id AS refers_to_record", "payload"
    ).dropDuplicates(["refers_to_record"])
    resolved = salted_join(
        revisits, payloads, ["refers_to_record"], "left", salt_by=["page_id"]
    )
    return records.where("record_type != 'revisit'").unionByName(resolved)


def _write_bundle(
    records: Iterator[_Record], folder: str, bundling: BundleConfig
) -> pa.RecordBatch:
    """Stream records into one bundle until it is full, and return their index rows."""
    index_rows = []

    def iter_frames() -> Iterator[bytes]:
        frame_idx = 0
        content = bytearray()
        total_bytes = 0
        for record in records:
            if len(content) >= bundling.frame_bytes:
                yield bytes(content)
                frame_idx, content = frame_idx + 1, bytearray()
            index_rows.append(
                (
                    record.record_id,
                    record.page_id,
                    frame_idx,
                    len(content),
                    len(record.content),
                )
            )
            content += record.content
            if (
                total_bytes := total_bytes + len(record.content)
            ) >= bundling.bundle_bytes:
                break
        yield bytes(content)

    file_name = storage.write_file(
        folder, ".warc.zst", compress_frames(iter_frames(), bundling.level)
    )
    record_ids, page_ids, *location_cols = zip(*index_rows)
    return pa.record_batch(
        [record_ids, page_ids, [file_name] * len(index_rows), *location_cols],
        _INDEX_SCHEMA,
    )


def _format_record(
    date: str, page_id: int, url: str | None, text: bytes, original: int | None
) -> _Record:
    digest = _compute_digest(text)
    is_revisit = original not in (None, page_id)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(text)},
    )
    block = http_header if is_revisit else http_header + text
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, digest, date)
        fields["Refers-To-Page-ID"] = original
    return _Record(
        fields["WARC-Record-ID"],
        page_id,
        _format_header(_WARC_VERSION, fields) + block + _BLANK_LINE,
    )


def _read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the records in the given byte ranges of frames. A null ``length`` reads to the end of the frame."""
    spark = ranges.sparkSession
    num_frames = ranges.select("file", "frame").distinct().count()
    num_partitions = max(
        min(num_frames, spark.sparkContext.defaultParallelism),
        num_frames // _FRAMES_PER_TASK,
        1,
    )
    partitioned = ranges.select("file", "frame", "offset", "length").repartition(
        num_partitions, "file", "frame"
    )
    read_partition = partial(_read_frames, files.qualify_path(spark, folder))
    return map_batches(
        partitioned.sortWithinPartitions("file", "frame"),
        read_partition,
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _read_frames(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_name, file_rows in groupby(rows, itemgetter("file")):
        with storage.open_file(folder, file_name) as file:
            frames = FrameReader(file)
            for frame_idx, frame_rows in groupby(file_rows, itemgetter("frame")):
                content = frames[frame_idx]
                chunks = (
                    content[
                        row["offset"] : row["offset"] + (row["length"] or len(content))
                    ]
                    for row in frame_rows
                )
                yield pa.RecordBatch.from_pylist(
                    [record for chunk in chunks for record in _parse_records(chunk)],
                    _RECORDS_SCHEMA,
                )


def _parse_records(content: bytes) -> Iterator[dict]:
    """Parse consecutive WARC records from a byte string."""
    position = 0
    while position < len(content):
        version, fields, block_start = _parse_header(content, position)
        if version != _WARC_VERSION:
            raise CorruptFileError(f"No WARC record starts at offset {position}")
        _, http_fields, payload_start = _parse_header(content, block_start)
        block_end = block_start + int(fields["Content-Length"])
        payload = (
            content[payload_start:block_end]
            if fields["WARC-Type"] == "response"
            else None
        )
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and _compute_digest(payload) != digest:
            raise CorruptFileError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "url": fields["WARC-Target-URI"],
            "payload_digest": digest,
            "refers_to_record": fields.get("WARC-Refers-To"),
            "page_id": int(fields["Page-ID"]),
            "payload_bytes": (
                int(http_fields["Content-Length"]) if payload is None else len(payload)
            ),
            "refers_to": int(fields["Refers-To-Page-ID"]) if payload is None else None,
            "payload": payload,
        }
        position = block_end + len(_BLANK_LINE)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_header(content: bytes, start: int) -> tuple[str, dict[str, str], int]:
    end = content.index(_BLANK_LINE, start)
    first_line, *lines = content[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )


def _compute_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"
