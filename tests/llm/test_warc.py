import hashlib
import struct
from base64 import b32encode

import pytest
import zstandard

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import at, frame, rows_of, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.warc import (
    BundleConfig,
    fetch_records,
    read_archive,
    resolve_revisit_payloads,
    write_archive,
)
from tickerloom.operators import partitioning

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic row whose body mimics a WARC record and whose URL attempts header injection.
HEADER_INJECTION_ROW = (
    50,
    "http://a.example/é x\r\nWARC-Type: revisit",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
)
PAGE_ROWS = [
    *((page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS)),
    HEADER_INJECTION_ROW,
    HEADER_INJECTION_ROW,
    (51, "", generate_random_text(0, 40_000)),
    *(
        (200 - n, f"http://a.example/{n}", generate_random_text(n % 25, 40))
        for n in range(90)
    ),
]


def expected_records(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    ):
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = with_conflicting_columns(
        frame(
            spark, PAGES_SCHEMA, [*PAGE_ROWS, (None, "http://a.example", "no id")]
        ).repartition(2)
    )
    write_archive(
        pages_df,
        str(tmp_path),
        at(),
        bundling=BundleConfig(frame_bytes=2000, bundle_bytes=12_000),
    )
    return tmp_path


def test_failed_write_is_not_readable_and_can_be_retried(spark, tmp_path):
    pages_df = frame(spark, PAGES_SCHEMA, PAGE_ROWS).repartition(4)
    failing_df = pages_df.selectExpr(
        "page_id", "IF(page_id = 51, raise_error('stopped'), url) AS url", "html"
    )
    with pytest.raises(Exception, match="stopped"):
        write_archive(failing_df, str(tmp_path), at())
    assert (tmp_path / "index").exists()
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(pages_df, str(tmp_path), at())
    assert collect_tuples(
        read_archive(spark, str(tmp_path)), *RECORD_METADATA_COLUMNS
    ) == list(expected_records(PAGE_ROWS))


def test_edge_case_pages_round_trip_with_payloads(spark, archive):
    records_df = read_archive(spark, str(archive))
    assert collect_tuples(records_df, *RECORD_METADATA_COLUMNS) == list(
        expected_records(PAGE_ROWS)
    )
    payloads = collect_tuples(
        resolve_revisit_payloads(records_df, str(archive)), "page_id", "payload"
    )
    assert payloads == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in PAGE_ROWS
    )
    urls = dict(collect_tuples(records_df, "page_id", "url"))
    assert (urls[0], urls[50]) == (
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    )


def test_bundles_are_valid_zstd_and_seek_table_locates_indexed_records(spark, archive):
    index = rows_of(spark.read.parquet(f"{archive}/index/*"))
    assert (
        len({row["file"] for row in index}) > 2
        and max(row["frame"] for row in index) > 2
    )
    for row in index:
        content = (archive / row["file"]).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        frame_sizes = [
            entry[0]
            for entry in struct.iter_unpack("<III", content[-9 - 12 * num_frames : -9])
        ]
        decompressed_frame = zstandard.decompress(
            content[sum(frame_sizes[: row["frame"]]) :][: frame_sizes[row["frame"]]]
        )
        record = decompressed_frame[row["offset"] :][: row["length"]]
        assert (
            magic == 0x8F92EAB1
            and record.startswith(b"WARC/1.1\r\n")
            and record.endswith(b"\r\n\r\n")
        )
        assert f"WARC-Record-ID: {row['record_id']}".encode() in record
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )


def test_fetch_reads_only_requested_frames_and_full_scan_detects_corruption(
    spark, archive
):
    index = rows_of(spark.read.parquet(f"{archive}/index/*"))
    target = next(
        row
        for row in index
        if row["frame"] > 0 and row["offset"] > 0 and row["page_id"] != 50
    )
    # Simulate corruption in the first frame.
    content = bytearray((archive / target["file"]).read_bytes())
    content[40] ^= 0xFF
    (archive / target["file"]).write_bytes(content)
    ids_df = frame(
        spark,
        "record_id string",
        [(target["record_id"],), ("<urn:uuid:unknown>",), (None,)],
    )
    assert collect_tuples(fetch_records(ids_df, str(archive)), "page_id") == [
        (target["page_id"],)
    ]
    with pytest.raises(Exception, match="CorruptFileError"):
        read_archive(spark, str(archive)).collect()


def test_small_payloads_are_not_deduplicated_when_digests_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "fits_broadcast", lambda *_: False)
    write_archive(
        frame(spark, PAGES_SCHEMA, PAGE_ROWS),
        str(tmp_path),
        at(),
        min_revisit_bytes=260,
    )
    assert collect_tuples(
        read_archive(spark, str(tmp_path)), *RECORD_METADATA_COLUMNS
    ) == list(expected_records(PAGE_ROWS, 260))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path), at())
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_query_returns_metadata_for_every_page(spark, data_dir):
    expected = expected_records(stored(data_dir, "pages", "page_id", "url", "html"))
    assert collect_tuples(queries.archived_pages(spark, data_dir)) == list(expected)
