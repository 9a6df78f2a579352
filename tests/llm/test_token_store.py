import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ids_crc32,
    generate_random_text,
    stored,
)
from tests.support import collect_tuples
from tickerloom.llm import queries, rans, tokenizing
from tickerloom.llm.plain_encoding import PlainWordEncoder
from tickerloom.llm.storage import CorruptFileError
from tickerloom.llm.token_store import read_token_store, write_token_store
from tickerloom.llm.tokenizing import Vocabulary

WORD_PARTS = [
    *" .,;:!?'-^7sJIİΣßЖé×\u030c\u0307\u037e\u00a0",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def expected_token_stream(rows, plain_ids):
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = [*plain_ids(text), 2]
        yield doc_id, start, len(ids), ids_crc32(ids)
        start += len(ids)


def collect_checksums(tokens_df):
    return collect_tuples(
        tokens_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)")
    )


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\x0b's^Σ\u0301"))
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    encoded = vocabulary.encode(pa.array([*texts, *EDGE_CASE_TEXTS], pa.string()))
    assert [row.tolist() for row in encoded] == [
        plain_ids(text) for text in [*texts, *EDGE_CASE_TEXTS]
    ]


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(st.lists(st.sampled_from(WORD_PARTS)).map("".join)))
def test_encoding_handles_case_punctuation_and_diacritics(vocabulary, plain_ids, texts):
    encoded = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [row.tolist() for row in encoded] == [plain_ids(text) for text in texts]


def test_default_tokenizer_supports_plain_word_fast_path(vocabulary):
    assert PlainWordEncoder(Tokenizer.from_str(vocabulary.definition.value)).is_exact()


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens(["e.g."]),
        lambda tokenizer: tokenizer.add_tokens(["ing"]),
    ],
    ids=[
        "keeps case",
        "keeps marks on words",
        "added token with marks",
        "added token of letters",
    ],
)
def test_encoding_matches_tokenizer_with_custom_word_handling(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    change(tokenizer)
    tokenizer.save(str(tmp_path / "changed.json"))
    text = "Singing, e.g. IN the rain!"
    encoded = Vocabulary.from_file(spark, tmp_path / "changed.json").encode(
        pa.array([text])
    )
    assert encoded.values.tolist() == tokenizer.encode(text).ids


def test_encoding_is_correct_after_word_cache_eviction(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    for seed in range(20):
        text = f"{generate_random_text(seed, 40 * (seed % 5))} {generate_random_text(0, 30)}"
        assert vocabulary.encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_whitespace_sensitive_tokenizer_encodes_full_text(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  spaces\n\nand lines "
    encoded = Vocabulary.from_file(spark, path).encode(pa.array([text]))
    assert encoded.values.tolist() == Tokenizer.from_file(str(path)).encode(text).ids


@pytest.mark.parametrize(
    ("count", "kinds"), [(1, 1), (700, 1), (1025, 2), (5000, 70_000), (600_001, 300)]
)
def test_rans_round_trips_and_compresses_near_entropy_bound(count, kinds):
    symbols = (np.random.default_rng(count).zipf(1.3, count) % kinds).astype(np.uint32)
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.fit(counts)
    stream = rans.encode(symbols, table)
    assert np.array_equal(rans.decode(stream, count, table), symbols)
    assert len(stream) <= -np.log2(counts[symbols] / count).sum() / 8 * 1.03 + 24


def test_rans_rejects_truncated_stream():
    symbols = np.arange(2000, dtype=np.uint32) % 97
    table = rans.FrequencyTable.fit(np.bincount(symbols))
    with pytest.raises(CorruptFileError):
        rans.decode(rans.encode(symbols, table)[:-4], len(symbols), table)


def test_edge_case_documents_round_trip_in_id_order_across_files_and_blocks(
    spark, scattered, tmp_path, vocabulary, plain_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((100 - n, generate_random_text(n, 5 * n)) for n in range(40)),
    ]
    rows += [
        (500, generate_random_text(0, 50_000)),
        (70, "same id"),
        (70, "same id"),
        (None, "no id"),
    ]
    store_dir = str(tmp_path / "a store")
    write_token_store(
        documents(spark, rows),
        store_dir,
        vocabulary,
        2,
        file_tokens=900,
        block_tokens=200,
    )
    expected = list(expected_token_stream(rows, plain_ids))
    assert len(list(Path(store_dir).glob("*.rans"))) > 8
    assert collect_checksums(read_token_store(spark, store_dir)) == expected
    assert collect_checksums(read_token_store(spark, store_dir, (70, 72))) == [
        row for row in expected if 70 <= row[0] <= 72
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), store_dir, vocabulary, 2)


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path, vocabulary, plain_ids):
    write_token_store(
        documents(spark, [(1, "of a lost task")]), str(tmp_path / "lost"), vocabulary, 2
    )
    [orphan_file] = (tmp_path / "lost").glob("*.rans")
    (tmp_path / orphan_file.name).write_bytes(orphan_file.read_bytes())
    write_token_store(documents(spark, [(2, "kept")]), str(tmp_path), vocabulary, 2)
    assert collect_checksums(read_token_store(spark, str(tmp_path))) == list(
        expected_token_stream([(2, "kept")], plain_ids)
    )


def test_empty_input_writes_empty_store(spark, tmp_path, vocabulary):
    write_token_store(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_store(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("place", [3, -200, -30, -1])
def test_bit_flip_raises_corrupt_file_error(spark, tmp_path, vocabulary, place):
    write_token_store(
        documents(spark, [(1, generate_random_text(1, 500))]),
        str(tmp_path),
        vocabulary,
        2,
    )
    [path] = tmp_path.glob("*.rans")
    # Simulate corruption in the frequency table, a block, a checkpoint or the footer.
    content = bytearray(path.read_bytes())
    content[place] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match="CorruptFileError"):
        read_token_store(spark, str(tmp_path)).collect()


def test_query_returns_metadata_for_every_stored_document(spark, data_dir, plain_ids):
    expected = expected_token_stream(
        stored(data_dir, "documents", "doc_id", "text"), plain_ids
    )
    assert collect_tuples(queries.stored_tokens(spark, data_dir)) == list(expected)
