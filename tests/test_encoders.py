import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import distance, normalize_vector, get_usable_vectors
from tests.support import frame, rows_of, read_table_rows
from tickerloom.functions.encoders import (
    PretrainedEncoder,
    get_embedding_dim,
    get_encoder,
)
from tickerloom.queries import corpus
from tickerloom.schemas import CHUNK_VECTORS, NEWS, QUESTIONS, SENTENCE_MODELS

VOCABULARY = ["[UNK]", "profit", "rose", "fell", "the"]
TOKEN_VECTORS = (
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 384)).astype("<f4")
)


def encode(encoder, *texts):
    return encoder.encode(pa.array(texts, pa.string()))


def test_encoder_name_determines_embedding_dim():
    assert get_embedding_dim("BAAI/bge-large-en-v1.5") == 1024
    assert encode(get_encoder("hashed-words-768"), "text").shape == (1, 768)
    with pytest.raises(ValueError, match="Unknown encoder"):
        get_encoder("no-such-model")
    with pytest.raises(ValueError, match="needs a folder"):
        get_encoder("BAAI/bge-small-en-v1.5")


def test_hashing_encoder_is_independent_of_batching(data_root):
    texts = [
        row["chunk_text"]
        for row in read_table_rows(data_root / "sf0.001", CHUNK_VECTORS)
    ]
    batch_vectors = encode(get_encoder(), *texts)
    assert (
        batch_vectors == np.vstack([encode(get_encoder(), text) for text in texts])
    ).all()
    assert (batch_vectors[2:5] == get_encoder().encode(pa.array(texts)[2:5])).all()


def test_texts_with_shared_words_have_smaller_distance():
    anchor, similar, unrelated = encode(
        get_encoder(),
        "Profit rose sharply in March.",
        "profit rose in march",
        "Storm shuts port",
    )
    assert distance(anchor, similar) < 0.2 < 0.7 < distance(anchor, unrelated)


def test_only_blank_text_encodes_to_zero_vector():
    norms = np.linalg.norm(encode(get_encoder(), ".", "架空", "", " \n"), axis=1)
    assert norms.tolist() == pytest.approx([1, 1, 0, 0])


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_message(*fields):
    """Serialize (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    """Write a synthetic ONNX model that looks up a fixed vector per token, and return its directory."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("model")
    token_ids = {word: token_id for token_id, word in enumerate(VOCABULARY)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(token_ids, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return _encode_protobuf_message(
            (1, name),
            (
                2,
                _encode_protobuf_message(
                    (1, _encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    float32, int64 = 1, 7
    dim_fields = [(1, dim) for dim in TOKEN_VECTORS.shape]
    graph = _encode_protobuf_message(
        (
            1,
            _encode_protobuf_message(
                (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            _encode_protobuf_message(
                *dim_fields, (2, float32), (8, b"table"), (9, TOKEN_VECTORS.tobytes())
            ),
        ),
        (11, encode_value_info(b"input_ids", int64)),
        (12, encode_value_info(b"states", float32)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_protobuf_message(
            (1, 8), (7, graph), (8, _encode_protobuf_message((2, 13)))
        )
    )
    return str(model_dir)


def mean_pool_tokens(text):
    token_ids = [
        VOCABULARY.index(word) if word in VOCABULARY else 0 for word in text.split()
    ]
    return normalize_vector(TOKEN_VECTORS[token_ids].mean(axis=0))


def test_pretrained_encoder_does_not_truncate_long_text(model_folder):
    encoder = PretrainedEncoder(
        "lookup", 384, model_folder, window_tokens=4, windows_per_call=3
    )
    texts = ["profit rose", "the " * 21 + "profit fell", "unheard"]
    expected = np.array([mean_pool_tokens(text) for text in texts])
    assert encode(encoder, *texts) == pytest.approx(expected, abs=1e-6)


def test_bge_model_uses_first_token_pooling(model_folder):
    vector = encode(get_encoder("BAAI/bge-small-en-v1.5", model_folder), "rose profit")[
        0
    ]
    assert vector == pytest.approx(mean_pool_tokens("rose"), abs=1e-6)


def test_rejects_model_with_mismatched_embedding_dim(model_folder):
    with pytest.raises(ValueError, match="must be 768 wide"):
        encode(get_encoder("BAAI/bge-base-en-v1.5", model_folder), "profit")


def test_session_config_selects_model_for_articles_chunks_and_questions(
    spark, data_dir, model_folder
):
    spark.conf.set(corpus.MODEL_FOLDER_SETTING, model_folder)
    try:
        rows = rows_of(corpus.embed_pretrained_model(spark, data_dir))
    finally:
        spark.conf.unset(corpus.MODEL_FOLDER_SETTING)

    chunks = read_table_rows(data_dir, CHUNK_VECTORS)
    questions = [
        row
        for row in read_table_rows(data_dir, QUESTIONS)
        if (row["question"] or "").strip()
    ]
    assert len(rows) == len(read_table_rows(data_dir, NEWS)) + len(chunks) + len(
        questions
    )
    assert {row["model_name"] for row in rows} == {corpus.DEFAULT_PRETRAINED_MODEL}
    vectors = {row["id"]: row["embedding"] for row in rows if row["kind"] == "passage"}
    for chunk in chunks:
        assert (
            distance(vectors[chunk["id"]], mean_pool_tokens(chunk["chunk_text"])) < 1e-6
        )


def make_wordpiece_model(spark, tokens, width=384):
    rows = [
        ("pieces-384", token, np.eye(width)[token_id].tolist())
        for token_id, token in enumerate(tokens)
    ]
    return frame(spark, SENTENCE_MODELS, rows)


def test_default_stored_model_matches_stored_embedding_space(spark, data_dir):
    rows = rows_of(corpus.embed_pretrained_model(spark, data_dir))
    assert {row["model_name"] for row in rows} == {"pieces-384"}
    computed = get_usable_vectors([row for row in rows if row["kind"] == "passage"])
    stored = get_usable_vectors(read_table_rows(data_dir, CHUNK_VECTORS))
    assert (
        np.median(
            [
                distance(computed[chunk_id], stored[chunk_id])
                for chunk_id in computed.keys() & stored.keys()
            ]
        )
        < 0.3
    )
