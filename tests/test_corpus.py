import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import article, page_row
from tests.support import (
    assert_same_rows,
    frame,
    rows_of,
    run_sql,
    read_table_rows,
    collect_tuples,
)
from tickerloom.functions.encoders import get_encoder
from tickerloom.operators.corpus import (
    ChunkingConfig,
    build_article_chunks,
    chunk_text,
    embed,
    extract_main_text,
)
from tickerloom.queries import NOW, corpus
from tickerloom.queries.news import NEWS_APPEND_NEW_SQL
from tickerloom.schemas import (
    ARTICLE_PAGES,
    ARTICLE_VECTORS,
    CHUNK_VECTORS,
    DOCUMENTS,
    NEWS,
)


def collect_chunks(spark, texts, size=800, overlap=100):
    return collect_tuples(
        chunk_text(
            frame(spark, DOCUMENTS, enumerate(texts)),
            "text",
            ChunkingConfig(size, overlap),
        )
    )


def assert_encoded(rows, text_column, encoder):
    expected = encoder.encode(pa.array([row[text_column] for row in rows]))
    assert [row["embedding"] for row in rows] == expected.tolist()
    assert {(row["model_name"], row["embedded_at"]) for row in rows} == {
        (encoder.name, NOW)
    }


def test_chunking_stops_at_first_chunk_reaching_end_of_text(spark):
    lengths = {
        1: [1],
        701: [701],
        800: [800],
        801: [800, 101],
        1500: [800, 800],
        1501: [800, 800, 101],
    }
    chunks = collect_chunks(spark, ["x" * length for length in lengths])
    for doc_id, expected in enumerate(lengths.values()):
        assert [
            len(text) for chunk_doc_id, _, text in chunks if chunk_doc_id == doc_id
        ] == expected


def test_blank_chunks_are_dropped_without_reindexing(spark):
    assert collect_chunks(spark, ["abc \xa0\x1c\thij", None, "", " \n"], 4, 1) == [
        (0, 0, "abc"),
        (0, 2, "hij"),
    ]


@pytest.mark.parametrize(("size", "overlap"), [(1, 0), (4, 1), (5, 4), (3, 0)])
def test_chunking_splits_by_code_point_for_any_text_length(spark, size, overlap):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aé📉  ", k=length)) for length in range(220)]
    expected = [
        (doc_id, index, chunk)
        for doc_id, text in enumerate(texts)
        for index, chunk in brute_force.windows(text, size, overlap).items()
    ]
    assert collect_chunks(spark, texts, size, overlap) == expected


@pytest.mark.parametrize(("size", "overlap"), [(4, 4), (4, 5), (0, 0), (4, -1)])
def test_chunking_config_rejects_invalid_overlap(size, overlap):
    with pytest.raises(ValueError, match="Overlap"):
        ChunkingConfig(size, overlap)


def test_skips_pages_that_fail_extraction(spark):
    pages = [
        page_row(1, "u", "4"),
        page_row(2, "u", "boom"),
        page_row(3, "u", "0"),
        page_row(4, "u", "2", status=404),
    ]
    texts_df = extract_main_text(
        frame(spark, ARTICLE_PAGES, pages), lambda html: "x" * int(html)
    )
    assert collect_tuples(texts_df, "fetch_id", "main_text") == [(1, "xxxx")]


def test_longer_refetched_page_adds_only_new_chunk_indexes_per_article(spark):
    news = [
        article("a", article_url="u"),
        article("b", article_url="u"),
        article("c", article_url=""),
    ]
    pages = [
        page_row(1, "u", "NEWSMORE", minute=5),
        page_row(2, "u", "old", minute=1),
        page_row(3, "", "none"),
    ]
    chunks_df = build_article_chunks(
        frame(spark, NEWS, news),
        frame(spark, ARTICLE_PAGES, pages),
        chunking=ChunkingConfig(4, 0),
    )
    expected = [("a_0", "old"), ("a_1", "MORE"), ("b_0", "old"), ("b_1", "MORE")]
    assert collect_tuples(chunks_df, "id", "chunk_text") == expected


@dataclass
class FixedEncoder:
    vector: list
    name: str = "fixed"
    width: int = 2

    def encode(self, texts):
        return np.array([self.vector] * len(texts))


def test_embed_accepts_custom_encoder_and_validates_its_output(spark):
    texts_df = frame(spark, "text string", [("a",), ("a",), (None,)])
    assert (
        collect_tuples(embed(texts_df, "text", FixedEncoder([1, 2])), "embedding")
        == [([1.0, 2.0],)] * 3
    )
    for vector in ([1, 2, 3], [1, np.nan]):
        with pytest.raises(Exception, match="must give 2 finite numbers"):
            embed(texts_df, "text", FixedEncoder(vector)).collect()


def test_extracted_text_matches_reference_tree_parser(spark, data_dir):
    expected = brute_force.extract_page_texts(read_table_rows(data_dir, ARTICLE_PAGES))
    actual = collect_tuples(
        corpus.extract_main_text(spark, data_dir),
        "fetch_id",
        "main_text",
        "text_length",
    )
    assert actual == [
        (fetch_id, text, len(text)) for fetch_id, text in sorted(expected.items())
    ]


def test_embeds_all_articles_missing_a_vector(spark, data_dir):
    embedded_ids = {row["id"] for row in read_table_rows(data_dir, ARTICLE_VECTORS)}
    missing_articles = [
        row for row in read_table_rows(data_dir, NEWS) if row["id"] not in embedded_ids
    ]
    appended_df = corpus.article_vector_append(spark, data_dir)
    columns = ["id", "ticker", "title", "published_utc"]
    expected = sorted(
        (*map(row.get, columns), brute_force.headline(row)) for row in missing_articles
    )
    assert collect_tuples(appended_df, *columns, "embedding_text") == expected
    assert_encoded(rows_of(appended_df), "embedding_text", get_encoder())


def test_embeds_all_new_chunks(spark, data_dir):
    tables = (
        read_table_rows(data_dir, spec) for spec in (NEWS, ARTICLE_PAGES, CHUNK_VECTORS)
    )
    columns = ["id", "article_id", "ticker", "chunk_index", "chunk_text"]
    expected = sorted(
        tuple(map(row.get, columns)) for row in brute_force.compute_new_chunks(*tables)
    )
    appended_df = corpus.chunk_vector_append(spark, data_dir)
    assert collect_tuples(appended_df, *columns) == expected
    assert_encoded(rows_of(appended_df), "chunk_text", get_encoder())


def test_reembedding_preserves_all_chunks(spark, data_dir):
    columns = ["id", "article_id", "ticker", "chunk_index", "chunk_text"]
    expected = sorted(
        (*map(row.get, columns), 768)
        for row in read_table_rows(data_dir, CHUNK_VECTORS)
    )
    reembedded_df = corpus.reembed_new_model(spark, data_dir)
    assert collect_tuples(reembedded_df, *columns, "vector_width") == expected
    assert_encoded(
        rows_of(reembedded_df), "chunk_text", get_encoder(corpus.WIDE_ENCODER)
    )


def test_daily_ingest_embeds_new_articles_in_same_run(spark, data_dir):
    new_articles = run_sql(NEWS_APPEND_NEW_SQL, data_dir).to_pylist()
    news = read_table_rows(data_dir, NEWS) + new_articles
    embedded_ids = {row["id"] for row in read_table_rows(data_dir, ARTICLE_VECTORS)}
    pages = read_table_rows(data_dir, ARTICLE_PAGES)
    chunks = read_table_rows(data_dir, CHUNK_VECTORS)
    expected = [
        (NEWS.name, a["id"], a["id"], a["ticker"], a["title"], None)
        for a in new_articles
    ]
    expected += [
        (
            ARTICLE_VECTORS.name,
            a["id"],
            a["id"],
            a["ticker"],
            brute_force.headline(a),
            384,
        )
        for a in news
        if a["id"] not in embedded_ids
    ]
    expected += [
        (
            CHUNK_VECTORS.name,
            c["id"],
            c["article_id"],
            c["ticker"],
            c["chunk_text"],
            384,
        )
        for c in brute_force.compute_new_chunks(news, pages, chunks)
    ]
    result_df = corpus.news_corpus_ingest(spark, data_dir)
    assert_same_rows(
        rows_of(result_df), [dict(zip(result_df.columns, row)) for row in expected]
    )
