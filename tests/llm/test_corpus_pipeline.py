import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    ids_crc32,
    insulting,
    ordinary,
    generate_random_text,
)
from tests.support import frame, collect_tuples

ITEM = generate_random_text(1, 25)
PASSAGE = generate_random_text(2, 60)
CLEAN_DOCS = [
    *((n, ordinary(n, 120)) for n in range(60)),
    *enumerate(EDGE_CASE_TEXTS, 60),
]
TOXIC_DOCS = [(n, insulting(n, 120)) for n in range(100, 130)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[3][1]),
    (201, replace_random_words(CLEAN_DOCS[4][1], 1, 1)),
]
SHARED_PASSAGE_DOCS = [
    (300, f"{ordinary(300, 80)}({PASSAGE})"),
    (301, f"{ordinary(301, 80)}[{PASSAGE}]"),
]
CONTAMINATED_DOCS = [(400, f"{ordinary(400, 50)} {ITEM} {ordinary(401, 50)}")]


@pytest.fixture
def tables(spark, tmp_path):
    rows = [
        (n, text, "en", "web", len(text or ""))
        for n, text in CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
    ]
    table_specs = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": (
            "doc_id long, toxic int",
            [(n, int(n >= 100)) for n, _ in CLEAN_DOCS + TOXIC_DOCS],
        ),
        "benchmark": ("item_id long, text string", [(1, ITEM)]),
    }
    for name, (schema, table_rows) in table_specs.items():
        frame(spark, schema, table_rows).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.usefixtures("either_plan")
def test_stages_remove_expected_content_and_rerun_resumes_from_checkpoints(
    spark, tables, plain_ids, monkeypatch
):
    packed = collect_tuples(
        corpus_pipeline.run(spark, tables, f"{tables}/out"), "doc_id", "ids_crc32"
    )

    expected = dict(
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
    )
    for (name, _), removed in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, DUPLICATE_DOCS, [], CONTAMINATED_DOCS]
    ):
        stage_df = spark.read.parquet(f"{tables}/out/{name}/*")
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dict(removed)
        }
        assert (
            stage_df.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
        )
        assert collect_tuples(stage_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(expected)
        ]
    texts = {
        doc_id: text and text.replace(PASSAGE, "") for doc_id, text in expected.items()
    }
    assert collect_tuples(stage_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text or "")) for n, text in texts.items()
    ]
    assert packed == sorted(
        (doc_id, ids_crc32([*plain_ids(text), 2])) for doc_id, text in texts.items()
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, tables, f"{tables}/out"), "doc_id", "ids_crc32"
        )
        == packed
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "twice"), (1, "twice"), (None, "no id"), (2, ""), (3, None)]]
)
def test_filter_stages_preserve_clean_rows_and_all_columns(spark, tables, rows):
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert collect_tuples(stage(spark, docs, tables)) == collect_tuples(docs)
