from collections import Counter
from dataclasses import replace

from tests import brute_force
from tests.builders import article, chunk_row
from tests.support import at, frame, rows_of, read_table_rows, collect_tuples
from tickerloom.functions.encoders import HashingEncoder
from tickerloom.plans.corpus_repair import repair_article_vectors, repair_chunk_vectors
from tickerloom.queries import NOW
from tickerloom.queries.corpus import corpus_repair
from tickerloom.schemas import ARTICLE_VECTORS, CHUNK_VECTORS, NEWS

ENCODER = HashingEncoder("tiny", 2)


def run_idempotent_repair(spark, lake, spec, rows, repair_fn):
    """Run the repair twice, assert the second run is a no-op, and return the first run's actions and the table."""
    frame(spark, spec, rows).write.parquet(f"{lake.root}/{spec.name}.parquet")
    table = replace(lake, base=lake.root).table(spec.with_width(2))
    news_df = frame(
        spark, NEWS, [article(article_id, published_utc=at(3)) for article_id in "abcd"]
    )
    actions = collect_tuples(repair_fn(table, news_df, ENCODER, at(9)))
    assert set(
        collect_tuples(
            repair_fn(table, news_df, ENCODER, at(10)), "action", "rows_before"
        )
    ) == {("kept", 1)}
    assert table.rows_of(table.finished_batches()[1:]).isEmpty()
    return actions, table.read()


def test_article_repair_keeps_latest_valid_row_or_reembeds(spark, lake):
    def vector_row(article_id, embedding, minute=0, title=None):
        return (
            article_id,
            "OLD",
            title or f"Title {article_id}",
            None,
            embedding,
            "stored",
            at(minute),
        )

    rows = [
        vector_row("a", [1.0, 0.0]),
        *[vector_row("a", [2.0, 0.0], 1)] * 2,
        vector_row("a", [3.0, 0.0], 2, "Outdated"),
    ]
    rows += [
        vector_row("b", [1.0, 0.0], title="Title b "),
        vector_row("gone", [1.0, 0.0]),
    ]
    rows += [vector_row("c", embedding) for embedding in (None, [0.0, 0.0], [1.0])]
    actions, repaired_df = run_idempotent_repair(
        spark, lake, ARTICLE_VECTORS, rows, repair_article_vectors
    )
    assert actions == [
        ("a", "kept", 4),
        ("b", "reembedded", 1),
        ("c", "reembedded", 3),
        ("gone", "deleted", 1),
    ]
    assert collect_tuples(repaired_df.drop("embedding")) == [
        ("a", "AAA", "Title a", at(3), "stored", at(1)),
        ("b", "AAA", "Title b", at(3), "tiny", at(9)),
        ("c", "AAA", "Title c", at(3), "tiny", at(9)),
    ]


def test_chunk_repair_syncs_with_parent_article(spark, lake):
    rows = [
        chunk_row("a", 0, [1.0, 0.0]),
        chunk_row("a", 1, [0.0, 0.0]),
        chunk_row("gone", 0, [1.0, 0.0]),
    ]
    actions, repaired_df = run_idempotent_repair(
        spark, lake, CHUNK_VECTORS, rows, repair_chunk_vectors
    )
    assert actions == [
        ("a_0", "kept", 1),
        ("a_1", "reembedded", 1),
        ("gone_0", "deleted", 1),
    ]
    assert collect_tuples(repaired_df, "id", "ticker", "model_name") == [
        ("a_0", "AAA", "test-model"),
        ("a_1", "AAA", "tiny"),
    ]


def test_repair_query_reports_every_stored_id(spark, data_dir):
    news_by_id = {row["id"]: row for row in read_table_rows(data_dir, NEWS)}
    reports = {
        (row["table_name"], row["id"]): row
        for row in rows_of(corpus_repair(spark, data_dir))
    }
    for spec in (ARTICLE_VECTORS, CHUNK_VECTORS):
        stored_rows = read_table_rows(data_dir, spec)
        for vector_id, count in Counter(row["id"] for row in stored_rows).items():
            report, versions = reports.pop((spec.name, vector_id)), [
                row for row in stored_rows if row["id"] == vector_id
            ]
            news_row, expected = news_by_id.get(
                versions[0].get("article_id", vector_id)
            ), ("deleted", None, None)
            if news_row:
                current_rows = [
                    row
                    for row in versions
                    if row.get("title", news_row["title"]) == news_row["title"]
                ]
                valid_times = [
                    row["embedded_at"]
                    for row in current_rows
                    if brute_force.is_usable(row["embedding"], 384)
                ]
                expected = (
                    "kept" if valid_times else "reembedded",
                    news_row["ticker"],
                    max(valid_times, default=NOW),
                )
            assert (
                report["action"],
                report["ticker"],
                report["embedded_at"],
            ) == expected
            assert report["rows_before"] == count
    assert not reports
