import re
from types import SimpleNamespace

import pytest

from tests.builders import news_response
from tests.support import at, frame, rows_of, stopped_after_writing, collect_tuples
from tickerloom import cli, runtime
from tickerloom.queries.catalogue import all_queries
from tickerloom.schemas import NEWS, NEWS_RESPONSES
from tickerloom.sources import serving
from tickerloom.sources.lake import Lake, Table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_ingest_reembed_and_search_end_to_end(run, spark, data_root, tmp_path):
    lake = Lake(spark, str(tmp_path), str(data_root / "sf0.001"))
    common_args = ["--lake", lake.root, "--base", lake.base, "--now", "2024-01-31"]
    initial_article_count = lake.table(NEWS).read().count()
    with pytest.raises(ValueError, match="holds vectors of"):
        run("ingest-news", *common_args)
    run("ingest-news", *common_args, "--allow-mixed-models", "--chunk-size", 400)
    run("compact", NEWS.name, *common_args)
    assert lake.table(NEWS).read().count() > initial_article_count

    encoder_args = [*common_args, "--encoder", "hashed-words-768"]
    run("reembed", *encoder_args, "--target-table", "wide")
    assert "passages" in run("index", *encoder_args, "--chunk-vector-table", "wide")
    search_args = ["What did lenders ask?", *encoder_args, "--top-k", 2]
    exact_output = run("search", *search_args, "--chunk-vector-table", "wide")
    indexed_output = run("search-index", *search_args, "--share", 1)
    distances = [
        list(map(float, re.findall(r"\b0\.\d{6,}", output)))
        for output in (exact_output, indexed_output)
    ]
    assert len(distances[0]) == 2 and distances[1] == pytest.approx(
        distances[0], abs=1e-6
    )


@pytest.mark.parametrize(
    "command",
    [
        "sync-news",
        "ingest-prices",
        "sync-records",
        "quarantine",
        "apply-requests",
        "refresh-watchlist",
        "repair",
    ],
)
def test_jobs_run_on_empty_lake(run, tmp_path, command):
    run(command, "--lake", tmp_path)


def test_incremental_sync_loads_late_arriving_rows_and_skips_processed_rows(
    run, spark, lake
):
    def append_and_sync(article_id, fetched_minute, now_minute):
        response = news_response(
            now_minute, "AAA", {"id": article_id}, minute=fetched_minute
        )
        lake.table(NEWS_RESPONSES).append(frame(spark, NEWS_RESPONSES, [response]))
        run(
            "sync-news",
            "--lake",
            lake.root,
            "--new-only",
            "--now",
            at(now_minute).isoformat(),
        )

    append_and_sync("on time", fetched_minute=0, now_minute=1)
    with stopped_after_writing(NEWS):
        append_and_sync("in a stopped run", fetched_minute=1, now_minute=2)
    append_and_sync("days late", fetched_minute=-5000, now_minute=3)
    synced_rows = collect_tuples(lake.table(NEWS).read(), "id", "synced_at")
    assert synced_rows == [
        ("days late", at(3)),
        ("in a stopped run", at(3)),
        ("on time", at(1)),
    ]


def test_daily_job_fails_before_writing_on_cluster_without_serving_store(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(serving, "is_single_process", lambda _: False)
    monkeypatch.delattr(Table, "write")
    with pytest.raises(RuntimeError, match=serving.URL_SETTING):
        all_queries()["news_corpus_ingest"].run(spark, str(data_root / "sf0.001"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
