"""Tests for physical plan properties that matter at scale but do not show up in results on small datasets."""

import re
from datetime import date

import pytest

from tests.builders import bar
from tests.support import (
    assert_matches_sql,
    frame,
    get_physical_plan,
    find_shuffled_scans,
)
from tickerloom.operators import article_filters
from tickerloom.operators.keyed import get_rows_to_upsert
from tickerloom.queries.catalogue import all_queries
from tickerloom.schemas import PRICES
from tickerloom.sources.lake import Snapshot

QUERIES = all_queries()


@pytest.fixture
def plan(spark, data_root, scattered):
    return lambda name: get_physical_plan(
        QUERIES[name].run(spark, str(data_root / "sf0.001"))
    )


def operators(plan):
    """Return the operator names in a physical plan, in bottom-up order starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def shuffled(spark, scattered, monkeypatch):
    """Record the ``find_shuffled_scans`` results for every checkpointed intermediate DataFrame."""
    shuffled_scans = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: shuffled_scans.extend(find_shuffled_scans(df))
        or original_checkpoint(df),
    )
    return shuffled_scans


SEARCH_QUERY_NAMES = [
    "semantic_search",
    "semantic_search_by_date",
    "article_search",
    "watchlist_semantic_search",
]


@pytest.mark.parametrize("news_fits", [True, False])
@pytest.mark.parametrize("name", SEARCH_QUERY_NAMES)
def test_search_does_not_shuffle_vectors_or_news(
    spark, data_root, shuffled, monkeypatch, name, news_fits
):
    fits_broadcast_results = iter([news_fits, True])
    monkeypatch.setattr(
        article_filters, "fits_broadcast", lambda _: next(fits_broadcast_results)
    )
    hits_df = QUERIES[name].run(spark, str(data_root / "sf0.01"))
    assert not re.search(
        "vectors|news", " ".join(shuffled + find_shuffled_scans(hits_df))
    )
    assert_matches_sql(hits_df, QUERIES[name].sql, str(data_root / "sf0.01"))


@pytest.mark.parametrize("name", [*SEARCH_QUERY_NAMES[1:], "research_brief"])
def test_hits_match_sql_when_requested_news_is_too_large_to_broadcast(
    spark, data_root, scattered, monkeypatch, name
):
    monkeypatch.setattr(article_filters, "fits_broadcast", lambda _: False)
    monkeypatch.setattr(article_filters, "SHORTLIST_FACTOR", 1)
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir)


def test_small_upsert_does_not_shuffle_target_table(spark, data_root, scattered):
    target_df = Snapshot(spark, str(data_root / "sf0.001"))[PRICES]
    changes_df = get_rows_to_upsert(
        frame(spark, PRICES, [bar("A", 2, 1.0)]),
        target_df,
        PRICES.key,
        ["updated_at"],
        "last",
    )
    assert find_shuffled_scans(target_df.distinct()) and not find_shuffled_scans(
        changes_df
    )


def test_prices_are_partitioned_by_month(spark, lake):
    table = lake.table(PRICES)
    table.merge(
        frame(
            spark, PRICES, [bar("A", date(2023, 12, 29), 1.0), bar("A", 2, 2.0)]
        ).coalesce(1)
    )
    table.compact()
    assert sorted(path.split("/")[-2] for path in table.read().inputFiles()) == [
        "in_month=202312",
        "in_month=202401",
    ]
    assert table.read().columns == list(PRICES.columns)


@pytest.mark.parametrize(
    "name",
    [
        "chunk_documents",
        "news_feed_articles",
        "latest_quote",
        "trailing_bars",
        "price_move_news",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", " ".join(operators(plan(name)))
    )


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("bar_feed_rows", 1),
        ("price_summary_from_feed", 1),
        ("news_feed_articles", 2),
        ("recent_records", 2),
    ],
)
def test_filters_do_not_reparse_json(plan, name, parses):
    assert plan(name).count("from_json(") == parses


@pytest.mark.parametrize(
    "name",
    ["recent_news", "ticker_keywords", "watchlist_news_digest", "previous_close"],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["embedding_backlog", "chunks_with_articles"])
def test_unused_embedding_and_payload_columns_are_pruned(plan, name):
    assert not re.search("ReadSchema:.*(embedding|payload)", plan(name))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("recent_news", "GreaterThanOrEqual(published_utc"),
        ("previous_close", "LessThan(trade_date"),
        ("watchlist_dashboard", "GreaterThanOrEqual(trade_date"),
        ("trailing_bars", "GreaterThanOrEqual(trade_date"),
        ("research_brief", "GreaterThanOrEqual(trade_date"),
        ("latest_quote", "EqualTo(operation,price_latest)"),
        ("bar_feed_rows", "EqualTo(endpoint,range)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, condition):
    assert re.search(f"PushedFilters:.*{re.escape(condition)}", plan(name))
