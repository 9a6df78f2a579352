import json
import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from tests.builders import article
from tests.support import frame, collect_tuples
from tickerloom.operators.components import connected_components
from tickerloom.operators.peers import ticker_peer_groups
from tickerloom.schemas import NEWS


def make_news_with_tickers(spark, ticker_lists):
    payloads = (json.dumps({"tickers": tickers}) for tickers in ticker_lists)
    return frame(
        spark,
        NEWS,
        [article(str(n), payload=payload) for n, payload in enumerate(payloads)],
    )


def brute_force_peer_groups(ticker_lists, min_articles):
    ticker_sets = [set(tickers or ()) - {None} for tickers in ticker_lists]
    neighbors = defaultdict(set)
    for (ticker, other), count in Counter(
        pair for tickers in ticker_sets for pair in permutations(tickers, 2)
    ).items():
        if count >= min_articles:
            neighbors[ticker].add(other)
    for ticker in sorted(set().union(*ticker_sets)):
        group = {ticker}
        while (
            expanded := group.union(*(neighbors[member] for member in group))
        ) != group:
            group = expanded
        yield ticker, min(group), len(group), len(neighbors[ticker])


@pytest.mark.parametrize("min_articles", [2, 3])
def test_peer_groups_match_brute_force(spark, scattered, min_articles):
    rng = random.Random(10)
    sectors = [[f"T{sector}.{n}" for n in range(12)] + [None] for sector in range(12)]
    ticker_lists = [
        rng.choices(rng.choice(sectors), k=rng.choice([1, 2, 3, 9])) for _ in range(110)
    ]
    ticker_lists += [*ticker_lists[:15], *ticker_lists[:5], None, []]
    groups_df = ticker_peer_groups(
        make_news_with_tickers(spark, ticker_lists), min_articles
    )
    assert collect_tuples(groups_df) == list(
        brute_force_peer_groups(ticker_lists, min_articles)
    )


def test_duplicate_market_wide_articles_avoid_pair_explosion(spark):
    all_tickers = [f"T{n:05}" for n in range(30_000)]
    groups_df = ticker_peer_groups(
        make_news_with_tickers(spark, [all_tickers, all_tickers[::-1]])
    )
    summary_df = groups_df.groupBy("group_id", "group_size", "link_count").count()
    assert collect_tuples(summary_df) == [("T00000", 30_000, 29_999, 30_000)]


def test_distinct_market_wide_articles_avoid_pair_explosion(spark):
    all_tickers = [f"T{n:05}" for n in range(30_000)]
    groups_df = ticker_peer_groups(
        make_news_with_tickers(
            spark, [all_tickers, [*all_tickers[1:], "NEW"], all_tickers[:20_000]]
        )
    )
    summary_df = groups_df.groupBy("group_id", "group_size", "link_count").count()
    assert collect_tuples(summary_df) == [
        ("NEW", 1, 0, 1),
        ("T00000", 30_000, 19_999, 1),
        ("T00000", 30_000, 29_998, 10_000),
        ("T00000", 30_000, 29_999, 19_999),
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_single_connected_component(spark, scattered, shuffled):
    nodes = list(range(2000))
    if shuffled:
        random.Random(11).shuffle(nodes)
    edges_df = frame(
        spark, "a int, b int", [*pairwise(nodes), (5000, 5000), (7001, 7000)]
    )
    assert collect_tuples(connected_components(edges_df)) == [
        *((n, 0) for n in range(1, 2000)),
        (7001, 7000),
    ]
