"""Ticker suggestions from a matrix factorisation of all watchlists (Hu, Koren and Volinsky, 2008)."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.nearest import QUERIES_PER_STEP, nearest
from tickerloom.operators.partitioning import lookup_join
from tickerloom.operators.ranking import number_rows, top_k
from tickerloom.operators.watchlists import normalize_watchlist_entries
from tickerloom.runtime import materialize

MIN_TICKERS_FOR_HOLDOUT = 3

NUM_FACTORS = 48

# A fixed seed and block count make the fitted factors reproducible.
_ALS_PARAMS = {
    "rank": NUM_FACTORS,
    "maxIter": 8,
    "regParam": 3.0,
    "alpha": 10.0,
    "implicitPrefs": True,
    "seed": 1,
}
_PAIRS_PER_BLOCK = 1_000_000
_MIN_BLOCKS = 4
# Each checkpoint lets ALS clean up the shuffle files from earlier iterations.
_ITERATIONS_PER_CHECKPOINT = 2

# Tickers are searched in tiers, in descending order of factor norm.
_FIRST_TIER_SIZE = 2048
_TIER_GROWTH_FACTOR = 4
_SCORE_TOLERANCE = 1e-9

_PADDED_WIDTH = NUM_FACTORS + 2
_USER_PADDING = 0.01
_SQUARED_NORM_SQL = "aggregate(features, 0D, (total, x) -> total + x * x)"


def split_leave_last_out(watchlist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the watchlists into training and holdout sets.

    Returns the training pairs (``email``, ``ticker``, ``updated_at``) and a ``withheld_ticker`` for
    each ``email`` with enough tickers. The latest is held out, with ties broken by ascending ticker.
    """
    grouped_entries = normalize_watchlist_entries(watchlist).groupBy("email", "ticker")
    pairs = materialize(grouped_entries.agg(F.max("updated_at").alias("updated_at")))
    latest_ticker = F.min_by("ticker", F.struct(-F.unix_micros("updated_at"), "ticker"))
    holdout = (
        pairs.groupBy("email")
        .agg(F.count("*").alias("held"), latest_ticker.alias("ticker"))
        .filter(F.col("held") >= MIN_TICKERS_FOR_HOLDOUT)
    )
    training_pairs = pairs.join(holdout, ["email", "ticker"], "left_anti")
    return training_pairs, holdout.selectExpr("email", "ticker AS withheld_ticker")


def suggest_tickers(pairs: DataFrame, count: int = 5) -> DataFrame:
    """Return each user's top ``count`` unwatched tickers, drawn from other users' watchlists.

    ALS trains on all pairs at a cost linear in their number, even if a user watches much of the
    market. For a user with n tickers, the top n + ``count`` candidates are retrieved so that
    enough remain after excluding those already watched.
    """
    pairs = materialize(pairs.select("email", "ticker"))
    users = materialize(
        number_rows(pairs.groupBy("email").count(), [], ["email"], "user")
    )
    tickers = materialize(
        number_rows(pairs.select("ticker").distinct(), [], ["ticker"], "item")
    )
    if not (num_pairs := pairs.count()):
        return pairs.selectExpr(
            "email", "1 AS suggestion_rank", "ticker", "0D AS score"
        )
    indexed_pairs = lookup_join(
        pairs, users.drop("count"), ["email"], salt_by=["ticker"]
    )
    ratings = lookup_join(
        indexed_pairs, tickers, ["ticker"], salt_by=["user"]
    ).selectExpr("user", "item", "1F AS rating")
    num_blocks = max(num_pairs // _PAIRS_PER_BLOCK, _MIN_BLOCKS)
    sorted_ratings = ratings.repartition(
        num_blocks, "user", "item"
    ).sortWithinPartitions("user", "item")
    als = ALS(
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=_ITERATIONS_PER_CHECKPOINT,
        **_ALS_PARAMS,
    )
    model = als.fit(sorted_ratings)
    user_factors = users.join(
        _round_factors(model.userFactors).toDF("user", "features"), "user"
    )
    ticker_factors = tickers.join(
        _round_factors(model.itemFactors).toDF("item", "features"), "item"
    )
    return rank_unwatched_tickers(user_factors, ticker_factors, pairs, count)


def rank_unwatched_tickers(
    users: DataFrame, tickers: DataFrame, pairs: DataFrame, count: int
) -> DataFrame:
    """Return each user's top ``count`` tickers by factor inner product, excluding existing ``pairs``.

    The result matches brute-force scoring. An inner product is bounded by the product of the norms,
    so a user's search stops early once their top scores exceed the bound for all remaining tiers
    (Teflioudi, Gemulla and Mykytiuk, 2015).

    Args:
        users: ``email``, a numeric ``user`` id, the ``count`` of their pairs, and ``features``.
        tickers: ``ticker``, its 1-based ``item`` index in ascending ticker order, and ``features``.
    """
    users = materialize(
        users.withColumn("square", F.expr(_SQUARED_NORM_SQL)).withColumn(
            "k", F.expr(f"int(count + {count})")
        )
    )
    corpus = _assign_tiers(_pad_to_equal_norm(tickers))
    tier_max_norms = sorted(corpus.groupBy("tier").agg(F.max("length")).collect())

    def select_top_unwatched(scores: DataFrame) -> DataFrame:
        unwatched = scores.join(pairs, ["email", "ticker"], "left_anti")
        return top_k(
            unwatched, ["email"], [F.desc("score"), "ticker"], count, "suggestion_rank"
        )

    # All tickers tie for users with all-zero factors, so take them in ascending order.
    tied_items = users.filter("square = 0").selectExpr(
        "email", "explode(sequence(1L, k)) AS item"
    )
    tied_candidates = lookup_join(
        tied_items, corpus.select("item", "id"), ["item"], salt_by=["email"]
    )
    results = [
        select_top_unwatched(
            tied_candidates.selectExpr("email", "id AS ticker", "0D AS score")
        )
    ]

    pending_users = users.filter("square != 0")
    running_top_k = results[0].limit(0)
    for next_index, (tier, _) in enumerate(tier_max_norms, 1):
        scores = _score_top_k(pending_users, corpus.filter(F.col("tier") == tier))
        running_top_k = materialize(
            select_top_unwatched(
                scores.unionByName(running_top_k.drop("suggestion_rank"))
            )
        )
        if next_index == len(tier_max_norms):
            break
        cutoff_scores = running_top_k.filter(F.col("suggestion_rank") == count).select(
            "email", "score"
        )
        upper_bound = (
            F.sqrt(F.col("square") / (F.col("square") + _USER_PADDING**2))
            * tier_max_norms[next_index][1]
        )
        may_improve = F.isnull("score") | (
            F.col("score") <= upper_bound + _SCORE_TOLERANCE
        )
        pending_users = materialize(
            pending_users.join(cutoff_scores, "email", "left")
            .filter(may_improve)
            .drop("score")
        )
        if pending_users.isEmpty():
            break
        results.append(running_top_k.join(pending_users, "email", "left_anti"))
        running_top_k = running_top_k.join(pending_users, "email", "left_semi")
    return reduce(DataFrame.unionByName, results, running_top_k).select(
        "email", "suggestion_rank", "ticker", "score"
    )


def hit_rate(suggestions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the number of holdout users and how many had their held-out ticker suggested."""
    suggested = suggestions.selectExpr(
        "email", "ticker AS withheld_ticker", "true AS is_hit"
    )
    return holdout.join(suggested, ["email", "withheld_ticker"], "left").selectExpr(
        "count(*) AS cases", "count(is_hit) AS hits"
    )


def _round_factors(factors: DataFrame) -> DataFrame:
    """Round factors to four decimals, since later digits depend on floating-point summation order."""
    return factors.selectExpr(
        "id", "transform(features, x -> rint(x * 1e4) / 1e4) AS features"
    )


def _pad_to_equal_norm(tickers: DataFrame) -> DataFrame:
    """Pad ticker factors to the same norm, so cosine similarity and inner product rank identically.

    ``length`` is the ratio of the original norm to the padded norm.
    """
    vectors = materialize(tickers.withColumn("square", F.expr(_SQUARED_NORM_SQL)))
    padded_squared_norm = 1 + vectors.agg(F.max("square")).first()[0]
    padded = F.concat(
        "features", F.array(F.sqrt(padded_squared_norm - F.col("square")), F.lit(0.0))
    )
    relative_norm = F.sqrt(F.col("square") / padded_squared_norm)
    return vectors.select(
        F.col("ticker").alias("id"),
        "item",
        padded.alias("embedding"),
        relative_norm.alias("length"),
    )


def _assign_tiers(corpus: DataFrame) -> DataFrame:
    ranked = number_rows(corpus, [], [F.desc("length"), "item"], "place")
    tier = F.expr(
        f"greatest(ceil(log({_TIER_GROWTH_FACTOR}, place / {_FIRST_TIER_SIZE})), 0)"
    )
    return materialize(ranked.withColumn("tier", tier))


def _score_top_k(users: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the ``k`` highest-scoring tickers in ``corpus`` for each user."""
    # The last component is zero in every ticker vector, so it only damps scores for users with near-zero factors.
    queries = users.selectExpr(
        "user AS query_id",
        f"concat(features, array(0D, {_USER_PADDING}D)) AS embedding",
        "k",
    )
    # A tier spans few partitions, so distribute large user sets across tasks instead of broadcasting them.
    broadcast_threshold = QUERIES_PER_STEP * 8 * _PADDED_WIDTH
    candidates = nearest(
        queries,
        corpus.select("id", "embedding"),
        width=_PADDED_WIDTH,
        max_broadcast_bytes=broadcast_threshold,
    )
    user_candidates = candidates.join(
        users.selectExpr("user AS query_id", "email"), "query_id"
    )
    return user_candidates.selectExpr("email", "id AS ticker", "1 - distance AS score")
