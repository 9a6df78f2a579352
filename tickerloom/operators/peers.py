"""Peer groups: connected components of the graph of ticker co-occurrences in news articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.components import connected_components
from tickerloom.operators.news import extract_article_tickers
from tickerloom.operators.partitioning import salted_join, repartition_small_input
from tickerloom.runtime import materialize

# The ticker set self-join fans each row out to all members, so it uses a lower salting threshold.
_MEMBERS_PER_SALT = 256


def ticker_peer_groups(news: DataFrame, min_articles: int = 2) -> DataFrame:
    """Return each mentioned ticker with its peer group, group size and number of direct links.

    Two tickers are linked if at least ``min_articles`` articles mention both. The group ID is the
    smallest ticker in the group.
    """
    memberships = _build_ticker_set_memberships(news)
    ticker_classes = materialize(_group_equivalent_tickers(memberships))
    representatives = ticker_classes.filter("ticker = delegate").select(
        "ticker", "cohort_size"
    )
    representative_memberships = salted_join(
        memberships, representatives, ["ticker"], salt_by=["roster"]
    )
    edges = materialize(
        _build_cooccurrence_edges(materialize(representative_memberships), min_articles)
    )
    link_counts = edges.groupBy(F.col("ticker").alias("delegate")).agg(
        F.sum("link_count").alias("link_count")
    )
    components = connected_components(edges.select("ticker", "partner")).toDF(
        "delegate", "root"
    )
    ticker_groups = materialize(
        salted_join(
            ticker_classes,
            link_counts.join(components, "delegate", "left"),
            ["delegate"],
            salt_by=["ticker"],
        ).selectExpr(
            "ticker",
            "IF(link_count = 0, ticker, coalesce(root, delegate)) AS group_id",
            "link_count",
        )
    )
    group_sizes = ticker_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    with_group_size = salted_join(
        ticker_groups, group_sizes, ["group_id"], salt_by=["ticker"]
    )
    return with_group_size.select("ticker", "group_id", "group_size", "link_count")


def _group_equivalent_tickers(memberships: DataFrame) -> DataFrame:
    """Group tickers that belong to exactly the same ticker sets into equivalence classes.

    Such tickers have the same links, so the smallest one (``delegate``) represents the class.
    """
    signature = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "roster.id")).alias(f"half{seed}")
            for seed in (0, 1)
        )
    )
    signatures = materialize(
        memberships.groupBy("ticker").agg(signature.alias("rosters"))
    )
    classes = signatures.groupBy("rosters").agg(
        F.min("ticker").alias("delegate"), F.count("*").alias("cohort_size")
    )
    return salted_join(signatures, classes, ["rosters"], salt_by=["ticker"]).drop(
        "rosters"
    )


def _build_ticker_set_memberships(news: DataFrame) -> DataFrame:
    """Return one row per member of each distinct ticker set (``roster``) that articles mention."""
    ticker_set = F.struct(
        F.size("members").alias("size"),
        F.unhex(F.md5(F.to_json("members"))).alias("id"),
        F.col("count").alias("articles"),
        F.array_min("members").alias("head"),
    )
    set_counts = (
        extract_article_tickers(repartition_small_input(news.select("payload")))
        .groupBy("members")
        .count()
    )
    return materialize(
        set_counts.withColumn("roster", ticker_set).select(
            "roster", F.explode("members").alias("ticker")
        )
    )


def _build_cooccurrence_edges(memberships: DataFrame, min_articles: int) -> DataFrame:
    """Build a compressed edge list (``ticker``, ``partner``, ``link_count``) for the representatives.

    A ticker's largest ticker set, its primary set (``home``), is never expanded into pairs. If that
    set meets ``min_articles``, all its members are linked, and one edge to its smallest ticker
    (``head``) represents those links. Otherwise, any linked ticker must also co-occur in a secondary
    set, and is then looked up in the primary set. A market-wide article, or any number of
    duplicates of it, therefore costs only one row per ticker mentioned.
    """
    primary_sets = memberships.groupBy("ticker").agg(F.max("roster").alias("home"))
    primary_meets_threshold = F.col("home.articles") >= min_articles
    primary_edges = primary_sets.select(
        "ticker",
        F.when(primary_meets_threshold, F.col("home.head"))
        .otherwise(F.col("ticker"))
        .alias("partner"),
        F.when(primary_meets_threshold, F.col("home.size") - 1)
        .otherwise(0)
        .alias("link_count"),
    )

    multi_ticker_memberships = memberships.filter("roster.size > 1")
    set_members = multi_ticker_memberships.selectExpr(
        "roster.id AS roster_id", "ticker AS partner", "cohort_size"
    )
    secondary_memberships = materialize(
        salted_join(
            multi_ticker_memberships, primary_sets, ["ticker"], salt_by=["roster"]
        )
        .filter("roster.id != home.id")
        .selectExpr("ticker", "home", "roster.id AS roster_id", "roster.articles")
    )
    cooccurrences = salted_join(
        secondary_memberships,
        set_members,
        ["roster_id"],
        salt_by=["ticker"],
        rows_per_salt=_MEMBERS_PER_SALT,
    )
    candidate_edges = (
        cooccurrences.withColumn(
            "link_count", F.expr("cohort_size - int(ticker = partner)")
        )
        .filter("link_count > 0")
        .groupBy("ticker", "partner", "link_count", "home")
        .agg(F.sum("articles").alias("articles"))
        .withColumn("roster_id", F.col("home.id"))
        .join(
            set_members.withColumn("shares_home", F.lit(True)),
            ["roster_id", "partner"],
            "left",
        )
    )
    primary_article_count = F.expr("IF(shares_home, home.articles, 0)")
    is_secondary_edge = (primary_article_count < min_articles) & (
        primary_article_count + F.col("articles") >= min_articles
    )
    secondary_edges = candidate_edges.filter(is_secondary_edge).select(
        "ticker", "partner", "link_count"
    )
    return primary_edges.unionByName(secondary_edges)
