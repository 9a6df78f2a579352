"""Approximate nearest neighbour search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Each query probes the cells that contain candidates for it, nearest centroid first, until the
candidate count reaches both the fraction ``share`` of the index size and the requested number of
hits. Distances are always exact, and the search is exhaustive when ``share`` is 1.

``index_df`` holds the indexed rows: ``id``, ``article_id``, a packed ``embedding`` and its ``cell``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.article_filters import prefilter_articles, with_chunk_text
from tickerloom.operators.cells import Cells, rank_cells
from tickerloom.operators.nearest import nearest, part_of
from tickerloom.operators.partitioning import broadcast_if_small, lookup_join
from tickerloom.operators.search import (
    DEFAULT_HITS,
    HIT_COLUMNS,
    MAX_AGENT_HITS,
    agent_hit_limit,
    filter_valid_questions,
    to_hits,
    to_passages,
    to_knn_queries,
    join_hits_with_articles,
    publication_bounds,
)
from tickerloom.runtime import materialize

INDEXED_HITS = 10
PROBE_PERCENTS = (1, 5, 10, 25, 50, 100)

_DAY_MICROS = 86_400_000_000
_HAS_FILTER_SQL = "ticker IS NOT NULL OR earliest IS NOT NULL OR latest IS NOT NULL"


def indexed_search(
    questions: DataFrame,
    cells: Cells,
    index_df: DataFrame,
    news: DataFrame,
    *,
    share: float | None = None,
    k: int = INDEXED_HITS,
) -> DataFrame:
    """Return the ``k`` nearest chunks for each question, ignoring the question's filters."""
    queries = to_knn_queries(filter_valid_questions(questions, cells.width), k)
    probes = materialize(rank_cells(queries, cells, max(cells.candidates(share), k)))
    corpus = _filter_to_probed_cells(index_df, probes).withColumn(
        "part", part_of("cell")
    )
    hits = nearest(
        queries,
        corpus,
        width=cells.width,
        scope=probes.select("query_id", part_of("cell").alias("part")),
    )
    return join_hits_with_articles(to_hits(hits), news).select(
        *HIT_COLUMNS, "ticker", "title", "distance"
    )


def indexed_search_by_ticker(
    questions: DataFrame,
    cells: Cells,
    index_df: DataFrame,
    news: DataFrame,
    *,
    share: float | None = None,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Return the ``k`` nearest chunks within each question's ticker, even for tickers with few chunks."""
    ticker_questions = filter_valid_questions(questions, cells.width).filter(
        "ticker IS NOT NULL"
    )
    null_bounds = [
        F.lit(None).cast("long").alias(name) for name in ("earliest", "latest")
    ]
    queries = to_knn_queries(ticker_questions, k, F.col("ticker"), *null_bounds)
    hits = _find_filtered_neighbours(
        queries, cells, index_df, news, max(cells.candidates(share), k)
    )
    ticker_hits = to_hits(hits.join(queries.select("query_id", "ticker"), "query_id"))
    return ticker_hits.select(
        "question_id", "hit_rank", "ticker", "chunk_id", "article_id", "distance"
    )


def indexed_passage_search(
    questions: DataFrame,
    cells: Cells,
    index_df: DataFrame,
    news: DataFrame,
    chunks: DataFrame,
    *,
    share: float | None = None,
) -> DataFrame:
    """Run the agent's filtered search against the index, returning passage text and source links.

    The index does not store text, so it is looked up in ``chunks`` for the final hits only.
    """
    queries = to_knn_queries(
        filter_valid_questions(questions, cells.width),
        agent_hit_limit(),
        F.col("ticker"),
        *publication_bounds(),
    )
    hits = _find_filtered_neighbours(
        queries, cells, index_df, news, max(cells.candidates(share), MAX_AGENT_HITS)
    )
    return to_passages(with_chunk_text(materialize(hits), chunks), news)


def compute_recall_curve(
    questions: DataFrame,
    cells: Cells,
    index_df: DataFrame,
    probe_percents: Sequence[int] = PROBE_PERCENTS,
    k: int = INDEXED_HITS,
) -> DataFrame:
    """Compute recall and the fraction of rows scanned for each percentage of cells probed."""
    queries = to_knn_queries(filter_valid_questions(questions, cells.width), k)
    true_hits = (
        nearest(queries, index_df.select("id", "embedding", "cell"), width=cells.width)
        .groupBy("query_id", "cell")
        .agg(F.count("*").alias("true_hits"))
    )

    def build_curve_point(percent: int):
        is_probed = F.col("cell_rank") <= math.ceil(percent * len(cells) / 100)
        ratios = [
            F.coalesce(
                F.try_divide(F.sum(is_probed.cast("int") * F.col(name)), F.sum(name)),
                F.lit(1.0),
            )
            for name in ("true_hits", "cell_size")
        ]
        return F.struct(
            F.lit(percent).alias("probe_percent"),
            ratios[0].alias("recall"),
            ratios[1].alias("scanned_share"),
        )

    return (
        rank_cells(queries, cells, cells.candidates(share=1))
        .join(true_hits, ["query_id", "cell"], "left")
        .agg(F.array(*map(build_curve_point, probe_percents)).alias("points"))
        .select(F.inline("points"))
        .select(
            "probe_percent",
            queries.agg(F.count("*")).scalar().alias("question_count"),
            index_df.agg(F.count("*")).scalar().alias("chunk_count"),
            "recall",
            "scanned_share",
        )
    )


def _find_filtered_neighbours(
    queries: DataFrame,
    cells: Cells,
    index_df: DataFrame,
    news: DataFrame,
    min_candidates: int,
) -> DataFrame:
    """Find neighbours for queries with optional ``ticker``, ``earliest`` and ``latest`` filters."""
    filtered_queries = queries.filter(_HAS_FILTER_SQL)
    articles = broadcast_if_small(prefilter_articles(news, filtered_queries))
    cell_counts = _count_candidates_per_cell(
        filtered_queries,
        index_df.select("article_id", "cell").join(articles, "article_id"),
    )
    ranked_cells = rank_cells(
        filtered_queries.join(cell_counts, "query_id"), cells, min_candidates
    ).union(
        rank_cells(queries.filter(f"NOT ({_HAS_FILTER_SQL})"), cells, min_candidates)
    )
    probes = materialize(
        ranked_cells.join(queries.select("query_id", "ticker"), "query_id")
    )

    def search(predicate: str, *part_cols: str) -> DataFrame:
        matching_probes = probes.filter(predicate)
        candidates = _filter_to_probed_cells(index_df, matching_probes).join(
            articles, "article_id", "inner" if "ticker" in part_cols else "left"
        )
        corpus = candidates.withColumn("part", part_of(*part_cols)).drop(
            "ticker", "cell"
        )
        scope = matching_probes.select("query_id", part_of(*part_cols).alias("part"))
        return nearest(
            queries.filter(predicate).drop("ticker"),
            corpus,
            width=cells.width,
            scope=scope,
        )

    return search("ticker IS NULL", "cell").unionByName(
        search("ticker IS NOT NULL", "cell", "ticker")
    )


def _count_candidates_per_cell(queries: DataFrame, chunks: DataFrame) -> DataFrame:
    """List the cells that may contain candidates for each query, with a lower bound on each cell's count.

    Chunks are counted per cell and day, under their own ticker and under an empty-string wildcard ticker.
    """
    daily_counts = (
        chunks.withColumn(
            "ticker", F.explode(F.array_distinct(F.array("ticker", F.lit(""))))
        )
        .groupBy("ticker", "cell", F.expr(f"moment div {_DAY_MICROS} AS day"))
        .agg(
            F.min("moment").alias("first"),
            F.max("moment").alias("last"),
            F.count("*").alias("passages"),
        )
    )
    filters = queries.selectExpr(
        "query_id", "nvl(ticker, '') AS ticker", "earliest", "latest"
    )
    in_range_sql = (
        "(earliest IS NULL OR `{}` >= earliest) AND (latest IS NULL OR `{}` <= latest)"
    )
    return (
        lookup_join(daily_counts, filters, ["ticker"], salt_by=["cell", "day"])
        .filter(in_range_sql.format("last", "first"))
        .groupBy("query_id", "cell")
        .agg(
            F.expr(
                f"sum(IF({in_range_sql.format('first', 'last')}, passages, 0)) AS size"
            )
        )
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "size"))).alias("holdings"))
    )


def _filter_to_probed_cells(index_df: DataFrame, probes: DataFrame) -> DataFrame:
    # Collects at most one id per cell. Inlining the ids as literals enables partition pruning.
    cell_ids = [str(row.cell) for row in probes.select("cell").distinct().collect()]
    return index_df.filter(f"cell IN ({', '.join(cell_ids) or 'NULL'})").select(
        "id", "embedding", "article_id", "cell"
    )
