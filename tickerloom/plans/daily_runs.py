"""Daily incremental news load that processes only newly landed files."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.dates import timestamp_literal, utc_date
from tickerloom.operators.watchlists import filter_watched_tickers
from tickerloom.plans.news_ingest import get_new_articles
from tickerloom.runtime import materialize
from tickerloom.schemas import NEWS, NEWS_RESPONSES, TableSpec
from tickerloom.sources.lake import Lake
from tickerloom.sources.landing import Landing
from tickerloom.sources.responses import with_document
from tickerloom.streaming.runner import StreamRun

RUN_TIME = time(6, tzinfo=UTC)

_COUNT_COLUMNS = ("response_count", "failed_count", "delivered_count", "added_count")

RUN_LOG = TableSpec(
    "news_run_log",
    {
        "run_at": "timestamp",
        "batch_id": "bigint",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "table_rows": "bigint",
    },
    key=("run_at", "batch_id"),
)


def land_responses(responses: DataFrame, landing_folder: str) -> None:
    """Write responses as JSON, partitioned by the first scheduled run after they were fetched."""
    run_date = utc_date(F.expr(f"fetched_at + INTERVAL {24 - RUN_TIME.hour} HOURS"))
    responses_by_run = responses.withColumn("run", run_date).hint("rebalance", "run")
    Landing(landing_folder, NEWS_RESPONSES).land(responses_by_run, ["run"])


def list_landed_runs(spark: SparkSession, landing_folder: str) -> list[datetime]:
    """Return the start time of each run that has a landing partition, in chronological order."""
    run_dates = [
        path.rpartition("=")[2] for path in files.glob(spark, f"{landing_folder}/run=*")
    ]
    return [
        datetime.combine(date.fromisoformat(run_date), RUN_TIME)
        for run_date in run_dates
    ]


def run_news_load(
    lake: Lake, watchlist: DataFrame, landing_folder: str, run_at: datetime
) -> None:
    """Append new articles from one run's landing partition and log the run metrics.

    The partition is read as a stream whose checkpoint tracks processed files, so a rerun reads
    only files that have landed since.
    """
    run_partition = f"run={run_at.astimezone(UTC).date()}"
    if not files.exists(lake.spark, f"{landing_folder}/{run_partition}"):
        return
    news = lake.table(NEWS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = filter_watched_tickers(batch_df, watchlist)
        existing_articles = news.read()
        new_articles = materialize(
            get_new_articles(existing_articles, responses, run_at)
        )
        added_count = new_articles.agg(F.count("*")).scalar()
        log_entry = {
            "run_at": timestamp_literal(run_at),
            "batch_id": F.lit(batch_id),
            "added_count": added_count,
            "table_rows": existing_articles.agg(F.count("*")).scalar() + added_count,
        }
        # Write the log first, inserting only if absent, so a replayed batch cannot corrupt the counts.
        lake.table(RUN_LOG).append_unseen(
            _count_responses(responses).withColumns(log_entry)
        )
        news.append(new_articles)

    stream = Landing(f"{landing_folder}/{run_partition}", NEWS_RESPONSES).stream(
        lake.spark
    )
    checkpoint_path = f"{lake.root}/checkpoints/{RUN_LOG.name}/{run_partition}"
    StreamRun(checkpoint_path).start(stream, process_batch).awaitTermination()


def build_run_report(lake: Lake) -> DataFrame:
    """Return the counts and resulting table size for each run with a response for a watched ticker."""
    sum_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        lake.table(RUN_LOG)
        .read()
        .groupBy("run_at")
        .agg(*sum_aggs, F.max("table_rows").alias("table_rows"))
        .filter("response_count > 0")
    )


def _count_responses(responses: DataFrame) -> DataFrame:
    outcomes = with_document(responses, "results array<struct<id: string>>").selectExpr(
        "response_id",
        "document IS NULL AS failed",
        "array_size(array_compact(document.results.id)) AS articles",
    )
    return outcomes.distinct().selectExpr(
        "count(*) AS response_count",
        "count_if(failed) AS failed_count",
        "coalesce(sum(articles), 0) AS delivered_count",
    )
