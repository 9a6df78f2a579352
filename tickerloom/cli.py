"""The command line: ``python -m tickerloom <command>``, one command per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.encoders import DEFAULT_ENCODER, Encoder, get_embedding_dim
from tickerloom.operators import corpus, research, search
from tickerloom.operators.audits import stack_labelled
from tickerloom.operators.indexed_search import indexed_passage_search
from tickerloom.operators.news import NEWS_PER_TICKER
from tickerloom.operators.price_requests import DEFAULT_HISTORY_DAYS
from tickerloom.operators.retries import price_retry_list
from tickerloom.plans import (
    daily_runs,
    fetching,
    news_ingest,
    on_request,
    serving,
    watchlist_updates,
)
from tickerloom.plans.corpus_repair import REPAIRS
from tickerloom.plans.price_ingest import ingest_prices
from tickerloom.plans.progress import unhandled_rows
from tickerloom.plans.quarantine import quarantine_feeds
from tickerloom.plans.record_sync import sync_records
from tickerloom.plans.research_entries import save_entries
from tickerloom.plans.vector_index import DEFAULT_INDEX, VectorIndex
from tickerloom.queries.catalogue import all_queries
from tickerloom.runtime import build_session
from tickerloom.schemas import TableSpec
from tickerloom.sources.http import FEED_POLICY, PAGE_POLICY, HttpFetcher
from tickerloom.sources.lake import Lake
from tickerloom.sources.landing import Landing
from tickerloom.sources.models import lake_encoder
from tickerloom.sources.price_feed import scan_quotes
from tickerloom.sources.serving import ServingStore
from tickerloom.streaming.jobs import STREAMS, start_stream
from tickerloom.streaming.runner import COMPACTION_INTERVAL, StreamRun

_SHOWN_ROWS = 20

_COMPACTABLE = {
    spec.name: spec
    for spec in (
        schemas.WATCHLIST,
        schemas.NEWS,
        schemas.ARTICLE_VECTORS,
        schemas.CHUNK_VECTORS,
        schemas.PRICES,
        schemas.RECORDS,
        schemas.RESEARCH_ENTRIES,
        schemas.REJECTED_REQUESTS,
        daily_runs.RUN_LOG,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # A load's progress is noted when this block ends without an error.
    with ExitStack() as options.progress:
        result = options.run(options)
    if isinstance(result, DataFrame):
        result.show(_SHOWN_ROWS, truncate=60)


def _open_lake(options: Namespace) -> Lake:
    return Lake(build_session(options.master), options.lake, options.base)


def _read(lake: Lake, *specs: TableSpec) -> list[DataFrame]:
    return [lake.table(spec).read() for spec in specs]


def _read_landed_logs(
    lake: Lake, options: Namespace, *specs: TableSpec
) -> list[DataFrame]:
    """Logs, or with ``--new-only`` what has landed in them since this command last finished."""
    if not options.new_only:
        return _read(lake, *specs)
    return [
        options.progress.enter_context(
            unhandled_rows(lake.table(spec), options.command)
        )
        for spec in specs
    ]


def _load_encoder(options: Namespace) -> Encoder:
    return lake_encoder(_open_lake(options), options.encoder_name, options.model_folder)


def _build_feed_client(options: Namespace) -> on_request.FeedClient:
    token = options.token_file and options.token_file.read_text().strip()
    fetcher = HttpFetcher({"Authorization": f"Bearer {token}"} if token else {})
    return on_request.FeedClient(options.base_url, fetcher, options.calls_per_minute)


def _build_question_df(lake: Lake, options: Namespace) -> DataFrame:
    filters = {
        name: getattr(options, name)
        for name in ("ticker", "published_after", "published_before", "top_k")
    }
    return search.create_question_df(lake.spark, options.question, **filters)


def _format_hits(hits: DataFrame) -> DataFrame:
    return hits.select(
        "hit_rank", "distance", "ticker", "title", "article_url", "chunk_text"
    ).orderBy("hit_rank")


def _read_encoder_chunks(lake: Lake, options: Namespace) -> DataFrame:
    chunks = lake.table(schemas.CHUNK_VECTORS, options.chunk_vector_table).read()
    return (
        chunks
        if options.allow_mixed_models
        else chunks.filter(F.col("model_name") == options.encoder_name)
    )


def _list_queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.purpose}")


def _query(options: Namespace) -> DataFrame | None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[options.name].run(
        build_session(options.master), options.data
    )
    return result.write.parquet(options.out) if options.out else result


def _fetch_feeds(options: Namespace) -> DataFrame:
    """Call the market data API for all watched tickers, within one rate limit."""
    lake = _open_lake(options)
    watchlist, responses = _read(lake, schemas.WATCHLIST, schemas.PRICE_RESPONSES)
    if options.only_failed_prices:
        watchlist = price_retry_list(watchlist, responses).withColumnRenamed(
            "ticker", "symbol"
        )
    requests = fetching.build_feed_requests(
        watchlist,
        options.base_url,
        options.now.date(),
        endpoints=["range"] if options.only_failed_prices else options.endpoints,
        history_days=options.history_days,
        articles_per_call=options.articles_per_call,
        published_since=options.published_since,
    )
    policy = replace(FEED_POLICY, calls_per_minute=options.calls_per_minute)
    calls = fetching.fetch_feeds(
        lake, requests, _build_feed_client(options).fetcher, policy
    )
    return calls.groupBy("endpoint", "error").count()


def _quote_and_add(options: Namespace) -> DataFrame:
    """Fetch a quote for every symbol added on the web, and write the priced entries."""
    lake = _open_lake(options)
    (requests,) = _read_landed_logs(lake, options, schemas.USER_REQUESTS)
    return (
        on_request.quote_and_add_symbols(
            lake, requests, _build_feed_client(options), options.now
        )
        .groupBy("status")
        .count()
    )


def _sync_requested_news(options: Namespace) -> DataFrame:
    """Fetch and upsert the news of the tickers that users asked to sync."""
    lake = _open_lake(options)
    (requests,) = _read_landed_logs(lake, options, schemas.USER_REQUESTS)
    settings = {
        "default_tickers": options.default_tickers,
        "articles_per_call": options.articles_per_call,
    }
    return on_request.sync_requested_news(
        lake, requests, _build_feed_client(options), options.now, **settings
    )


def _fetch_pages(options: Namespace) -> DataFrame:
    """Fetch the pages of the articles that have no passages yet."""
    lake = _open_lake(options)
    news, *vectors = _read(
        lake, schemas.NEWS, schemas.ARTICLE_VECTORS, schemas.CHUNK_VECTORS
    )
    if not options.all:
        backlog = corpus.embedding_backlog(news, *vectors).filter("needs_chunks")
        news = news.join(backlog, "id", "left_semi")
    policy = replace(
        PAGE_POLICY, timeout=options.timeout, tries=options.tries, wait=options.wait
    )
    fetches = fetching.fetch_pages(
        lake, fetching.build_page_requests(news), HttpFetcher(), policy
    )
    return fetches.groupBy("error").count()


def _ingest_news(options: Namespace) -> None:
    """Add the news of watched tickers, and all missing article and chunk vectors."""
    names = [field.name for field in fields(news_ingest.CorpusSettings)]
    settings = news_ingest.CorpusSettings(
        **{name: getattr(options, name) for name in names}
    )
    lake = _open_lake(options)
    store = (
        ServingStore(lake.spark, options.serving_url) if options.serving_url else None
    )
    watchlist = lake.table(schemas.WATCHLIST, options.watchlist_table).read()
    landed = _read_landed_logs(lake, options, schemas.NEWS_RESPONSES) + _read(
        lake, schemas.ARTICLE_PAGES
    )
    news_ingest.ingest_news_corpus(
        lake, watchlist, *landed, options.now, settings, store
    )


def _daily_news(options: Namespace) -> DataFrame:
    """Load the news responses that have landed for one daily run."""
    lake = _open_lake(options)
    daily_runs.run_news_load(
        lake, *_read(lake, schemas.WATCHLIST), options.landing, options.run_at
    )
    return daily_runs.build_run_report(lake).orderBy(F.desc("run_at"))


def _sync_news(options: Namespace) -> None:
    """Upsert the delivered articles of all well-formed tickers."""
    lake = _open_lake(options)
    (responses,) = _read_landed_logs(lake, options, schemas.NEWS_RESPONSES)
    news_ingest.sync_news(lake.table(schemas.NEWS), responses, options.now)


def _ingest_prices(options: Namespace) -> DataFrame:
    """Upsert the delivered bars of watched tickers."""
    lake = _open_lake(options)
    names = {
        "watchlist_table": options.watchlist_table,
        "price_table": options.price_table,
    }
    (responses,) = _read_landed_logs(lake, options, schemas.PRICE_RESPONSES)
    return ingest_prices(lake, responses, options.now, **names).orderBy("ticker")


def _sync_records(options: Namespace) -> None:
    """Upsert the items of the landed record pages."""
    lake = _open_lake(options)
    sync_records(
        lake.table(schemas.RECORDS),
        *_read_landed_logs(lake, options, schemas.RECORD_PAGES),
    )


def _quarantine(options: Namespace) -> DataFrame:
    """Keep the responses and items that the loads skip."""
    lake = _open_lake(options)
    feeds = schemas.NEWS_RESPONSES, schemas.PRICE_RESPONSES, schemas.RECORD_PAGES
    return (
        quarantine_feeds(lake, *_read_landed_logs(lake, options, *feeds))
        .groupBy("feed", "reason")
        .count()
    )


def _apply_requests(options: Namespace) -> None:
    """Apply the users' watchlist edits, and save their notes and reports."""
    lake = _open_lake(options)
    (requests,) = _read_landed_logs(lake, options, schemas.USER_REQUESTS)
    (responses,) = _read(lake, schemas.PRICE_RESPONSES)
    watchlist = lake.table(schemas.WATCHLIST)
    entries = lake.table(schemas.RESEARCH_ENTRIES)
    watchlist_updates.replay_requests(watchlist, requests, scan_quotes(responses))
    for kind in (research.NOTE, research.REPORT):
        save_entries(entries, requests, kind)


def _refresh_watchlist(options: Namespace) -> None:
    """Set every watchlist entry's price to the last stored close."""
    lake = _open_lake(options)
    (prices,) = _read(lake, schemas.PRICES)
    watchlist_updates.refresh_prices(lake.table(schemas.WATCHLIST), prices, options.now)


def _reembed(options: Namespace) -> None:
    """Encode all stored passages with another encoder, into a new table."""
    news_ingest.reembed_chunks(
        _open_lake(options),
        options.encoder_name,
        options.now,
        source_table=options.chunk_vector_table,
        target_table=options.target_table,
        model_folder=options.model_folder,
    )


def _repair(options: Namespace) -> DataFrame:
    """Mend both vector tables after the news has changed."""
    lake = _open_lake(options)
    encoder = _load_encoder(options)
    (news,) = _read(lake, schemas.NEWS)
    reports = {
        spec.name: repair(
            lake.table(spec.with_width(encoder.width)), news, encoder, options.now
        )
        for spec, repair in REPAIRS
    }
    return stack_labelled(reports).groupBy("table_name", "action").count()


def _index(options: Namespace) -> DataFrame:
    """Build the vector index of one encoder's passages, or add the new ones to it."""
    lake = _open_lake(options)
    index = VectorIndex(
        lake, options.index_name, get_embedding_dim(options.encoder_name)
    )
    index.add(_read_encoder_chunks(lake, options))
    return index.members().selectExpr(
        "count(*) AS passages", "count(DISTINCT cell) AS cells"
    )


def _search(options: Namespace) -> DataFrame:
    """Answer one question from the passages of one encoder."""
    lake = _open_lake(options)
    chunks = _read_encoder_chunks(lake, options)
    news = lake.table(schemas.NEWS).read()
    return _format_hits(
        search.encode_and_search(
            _build_question_df(lake, options), chunks, news, _load_encoder(options)
        )
    )


def _search_index(options: Namespace) -> DataFrame:
    """Answer one question approximately, from a share of the vector index."""
    lake = _open_lake(options)
    encoder = _load_encoder(options)
    index = VectorIndex(lake, options.index_name, encoder.width)
    cells = index.cells()
    if not cells:
        raise SystemExit(f"The index {options.index_name} has not been built")
    question = corpus.embed(_build_question_df(lake, options), "question", encoder)
    news = lake.table(schemas.NEWS).read()
    chunks = _read_encoder_chunks(lake, options)
    return _format_hits(
        indexed_passage_search(
            question, cells, index.members(), news, chunks, share=options.share
        )
    )


def _publish(options: Namespace) -> None:
    """Copy the articles and vectors that the serving store lacks."""
    lake = _open_lake(options)
    width = get_embedding_dim(options.encoder_name)
    vectors = [
        spec.with_width(width)
        for spec in (schemas.ARTICLE_VECTORS, schemas.CHUNK_VECTORS)
    ]
    store = ServingStore(lake.spark, options.serving_url)
    serving.publish_tables(lake, store, [schemas.NEWS, *vectors], options.publication)


def _publish_changes(options: Namespace) -> None:
    """Upsert into the serving store the articles and bars written since the last time."""
    lake = _open_lake(options)
    serving.upsert_changes(
        lake,
        ServingStore(lake.spark, options.serving_url),
        [schemas.NEWS, schemas.PRICES],
    )


def _pull_watchlist(options: Namespace) -> None:
    """Copy the watchlist from the serving store to the lake."""
    lake = _open_lake(options)
    store = ServingStore(lake.spark, options.serving_url)
    serving.copy_to_lake(store, lake.table(schemas.WATCHLIST))


def _stream(options: Namespace) -> None:
    """Keep a table current from a folder in which files land."""
    lake, name = _open_lake(options), options.name
    landing = Landing(
        options.landing, STREAMS[name], options.format, options.files_per_batch
    )
    run = StreamRun(
        f"{lake.root}/checkpoints/{name}", options.interval, options.compact_every
    )
    stream = start_stream(
        name,
        lake,
        landing,
        run,
        _load_encoder(options),
        allow_mixed_models=options.allow_mixed_models,
    )
    stream.awaitTermination()


def _compact(options: Namespace) -> None:
    """Rewrite a table as one batch, so that reading it is a plain scan."""
    _open_lake(options).table(_COMPACTABLE[options.table]).compact()


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    session = ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )

    lake = ArgumentParser(add_help=False, parents=[session])
    lake.add_argument("--lake", required=True, help="the folder that holds the tables")
    lake.add_argument(
        "--base", help="a folder of <table>.parquet data from which the tables start"
    )
    lake.add_argument(
        "--now", type=_instant, default=datetime.now(UTC), help="the time to stamp"
    )
    lake.add_argument(
        "--new-only",
        action="store_true",
        help="load only what has landed since the last such run",
    )

    feeds = ArgumentParser(add_help=False, parents=[lake])
    feeds.add_argument("--base-url", required=True)
    feeds.add_argument(
        "--token-file", type=Path, help="a file that holds the API's bearer token"
    )
    feeds.add_argument("--articles-per-call", type=int, default=NEWS_PER_TICKER)
    feeds.add_argument(
        "--calls-per-minute", type=float, default=FEED_POLICY.calls_per_minute
    )

    vectors = ArgumentParser(add_help=False, parents=[lake])
    vectors.add_argument("--encoder", dest="encoder_name", default=DEFAULT_ENCODER)
    vectors.add_argument("--model-folder", help="the files of a pretrained encoder")
    vectors.add_argument(
        "--allow-mixed-models",
        action="store_true",
        help="other models' vectors share this space",
    )

    passages = ArgumentParser(add_help=False, parents=[vectors])
    passages.add_argument("--chunk-vector-table", default=schemas.CHUNK_VECTORS.name)

    parser = ArgumentParser(
        __package__, description="Market news, prices and watchlists on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], object], *parents: ArgumentParser
    ) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run, command=name)
        return added.add_argument

    command(_list_queries)

    option = command(_query, session)
    option("name", choices=all_queries(), metavar="name")
    option("--data", required=True, help="a folder of <table>.parquet data")
    option(
        "--out",
        help="a new folder for the result; without it, the first rows are shown",
    )

    command(_quote_and_add, feeds)
    command(_sync_requested_news, feeds)(
        "--default-tickers", nargs="+", default=on_request.DEFAULT_TICKERS
    )

    option = command(_fetch_feeds, feeds)
    option(
        "--endpoints",
        nargs="+",
        choices=fetching.ENDPOINT_PATHS,
        default=["news", "range"],
    )
    option("--history-days", type=int, default=DEFAULT_HISTORY_DAYS)
    option(
        "--published-since",
        type=date.fromisoformat,
        help="ask only for articles from this date on",
    )
    option(
        "--only-failed-prices",
        action="store_true",
        help="fetch only the price retry list",
    )

    option = command(_fetch_pages, lake)
    option("--all", action="store_true", help="fetch every article's page again")
    option("--timeout", type=float, default=PAGE_POLICY.timeout)
    option("--tries", type=int, default=PAGE_POLICY.tries)
    option("--wait", type=float, default=PAGE_POLICY.wait)

    option = command(_ingest_news, passages)
    option("--watchlist-table", default=schemas.WATCHLIST.name)
    option("--news-table", default=schemas.NEWS.name)
    option("--article-vector-table", default=schemas.ARTICLE_VECTORS.name)
    option("--chunk-size", type=int, default=corpus.DEFAULT_CHUNKING.size)
    option("--chunk-overlap", type=int, default=corpus.DEFAULT_CHUNKING.overlap)
    option("--serving-url", help="the JDBC URL of a store that also gets the new rows")

    option = command(_daily_news, lake)
    option(
        "--landing",
        required=True,
        help="the folder that holds one run=<date> folder per run",
    )
    option("--run-at", required=True, type=_instant)

    option = command(_ingest_prices, lake)
    option("--watchlist-table", default=schemas.WATCHLIST.name)
    option("--price-table", default=schemas.PRICES.name)

    for run in (
        _sync_news,
        _sync_records,
        _quarantine,
        _apply_requests,
        _refresh_watchlist,
    ):
        command(run, lake)

    command(_reembed, passages)("--target-table", required=True)
    command(_index, passages)("--index-name", default=DEFAULT_INDEX)

    command(_repair, vectors)

    question = ArgumentParser(add_help=False, parents=[passages])
    question.add_argument("question")
    question.add_argument("--ticker")
    question.add_argument("--published-after", type=_instant)
    question.add_argument("--published-before", type=_instant)
    question.add_argument("--top-k", type=int)
    command(_search, question)

    option = command(_search_index, question)
    option("--index-name", default=DEFAULT_INDEX)
    option(
        "--share",
        type=float,
        help="the share to read, which by default falls as the index grows; 1 is exact",
    )

    option = command(_publish, vectors)
    option("--serving-url", required=True)
    option(
        "--publication",
        required=True,
        type=int,
        help="the number to stamp on the new rows",
    )

    for run in (_publish_changes, _pull_watchlist):
        command(run, lake)("--serving-url", required=True)

    option = command(_stream, vectors)
    option("name", choices=STREAMS)
    option("--landing", required=True)
    option("--format", choices=("json", "parquet"), default="json")
    option("--files-per-batch", type=int)
    option(
        "--compact-every",
        type=int,
        default=COMPACTION_INTERVAL,
        help="the batches between compactions; 0 is never",
    )
    option(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are handled",
    )

    command(_compact, lake)("table", choices=_COMPACTABLE)
    return parser
