"""Registry of named streaming jobs and the lake tables they use."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tickerloom import schemas
from tickerloom.functions.encoders import Encoder
from tickerloom.sources.lake import Lake
from tickerloom.sources.landing import Landing
from tickerloom.streaming import news, prices, search, watchlists
from tickerloom.streaming.runner import StreamRun

# Source table spec for each stream.
STREAMS = {
    "news": schemas.NEWS_RESPONSES,
    "sentiment": schemas.NEWS_RESPONSES,
    "chunks": schemas.ARTICLE_PAGES,
    "bars": schemas.PRICE_RESPONSES,
    "quotes": schemas.PRICE_RESPONSES,
    "watchlist": schemas.USER_REQUESTS,
    "standing-questions": schemas.CHUNK_VECTORS,
}


def start_stream(
    name: str,
    lake: Lake,
    landing: Landing,
    config: StreamRun,
    encoder: Encoder,
    *,
    allow_mixed_models: bool = False,
) -> StreamingQuery:
    """Start the named stream from ``STREAMS``. The encoder determines the embedding dimension."""
    stream_df = landing.stream(lake.spark)
    get_table = lake.table
    watchlist = get_table(schemas.WATCHLIST)
    articles = get_table(schemas.NEWS)
    match name:
        case "news":
            return news.stream_news(stream_df, watchlist, articles, config)
        case "sentiment":
            counted_articles = get_table(news.COUNTED_ARTICLES)
            sentiment_counts = get_table(news.SENTIMENT_COUNTS)
            return news.stream_sentiment_counts(
                stream_df, counted_articles, sentiment_counts, config
            )
        case "chunks":
            vectors = get_table(schemas.CHUNK_VECTORS.with_width(encoder.width))
            return news.stream_chunks(
                stream_df,
                articles,
                vectors,
                encoder,
                config,
                allow_mixed_models=allow_mixed_models,
            )
        case "bars":
            return prices.stream_bars(
                stream_df, watchlist, get_table(schemas.PRICES), config
            )
        case "quotes":
            return prices.stream_quotes(
                stream_df, get_table(prices.LATEST_PRICES), config
            )
        case "watchlist":
            history = get_table(watchlists.EDIT_HISTORY)
            return watchlists.stream_agent_edits(stream_df, history, watchlist, config)
        case "standing-questions":
            questions = get_table(schemas.QUESTIONS).read()
            hits = get_table(search.STANDING_QUERY_HITS)
            return search.stream_standing_query_hits(
                stream_df, questions, hits, config, width=encoder.width
            )
    raise ValueError(f"Unknown stream {name!r}; choose one of: {', '.join(STREAMS)}")
