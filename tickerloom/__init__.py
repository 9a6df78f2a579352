"""Market news, prices and watchlists on Spark: ingestion, semantic search and analytics."""

__version__ = "0.1.0"
