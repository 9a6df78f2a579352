"""Data sources and sinks: lake tables, raw feeds, HTTP and the serving store."""
