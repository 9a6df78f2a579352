"""Ready-made queries. Each takes a session and a folder of ``<table name>.parquet`` data.

The folder is never changed: a query that runs a job does so on a branch of it in the session's
shared folder. Where plain SQL can say what a query returns, a ``..._SQL`` constant beside it does,
in DuckDB's dialect, and the tests hold the two against each other.
"""

from datetime import UTC, datetime

# The moment that the queries take as the present, so that their results can be repeated.
NOW = datetime(2024, 1, 31, tzinfo=UTC)
