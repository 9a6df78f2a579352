"""Structured Streaming jobs that incrementally update tables as files land.

No job uses a watermark, because late data must still be processed. Conflicts are resolved by
fetch or request order, never by arrival order, so the final table state is independent of
micro-batch boundaries and replaying a batch is idempotent.
"""
