"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- They select only the columns they need, so extra input columns never cause name collisions.
- Null text is treated as an empty string, and empty input produces an empty result.
- Python tasks process a few megabytes at a time, or a single document if it is larger.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
  reruns its in-flight tasks.
"""
