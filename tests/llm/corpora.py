"""Synthetic documents for the tests."""

from __future__ import annotations

import random
import struct
import zlib
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [None, "", " \t\n", "x"]
EDGE_CASE_TEXTS += [
    "ÉCOLE e\u0301cole ΟΔΟΣ straße\u00a0日本語 🙂",
    "a\x00b\x1fc\r\n",
    "'s 12,5% <|endoftext|>",
]

# Column names the operators use internally, added to test inputs to expose name collisions.
_CONFLICTING_COLUMNS = """start stop length offset size count score rank row row_id text_hash digest tokens group node root words
    content original section width pool passage bigrams dice license_id toxic n_tokens sequence_id component_id"""


def generate_random_text(seed: int, words: int) -> str:
    """Generate a text of random words. Texts with different seeds share almost no bigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def ordinary(seed: int, words: int) -> str:
    """Generate a non-toxic text by sampling from a small fixed vocabulary."""
    return " ".join(
        random.Random(seed).choices(generate_random_text(0, 600).split(), k=words)
    )


def insulting(seed: int, words: int) -> str:
    """Generate a toxic text by replacing every tenth word of a non-toxic one with a synthetic insult."""
    rng = random.Random(seed)
    tokens = ordinary(seed, words).split()
    tokens[::10] = rng.choices(
        ["zwyx", "quaxwit", "vexhaw", "fyzzjaw"], k=len(tokens[::10])
    )
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMNS.split()
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that may cause name collisions."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).repartition(3)
    )


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def ids_crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
