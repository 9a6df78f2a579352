"""Predefined queries that run each operator on its full input table with production settings.

Each query takes a session and a directory with the Parquet tables ``documents`` (doc_id, text), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). Most return digests for comparing two runs or two copies of an output.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm import chat, packing, va_file, warc
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.jaccard_join import jaccard_components
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.shingle_sets import SimilarityConfig
from tickerloom.llm.suffix_dedup import remove_duplicate_spans
from tickerloom.llm.token_store import read_token_store, write_token_store
from tickerloom.llm.tokenizing import Vocabulary
from tickerloom.llm.toxicity import (
    REJECTION_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tickerloom.queries import NOW
from tickerloom.runtime import materialize, new_work_dir
from tickerloom.workers import map_batches

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.from_file(
        spark, Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, along with the item and the matching passage."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    store_dir = new_work_dir(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        load_default_vocabulary(spark),
        EOS_TOKEN_ID,
    )
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document chunk."""
    chunks_df = packing.split_documents(
        read_table(spark, data_dir, "documents"),
        load_default_vocabulary(spark),
        EOS_TOKEN_ID,
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "segment",
        "loss_tokens",
    )
    return packing.pack(chunks_df).select(*columns)


def chat_digests(conversations_df: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and compute digests per conversation.

    Turns are parsed back from the formatted text, and the loss text is extracted using the loss spans.
    """

    def digest_conversation(conv_id: int | None, sections: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0
        )
        for section in sections:
            text, parsed_turns = section["text"], chat.parse_turns(section["text"])
            loss_text = "".join(
                chat.unescape(text[span["start"] : span["stop"]])
                for span in section["loss_spans"]
            )
            turns_hash.update(
                "".join(
                    f"{role}\n{content}\n" for role, content in parsed_turns
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            for name, count in zip(
                counts,
                (len(parsed_turns), len(loss_text), len(text), section["n_tokens"]),
            ):
                counts[name] += count
        return counts | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = (row for batch in batches for row in batch.to_pylist())
        for rows in batched(
            (
                digest_conversation(*group)
                for group in groupby(sections, itemgetter("conv_id"))
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _CHAT_DIGESTS_SCHEMA)

    turns_df = conversations_df.select(
        "conv_id", "turn", "role", chat.text_to_parts("text").alias("parts")
    )
    formatted_df = materialize(
        chat.format_conversations(
            turns_df, load_default_vocabulary(turns_df.sparkSession)
        )
    )
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return map_batches(
        sorted_df, digest_partition, from_arrow_schema(_CHAT_DIGESTS_SCHEMA)
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by fixed-point inner product, excluding self-matches."""
    fixed_point_expr = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS vector"
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", fixed_point_expr
    )
    index_df = materialize(va_file.build_files(vectors_df))
    neighbors_df = va_file.search(
        index_df, vectors_df.where("vec_id % 50 = 0"), 5, exclude_own_id=True
    )
    return neighbors_df.withColumn("score", F.col("score").try_cast("long"))


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id AND len(q.vector) = len(v.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training to evaluate the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    scores_df = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "toxic_windows",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking at 3-word shingle Jaccard similarity >= 90%."""
    docs_df = read_table(spark, data_dir, "documents")
    return jaccard_components(
        docs_df, SimilarityConfig(shingle_words=3, percent=90), count_links=True
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and summarize each record."""
    archive_dir = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir, NOW)
    records_df = warc.read_archive(spark, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and summarize the removed and retained text per document."""
    return remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "row.doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
