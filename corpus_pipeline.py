"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages
but the last return documents with the input schema. ``run`` checkpoints each stage's output to Parquet,
so completed stages are not recomputed and can be inspected.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.frames import exclude_documents
from tickerloom.llm.jaccard_join import jaccard_components
from tickerloom.llm.packing import split_documents, pack
from tickerloom.llm.queries import (
    EOS_TOKEN_ID,
    load_default_vocabulary,
    read_table,
    fit_toxicity_model,
)
from tickerloom.llm.shingle_sets import SimilarityConfig
from tickerloom.llm.suffix_dedup import deduplicate_substrings
from tickerloom.llm.toxicity import REJECTION_THRESHOLD, score_toxicity
from tickerloom.runtime import build_session, materialize, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``. Empty texts are kept."""
    scores = score_toxicity(docs, fit_toxicity_model(spark, sf_dir))
    return exclude_documents(
        docs, materialize(scores.filter(F.col("score") >= REJECTION_THRESHOLD))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each connected component of near-duplicate documents.

    Documents match when their five-word shingles have a Jaccard similarity of at least 80%. Texts without
    words and rows with a null id never match. Rows that share an id are kept or dropped together.
    """
    components = jaccard_components(docs, SimilarityConfig(shingle_words=5, percent=80))
    return exclude_documents(
        docs, materialize(components.filter("doc_id != component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and drop any documents this leaves empty."""
    return deduplicate_substrings(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return exclude_documents(
        docs, materialize(find_leaks(docs, read_table(spark, sf_dir, "benchmark")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 4096-token sequences, returning one row per document segment."""
    return pack(split_documents(docs, load_default_vocabulary(spark), EOS_TOKEN_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes to its own subdirectory of ``folder``, which defaults to a new directory under the
    session's shared work directory. Pass the same ``folder`` to resume an interrupted run after its last
    completed stage.
    """
    folder = folder or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (success_markers := files.glob(spark, f"{folder}/{name}/*/_SUCCESS")):
            stage(spark, docs, sf_dir).write.parquet(
                f"{folder}/{name}/{uuid.uuid4().hex}"
            )
            success_markers = files.glob(spark, f"{folder}/{name}/*/_SUCCESS")
        docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a folder for the results of the stages")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
