"""Detect license texts and notices using the Dice coefficient over word bigrams.

For sets ``A`` and ``B`` the coefficient is ``2 |A ∩ B| / (|A| + |B|)``. It reaches ``t`` only if the
smaller set, and hence the overlap, is at least ``t / (2 - t)`` times the size of the larger set. This
gives two lossless filters. The size filter compares a passage only with templates of compatible size.
The prefix filter skips documents with none of a template's longest bigrams, as every match contains one.

Only built-in Spark functions are used, and texts are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once, let
from tickerloom.llm.license_templates import TEMPLATES
from tickerloom.operators.partitioning import repartition_small_input

MIN_DICE = 0.8
MAX_TEMPLATE_LETTERS = 8 << 20

# Spelling variants that are equivalent in license text.
_TEXT_REPLACEMENTS = {"licence": "license", "https://": "http://", " & ": " and "}

_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.[0-9]+)?"
_COPYRIGHT_HOLDER_PATTERN = r"(?:copyright|©) +(?:\(c\) *|© *)?[0-9]{4}[^\n.]{0,80}?(?=all rights reserved|[\n.]|$)"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each input row's ``doc_id``, best ``license_id`` and ``dice``, and all matched ``licenses``.

    Ties are broken by the longer template, then the smaller identifier. Unmatched documents, including
    null or empty texts, get nulls and an empty list. Rows with the same id share their matches, and
    rows with a null id get none.
    """
    best_license = F.min(
        F.struct(-F.col("dice"), -F.col("template_size"), "license_id")
    )["license_id"]
    doc_matches = (
        match_licenses(docs, templates, min_dice)
        .groupBy("doc_id")
        .agg(
            best_license.alias("license_id"),
            F.max("dice").alias("dice"),
            F.collect_set("license_id").alias("licenses"),
        )
    )
    scanned = docs.select("doc_id").join(doc_matches, "doc_id", "left")
    return scanned.withColumn(
        "licenses", F.sort_array(F.coalesce("licenses", F.array()))
    )


def match_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return the best template per matching passage: ``doc_id``, ``license_id``, ``dice``, ``template_size``.

    A document's passages are its full text, each paragraph, line and sentence, and the concatenation of
    its license-like paragraphs, which catches a long license header above a file's content. Matching
    ignores case, punctuation, comment markers and copyright holders.

    A license that is not delimited from the surrounding text is found by matching spans: consecutive
    lines or sentences of compatible length, or consecutive words with the same count as a template. Only
    the best of any overlapping spans is kept, so a license does not also match similar licenses.

    Args:
        templates: ``(identifier, text)`` pairs; an identifier may have several texts. They are
            broadcast, so their total length is limited to ``MAX_TEMPLATE_LETTERS`` characters.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_LETTERS:
        raise ValueError(
            "The templates are too long to broadcast; scan for them in several parts"
        )
    min_size_ratio = min_dice / (2 - min_dice) - 1e-9
    compiled_templates = _compile_templates(
        docs.sparkSession, templates, min_size_ratio
    )
    prefix_bigrams = sorted(
        row[0]
        for row in compiled_templates.select(F.explode("telling")).distinct().collect()
    )

    def is_prefix_bigram(bigram: Column) -> Column:
        return bigram.isin(prefix_bigrams)

    def has_prefix_bigram(text: Column) -> Column:
        return F.exists(_extract_bigrams(text), is_prefix_bigram)

    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", _normalize_text(F.col("text")).alias("text")
    )
    splits = [
        F.split("text", pattern)
        for pattern in (_PARAGRAPH_BREAK_PATTERN, r"\n", _SENTENCE_BREAK_PATTERN)
    ]
    header = F.array_join(F.filter(splits[0], has_prefix_bigram), "\n")
    texts = texts.filter(has_prefix_bigram(F.col("text")))
    passages = (
        texts.select(
            "doc_id",
            F.explode(
                F.array_distinct(F.concat(F.array("text", header), *splits))
            ).alias("passage"),
        )
        .withColumn("bigrams", evaluate_once(_extract_bigrams(F.col("passage"))))
        .filter(F.exists("bigrams", is_prefix_bigram))
        .withColumns(
            {
                "passage": F.xxhash64("passage"),
                "bigrams": evaluate_once(F.array_distinct("bigrams")),
            }
        )
        .withColumns(
            {"size": F.size("bigrams"), "size_class": _size_bucket(F.size("bigrams"))}
        )
    )
    size_buckets = F.explode(
        F.sequence(_size_bucket(F.col("least_size")), _size_bucket(F.col("most_size")))
    )
    dice = (
        2
        * F.size(F.array_intersect("bigrams", "template"))
        / (F.col("size") + F.col("template_size"))
    )
    best_match = F.min(
        F.struct(
            -F.col("dice"),
            -F.col("template_size"),
            "license_id",
            "dice",
            "template_size",
        )
    )
    return (
        passages.join(
            F.broadcast(
                compiled_templates.drop("telling").withColumn(
                    "size_class", size_buckets
                )
            ),
            "size_class",
        )
        .filter("size BETWEEN least_size AND most_size")
        .select(
            "doc_id",
            "passage",
            "license_id",
            "template_size",
            evaluate_once(dice).alias("dice"),
        )
        .filter(F.col("dice") >= min_dice)
        .groupBy("doc_id", "passage")
        .agg(best_match.alias("best"))
        .select("doc_id", "best.license_id", "best.dice", "best.template_size")
        .unionByName(
            _remove_overlapping_spans(
                _find_matching_spans(texts, compiled_templates, min_dice)
            )
        )
    )


def _find_matching_spans(
    texts: DataFrame, compiled_templates: DataFrame, min_dice: float
) -> DataFrame:
    """Return every span that matches a template, with the positions of its ``first`` and ``last`` bigram."""
    template_bigrams = sorted(
        row[0]
        for row in compiled_templates.select(F.explode("template")).distinct().collect()
    )
    bigrams = F.col("bigrams")
    template = F.col("template")
    positions = F.array_compact(
        F.transform(
            bigrams, lambda bigram, pos: F.when(bigram.isin(template_bigrams), pos)
        )
    )
    start_flags = F.transform(
        F.split("text", _SENTENCE_BREAK_PATTERN),
        lambda sentence: F.transform(_extract_words(sentence), lambda _, i: i == 0),
    )
    hits = F.filter("places", lambda pos: F.array_contains(template, bigrams[pos]))

    def score_span(span: Column) -> Column:
        span_bigrams = F.array_distinct(
            F.slice(bigrams, span["first"] + 1, span["last"] - span["first"] + 1)
        )
        dice = let(
            span_bigrams,
            lambda grams: 2
            * F.size(F.array_intersect(grams, template))
            / (F.size(grams) + F.size(template)),
        )
        return span.withField("dice", dice)

    matches = F.filter(
        F.transform(_candidate_spans(), score_span),
        lambda span: span["dice"] >= min_dice,
    )
    return (
        texts.withColumn("bigrams", evaluate_once(_extract_bigrams(F.col("text"))))
        .withColumn(
            "opens", evaluate_once(F.array_append(F.flatten(start_flags), True))
        )
        .withColumns({"text": F.xxhash64("text"), "places": evaluate_once(positions)})
        .withColumn(
            "held",
            evaluate_once(
                F.array_distinct(F.transform("places", lambda pos: bigrams[pos]))
            ),
        )
        .withColumn("key", F.explode("held"))
        .join(
            F.broadcast(compiled_templates.withColumn("key", F.explode("telling"))),
            "key",
        )
        # Deduplicate (text, template) pairs by keeping only the row for their first shared prefix bigram.
        .filter(
            "key = get(array_intersect(telling, held), 0) AND size(array_intersect(template, held)) >= least_size"
        )
        .withColumn("hits", evaluate_once(hits))
        .select("doc_id", "text", "license_id", "template_size", F.inline(matches))
    )


def _candidate_spans() -> Column:
    """Return the ``first`` and ``last`` bigram positions of each span with at least ``least_size`` hits.

    ``hits`` holds the positions of a template's bigrams in the text. ``opens`` flags each word that
    starts a line or sentence, as well as the end of the text.
    """
    hits = F.col("hits")
    is_boundary = F.col("opens")
    min_hits = F.col("least_size").cast("int")
    max_length = F.col("most_length")

    def inclusive_range(low: Column, high: Column) -> Column:
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array())

    def spans_starting_at(first: Column, min_last: Column) -> Column:
        def is_valid_end(last: Column) -> Column:
            return (last - first + 1 == F.col("template_length")) | (
                is_boundary[first] & is_boundary[last + 2]
            )

        end_positions = F.filter(
            inclusive_range(
                min_last, F.least(first + max_length, F.size("bigrams")) - 1
            ),
            is_valid_end,
        )
        return F.transform(
            end_positions,
            lambda last: F.struct(first.alias("first"), last.alias("last")),
        )

    def spans_for_hit(hit_index: Column) -> Column:
        min_last = hits[hit_index + min_hits - 1]
        start_positions = inclusive_range(
            F.greatest(F.get(hits, hit_index - 1), min_last - max_length, F.lit(-1))
            + 1,
            hits[hit_index],
        )
        return F.flatten(
            F.transform(
                start_positions, lambda first: spans_starting_at(first, min_last)
            )
        )

    return F.flatten(
        F.transform(inclusive_range(F.lit(0), F.size(hits) - min_hits), spans_for_hit)
    )


def _remove_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Greedily select each text's spans, best first, dropping any that overlap a selected span."""

    def append_if_disjoint(selected: Column, span: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other["first"] <= span["last"])
            & (span["first"] <= other["last"]),
        )
        return F.when(overlaps, selected).otherwise(F.array_append(selected, span))

    window = Window.partitionBy("doc_id", "text").orderBy("first")
    starts_cluster = F.col("first") > F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sortable_span = F.struct(
        -F.col("dice"),
        -F.col("template_size"),
        "license_id",
        "first",
        "last",
        "dice",
        "template_size",
    )
    return (
        spans.withColumn("is_apart", starts_cluster)
        .withColumn("cluster", F.count_if("is_apart").over(window))
        .groupBy("doc_id", "text", "cluster")
        .agg(F.sort_array(F.collect_set(sortable_span)).alias("runs"))
        .select(
            "doc_id",
            F.explode(
                F.aggregate("runs", F.array(F.get("runs", 0)), append_if_disjoint)
            ).alias("best"),
        )
        .select("doc_id", "best.license_id", "best.dice", "best.template_size")
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_size_ratio: float
) -> DataFrame:
    """Compute each template's bigrams, size and length bounds for a match, and prefix bigrams (``telling``)."""
    entries = F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    longest_first = "transform(array_sort(transform(template, b -> struct(-length(b), b))), pair -> pair.b)"
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(entries).alias("entry"))
        .select(
            F.col("entry")[0].alias("license_id"),
            evaluate_once(_extract_bigrams(_normalize_text(F.col("entry")[1]))).alias(
                "template"
            ),
        )
        .withColumns(
            {
                "template_length": F.size("template"),
                "template": F.array_distinct("template"),
            }
        )
        .withColumn("template_size", F.size("template"))
        .filter("template_size > 0")
        .withColumn("least_size", F.ceil(F.col("template_size") * min_size_ratio))
        .withColumn("most_size", F.floor(F.col("template_size") / min_size_ratio))
        .withColumn("most_length", F.floor(F.col("template_length") / min_size_ratio))
        .withColumn(
            "telling",
            F.expr(f"slice({longest_first}, 1, int(template_size - least_size + 1))"),
        )
    )


def _normalize_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _TEXT_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, "")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _extract_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )

    return let(_extract_words(text), to_bigrams)


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size))
