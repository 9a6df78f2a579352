import re
import textwrap
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_text,
    stored,
)
from tests.support import get_physical_plan, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.license_templates import TEMPLATES
from tickerloom.llm.licenses import scan_licenses

FULL_LICENSE_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"


def test_each_template_matches_its_own_license_id(spark):
    result = scan_licenses(documents(spark, enumerate(text for _, text in TEMPLATES)))
    assert collect_tuples(result, "doc_id", "license_id", "dice") == [
        (n, t[0], 1.0) for n, t in enumerate(TEMPLATES)
    ]


def test_detects_licenses_in_comments_prose_and_spelling_variants(spark):
    # The copyright holders are fictional.
    header = textwrap.indent(
        f"Copyright (c) 2020 Some Body\n\n{textwrap.fill(FULL_LICENSE_TEXTS['GPL-3.0'], 50)}\n\n",
        " * ",
    )
    cases = [
        (
            f"Copyright 2021 A. N. Other\r\n\r\n{textwrap.fill(FULL_LICENSE_TEXTS['MIT'].upper(), 60)}",
            ["MIT"],
        ),
        (f"/*\n{header} */\n{generate_random_text(1, 500)}", ["GPL-3.0"]),
        (
            f"{generate_random_text(2, 30_000)}. Released under the MIT Licence! {generate_random_text(3, 50)}",
            ["MIT"],
        ),
        (
            f"© 2019 Ann All rights reserved\n{generate_random_text(4, 50)}\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED_ID],
        ),
        (
            FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
                "the copyright holder", "Some Body"
            ),
            ["BSD-3-Clause"],
        ),
        (
            f"{generate_random_text(5, 90)}\n\n{FULL_LICENSE_TEXTS['BSD-2-Clause']}\n\n{generate_random_text(6, 900)}",
            ["BSD-2-Clause"],
        ),
        (
            "The MIT License is short, and many projects were never released under it.",
            [],
        ),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    result = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert collect_tuples(result, "doc_id", "licenses") == list(
        enumerate(licenses for _, licenses in cases)
    )


@pytest.mark.parametrize("layout", ["own lines", "wrapped prose", "one line"])
def test_detects_licenses_in_long_texts_without_blank_lines(spark, layout):
    def embed_licenses(*license_ids):
        parts = [
            generate_random_text(1, 300),
            *(
                " ".join(FULL_LICENSE_TEXTS[license_id].split())
                for license_id in license_ids
            ),
            generate_random_text(2, 300),
        ]
        if layout == "own lines":
            return "\n".join(textwrap.fill(part, 72) for part in parts)
        return (
            textwrap.fill(" ".join(parts), 72)
            if layout == "wrapped prose"
            else " ".join(parts)
        )

    cases = [
        [license_id]
        for license_id in "Apache-2.0 BSD-2-Clause BSD-3-Clause GPL-3.0 ISC LGPL-3.0 MIT MPL-2.0".split()
    ]
    cases += [["BSD-2-Clause", "BSD-3-Clause"], ["GPL-2.0", "MIT"]]
    result = scan_licenses(
        documents(
            spark, enumerate(embed_licenses(*license_ids) for license_ids in cases)
        )
    )
    assert collect_tuples(result, "doc_id", "licenses", "dice") == [
        (n, license_ids, 1.0) for n, license_ids in enumerate(cases)
    ]


def test_matches_line_ranges_shorter_or_longer_than_template(spark):
    lines = [generate_random_text(seed, 10) for seed in range(10)]
    variants = [
        lines[:7],
        [
            *lines[:5],
            generate_random_text(10, 20),
            generate_random_text(11, 20),
            *lines[5:],
        ],
        lines[:6],
    ]
    texts = [
        "\n".join(
            [generate_random_text(12, 200), *variant, generate_random_text(13, 200)]
        )
        for variant in variants
    ]
    result = scan_licenses(documents(spark, enumerate(texts)), [("T", " ".join(lines))])
    assert collect_tuples(result, "doc_id", "dice") == [
        (0, 2 * 69 / (69 + 99)),
        (1, 2 * 98 / (139 + 99)),
        (2, None),
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_has_no_false_negatives(spark, min_dice):
    def dice(left, right):
        left, right = (set(pairwise(text.split())) for text in (left, right))
        return 2 * len(left & right) / (len(left) + len(right))

    def best_dice(text, template):
        words = text.split()
        length = len(template.split())
        windows = [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        return max(dice(passage, template) for passage in [text, *windows])

    templates = [
        (f"T{length}", generate_random_text(length, length))
        for length in (4, 7, 16, 31)
    ]
    texts = [
        replace_random_words(text, seed, seed % 4)
        for _, text in templates
        for seed in range(12)
    ]
    for _, text in templates:
        words = f"{text} {generate_random_text(0, 70)}".split()
        texts += [
            " ".join(words[start:stop])
            for start in (0, 2, 5)
            for stop in range(start + 2, len(words))
        ]
    best_scores = {
        doc_id: max(best_dice(text, template) for _, template in templates)
        for doc_id, text in enumerate(texts)
    }
    result = scan_licenses(documents(spark, enumerate(texts)), templates, min_dice)
    assert dict(collect_tuples(result, "doc_id", "dice")) == {
        n: d if d >= min_dice else None for n, d in best_scores.items()
    }


def test_handles_ties_duplicate_rows_and_empty_inputs(spark):
    docs = documents(
        spark, [(1, "free for all"), (1, "free for all"), (None, "free for all")]
    )
    result = scan_licenses(
        docs, [("B", "Free for all"), ("A", "free, for all"), ("C", "")]
    )
    assert collect_tuples(result, "doc_id", "license_id") == [
        (None, None),
        (1, "A"),
        (1, "A"),
    ]
    assert collect_tuples(scan_licenses(docs, []), "license_id") == [(None,)] * 3
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_finds_all_notices_without_python_udfs_or_cross_joins(spark, data_dir):
    notices = {
        "apache license": "Apache-2.0",
        "cc by-nc": "CC-BY-NC-4.0",
        "general public": "GPL-3.0",
        "rights reserved": ALL_RIGHTS_RESERVED_ID,
        "mit license": "MIT",
    }
    result = queries.document_licenses(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD",
        get_physical_plan(result),
    )
    assert collect_tuples(result, "doc_id", "licenses") == [
        (
            doc_id,
            [
                license_id
                for phrase, license_id in notices.items()
                if phrase in (text or "").lower()
            ],
        )
        for doc_id, text in sorted(stored(data_dir, "documents", "doc_id", "text"))
    ]
