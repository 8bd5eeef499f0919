"""Tests for license detection, checked against brute-force Dice similarity to every template."""

import random
import re

import pytest

from deskcast.llm import queries
from deskcast.llm.license_texts import (
    LICENSE_TEXTS,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from deskcast.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    stored,
)
from tests.support import get_final_plan, collect_sorted_tuples

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def compute_dice_similarity(left_text, right_text):
    left, right = (
        set(zip(text.split(), text.split()[1:])) for text in (left_text, right_text)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def detect_licenses(spark, texts):
    return [
        row[-1]
        for row in collect_sorted_tuples(
            scan_licenses(make_documents_df(spark, enumerate(texts)))
        )
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_filter_does_not_prune_matching_templates(spark, min_dice):
    rng = random.Random(0)
    base_words = make_random_text(200, 0).split()
    templates = [
        LicenseTemplate(f"L{size:03}", "", " ".join(base_words[:size]))
        for size in (3, 5, 13, 41, 120)
    ]
    texts = [
        " ".join([*base_words[rng.randint(0, 3) : n], make_random_text(n % 7, n)])
        for n in range(200)
    ]
    actual = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates, min_dice
    )
    best_matches = (
        max((compute_dice_similarity(text, t.text), t.license) for t in templates)
        for text in texts
    )
    expected = [
        (n, *match) if match[0] >= min_dice else (n, None, None)
        for n, match in enumerate(best_matches)
    ]
    assert collect_sorted_tuples(actual, "doc_id", "dice", "license") == expected


def test_detects_every_standard_template_inside_longer_text(spark):
    texts = [
        f"{make_random_text(300, 1)}. {template.text}\n{make_random_text(300, 2)}"
        for template in STANDARD_TEMPLATES
    ]
    assert detect_licenses(spark, texts) == [
        [template.license] for template in STANDARD_TEMPLATES
    ]


def test_detects_reworded_commented_and_multiple_licenses(spark):
    reworded = (
        LICENSE_TEXTS["MIT"]
        .replace("AUTHORS", "MAKERS")
        .replace("sublicense", "sublicence")
    )
    header = re.sub("(?m)^", " * ", reworded.upper()).replace("\n", "\r\n")
    expected_by_text = {
        f"/*\n{header}\n */\n{make_random_text(2000, 1)}": ["MIT"],
        f"{EDGE_CASE_TEXTS[-1]}\n{' '.join(NOTICES)}": sorted(NOTICES.values()),
        "This work is licensed under the GNU General Public License, version 1.": [],
        "She studied at MIT and holds a driving license under the new rules.": [],
    }
    assert detect_licenses(spark, expected_by_text) == list(expected_by_text.values())


def test_handles_edge_case_texts_and_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "All rights reserved")] * 2,
        (None, "Licensed under CC0 1.0"),
    ]
    actual = scan_licenses(
        make_documents_df(spark, [(*row, 1) for row in rows], "license int")
    )
    assert collect_sorted_tuples(actual) == [
        (None, "CC0-1.0", "public domain", 1.0, ["CC0-1.0"]),
        *((doc_id, None, None, None, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (20, "All-Rights-Reserved", "restricted", 1.0, ["All-Rights-Reserved"]),
    ]


def test_breaks_ties_alphabetically_by_license_name(spark):
    templates = [LicenseTemplate(name, "", "use it freely") for name in "BA"]
    assert (
        scan_licenses(make_documents_df(spark, [(1, "Use it freely")]), templates)
        .first()
        .license
        == "A"
    )


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert collect_sorted_tuples(
        scan_licenses(make_documents_df(spark, [(1, "a b")]), [])
    ) == [(1, None, None, None, [])]


def test_document_licenses_query_runs_without_python_udfs(spark, extract):
    report = queries.document_licenses(spark, extract)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", get_final_plan(report)
    )
    assert dict(collect_sorted_tuples(report, "doc_id", "licenses")) == {
        doc_id: sorted(name for notice, name in NOTICES.items() if notice in text)
        for doc_id, text in stored(extract, "documents", "doc_id", "text")
    }
