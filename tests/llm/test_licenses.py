"""Tests for license detection: phrase matching against brute force, rule validity and overlap resolution."""

from __future__ import annotations

import random
import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from martsmith.llm import queries
from martsmith.llm.licenses import (
    CONFIDENCE_BY_EVIDENCE,
    LicenseRule,
    load_default_rules,
    with_licenses,
)
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import find_license_mentions
from tests.llm.made_up import BLANK_TEXTS, prose, with_clashing_columns

EXPECTED_LICENSES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "the GNU Lesser General\n * Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "Dual: MPL 2.0 or GPLv3. All rights reserved.": [
        "mpl-2.0",
        "gpl-3.0",
        "proprietary",
    ],
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software": [
        "mit"
    ],
    "Released under the Quillon Fair Use license": ["unknown"],
    "Tous droits réservés": ["proprietary"],
    "This is not licensed under the GPL v3.": [],
    "a submit licensee, mit dem Apache-Server": [],
}


def collect_licenses(docs_df, **options) -> list:
    return [
        row.licenses
        for row in with_licenses(docs_df, **options).orderBy("doc_id").collect()
    ]


def test_license_statements_get_most_specific_label(corpus):
    assert [
        [detection.label for detection in result.detections]
        for result in collect_licenses(corpus(*EXPECTED_LICENSES))
    ] == list(EXPECTED_LICENSES.values())


def test_every_rule_can_match_and_requires_its_keyword():
    rules = load_default_rules()
    assert len(set(rules)) == len(rules) > 300
    for rule in rules:
        text_strategy = st.from_regex(rule.pattern, fullmatch=True)
        fast_settings = settings(
            database=None, phases=[Phase.generate], derandomize=True
        )
        assert rule.evidence in CONFIDENCE_BY_EVIDENCE and rule.keyword in re.findall(
            r"\w+", rule.pattern
        ), rule
        assert rule.keyword in find(
            text_strategy, lambda _: True, settings=fast_settings
        ).split(" "), rule


def test_overlaps_are_resolved_by_priority_then_containment_then_rule_order(corpus):
    rules = [
        LicenseRule("inner", "name", "b", "b"),
        LicenseRule("outer", "name", "b", "a b c"),
        LicenseRule("twin", "name", "b", "a b c"),
        LicenseRule("crossing", "name", "d", "c d"),
        LicenseRule("strong", "tag", "x", "x a"),
        LicenseRule("gated", "tag", "absent", "a"),
    ]
    results = collect_licenses(
        corpus("a b c", "b, a b c d", "x a b c"), rules=rules, phrases={}
    )
    assert [
        [tuple(detection)[:3] for detection in result.detections] for result in results
    ] == [
        [(0, 3, "outer")],
        [(0, 1, "inner"), (1, 4, "outer"), (3, 5, "crossing")],
        [(0, 2, "strong")],
    ]
    assert [result.score for result in results] == [0.6, 0.6, 1.0]


def test_license_phrase_detection_matches_brute_force(
    spark, corpus, folder_of, sample_texts
):
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "General",
        "public",
        "not under the",
        "é",
        "MİT",
        "2",
    ]
    rng = random.Random(0)
    texts = [
        *sample_texts.values(),
        *BLANK_TEXTS,
        *EXPECTED_LICENSES,
        prose(0, 100_000) + " MIT license" * 5000,
    ]
    texts += [
        "".join(word + rng.choice("  _\n ") for word in rng.choices(fragments, k=20))
        for _ in range(1000)
    ]
    report = collect_sorted_rows(
        queries.license_statements(spark, folder_of(documents=corpus(*texts)))
    )
    assert [row[1:6] for row in report] == [
        find_license_mentions(text) for text in texts
    ]
    for *_, base_labels, labels, score in report:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_handles_duplicate_rows_nulls_column_name_collisions_and_empty_input(
    frame, corpus
):
    docs_df = frame(
        "doc_id long, text string", (1, "GPLv2"), (1, "GPLv2"), (None, None)
    )
    result_df = with_licenses(
        with_clashing_columns(docs_df, "licenses", "label", "start")
    )
    summary = collect_sorted_rows(
        result_df.select("licenses.n_words", "licenses.score", "label")
    )
    assert summary == [(0, 0.0, "label"), *[(1, 0.85, "label")] * 2]
    assert with_licenses(corpus()).isEmpty()
