"""Tests for PII detection: high-confidence spans against brute force, and spans added by weak supervision.

All names, addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import size

from martsmith.llm import pii, queries
from martsmith.llm.label_model import fit_end_classifier, fit_label_model
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import HIGH_CONFIDENCE_PII, summarize_spans
from tests.llm.made_up import BLANK_TEXTS, prose, with_clashing_columns

EXPECTED_REDACTIONS = {
    "😀 write to ann@example.org.": "😀 write to <EMAIL>.",
    "from 203.0.113.9, not 203.0.113.256": "from <IP>, not 203.0.113.256",
    "4111 1111 1111 1111 or +1 (202) 555-0143": "<CARD> or <PHONE>",
    "4111111111111111 5555555555554444": "<CARD> <CARD>",
    "+1 (202) 555-0143 198.51.100.123": "<PHONE> <IP>",
    "call me at 202 555 0143 today": "call me at <PHONE> today",
    "ann [at] example [dot] org": "<EMAIL>",
    "host 2001:db8::8a2e:370:7334 is up": "host <IP> is up",
    "SSN: 123-45-6789": "SSN: <SSN>",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN <IBAN>.",
    "born on 1980-02-03, printed 2020-02-03": "born on <BIRTH_DATE>, printed 2020-02-03",
    "who lives at 12 Example Street now": "who lives at <ADDRESS> now",
    "Dear Jane Smith, meet Dr. Orla Quillon": "Dear <NAME>, meet Dr. <NAME>",
}
NON_PII_TEXTS = [
    "order number 202 555 0143",
    "part 000-12-3456",
    "tracking 9234567890123456",
    "at Quillon State University in North Harbour",
    "it took 12:30:45 to count 1 000 000",
    prose(0, 500),
]


def test_labeling_functions_add_spans_and_leave_non_pii_unchanged(corpus):
    texts = [*EXPECTED_REDACTIONS, *NON_PII_TEXTS, *BLANK_TEXTS]
    docs = corpus(*texts)
    redacted = collect_sorted_rows(pii.redact_pii(docs, pii.fit_pii_model(docs)))
    assert [text for _, text in redacted] == [
        EXPECTED_REDACTIONS.get(text, text) for text in texts
    ]


def test_high_confidence_spans_match_brute_force(
    spark, corpus, folder_of, sample_texts
):
    fragments = [
        "a",
        "@",
        "b.c",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        "0",
        "255",
        "256",
        "1.2.3",
        "0001",
        "é",
        "😀",
        "\n",
    ]
    fragments += [
        "4111111111111111",
        "+12025550143",
        "x@y.z",
        "000000000000",
        "9.9.9.9",
    ]
    rng = random.Random(0)
    texts = [*sample_texts.values(), *BLANK_TEXTS, *EXPECTED_REDACTIONS, "a@b.c_d@e.f"]
    texts += ["".join(rng.choices(fragments, k=14)) for _ in range(3000)]
    report = collect_sorted_rows(
        queries.personal_data(spark, folder_of(documents=corpus(*texts)))
    )
    assert [row[1:6] for row in report] == [
        summarize_spans(text, HIGH_CONFIDENCE_PII) for text in texts
    ]
    assert all(row[6].count(":") >= 2 * sum(row[1:5]) for row in report)


def test_very_long_texts_do_not_hang_or_overflow_the_stack(corpus):
    texts = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@" + "b." * 100_000]
    texts += ["+1" + " " * 300_000, "Aa " * 50_000]
    docs = corpus(*texts, "x@example.org " * 20_000)
    redacted = collect_sorted_rows(pii.redact_pii(docs, pii.fit_pii_model(docs)))
    assert [text for _, text in redacted] == [
        *texts[:3],
        "<EMAIL>.",
        *texts[4:],
        "<EMAIL> " * 20_000,
    ]


def test_processes_rows_independently_and_preserves_other_columns(frame, corpus):
    docs = frame("doc_id long, text string", (1, "a@b.cc"), (1, "a@b.cc"), (None, None))
    model = pii.fit_pii_model(corpus())
    annotated = pii.with_pii_spans(
        with_clashing_columns(docs, "start", "finder", "pii_spans"), model
    )
    assert collect_sorted_rows(annotated.select(size("pii_spans"), "start")) == [
        (0, "start"),
        (1, "start"),
        (1, "start"),
    ]
    assert pii.redact_pii(corpus(), model).isEmpty()


def test_weak_supervision_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.65, 0.65, 0.62])
    true_labels = np.where(rng.random(20_000) < 0.35, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracy, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    groups = np.ones((20_000, 1))
    counts = np.ones(20_000)
    empty_features = np.empty((20_000, 0))
    model = fit_label_model(groups, votes, counts)
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    assert model.prevalence == pytest.approx([0.35], abs=0.02)

    scores = np.hstack([groups, votes]) @ fit_end_classifier(
        model, groups, votes, empty_features, counts
    )
    assert (
        np.mean((scores > 0) == (true_labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.03
    )
