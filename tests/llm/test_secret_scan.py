"""Tests for secret scanning: generic candidates against brute force, token formats, and ownership-based verdicts.

All keys, tokens and passwords in this module are synthetic test data.
"""

from __future__ import annotations

import random
import string

from martsmith.llm import queries
from martsmith.llm.secret_scan import FORMAT_DETECTORS, find_secrets
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import GENERIC_SECRETS, sha256, summarize_spans
from tests.llm.made_up import BLANK_TEXTS, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def random_alphanumeric(length: int, seed: int = 0) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_generic_candidates_match_brute_force(spark, frame, folder_of, sample_texts):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "AKIA",
        "😀",
    ]
    fragments += ["0123456789ab", "ABCDEFGH", "\n", "token="]
    rng = random.Random(0)
    texts = [
        *sample_texts.values(),
        *BLANK_TEXTS,
        "token=token: abcdefg",
        "f" * 300_000,
        "token=abc123 " * 10_000,
    ]
    texts += ["".join(rng.choices(fragments, k=16)) for _ in range(3000)]
    docs = frame(
        DOCUMENTS_SCHEMA,
        *((doc_id, text, f"s{doc_id % 5}") for doc_id, text in enumerate(texts)),
    )
    report = collect_sorted_rows(
        queries.leaked_secrets(spark, folder_of(documents=docs))
    )
    assert [row[1:5] for row in report] == [
        summarize_spans(text, GENERIC_SECRETS) for text in texts
    ]


def test_ownership_separates_examples_from_live_credentials(frame):
    example_secret, live_secret, shared_secret = (
        random_alphanumeric(20, seed) for seed in range(3)
    )
    occurrences = [
        (example_secret, f"owner{i % 40}", f"repo{i % 80}") for i in range(400)
    ]
    occurrences += [(live_secret, "solo", f"repo{i % 7}") for i in range(70)]
    occurrences += [
        (secret, "solo", "a")
        for secret in (shared_secret, "your_key_here_123", "aaaa1111")
    ]
    occurrences += [(shared_secret, None, None)]
    rows = [
        (doc_id, f"token = '{secret}'", *owner_and_repo)
        for doc_id, (secret, *owner_and_repo) in enumerate(occurrences)
    ]
    findings = find_secrets(
        frame("doc_id long, text string, user string, project string", *rows),
        "user",
        "project",
    )
    assert set(
        collect_sorted_rows(
            findings,
            "secret_sha256",
            "occurrences",
            "repositories",
            "owners",
            "verdict",
        )
    ) == {
        (sha256(example_secret), 400, 80, 40, "example"),
        (sha256(live_secret), 70, 7, 1, "live"),
        (sha256(shared_secret), 2, 2, 2, "shared"),
        (sha256("your_key_here_123"), 1, 1, 1, "placeholder"),
        (sha256("aaaa1111"), 1, 1, 1, "placeholder"),
    }


def test_known_formats_are_reported_regardless_of_verdict(spark, frame, folder_of):
    tokens = {
        "github": f"ghp_{random_alphanumeric(36)}",
        "gitlab": f"glpat-{random_alphanumeric(20)}",
        "slack": f"xoxb-{random_alphanumeric(24)}",
        "stripe": f"sk_live_{random_alphanumeric(24)}",
        "google": f"AIza{random_alphanumeric(35)}",
        "npm": f"npm_{random_alphanumeric(36)}",
        "jwt": f"eyJ{random_alphanumeric(12)}.eyJ{random_alphanumeric(20)}.{random_alphanumeric(30)}",
        "bearer": f"Bearer {random_alphanumeric(30)}",
        "url_password": f"://ann:{random_alphanumeric(14)}@",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{random_alphanumeric(80)}\n-----END RSA PRIVATE KEY-----",
    }
    assert list(tokens) == [detector.kind for detector in FORMAT_DETECTORS]
    rows = [
        (doc_id, f"é {token}", "solo") for doc_id, token in enumerate(tokens.values())
    ]
    rows += [
        (100 + i, f"ghp_{random_alphanumeric(36, seed=9)}", f"owner{i}")
        for i in range(3)
    ]
    rows += [(200, f"ghp_{'x' * 36}", "solo")]
    report = queries.leaked_secrets(
        spark, folder_of(documents=frame(DOCUMENTS_SCHEMA, *rows))
    )
    expected = [
        f"{kind}:2:{2 + len(token.rstrip('@'))}" for kind, token in tokens.items()
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            report, "doc_id", "spans", "live_spans", "example_spans"
        )
    ] == [
        *((span, span, "") for span in expected),
        *[("github:0:40", "", "github:0:40")] * 3,
        ("github:0:40", "", ""),
    ]


def test_placeholder_verdict_requires_minimum_keyword_coverage(frame):
    # Synthetic test data: random keys that incidentally contain a placeholder keyword, and two obvious placeholders.
    key_bodies = [
        f"{random_alphanumeric(800)}{word}{random_alphanumeric(800, seed=1)}"
        for word in ("fAkE", "ToDo", "yOUr", "xXxX")
    ]
    texts = [
        f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        for body in key_bodies
    ]
    texts += [
        f"ghp_{random_alphanumeric(32)}todo",
        f"ghp_YourSampleToken{random_alphanumeric(21)}",
        f"token={random_alphanumeric(30)}EXAMPLEKEY",
    ]
    findings = find_secrets(
        frame(
            DOCUMENTS_SCHEMA,
            *((doc_id, text, "solo") for doc_id, text in enumerate(texts)),
        )
    )
    assert collect_sorted_rows(findings, "doc_id", "verdict") == list(
        enumerate(["live"] * 5 + ["placeholder"] * 2)
    )


def test_handles_duplicate_rows_nulls_column_name_collisions_and_empty_input(frame):
    text = f"secret={random_alphanumeric(16)}"
    docs = frame(
        DOCUMENTS_SCHEMA,
        (1, text, None),
        (1, text, None),
        (None, text, None),
        (2, None, "s"),
    )
    findings = find_secrets(
        with_clashing_columns(docs, "owner", "repository", "kind", "secret")
    )
    assert collect_sorted_rows(findings, "doc_id", "repositories", "owners") == [
        (None, 2, 1),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert find_secrets(frame(DOCUMENTS_SCHEMA)).isEmpty()
