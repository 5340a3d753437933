"""Tests for substring deduplication against brute-force and SQL reference implementations."""

from __future__ import annotations

import pickle
import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.definitions import build_definition_sql
from martsmith.llm import queries
from martsmith.llm.substring_dedup import remove_duplicate_spans
from martsmith.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_results_equal, collect_sorted_rows
from tests.llm.brute_force import deduplicate_substrings, split_words
from tests.llm.made_up import BLANK_TEXTS, prose, with_clashing_columns


def assert_matches_brute_force(
    corpus, texts: list[str | None], window_size: int, **shard_options: int
) -> None:
    expected = deduplicate_substrings(dict(enumerate(texts)), window_size)
    actual = collect_sorted_rows(
        remove_duplicate_spans(corpus(*texts), window_size, **shard_options),
        "doc_id",
        "text",
        "n_removed",
    )
    assert [
        (doc_id, split_words(text), n_removed) for doc_id, text, n_removed in actual
    ] == [
        (doc_id, retained_words, len(split_words(texts[doc_id])) - len(retained_words))
        for doc_id, retained_words in expected.items()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_automaton_returns_maximal_matches_against_earlier_text(passages):
    """The last passage is not indexed; it is matched against the automaton built from the others."""
    automaton = SuffixAutomaton(
        ((doc_id, 0, words) for doc_id, words in enumerate(passages[:-1])), 2
    )
    seen = {()}
    for doc_id, words in enumerate(passages):
        expected = {}
        for end in range(1, len(words) + 1):
            suffixes = {tuple(words[start:end]) for start in range(end + 1)}
            if (match_length := max(map(len, suffixes & seen))) >= 2:
                expected[end - match_length] = end
            if doc_id < len(passages) - 1:
                seen |= suffixes
        assert automaton.maximal_matches(doc_id, 0, words) == list(expected.items())
    assert automaton.maximal_matches(-1, 0, passages[0]) == []


def test_broadcast_size_is_linear_in_word_count():
    words = random.Random(0).choices([b"a", b"b"], k=20_000)
    assert len(pickle.dumps(SuffixAutomaton([(0, 0, words)], 20))) <= 84 * len(words)


@pytest.mark.parametrize("broadcast_words", [0, 600, 1_000_000])
def test_broadcast_and_shuffled_shards_produce_same_result(corpus, broadcast_words):
    """A three-word vocabulary yields every kind of duplicate window: overlapping, within-document and shared-anchor."""
    rng = random.Random(broadcast_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    assert_matches_brute_force(
        corpus, texts, 8, shard_words=150, broadcast_words=broadcast_words
    )


def test_duplicates_shared_edits_and_long_texts_match_brute_force(corpus):
    passage = prose(1, 70).split()
    other_passage = prose(2, 40).split()
    edited_passage = [*passage[:30], "changed", *passage[31:]]
    texts = [
        *BLANK_TEXTS,
        " ".join(passage),
        " ".join(edited_passage),
        "\n".join(edited_passage),
        " ".join(passage).upper(),
    ]
    texts += [
        " ".join(other_passage),
        " ".join(other_passage[:19]),
        " ".join(other_passage[5:25]),
        "same " * 5000,
        prose(3, 60_000) * 2,
    ]
    texts += [
        f"{prose(seed, 5)} {' '.join(passage)} {prose(-seed, 5)}"
        for seed in range(10, 400)
    ]
    assert_matches_brute_force(corpus, texts, 20, shard_words=500, broadcast_words=0)


def test_preserves_whitespace_other_columns_duplicate_rows_and_null_ids(frame):
    rows = [
        (1, " a b\tc\n"),
        (2, " x\n\na b c y z "),
        (2, " x\n\na b c y z "),
        (None, "a b c"),
        (3, None),
    ]
    clashing_columns = ("start", "owner", "removed_spans", "n_removed")
    docs = with_clashing_columns(
        frame("doc_id int, text string", *rows), *clashing_columns
    )
    assert collect_sorted_rows(
        remove_duplicate_spans(docs, 3), "doc_id", "text", "n_removed", "owner"
    ) == [
        (None, "a b c", 0, "owner"),
        (1, " a b\tc\n", 0, "owner"),
        *[(2, " x\n\ny z ", 3, "owner")] * 2,
        (3, None, 0, "owner"),
    ]


def test_span_removal_does_not_affect_other_texts_with_same_id(frame):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "v w x y z"), (3, "b c d e"), (3, None)]
    assert collect_sorted_rows(
        remove_duplicate_spans(frame("doc_id long, text string", *rows), 3),
        "doc_id",
        "text",
        "n_removed",
    ) == [
        (1, "a b c d", 0),
        (2, "a b c d", 0),
        (2, "v w x y z", 0),
        (3, None, 0),
        (3, "e", 3),
    ]


def test_empty_input_returns_no_rows(corpus):
    assert remove_duplicate_spans(corpus()).isEmpty()


def test_report_matches_sql_definition(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            build_definition_sql("words_left_after_repeats")
        ).to_arrow_table()
    assert_results_equal(queries.repeated_passages(spark, medium_data), expected)
