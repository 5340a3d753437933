"""Rule-based license detection using only native Spark expressions.

Text is tokenized into lowercase words, so line breaks, comment markers and punctuation are ignored. Each rule has a
keyword and only runs on texts that contain it. Overlapping matches are then resolved: a match suppresses any
lower-priority match it overlaps, and any equal-priority match it contains. All processing is per row, so the scan is
a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    array_union,
    coalesce,
    exists,
    flatten,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from martsmith.llm.spans import (
    ascii_lower,
    literal_struct_array,
    let,
    find_matches,
    group_overlapping_spans,
    record,
    text_or_empty,
)

# Confidence for each evidence type, in ascending priority order. Hints are reported only when a text has no stronger
# evidence. A veto matches a known false positive; it suppresses overlapping matches and is never reported.
CONFIDENCE_BY_EVIDENCE = {
    "hint": 0.3,
    "name": 0.6,
    "version": 0.85,
    "text": 0.95,
    "tag": 1.0,
    "veto": 0.0,
}

# Phrases that are always reported, regardless of rule matches or suppression.
TRACKED_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseRule(NamedTuple):
    """A regex applied to words joined by single spaces. Every match must contain ``keyword`` as a whole word."""

    label: str
    evidence: str
    keyword: str
    pattern: str


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    lines = (
        files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        LicenseRule(*line.split(maxsplit=3))
        for line in lines
        if line and not line.startswith("#")
    ]


def with_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    phrases: Mapping[str, str] = TRACKED_PHRASES,
) -> DataFrame:
    """Add a ``licenses`` struct column with the scan results for each document.

    * ``n_words``: word count. Words are runs of digits, letters and non-ASCII characters; only A-Z are lowercased.
    * ``detections``: unsuppressed matches, with ``start`` and ``end`` word offsets, ``label`` and ``evidence``. If two
      have the same span and priority, the earlier rule takes precedence.
    * ``mentions``: every occurrence of ``phrases``, with the same schema.
    * ``labels``: the sorted, distinct labels from detections and mentions.
    * ``score``: the highest confidence among the detections, or 0 if there are none.

    Null text is treated as empty. Each row is scanned independently.
    """
    rules = load_default_rules() if rules is None else rules
    phrase_rules = [
        LicenseRule(label, "name", phrase.split()[0], re.escape(phrase))
        for phrase, label in phrases.items()
    ]
    keywords = split(
        lit(" ".join({rule.keyword: None for rule in [*rules, *phrase_rules]})), " "
    )

    def build_result(words: Column, matched_keywords: Column, text: Column) -> Column:
        matches = flatten(
            transform(
                group_overlapping_spans(_match_rules(text, matched_keywords, rules)),
                _drop_suppressed_matches,
            )
        )
        return record(
            n_words=size(words).cast("bigint"),
            detections=let(transform(matches, _to_detection), _filter_reportable),
            mentions=transform(
                sort_array(_match_rules(text, matched_keywords, phrase_rules)),
                _to_detection,
            ),
        )

    def scan_words(words: Column) -> Column:
        preprocessed = record(
            present=array_intersect(words, keywords), line=array_join(words, " ")
        )
        return let(
            preprocessed, lambda doc: build_result(words, doc["present"], doc["line"])
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    return docs.withColumn(
        "licenses", let(let(words, scan_words), _add_labels_and_score)
    )


def _match_rules(
    text: Column, matched_keywords: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return the matches of every rule whose keyword is in ``matched_keywords``."""
    priorities = {
        evidence: priority for priority, evidence in enumerate(CONFIDENCE_BY_EVIDENCE)
    }
    rule_records = [
        rule._replace(pattern=f"(?<![^ ])(?:{rule.pattern})(?![^ ])")._asdict()
        | {"rule": rule_idx, "priority": priorities[rule.evidence]}
        for rule_idx, rule in enumerate(rules)
    ]

    def count_spaces(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def apply_rule(rule: Column) -> Column:
        rule_fields = {name: rule[name] for name in ("priority", "rule", "label")}
        matches = find_matches(text, rule["pattern"], measure=count_spaces)
        return transform(
            matches,
            lambda match: record(
                start=match["start"], end=match["end"] + 1, **rule_fields
            ),
        )

    rule_array = literal_struct_array(
        rule_records,
        "rule int, label string, priority int, keyword string, pattern string",
    )
    return flatten(
        transform(
            F.filter(
                rule_array,
                lambda rule: array_contains(matched_keywords, rule["keyword"]),
            ),
            apply_rule,
        )
    )


def _drop_suppressed_matches(group: Column) -> Column:
    def suppresses(match: Column, other: Column) -> Column:
        overlaps = (match["start"] < other["end"]) & (other["start"] < match["end"])
        contains = (match["start"] <= other["start"]) & (other["end"] <= match["end"])
        wins_tie = (match["end"] - match["start"] > other["end"] - other["start"]) | (
            match["rule"] < other["rule"]
        )
        same_priority = match["priority"] == other["priority"]
        return when(same_priority, contains & wins_tie).otherwise(
            overlaps & (match["priority"] > other["priority"])
        )

    def is_unsuppressed(found: Column, idx: Column, radius: Column) -> Column:
        neighbour_indices = sequence(
            greatest(idx - radius, lit(0)), least(idx + radius, size(group) - 1)
        )
        return ~exists(
            neighbour_indices, lambda other_idx: suppresses(group[other_idx], found)
        )

    # Each rule starts at most one match per word, so even in a long overlap chain only nearby matches need comparing.
    max_span_length = array_max(
        transform(group, lambda found: found["end"] - found["start"])
    )
    search_radius = max_span_length * size(array_distinct(group["rule"]))
    return let(
        search_radius,
        lambda radius: F.filter(
            group, lambda found, idx: is_unsuppressed(found, idx, radius)
        ),
    )


def _to_detection(found: Column) -> Column:
    evidence = lit(list(CONFIDENCE_BY_EVIDENCE))[found["priority"]]
    return record(
        start=found["start"], end=found["end"], label=found["label"], evidence=evidence
    )


def _filter_reportable(detections: Column) -> Column:
    strong_matches = F.filter(
        detections, lambda found: ~found["evidence"].isin("hint", "veto")
    )
    return when(size(strong_matches) > 0, strong_matches).otherwise(
        F.filter(detections, lambda found: found["evidence"] == "hint")
    )


def _add_labels_and_score(scan: Column) -> Column:
    confidence_map = map_from_arrays(
        lit(list(CONFIDENCE_BY_EVIDENCE)), lit(list(CONFIDENCE_BY_EVIDENCE.values()))
    )
    max_confidence = array_max(
        transform(scan["detections"], lambda found: confidence_map[found["evidence"]])
    )
    labels = array_sort(
        array_union(scan["detections"]["label"], scan["mentions"]["label"])
    )
    return scan.withField("labels", labels).withField(
        "score", coalesce(max_confidence, lit(0.0))
    )
