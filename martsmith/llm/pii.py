"""PII detection and redaction using weak supervision and native Spark expressions.

Detectors generate candidate spans and labelers vote on each one. A single pass over the corpus counts the vote
patterns, of which there is a small, fixed number. Expectation-maximisation on those counts estimates each labeler's
reliability, and the resulting probabilistic labels train a span classifier. Its weights are embedded in a Spark
expression, so the texts are never shuffled and never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    exists,
    exp,
    flatten,
    inline,
    lit,
    transform,
    when,
    zip_with,
)

from martsmith.llm.label_model import fit_end_classifier, fit_label_model
from martsmith.llm.pii_labelers import (
    PII_DETECTORS,
    LABELERS,
    AUXILIARY_FEATURES,
    prefilter_flags,
    auxiliary_features,
    labeler_votes,
)
from martsmith.llm.spans import (
    literal_struct_array,
    let,
    mask_spans,
    find_matches,
    group_overlapping_spans,
    record,
    text_or_empty,
)


@dataclass(frozen=True)
class PiiModel:
    """A span classifier with a bias per detector and a weight per vote or auxiliary feature.

    ``reliability`` holds each labeler's estimated accuracy.
    """

    reliability: dict[str, float]
    biases: list[float]
    weights: list[float]

    def probability(self, candidate: Column) -> Column:
        terms = zip_with(
            candidate["features"],
            lit(self.weights),
            lambda feature, weight: feature * weight,
        )
        log_odds = aggregate(
            terms, lit(self.biases)[candidate["finder"]], lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-log_odds))


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit the model on all candidate spans in an unlabeled corpus. Falls back to the priors if there are none."""
    candidates = docs.select(inline(_find_candidates()))
    pattern_counts = sorted(candidates.groupBy("finder", "features").count().collect())
    detector_one_hot = np.eye(len(PII_DETECTORS))[
        [detector_id for detector_id, _, _ in pattern_counts]
    ]
    features = np.array([values for _, values, _ in pattern_counts], float).reshape(
        -1, len(LABELERS) + len(AUXILIARY_FEATURES)
    )
    votes, aux_features = np.hsplit(features, [len(LABELERS)])
    counts = np.array([count for _, _, count in pattern_counts], float)

    label_model = fit_label_model(detector_one_hot, votes, counts)
    weights = fit_end_classifier(
        label_model, detector_one_hot, votes, aux_features, counts
    ).tolist()
    reliability = dict(zip(LABELERS, label_model.accuracy.tolist()))
    return PiiModel(
        reliability,
        biases=weights[: len(PII_DETECTORS)],
        weights=weights[len(PII_DETECTORS) :],
    )


def with_pii_spans(
    docs: DataFrame, model: PiiModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``: ``start``, ``end`` (code points), ``kind``, ``probability`` and ``certain``, in text order.

    Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are marked
    ``certain``. They are always reported, even if they overlap, with ties on ``start`` broken in that order. Other
    candidates must score above ``min_probability`` and are dropped if contained in another reported span. Rows are
    scored independently; null or empty texts have no spans.
    """
    return docs.withColumn("pii_spans", _detect_spans(model, min_probability))


def redact_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = 0.5
) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``<EMAIL>``, merging overlapping spans into one tag.

    Null texts and texts without PII are unchanged.
    """
    return docs.withColumn(
        "text",
        let(
            _detect_spans(model, min_probability),
            lambda spans: mask_spans(col("text"), spans),
        ),
    )


@cache
def _find_candidates() -> Column:
    """Return all detector matches in ``text``, each with its labeler votes and auxiliary features."""
    text = text_or_empty()
    entries = [
        {"number": index, "pattern": detector.pattern, "needs": detector.needs}
        for index, detector in enumerate(PII_DETECTORS)
    ]
    detectors = literal_struct_array(
        entries, "number int, pattern string, needs string"
    )

    def run_detector(detector: Column) -> Column:
        return transform(
            find_matches(text, detector["pattern"]),
            lambda match: record(
                start=match["start"],
                end=match["end"],
                finder=detector["number"],
                features=concat(
                    labeler_votes(detector["number"], match), auxiliary_features(match)
                ),
            ),
        )

    applicable_detectors = let(
        prefilter_flags(text),
        lambda flags: F.filter(detectors, lambda detector: flags[detector["needs"]]),
    )
    return flatten(transform(applicable_detectors, run_detector))


def _detect_spans(model: PiiModel, min_probability: float) -> Column:
    kinds = [detector.kind for detector in PII_DETECTORS]
    conclusive_ids = [
        index for index, detector in enumerate(PII_DETECTORS) if detector.conclusive
    ]

    def score_candidate(candidate: Column) -> Column:
        return record(
            start=candidate["start"],
            rank=lit([kinds.index(kind) for kind in kinds])[candidate["finder"]],
            finder=candidate["finder"],
            end=candidate["end"],
            kind=lit(kinds)[candidate["finder"]],
            probability=model.probability(candidate),
            certain=candidate["finder"].isin(conclusive_ids)
            & (candidate["features"][LABELERS.index("validity")] >= 0),
        )

    def covers(outer: Column, inner: Column) -> Column:
        same_offsets = (outer["start"] == inner["start"]) & (
            outer["end"] == inner["end"]
        )
        contains = (outer["start"] <= inner["start"]) & (outer["end"] >= inner["end"])
        return when(
            same_offsets, outer["certain"] | (outer["finder"] < inner["finder"])
        ).otherwise(contains)

    def drop_nested_spans(group: Column) -> Column:
        return F.filter(
            group,
            lambda span: span["certain"]
            | ~exists(group, lambda other: covers(other, span)),
        )

    spans = transform(_find_candidates(), score_candidate)
    accepted = F.filter(
        spans, lambda span: span["certain"] | (span["probability"] > min_probability)
    )
    reported = flatten(transform(group_overlapping_spans(accepted), drop_nested_spans))
    return transform(reported, lambda span: span.dropFields("rank", "finder"))
