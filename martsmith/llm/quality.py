"""Compression-based quality scoring: compare a text's compressed size under good-text and bad-text dictionaries."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from martsmith.llm.logistic import fit_logistic, sigmoid
from martsmith.llm.runtime import make_arrow_udf
from martsmith.llm.skew import bounded_sample
from martsmith.operators.frames import alias_columns, union_all

BAD, GOOD = 0, 1
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 5
CALIBRATION_PENALTY = 0.1

# Approximate size of an empty frame, added to every length so that tiny texts do not get extreme ratios.
_FRAME_BYTES = 16


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries trained on bad and good text, and the logistic calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        sizes = _compute_compression_sizes(self.dictionaries, texts)
        return np.where(
            sizes[:, 0] > 0,
            sigmoid((_compute_features(sizes) * self.weights).sum(axis=1)),
            0.0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``; ``quality``, 1 for good and 0 for bad; other values are ignored).

    Whole texts are sampled by hash, up to ``sample_rows`` rows and ``sample_bytes`` bytes per class; texts larger
    than an eighth of that byte budget are skipped. A dictionary overfits its training texts, so the calibration is
    fitted on out-of-fold sizes, with each class reweighted to its share of all labels. Without any labelled text,
    every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(BAD, GOOD)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    )
    class_counts = {BAD: 0, GOOD: 0} | dict(
        valid_labels.groupBy("quality").count().collect()
    )
    sampled_labels = union_all(
        bounded_sample(
            valid_labels.filter(col("quality") == quality), "doc_id", sample_rows, count
        )
        for quality, count in class_counts.items()
    )
    sample = _collect_training_texts(docs, sampled_labels, sample_bytes)
    texts = np.array(list(sample), object)
    classes = np.array(list(sample.values()), int)

    def train_dictionaries(mask: np.ndarray | bool) -> tuple[bytes, bytes]:
        return tuple(
            _train_dictionary(list(texts[mask & (classes == label)]), dictionary_bytes)
            for label in (BAD, GOOD)
        )

    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    sizes = np.zeros((len(texts), 3))
    for fold in range(CALIBRATION_FOLDS):
        sizes[folds == fold] = _compute_compression_sizes(
            train_dictionaries(folds != fold), texts[folds == fold]
        )
    sample_weights = (
        np.array([class_counts[BAD], class_counts[GOOD]])[classes]
        / np.bincount(classes)[classes]
    )
    return QualityModel(
        train_dictionaries(True),
        _fit_calibration(_compute_features(sizes), classes, sample_weights),
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is good, without a shuffle.

    The score depends only on the text, so identical texts get the same score. A null or empty text scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.scores(text.as_py() or b"" for text in texts)
        )

    score_udf = make_arrow_udf(docs.sparkSession, score_batch, "double")
    return docs.withColumn("quality_score", score_udf(col("text").cast("binary")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    scored = with_quality_score(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("quality_score") >= min_score).select("row.*")


def _collect_training_texts(
    docs: DataFrame, sampled_labels: DataFrame, sample_bytes: int
) -> dict[bytes, int]:
    """Map each distinct sampled text to its class, collecting at most ``sample_bytes`` per class."""
    texts = docs.select(
        "doc_id",
        *alias_columns(text=col("text").cast("binary"), size=octet_length("text")),
    )
    texts = texts.filter(col("size").between(1, sample_bytes // 8)).join(
        broadcast(sampled_labels), "doc_id"
    )
    window = (
        Window.partitionBy("quality")
        .orderBy(xxhash64("doc_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_budget = texts.withColumn("used", F.sum("size").over(window)).filter(
        col("used") <= sample_bytes
    )
    rows = sorted(within_budget.select("quality", "used", "text").collect())
    return {bytes(text): quality for quality, _, text in rows}


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on; fall back to using the texts as a raw-content dictionary.
        return b"\n".join(texts)[:size]


def _compute_compression_sizes(
    dictionaries: tuple[bytes, bytes], texts: Iterable[bytes]
) -> np.ndarray:
    """Return one row of byte sizes per text: raw, compressed with the bad dictionary, and with the good one."""
    bad_compressor, good_compressor = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_content_size=False,
            write_dict_id=False,
        )
        for content in dictionaries
    )
    sizes = [
        (
            len(text),
            len(bad_compressor.compress(text)),
            len(good_compressor.compress(text)),
        )
        for text in texts
    ]
    return np.array(sizes, float).reshape(-1, 3)


def _compute_features(sizes: np.ndarray) -> np.ndarray:
    """Return an intercept, the compressed size difference per byte, and two terms that shift the decision boundary.

    Repetitive texts compress well without either dictionary, and short texts benefit heavily from both.
    """
    length = sizes[:, 0] + _FRAME_BYTES
    bad_size = sizes[:, 1]
    good_size = sizes[:, 2]
    difference = (bad_size - good_size) / length
    ratio = np.minimum(bad_size, good_size) / length
    return np.column_stack([np.ones(len(sizes)), difference, ratio, length**-0.5])


def _fit_calibration(
    features: np.ndarray, classes: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    if not len(classes):
        return np.zeros(features.shape[1])
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    mean[0], std[0] = 0, 1
    weights = fit_logistic(
        (features - mean) / std,
        classes,
        sample_weights / sample_weights.mean(),
        CALIBRATION_PENALTY,
    )
    weights /= std
    weights[0] -= weights @ mean
    return weights
